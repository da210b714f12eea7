"""Aggregate statistics that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of x and y over rows where both are non-NULL.

    0.0 when undefined: fewer than two complete rows or a constant input.  The
    constant test uses min < max, so rounding noise in the variance of a
    constant can never leak into the result.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys)) & (F.count(xs) >= 2)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return F.coalesce(F.when(varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))), F.lit(0.0))
