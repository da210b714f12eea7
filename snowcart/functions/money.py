"""Exact money arithmetic.

Prices and totals arrive as 32-bit floats with two decimals.  Summing them as
doubles makes results depend on summation order (and therefore on partitioning),
so money is rounded to cents once, held as DECIMAL(18,2), summed exactly and
only turned into a double for output.  An average is the exact sum divided by
the number of non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(c: str | Column) -> Column:
    """A stored float rounded to two decimals, as a double.

    ``round`` goes through decimal text, which is slow.  Only halves and large values need it."""
    value = _col(c).cast("double")
    hundredths = value * 100
    clear = (F.abs(value) < 1e7) & (F.abs(hundredths - F.floor(hundredths) - 0.5) > 1e-5)
    return F.when(clear, F.rint(hundredths) / 100 + 0.0).otherwise(F.round(value, 2))  # + 0.0: no negative zero


def cents(c: str | Column) -> Column:
    """A money value as an exact DECIMAL(18,2)."""
    return two_decimals(c).cast(CENTS)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a money column (NULLs ignored, NULL when all are NULL).

    Whole numbers of cents add up much faster than decimals."""
    total = F.sum(F.rint(two_decimals(c) * 100).cast("long"))
    return (total.cast("decimal(20,0)") / 100).cast("decimal(28,2)")


def to_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def exact_avg(total: str | Column, count: str | Column) -> Column:
    """Exact decimal sum divided by a non-NULL count, as a double.

    NULL when the count is zero (all values NULL)."""
    total, count = _col(total), _col(count)
    # DECIMAL(24,2) / DECIMAL(12,0) keeps 15 decimal places in the quotient
    # (wider operands would make Spark cut the scale to 6).
    return F.when(count > 0, (total.cast("decimal(24,2)") / count.cast("decimal(12,0)"))
                  .cast("double"))
