"""Blank tests.  A value is blank when it is NULL or the empty string; text is
never trimmed or case-folded, so ' ' and 'a' are ordinary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_blank(c: str | Column) -> Column:
    """True when the value is neither NULL nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or ''."""
    return ~non_blank(c)


def trimmed(c: str | Column) -> Column:
    """The text without leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")
