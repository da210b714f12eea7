"""Date text in the staging layout is ``M/d/yyyy``: one- or two-digit month and
day, a four-digit year, nothing else.  Anything else, including impossible
calendar dates such as 2/30/2021, yields NULL rather than an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text: month/day/year with 1-2, 1-2 and 4 digits.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_PATTERN = "M/d/yyyy"


def parse_mdy(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date; NULL when the text does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_PATTERN))


def calendar_parts(d: str | Column) -> list[Column]:
    """Year, month and day of week (Sunday = 1 .. Saturday = 7) of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return [F.year(d).alias("year"), F.month(d).alias("month"),
            F.dayofweek(d).alias("day_of_week")]


def mdy_texts(d: str | Column) -> Column:
    """Every text that ``parse_mdy`` turns into the date ``d``: month and day with and without a leading zero."""
    d = F.col(d) if isinstance(d, str) else d
    month, day = F.month(d).cast("string"), F.dayofmonth(d).cast("string")
    year = F.lpad(F.year(d).cast("string"), 4, "0")
    return F.array_distinct(F.array(*[F.concat_ws("/", m, n, year) for m in (month, F.lpad(month, 2, "0"))
                                      for n in (day, F.lpad(day, 2, "0"))]))
