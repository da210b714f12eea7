"""Broadcast only what is known to be small.

A broadcast copies a table to every executor, so its size must be bounded.
``broadcast_if_small`` counts the rows of a stored (materialized) table and
hints a broadcast only below a limit; beyond it the join is left to the planner
(sort-merge join, with adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# In-memory width assumed per value when sizing a broadcast (strings: an
# average of 32 bytes plus offsets).
_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
          T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.DecimalType: 16}


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous estimate of the hashed size of one row of ``schema``."""
    return 16 + sum(_WIDTH.get(type(f.dataType), 40) for f in schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       rows: int | None = None, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows and its
    estimated size is at most ``max_bytes``, else ``df`` unchanged.

    Pass ``rows`` when the count is already known; otherwise ``df`` should be a
    stored table, whose count is cheap."""
    if rows is None:
        rows = df.count()
    small = rows <= max_rows and rows * estimated_row_bytes(df.schema) <= max_bytes
    return F.broadcast(df) if small else df
