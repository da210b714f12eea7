"""First row per key.

The staging rows of one customer, product, store or supplier may disagree; the
row that wins is the smallest by a list of fields (source id first, NULL first,
then the output columns).  Each task keeps its first row per key before the
shuffle, so a key that holds a third of all rows collapses to one row per task
before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_rows(df: DataFrame, keys: Sequence[str], fields: Sequence[tuple[str, Column]],
               repeating: bool = False) -> DataFrame:
    """One row per distinct ``keys`` (NULL forming a group) holding ``fields``
    of the group's smallest row, comparing fields in the order given.

    With ``repeating``, rows that differ in the first field only are merged beforehand.
    That takes a hash table instead of a sort of all rows, and pays off where most rows
    repeat what earlier rows say about their key."""
    if repeating:
        (lead, value), *rest = fields
        smallest = F.when(F.count(value) == F.count(F.lit(1)), F.min(value))  # NULL comes first
        df = df.groupBy(*keys, *[c.alias(name) for name, c in rest]).agg(smallest.alias(lead))
        fields = [(name, F.col(name)) for name, _ in fields]
    rows = df.select(*keys, *[c.alias(name) for name, c in fields])
    order = Window.partitionBy(*keys).orderBy(*[F.col(name).asc_nulls_first() for name, _ in fields])
    return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
