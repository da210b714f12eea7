"""The marts in the keyed lookup store: upsert, full refresh, and the stale rows
an upsert leaves behind.

Each mart's primary key is its partition key followed by its clustering columns.
An append to such a store is an upsert: a new row replaces the old row with the
same key, and old rows with other keys stay, even when the same product now has
another rank.  A full refresh empties the table and reloads it.  Partitions are
written to a new folder and then switched to (see ``PartitionedTable``), so the
files being read are never the ones being overwritten, and an upsert only writes
partitions that change.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators.firstrow import first_rows
from snowcart.plans.warehouse import run_together
from snowcart.schemas import LOOKUP_LAYOUT, MART_NAMES, MART_SCHEMAS
from snowcart.sources.report_stores import HASHED_KEYS, bucket_column, key_bucket
from snowcart.sources.tables import PartitionedTable

PRODUCTS = "report_product_sales"


def primary_key(mart: str) -> list[str]:
    """Partition key and clustering columns of ``mart``."""
    partition_key, clustering = LOOKUP_LAYOUT[mart]
    return [partition_key, *[c.removeprefix("-") for c in clustering]]


def _complete(mart: str) -> Column:
    """True where no key column is NULL."""
    ok = F.lit(True)
    for k in primary_key(mart):
        ok = ok & F.col(k).isNotNull()
    return ok


def refreshed(fresh: DataFrame, mart: str = PRODUCTS) -> DataFrame:
    """The rows the store accepts of ``fresh``: complete keys, one row per key
    (the smallest of rows that share one)."""
    key, columns = primary_key(mart), MART_SCHEMAS[mart].fieldNames()
    rest = [(c, F.col(c)) for c in columns if c not in key]
    return first_rows(fresh.where(_complete(mart)), key, rest).select(*columns)


def upserted(current: DataFrame, fresh: DataFrame, mart: str = PRODUCTS) -> DataFrame:
    """The table after upserting ``fresh`` into ``current`` by primary key."""
    key, new = primary_key(mart), refreshed(fresh, mart)
    return new.unionByName(current.join(new.select(*key), key, "left_anti").select(*new.columns))


def stale_rows(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Product rows of ``current`` whose key the fresh report lacks, with the reason:
    'rank_changed' when the product (name, category) is in the fresh report
    under another rank, else 'not_in_report'."""
    key = primary_key(PRODUCTS)
    fresh_products = (fresh.select(F.col("product_name").alias("_pn"), F.col("category_name").alias("_cn"))
                      .distinct().withColumn("_present", F.lit(True)))
    stale = current.join(fresh.select(*key), key, "left_anti")
    reason = F.when(F.col("_present"), "rank_changed").otherwise("not_in_report")
    return (stale.join(fresh_products, (F.col("product_name") == F.col("_pn"))
                       & (F.col("category_name") == F.col("_cn")), "left")
            .select(*MART_SCHEMAS[PRODUCTS].fieldNames(), reason.alias("reason")))


class KeyedMart:
    """One mart of the keyed store, in the store's layout: partitioned by the partition
    key (customers by its hash bucket) and clustered by the rest of the primary key."""

    def __init__(self, spark: SparkSession, root: str, mart: str = PRODUCTS):
        self.mart, self.columns = mart, MART_SCHEMAS[mart].fieldNames()
        key = LOOKUP_LAYOUT[mart][0]
        self.hashed = key in HASHED_KEYS
        self.part = bucket_column(key) if self.hashed else key
        self.table = PartitionedTable(spark, root, self.part)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.columns)
        return rows.withColumn(self.part, key_bucket(F.col(LOOKUP_LAYOUT[self.mart][0]))) if self.hashed else rows

    def _stored(self) -> DataFrame | None:
        fields = list(MART_SCHEMAS[self.mart].fields)
        return self.table.read(T.StructType(fields + [T.StructField(self.part, T.IntegerType())] * self.hashed))

    def current(self) -> DataFrame | None:
        stored = self._stored()
        return None if stored is None else stored.select(*self.columns)

    def load(self, rows: DataFrame, only_parts: bool = False) -> DataFrame:
        """Set the contents of the table, or of the partitions that ``rows`` belong to."""
        order = dict.fromkeys([self.part, *primary_key(self.mart)])
        return self.table.replace(self._with_part(rows), [F.col(c).asc_nulls_first() for c in order],
                                  only_parts).select(*self.columns)

    def upsert(self, fresh: DataFrame) -> DataFrame:
        """Upsert by primary key.  Partitions in which no row is new or different keep their files."""
        stored = self._stored()
        if stored is None:
            return self.load(refreshed(fresh, self.mart))
        new = self._with_part(refreshed(fresh, self.mart))
        same = functools.reduce(operator.and_, [new[c].eqNullSafe(stored[c]) for c in self.columns])
        parts = new.join(stored, same, "left_anti").select(self.part).distinct()
        rows = upserted(stored.join(parts, self.part, "left_semi").select(*self.columns),
                        new.join(parts, self.part, "left_semi").select(*self.columns), self.mart)
        return self.load(rows, only_parts=True)

    def full_refresh(self, fresh: DataFrame) -> DataFrame:
        return self.load(refreshed(fresh, self.mart))


def _upsert_summary(before: DataFrame, fresh: DataFrame, stored: DataFrame, mart: str) -> DataFrame:
    """One row on what upserting ``fresh`` over ``before`` did."""
    key = primary_key(mart)
    revenue = "total_spent" if mart == "report_customer_sales" else "total_revenue"
    changes = (before.select(*key, F.lit(1).alias("_old"))
               .join(refreshed(fresh, mart).select(*key, F.lit(1).alias("_new")), key, "full")
               .agg(F.count(F.when(F.col("_old").isNull(), 1)).alias("inserted_rows"),
                    F.count(F.when(F.col("_old") == F.col("_new"), 1)).alias("replaced_rows"),
                    F.count(F.when(F.col("_new").isNull(), 1)).alias("stale_rows")))
    rejected = fresh.agg(F.count(F.when(~_complete(mart), 1)).alias("rejected_rows"))
    held = stored.agg(F.count(F.lit(1)).alias("stored_rows"),
                      F.coalesce(F.sum(F.col(revenue).cast("decimal(18,2)")), F.lit(0)).cast("double")
                      .alias("stored_revenue"))
    return (held.join(changes, F.lit(True)).join(rejected, F.lit(True))  # one row each
            .select(F.lit(mart).alias("table_name"), "stored_rows", "inserted_rows", "replaced_rows",
                    "stale_rows", "rejected_rows", "stored_revenue"))


def upsert_marts(spark: SparkSession, root: str, first: dict[str, DataFrame],
                 second: dict[str, DataFrame]) -> DataFrame:
    """Fill a keyed store under ``root`` with the marts ``first``, upsert the marts
    ``second`` by their own keys, and return one row per mart on what changed."""
    def one(mart: str) -> DataFrame:
        store = KeyedMart(spark, f"{root}/{mart}", mart)
        before = store.upsert(first[mart])
        return _upsert_summary(before, second[mart], store.upsert(second[mart]), mart)

    summaries = run_together(*[(lambda m=mart: one(m)) for mart in MART_NAMES])
    out = summaries[0]
    for summary in summaries[1:]:
        out = out.unionByName(summary)
    return out
