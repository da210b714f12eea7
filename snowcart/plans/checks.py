"""Checks of a build: row conservation, referential integrity, gapless keys,
mart totals and published row counts.  Each check reports; none raises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.functions import cents
from snowcart.operators import broadcast_if_small
from snowcart.operators.literal import literal_rows
from snowcart.plans.warehouse import Warehouse, run_together
from snowcart.schemas import NUMBERED_TABLES


def check_row_counts(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows against fact rows; the difference is reported as lost."""
    fact_rows = wh.table("fact_sales").select(F.count(F.lit(1))).scalar()
    return (staging.agg(F.count(F.lit(1)).alias("source_rows"))
            .select("source_rows", fact_rows.alias("fact_rows"),
                    (F.col("source_rows") - fact_rows).alias("lost_rows")))


_PARENTS = [("date_id", "dim_date"), ("customer_id", "dim_customer"), ("seller_id", "dim_seller"),
            ("product_id", "dim_product"), ("store_id", "dim_store"), ("supplier_id", "dim_supplier")]


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows missing any of their six parents (NULL key or no such row),
    each row counted once."""
    fact = wh.table("fact_sales")
    missing = F.lit(False)
    for key, table in _PARENTS:
        flag = f"_ok_{key}"
        parent = wh.table(table).select(F.col(key).alias(f"_p_{key}")).distinct().withColumn(flag, F.lit(True))
        fact = fact.join(broadcast_if_small(parent, rows=wh.count(table)),
                         F.col(key) == F.col(f"_p_{key}"), "left")
        missing = missing | F.col(flag).isNull()
    return fact.agg(F.count(F.when(missing, 1)).alias("broken_fk_rows"))


SURROGATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("min_id", T.LongType()), T.StructField("max_id", T.LongType()),
    T.StructField("distinct_ids", T.LongType()), T.StructField("ok", T.BooleanType())])


def check_surrogate_keys(wh: Warehouse) -> DataFrame:
    """For each numbered table: row count, smallest and largest id, distinct ids,
    and ok when the ids are exactly 1..N (an empty table has none, so it isn't ok)."""
    parts = []
    for table, key in NUMBERED_TABLES.items():
        parts.append(wh.table(table).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.min(key).cast("bigint").alias("min_id"), F.max(key).cast("bigint").alias("max_id"),
            F.countDistinct(key).alias("distinct_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = ((F.col("min_id") == 1) & (F.col("max_id") == F.col("row_count"))
          & (F.col("distinct_ids") == F.col("row_count")))
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


# Revenue (and, for two marts, units) columns that must add up to the fact.
MART_TOTALS = {
    "report_product_sales": ("total_revenue", "total_quantity_sold"),
    "report_customer_sales": ("total_spent", None),
    "report_time_sales": ("total_revenue", None),
    "report_store_sales": ("total_revenue", None),
    "report_supplier_sales": ("total_revenue", None),
    "report_product_quality": ("total_revenue", "total_sold"),
}


def check_mart_revenue_totals(wh: Warehouse, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: its exact revenue sum against the fact's, and units where the
    mart carries them; matches when all agree at cent precision."""
    fact = wh.table("fact_sales")
    fact_revenue = fact.select(F.sum(cents("total_price"))).scalar()
    fact_units = fact.select(F.sum("quantity").cast("bigint")).scalar()
    parts = []
    for name, (revenue, units) in MART_TOTALS.items():
        agg = [F.lit(name).alias("table_name"), F.sum(cents(revenue)).alias("_mr")]
        agg.append(F.sum(units).alias("_mq") if units else F.lit(None).cast("bigint").alias("_mq"))
        parts.append(marts[name].agg(*agg).withColumn("_units", F.lit(units is not None)))
    per_mart = parts[0]
    for p in parts[1:]:
        per_mart = per_mart.unionByName(p)
    revenue_ok = F.col("_mr").eqNullSafe(fact_revenue)
    units_ok = ~F.col("_units") | F.col("_mq").cast("bigint").eqNullSafe(fact_units)
    return per_mart.select("table_name", F.col("_mr").cast("double").alias("mart_revenue"),
                           fact_revenue.cast("double").alias("fact_revenue"),
                           (revenue_ok & units_ok).alias("matches"))


COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("sink", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("non_empty", T.BooleanType())])


def check_mart_counts(spark, read_back: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows read back per (mart, store) and whether each is non-empty."""
    counts = run_together(*[(lambda df=df: df.count()) for df in read_back.values()])
    rows = [(name, sink, n, n > 0) for (name, sink), n in zip(read_back, counts)]
    return literal_rows(spark, rows, COUNT_SCHEMA)
