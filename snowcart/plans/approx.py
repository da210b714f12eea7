"""Approximate answers with bounded memory: HyperLogLog++ distinct counts,
Greenwald-Khanna style percentiles and frequent-items sketches.
Each keeps a fixed-size sketch per group and task, so a group that holds a
third of all rows costs the same memory as a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.plans.warehouse import Warehouse

# Relative standard deviation of the distinct-count sketches: 1.5% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.015
# Percentile accuracy: rank error at most 1/accuracy of the group's rows.
PERCENTILE_ACCURACY = 10_000


def approx_customers_by_country(staging: DataFrame) -> DataFrame:
    """Estimated distinct buyers (sale_customer_id) per raw customer country."""
    return (staging.where(F.col("customer_country").isNotNull())
            .groupBy(F.col("customer_country").alias("country"))
            .agg(F.approx_count_distinct("sale_customer_id", DISTINCT_RSD).alias("customers")))


def approx_check_quantiles_by_store(wh: Warehouse) -> DataFrame:
    """Per store: exact count of priced sales, approximate median and 90th
    percentile of the sale value (each an actual sale value of the store)."""
    q = F.percentile_approx("total_price", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (wh.table("fact_sales").groupBy("store_id")
            .agg(F.count("total_price").alias("sales"), q.alias("_q"))
            .select("store_id", "sales", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_distinct_products_by_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct products sold per month."""
    per_date = (wh.table("fact_sales").select("date_id", "product_id")
                .join(wh.small("dim_date").select("date_id", "year", "month"), "date_id"))
    return (per_date.groupBy("year", "month")
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("products")))


def frequent_items(rows: DataFrame, column: str, phi: float) -> DataFrame:
    """(value, rows_estimate) of the values on at least ``phi`` of the non-NULL
    rows.  With 100 / phi counters, counts are off by less than phi / 25 of all
    rows; values just below the limit may be included."""
    top = F.expr(f"approx_top_k({column}, {int(1.25 / phi)}, {int(100 / phi)})")
    return (rows.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
            .select("rows", F.inline("top"))
            .where(F.col("count") >= 0.95 * phi * F.col("rows"))
            .select(F.col("item").alias("value"), F.col("count").alias("rows_estimate")))


def approx_heavy_hitter_products(staging: DataFrame, phi: float = 0.01) -> DataFrame:
    """Products on at least ``phi`` of the staging rows with a product id, found
    in one pass with a frequent-items sketch of fixed size."""
    return frequent_items(staging, "sale_product_id", phi).select(F.col("value").cast("int").alias("product_id"), "rows_estimate")
