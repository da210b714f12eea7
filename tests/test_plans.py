"""Plan checks: no Python UDF, no cartesian product and no unpartitioned
window over fact-sized data in the warehouse and mart plans; scans read only
the columns they need."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from snowcart import catalog
from snowcart.operators import number_rows, rank_desc
from snowcart.plans import insights, marts
from snowcart.plans.warehouse import build_product_dim, lookup_values, resolvable_sales
from snowcart.sources.staging import read_staging_parquet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_numbering_has_no_single_partition_window(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    out = number_rows(df, [F.col("a").asc(), F.col("b").asc()], "n", tempfile.mkdtemp())
    plan = _plan(out)
    assert "Window" not in plan and "SinglePartition" not in plan
    # Ranks are taken inside ranges: every window is partitioned by range.
    plan = _plan(rank_desc(df, "a", "r", tempfile.mkdtemp()))
    assert "SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("], [_nr_part#" in line for line in windows)


def test_warehouse_and_marts_stay_in_the_jvm(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = catalog._ctx(spark, data_dir).warehouse
    staging = read_staging_parquet(spark, f"{data_dir}/mock_data.parquet")
    plans = [lookup_values(staging), resolvable_sales(staging, wh), marts.customer_sales(wh),
             marts.product_sales(wh), marts.supplier_sales(wh), insights.fact_sales_wide(wh),
             insights.new_vs_returning_by_month(wh)]
    for df in plans:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_sale_dates_are_looked_up_instead_of_parsed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = catalog._ctx(spark, data_dir).warehouse
    staging = read_staging_parquet(spark, f"{data_dir}/mock_data.parquet")
    for df in (resolvable_sales(staging, wh), build_product_dim(staging, wh)):
        assert "M/d/yyyy" not in _plan(df) and "RLIKE" not in _plan(df)


def test_supplier_mart_sums_per_supplier_before_the_shuffle(spark, data_root):
    wh = catalog._ctx(spark, f"{data_root}/sf0.001").warehouse
    keys = [line for line in _plan(marts.supplier_sales(wh)).splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("product_id" in line.split("], functions")[0] for line in keys)


def test_scans_prune_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    staging = read_staging_parquet(spark, f"{data_dir}/mock_data.parquet")
    plan = _plan(staging.where(F.col("sale_customer_id") > 5).groupBy("customer_country").count())
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<customer_country:string,sale_customer_id:int>" in scan
    assert "PushedFilters: [IsNotNull(sale_customer_id), GreaterThan(sale_customer_id,5)]" in scan


def test_top_k_per_country_limits_before_the_shuffle(spark, data_root):
    df = catalog.top_customers_per_country(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in _plan(df)
