"""Recommendations, staging cleansing, keyed upserts and the streamed fact on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snowcart import catalog
from snowcart.context import context_for
from snowcart.plans.cleansing import cleanse_staging
from snowcart.plans.keyed_marts import primary_key, upsert_marts
from snowcart.plans.warehouse import build_warehouse
from snowcart.schemas import CSV_LINES_SCHEMA, MART_NAMES, MART_SCHEMAS, STAGING_NAMES
from snowcart.sources.tables import TableStore
from snowcart.streaming.fact_load import FactLoad
from snowcart.streaming.file_stream import DeliveredFileStream
from tests.staging_rows import BASE, sale, staging_frame


def test_cleansing_unifies_deduplicates_and_sets_aside(spark, tmp_path):
    rows = [sale(customer_country="peru "), sale(), sale(customer_email=" ANN@example.test "),
            sale(seller_country=None), sale(seller_country=" "), sale(sale_date="2/30/2021"), sale(store_email=None)]
    store = TableStore(spark, str(tmp_path / "first"))
    clean, rejected = cleanse_staging(staging_frame(spark, rows), store)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(
        [sale(), sale(seller_country=None), sale(seller_country="")], key=str)
    assert sorted(r.reason for r in rejected.collect()) == ["sale_date", "store_email"]
    again, none = cleanse_staging(clean, TableStore(spark, str(tmp_path / "second")))
    assert again.exceptAll(clean).count() == clean.exceptAll(again).count() == none.count() == 0


def test_cleansing_of_dirty_and_empty_tables(spark, data_root, tmp_path):
    staging = context_for(spark, f"{data_root}/odd").staging()
    clean, rejected = cleanse_staging(staging, TableStore(spark, str(tmp_path / "odd")))
    assert clean.columns == STAGING_NAMES and clean.count() == clean.distinct().count()
    assert rejected.count() + clean.count() <= staging.count()
    clean, rejected = cleanse_staging(staging.limit(0), TableStore(spark, str(tmp_path / "none")))
    assert clean.count() == rejected.count() == 0


def _row(mart: str, **values):
    """A mart row with 1 or "x" in all columns but the given ones."""
    return tuple(values.get(f.name, "x" if f.dataType.typeName() == "string" else
                            1.0 if f.dataType.typeName() == "double" else 1) for f in MART_SCHEMAS[mart].fields)


def test_every_mart_is_upserted_by_its_own_key(spark, tmp_path):
    first, second = {}, {}
    for mart in MART_NAMES:
        last = primary_key(mart)[-1]
        text = MART_SCHEMAS[mart][last].dataType.typeName() == "string"
        a, b, c = ("a", "b", "c") if text else (1, 2, 3)
        revenue = "total_spent" if mart == "report_customer_sales" else "total_revenue"
        first[mart] = spark.createDataFrame([_row(mart, **{last: a}), _row(mart, **{last: b})], MART_SCHEMAS[mart])
        second[mart] = spark.createDataFrame(
            [_row(mart, **{last: b, revenue: 5.5}), _row(mart, **{last: c}), _row(mart, **{last: None})], MART_SCHEMAS[mart])
    got = {r.table_name: tuple(r)[1:] for r in upsert_marts(spark, str(tmp_path), first, second).collect()}
    assert got == {mart: (3, 1, 1, 1, 1, 7.5) for mart in MART_NAMES}


def test_streamed_facts_survive_a_restart(spark, tmp_path):
    wh = build_warehouse(staging_frame(spark, [sale()]), TableStore(spark, str(tmp_path / "warehouse")))
    record = ",".join(str(BASE[c]) for c in STAGING_NAMES)
    unknown = ",".join(str({**BASE, "sale_customer_id": 99, "store_name": "Other"}[c]) for c in STAGING_NAMES)
    landing = str(tmp_path / "landing")
    for n, records in enumerate([[record, unknown], [record, record]]):
        lines = [(f"{n}.csv", i + 1, dt.datetime(2025, 1, n + 1), line)
                 for i, line in enumerate([",".join(STAGING_NAMES), *records])]
        spark.createDataFrame(lines, CSV_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = DeliveredFileStream(spark, landing, str(tmp_path / "out"))
        stream.run_available()
        for _ in range(2):  # the second run finds nothing new
            FactLoad(stream, wh).run_available()
    load = FactLoad(stream, wh)
    facts = load.facts().groupBy("file_name").agg(F.count("*"), F.sum("total_price")).collect()
    assert sorted(map(tuple, facts)) == [("0.csv", 1, 10.0), ("1.csv", 2, 20.0)]
    assert [r.outcome for r in load.quarantined().collect()] == ["customer"]


def test_cohorts_and_prices_keep_their_laws(spark, data_root):
    data_dir = f"{data_root}/odd"
    fact = catalog.fact_sales(spark, data_dir)
    cohorts = catalog.customer_cohort_retention(spark, data_dir)
    joined = cohorts.where("months_since = 0")
    assert joined.where("retention <> 1").count() == 0
    assert (joined.agg(F.sum("cohort_size")).first()[0] or 0) == fact.select("customer_id").distinct().count()
    prices = catalog.product_price_history(spark, data_dir)
    assert prices.where("price = previous_price or valid_to < valid_from").count() == 0
