"""Report stores, the keyed product table, the whole job and the plans it runs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snowcart import catalog
from snowcart.plans import etl
from snowcart.plans.marts import compute_marts
from snowcart.plans.keyed_marts import KeyedMart, refreshed, stale_rows, upserted
from snowcart.schemas import LOOKUP_LAYOUT, MART_NAMES, MART_SCHEMAS
from snowcart.sources import csv_files
from snowcart.sources.report_stores import lookup_partition, publish_mart, read_lookup, read_sorted
from snowcart.sources.staging import read_staging_parquet

SCHEMA = MART_SCHEMAS["report_product_sales"]


def _report(spark, rows):
    """Product report rows made up for the tests."""
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_replaces_same_key_and_keeps_stale_rows(spark):
    prior = _report(spark, [("Bowl", "Toys", 5, 50.0, 4.0, 10, 1), ("Bowl", "Toys", 4, 40.0, 4.0, 10, 2),
                            ("Gone", "Toys", 1, 1.0, 1.0, 1, 3)])
    fresh = _report(spark, [("Bowl", "Toys", 9, 90.0, 4.5, 12, 1), (None, "Toys", 2, 2.0, None, 1, 2)])
    got = sorted(tuple(r) for r in upserted(prior, fresh).collect())
    assert got == [("Bowl", "Toys", 4, 40.0, 4.0, 10, 2), ("Bowl", "Toys", 9, 90.0, 4.5, 12, 1),
                   ("Gone", "Toys", 1, 1.0, 1.0, 1, 3)]
    assert [tuple(r) for r in refreshed(fresh).collect()] == [("Bowl", "Toys", 9, 90.0, 4.5, 12, 1)]
    reasons = {(r.product_name, r.sales_rank): r.reason for r in stale_rows(prior, fresh).collect()}
    assert reasons == {("Bowl", 2): "rank_changed", ("Gone", 3): "not_in_report"}


def test_keyed_table_switches_versions(spark):
    store = KeyedMart(spark, tempfile.mkdtemp(prefix="snowcart-keyed-"))
    store.load(_report(spark, [("A", "Toys", 1, 1.0, 1.0, 1, 1)]))
    store.upsert(_report(spark, [("B", "Toys", 2, 2.0, 2.0, 2, 1)]))
    assert store.current().count() == 2
    again = store.upsert(_report(spark, [("B", "Toys", 2, 2.0, 2.0, 2, 1)]))
    assert again.count() == 2
    assert store.full_refresh(_report(spark, [("C", "Toys", 3, 3.0, 3.0, 3, 1)])).count() == 1


def test_upsert_writes_changed_partitions_only(spark, tmp_path):
    store = KeyedMart(spark, str(tmp_path))
    rows = [("A", "Toys/1 = new", 1, 1.0, None, 1, 1), ("B", "Food", 2, 2.0, 2.0, 2, 1), ("C", "Beds", 3, 3.0, 3.0, 3, 1)]
    store.load(_report(spark, rows))
    first = {str(f): f.stat().st_mtime_ns for f in tmp_path.glob("rows/**/*.parquet")}
    changed = [("B", "Food", 9, 9.0, 2.0, 2, 1), rows[0], ("D", "Cages", 4, 4.0, 4.0, 4, 1)]
    got = sorted(map(tuple, store.upsert(_report(spark, changed)).collect()))
    assert got == sorted([rows[0], changed[0], rows[2], changed[2]])
    added = [f for f in tmp_path.glob("rows/**/*.parquet") if str(f) not in first]
    assert {f.parent.name for f in added} == {"category_name=Food", "category_name=Cages"}
    assert all(tmp_path.joinpath(f).stat().st_mtime_ns == at for f, at in first.items())
    store.upsert(_report(spark, changed))
    assert len(list(tmp_path.glob("rows/**/*.parquet"))) == len(first) + len(added)
    customers = KeyedMart(spark, str(tmp_path / "c"), "report_customer_sales")
    one = spark.createDataFrame([], MART_SCHEMAS["report_customer_sales"])
    assert customers.upsert(one).count() == customers.upsert(one).count() == 0


@pytest.fixture(scope="module")
def job(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    staging = read_staging_parquet(spark, f"{data_dir}/mock_data.parquet")
    root = tempfile.mkdtemp(prefix="snowcart-job-")
    loc = etl.JobLocations.under(root)
    first = {r.metric: r.value for r in etl.run_etl_job(staging, loc).collect()}
    snapshot = {name: sorted(map(tuple, read_sorted(spark, f"{loc.sorted_store}/{name}", name).collect()),
                             key=str) for name in MART_NAMES}
    second = {r.metric: r.value for r in etl.run_etl_job(staging, loc).collect()}
    return staging, loc, first, second, snapshot


def test_job_reports_counts_and_is_idempotent(spark, job):
    staging, loc, first, second, snapshot = job
    assert first == second
    assert first["source_rows"] == staging.count()
    assert set(first) == {"source_rows", "fact_rows", *MART_NAMES}
    for name in MART_NAMES:
        again = sorted(map(tuple, read_sorted(spark, f"{loc.sorted_store}/{name}", name).collect()), key=str)
        assert again == snapshot[name]
        assert read_lookup(spark, f"{loc.lookup_store}/{name}", name).count() == first[name]


def test_sorted_store_reads_in_key_order(spark, job):
    _, loc, _, _, _ = job
    rows = read_sorted(spark, f"{loc.sorted_store}/report_customer_sales", "report_customer_sales").collect()
    keys = [(r.spending_rank, r.customer_id) for r in rows]
    assert keys == sorted(keys)


def test_lookup_store_prunes_partitions(spark, job):
    _, loc, _, _, _ = job
    path = f"{loc.lookup_store}/report_time_sales"
    df = lookup_partition(spark, path, "report_time_sales", 2023)
    assert "PartitionFilters: [isnotnull(year" in df._jdf.queryExecution().executedPlan().toString()
    assert [r.month for r in df.collect()] == sorted(r.month for r in df.collect())
    assert LOOKUP_LAYOUT["report_time_sales"][0] == "year"


def test_republish_leaves_no_stale_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    marts = catalog._ctx(spark, data_dir).marts()
    root = tempfile.mkdtemp(prefix="snowcart-pub-")
    name = "report_product_sales"
    publish_mart(marts[name], name, f"{root}/sorted", f"{root}/lookup")
    shifted = marts[name].withColumn("sales_rank", F.col("sales_rank") + 1000)
    publish_mart(shifted, name, f"{root}/sorted", f"{root}/lookup")
    back = read_lookup(spark, f"{root}/lookup/{name}", name)
    assert back.count() == marts[name].count()
    assert back.where(F.col("sales_rank") < 1000).count() == 0


def test_append_batch_twice_appends_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    staging = read_staging_parquet(spark, f"{data_dir}/mock_data.parquet")
    lines = spark.read.parquet(f"{data_dir}/mock_csv_lines.parquet")
    root = tempfile.mkdtemp(prefix="snowcart-append-")
    batches = etl.StagingWithBatches(spark, staging, f"{root}/appended")
    records, report = csv_files.ingest_lines(lines)
    batches.append(records)
    accepted = report.where("accepted").agg(F.sum("records")).first()[0] or 0
    batches.append(records)
    assert batches.staging().count() == staging.count() + accepted


def test_marts_recompute_identically(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ctx = catalog._ctx(spark, data_dir)
    from snowcart.sources.tables import TableStore

    again = compute_marts(ctx.warehouse, TableStore(spark, tempfile.mkdtemp(prefix="snowcart-marts-")))
    for name in MART_NAMES:
        a = sorted(map(tuple, ctx.mart(name).collect()), key=str)
        b = sorted(map(tuple, again[name].collect()), key=str)
        assert a == b


def test_lookup_store_queries_equal_mart_filters(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ctx = catalog._ctx(spark, data_dir)
    cust = ctx.mart("report_customer_sales").orderBy("spending_rank", "customer_id").first()
    got = catalog.customer_report_lookup(spark, data_dir, cust.customer_id).collect()
    assert [tuple(r) for r in got] == [tuple(cust)]
    country = ctx.mart("report_store_sales").first().country
    got = [tuple(r) for r in catalog.store_report_for_country(spark, data_dir, country).collect()]
    want = ctx.mart("report_store_sales").where(F.col("country") == country)
    assert sorted(got, key=str) == sorted(map(tuple, want.collect()), key=str)
    assert [r[6] for r in got] == sorted(r[6] for r in got)


def test_command_line_runs_the_job(spark, data_root, capsys):
    from snowcart.__main__ import main

    root = tempfile.mkdtemp(prefix="snowcart-cli-")
    assert main(["run", "--staging", f"{data_root}/sf0.001/mock_data.parquet", "--root", root]) == 0
    printed = dict(line.split() for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"source_rows", "fact_rows", *MART_NAMES}
    assert int(printed["source_rows"]) >= int(printed["fact_rows"]) > 0


def test_unreadable_version_log_is_no_empty_table(spark, tmp_path):
    from snowcart.sources.tables import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.replace(spark.range(3))
    table.replace(table.read().where("id > 0"))
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    for part in (tmp_path / "t" / VersionedTable.LOG).glob("part-*"):
        part.write_text("damaged\n")
    with pytest.raises(Exception, match="can't be read|error while reading"):
        table.read()


def test_replaced_input_is_built_again(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/mock_data.parquet")
    path = str(tmp_path / "mock_data.parquet")
    raw.write.parquet(path)
    assert catalog.check_row_counts(spark, str(tmp_path)).first().source_rows == raw.count()
    raw.limit(100).write.mode("overwrite").parquet(path)
    counts = catalog.check_row_counts(spark, str(tmp_path)).first()
    assert counts.source_rows == 100 and 0 < counts.fact_rows <= 100
    built = {r.table_name: r.row_count for r in catalog.warehouse_build(spark, str(tmp_path)).collect()}
    assert built["fact_sales"] == counts.fact_rows
    raw.limit(0).write.mode("overwrite").parquet(path)
    assert catalog.staging_column_profile(spark, str(tmp_path)).count() == 50
    assert not any(r.ok for r in catalog.check_surrogate_keys(spark, str(tmp_path)).collect())


def test_every_sold_product_gets_a_forecast(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sold = {r.product_id for r in catalog.fact_sales(spark, folder).select("product_id").distinct().collect()}
    rows = catalog.product_demand_forecast(spark, folder).collect()
    assert {r.product_id for r in rows} == sold
    assert all(r.forecast_units == r.baseline == 0 for r in rows if not r.months_with_sales)


def test_number_with_a_line_break_is_malformed(spark):
    from pyspark.sql import functions as F

    from snowcart.sources.csv_files import FLOAT_TEXT, INT_TEXT

    df = spark.createDataFrame([("7",), ("7\n",), ("-7",)], "x string")
    assert [tuple(r) for r in df.select(F.col("x").rlike(INT_TEXT), F.col("x").rlike(FLOAT_TEXT)).collect()] == [
        (True, True), (False, False), (True, True)]
