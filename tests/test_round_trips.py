"""Round trips and brute-force checks for jobs without reference SQL."""

from __future__ import annotations

import datetime as dt

from snowcart import catalog
from snowcart.sources import csv_files


def test_stored_and_reloaded_tables_equal_their_source(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    mart = catalog.report_time_sales(spark, data_dir)
    want = sorted(map(tuple, mart.collect()))
    assert sorted(map(tuple, catalog.materialize_view(spark, data_dir).collect())) == want
    assert sorted(map(tuple, spark.table("monthly_sales").collect())) == want
    assert sorted(map(tuple, catalog.sorted_report_sink(spark, data_dir).collect())) == want
    counts = {r.table_name: r.row_count for r in catalog.load_warehouse(spark, data_dir).collect()}
    assert counts == {r.table_name: r.row_count for r in catalog.warehouse_build(spark, data_dir).collect()}


def test_any_rows_are_rows_of_the_mart(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    mart = {tuple(r) for r in catalog.report_customer_sales(spark, data_dir).collect()}
    got = [tuple(r) for r in catalog.report_any_rows(spark, data_dir).collect()]
    assert len(got) == min(10, len(mart)) == len(set(got)) and set(got) <= mart


def test_late_records_by_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    lines = spark.read.parquet(f"{data_dir}/mock_csv_lines.parquet")
    rows, report = csv_files.ingest_lines(lines)
    accepted = {r.file_name: r.records for r in report.collect() if r.accepted}
    want = {f: [n, 0, 0, None] for f, n in accepted.items()}
    for r in rows.select("file_name", "arrived_at", "sale_date").collect():
        day = None
        try:
            m, d, y = r.sale_date.split("/")
            if len(y) == 4 and 1 <= len(m) <= 2 and 1 <= len(d) <= 2 and (m + d + y).isdigit():
                day = dt.date(int(y), int(m), int(d))
        except (AttributeError, ValueError):
            day = None
        if day is None:
            continue
        arrived = r.arrived_at.astimezone(dt.timezone.utc).date() if r.arrived_at.tzinfo else r.arrived_at.date()
        lag = (arrived - day).days
        w = want[r.file_name]
        w[1] += 1
        w[2] += lag > 30
        w[3] = lag if w[3] is None else max(w[3], lag)
    got = {r.file_name: [r.records, r.dated_records, r.late_records, r.max_lag_days_seen]
           for r in catalog.late_csv_records(spark, data_dir).collect()}
    assert got == want
