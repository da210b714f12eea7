"""Delivered CSV files: parsing, validation, file rejection, and the stream
that ingests them (including a restart from its checkpoint)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile
import threading

import numpy as np

from pyspark.sql import functions as F

from snowcart.schemas import CSV_LINES_SCHEMA, STAGING_NAMES, STAGING_SCHEMA
from snowcart.sources import csv_files
from snowcart.streaming import file_stream as fs
from tests.staging_rows import BASE

HEADER = ",".join(STAGING_NAMES)


def _record(**overrides) -> str:
    """One CSV record: fields quoted when they hold a comma, quote, line break or edge space."""
    row = {**BASE, **overrides}
    out = []
    for c in STAGING_NAMES:
        v = row[c]
        if v is None:
            out.append("")
        elif isinstance(v, str) and (v == "" or any(ch in v for ch in ',"\n') or v != v.strip()):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(str(v))
    return ",".join(out)


def _lines(files: dict[str, list[str]], day: int = 1):
    rows = []
    for i, (name, text_lines) in enumerate(files.items()):
        at = dt.datetime(2025, 1, day, 8, i)
        for n, line in enumerate(text_lines, start=1):
            rows.append((name, n, at, line))
    return rows


def _split(record: str) -> list[str]:
    return record.split("\n")


# Made-up delivered files: one clean file with tricky quoting, one with a bad number.
TRICKY = _record(product_description='Soft, "plush"\nwith a line break', customer_postal_code="",
                 customer_pet_name=None, id=1)
CLEAN = ["\ufeff" + HEADER, *_split(TRICKY), _record(id=2, sale_total_price=12.5), ""]
BAD = [HEADER, _record(id=1), _record(id=2).replace(",30,", ",thirty,", 1), _record(id=3)]


def test_parse_keeps_quoting_and_rejects_bad_files(spark):
    lines = spark.createDataFrame(_lines({"a.csv": CLEAN, "b.csv": BAD}), CSV_LINES_SCHEMA)
    rows, report = csv_files.ingest_lines(lines)
    got = rows.orderBy("id").collect()
    assert [r.file_name for r in got] == ["a.csv", "a.csv"]
    assert got[0].product_description == 'Soft, "plush"\nwith a line break'
    assert got[0].customer_postal_code == "" and got[0].customer_pet_name is None
    assert got[1].sale_total_price == 12.5
    rep = {r.file_name: r for r in report.collect()}
    assert (rep["a.csv"].lines, rep["a.csv"].records, rep["a.csv"].accepted) == (5, 2, True)
    assert (rep["b.csv"].bad_records, rep["b.csv"].first_bad_line, rep["b.csv"].accepted) == (1, 3, False)


def test_stray_quotes_open_no_field(spark):
    """Inch marks inside unquoted fields (made up for the test) are text; real
    quoted line breaks around them still join lines."""
    sizes = ['12" bowl', 'bowl 12"', '7" by 9"', 'a""b']
    stray = [_record(id=i).replace("," + str(BASE["store_name"]) + ",", f",{size},", 1) for i, size in enumerate(sizes)]
    joined = _record(id=9, product_description='Two lines, 5" wide\n"second", and more')
    number = _record(id=8).replace(",30,", ',"30\n",', 1)
    good = [HEADER, stray[0], *_split(joined), *stray[1:], *_split(joined), stray[0]]
    files = {"good.csv": good, "number.csv": [HEADER, stray[0], *_split(number), stray[1]]}
    lines = spark.createDataFrame(_lines(files), CSV_LINES_SCHEMA)
    for chunk in (1, 2, 3, 100):
        rows, report = csv_files.ingest_lines(lines, chunk_lines=chunk)
        got = sorted((r.id, r.store_name, r.product_description) for r in rows.collect())
        want = [(i, size, BASE["product_description"]) for i, size in [*enumerate(sizes), (0, sizes[0])]]
        want += [(9, BASE["store_name"], 'Two lines, 5" wide\n"second", and more')] * 2
        assert got == sorted(want)
        assert {r.file_name: (r.records, r.bad_records) for r in report.collect()} == {"good.csv": (7, 0), "number.csv": (3, 1)}


def test_wrong_field_count_is_malformed(spark):
    short = _record(id=4).rsplit(",", 1)[0]
    lines = spark.createDataFrame(_lines({"c.csv": [HEADER, short]}), CSV_LINES_SCHEMA)
    rows, report = csv_files.ingest_lines(lines)
    assert rows.count() == 0 and report.first().bad_records == 1


def test_stream_with_restart_equals_batch_load(spark):
    files = {"f1.csv": [HEADER, _record(id=1), _record(id=2, sale_date="12/1/2024")],
             "f2.csv": BAD,
             "f3.csv": [HEADER, _record(id=1), _record(id=3, store_name="Other")],
             "f3_resent.csv": [HEADER, _record(id=1), _record(id=3, store_name="Other")]}
    all_lines = spark.createDataFrame(_lines(files), CSV_LINES_SCHEMA)
    root = tempfile.mkdtemp(prefix="snowcart-stream-")
    landing = f"{root}/landing"
    names = list(files)
    for i, name in enumerate(names):
        all_lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            fs.DeliveredFileStream(spark, landing, f"{root}/out").run_available()
    stream = fs.DeliveredFileStream(spark, landing, f"{root}/out")
    stream.run_available()
    stream.run_available()  # nothing new: no duplicates

    batch = csv_files.csv_ingest(all_lines)
    got = sorted(tuple(r) for r in fs.ingested_records(stream).collect())
    assert got == sorted(tuple(r) for r in batch.collect())
    assert {r.file_name for r in fs.rejected_files(stream).collect()} == {"f2.csv"}

    distinct = fs.distinct_records(stream).collect()
    assert len(distinct) == batch.select(*STAGING_NAMES).distinct().count()
    assert {r.file_name for r in distinct} == {"f1.csv", "f3.csv"}

    monthly = {(r.year, r.month): (r.orders_count, r.total_revenue)
               for r in fs.running_monthly_revenue(stream).collect()}
    assert monthly == {(2021, 1): (5, 50.0), (2024, 12): (1, 10.0)}
    stores = {r.store_name: r.orders_count for r in fs.running_store_revenue(stream).collect()}
    assert stores == {"Shop": 4, "Other": 2}


def test_a_backlog_of_files_takes_one_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    stream = fs.DeliveredFileStream(spark, landing, str(tmp_path / "out"))
    for day, ids in ((1, [(1, 2), (2, 3), (1, 3)]), (2, [(3, 4), (4, 5), (5, 1)])):
        # Later files land first: arrival decides, not the order on disk.
        files = {f"{day}{n}.csv": [HEADER, *(_record(id=i) for i in pair)] for n, pair in enumerate(ids)}
        lines = spark.createDataFrame(_lines(files, day), CSV_LINES_SCHEMA)
        for name in reversed(files):
            lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        stream.run_available()
    assert sorted(r.files for r in stream.read("commits").collect()) == [3, 3]
    want = {1: "10.csv", 2: "10.csv", 3: "11.csv", 4: "20.csv", 5: "21.csv"}
    got = fs.distinct_records(stream).collect()
    assert len(got) == 5 and {r.id: r.file_name for r in got} == want
    # Deduplication that takes in both batches at once finds the same first files.
    late = fs.DeliveredFileStream(spark, landing, str(tmp_path / "late"), files_per_trigger=2)
    late.run_available()
    assert late.read("commits").count() == 3 and fs.distinct_records(late).count() == 5


def test_record_boundaries_do_not_depend_on_chunking(spark):
    lines = spark.createDataFrame(_lines({"a.csv": CLEAN, "b.csv": BAD}), CSV_LINES_SCHEMA)
    whole = csv_files.ingest_lines(lines)
    for chunk in (1, 2, 3):
        rows, report = csv_files.ingest_lines(lines, chunk_lines=chunk)
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, whole[0].collect()))
        assert sorted(map(tuple, report.collect())) == sorted(map(tuple, whole[1].collect()))


def _python_reference(rows):
    """Per file (records, malformed records) by Python's csv module: a brute
    force check of the Spark parser on real delivered files."""
    kinds = [f.dataType.typeName() for f in STAGING_SCHEMA.fields]
    files = {}
    for name, n, line in sorted(rows, key=lambda r: (r[0], r[1])):
        files.setdefault(name, []).append(line)
    out = {}
    for name, text_lines in files.items():
        text = "\n".join(text_lines)
        text = text[1:] if text.startswith("\ufeff") else text
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        records = bad = 0
        for rec in reader:
            if not rec:
                continue
            records += 1
            ok = len(rec) == len(STAGING_NAMES)
            for v, t in zip(rec, kinds) if ok else ():
                if v and t == "integer" and not (re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31):
                    ok = False
                if v and t == "float" and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                    ok = False
            bad += not ok
        out[name] = (records, bad)
    return out


def test_file_report_matches_python_csv_on_odd_tables(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/mock_csv_lines.parquet")
    want = _python_reference([tuple(r) for r in lines.select("file_name", "line_no", "line").collect()])
    _, report = csv_files.ingest_lines(lines)
    got = {r.file_name: (r.records, r.bad_records) for r in report.collect()}
    assert got == want


def test_stream_reads_landed_csv_files(spark):
    root = tempfile.mkdtemp(prefix="snowcart-csv-stream-")
    landing = f"{root}/landing"
    os.makedirs(landing)
    files = {"d1.csv": [HEADER, _record(id=1), _record(id=2)], "d2.csv": BAD}
    for name, text_lines in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(text_lines) + "\n")
    stream = fs.DeliveredFileStream(spark, landing, f"{root}/out", source="csv")
    stream.run_available()
    got = fs.ingested_records(stream).collect()
    assert sorted(r.id for r in got) == [1, 2] and {r.file_name for r in got} == {"d1.csv"}
    report = {r.file_name: r for r in stream.read("files").collect()}
    assert report["d1.csv"].lines == 3 and report["d2.csv"].accepted is False


def test_files_on_disk_match_their_lines(spark, tmp_path):
    files = {"windows.csv": [*CLEAN[:1], *CLEAN[3:4]], "unix.csv": CLEAN, "bad.csv": BAD}
    for name, text_lines in files.items():
        end = "\r\n" if name == "windows.csv" else "\n"
        (tmp_path / name).write_bytes((end.join(text_lines) + end).encode())
    rows, report = csv_files.ingest_files(spark, str(tmp_path))
    want, _ = csv_files.ingest_lines(spark.createDataFrame(_lines(files), CSV_LINES_SCHEMA))
    assert sorted(map(str, rows.drop("arrived_at").collect())) == sorted(map(str, want.drop("arrived_at").collect()))
    got = {r.file_name: (r.records, r.bad_records, r.first_bad_line) for r in report.collect()}
    assert got == {"windows.csv": (1, 0, None), "unix.csv": (2, 0, None), "bad.csv": (3, 1, 3)}


def _parse_text(text: str):
    """Brute-force CSV reader: (start line, [(value, quoted)]) per record, a
    quote doubled inside quotes, quoted fields may span lines."""
    records, i, n, line = [], 0, len(text), 1
    while i < n:
        start, fields = line, []
        while True:
            if i < n and text[i] == '"':
                i, buf = i + 1, []
                while i < n:
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    line += text[i] == "\n"
                    buf.append(text[i])
                    i += 1
                fields.append(("".join(buf), True))
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    j += 1
                fields.append((text[i:j], False))
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        records.append((start, fields))
        if i < n and text[i] == "\n":
            i += 1
            line += 1
    return records


def _typed(fields):
    """Typed staging row of a record, or None when the record is malformed."""
    if len(fields) != len(STAGING_NAMES):
        return None
    out = []
    for (v, quoted), f in zip(fields, STAGING_SCHEMA.fields):
        kind = f.dataType.typeName()
        if v == "" and not quoted:
            out.append(None)
        elif kind == "integer":
            if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                return None
            out.append(int(v))
        elif kind == "float":
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                return None
            out.append(float(np.float32(v)))
        else:
            out.append(v)
    return tuple(out)


def test_ingested_values_match_brute_force_parser(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/mock_csv_lines.parquet")
    files = {}
    for name, _, line in sorted(map(tuple, lines.select("file_name", "line_no", "line").collect()),
                                key=lambda r: (r[0], r[1])):
        files.setdefault(name, []).append(line)
    want = []
    for name, text_lines in files.items():
        text = "\n".join(text_lines)
        text = text[1:] if text.startswith("\ufeff") else text
        records = [fields for _, fields in _parse_text(text)[1:] if fields != [("", False)]]
        typed = [_typed(fields) for fields in records]
        if all(t is not None for t in typed):
            want += [(*t, name) for t in typed]
    got = [tuple(r) for r in csv_files.csv_ingest(lines).collect()]
    assert sorted(got, key=_row_key) == sorted(want, key=_row_key)


def _row_key(row):
    """Sort key that keeps NULLs apart from values of any type."""
    return tuple((x is None, str(x)) for x in row)


def test_replayed_batches_write_once(spark):
    root = tempfile.mkdtemp(prefix="snowcart-replay-")
    stream = fs.DeliveredFileStream(spark, f"{root}/landing", f"{root}/out")
    batch = spark.createDataFrame(_lines({"r1.csv": [HEADER, _record(id=1), _record(id=2)]}), CSV_LINES_SCHEMA)
    stream.process_batch(batch, 0)
    stream.process_batch(batch, 0)  # a replay of a committed batch is skipped
    assert stream.read("records").count() == 2
    # A stop after writing records but before the commit marker: the replay rewrites the batch.
    more = spark.createDataFrame(_lines({"r2.csv": [HEADER, _record(id=3)]}), CSV_LINES_SCHEMA)
    stream._write(csv_files.csv_ingest(more).withColumn("arrived_at", F.current_timestamp()), "records", 1)
    stream.process_batch(more, 1)
    assert sorted(r.id for r in stream.read("records").collect()) == [1, 2, 3]


def test_state_has_a_partition_per_core(spark, tmp_path):
    landing, setting = str(tmp_path / "landing"), "spark.sql.shuffle.partitions"
    lines = spark.createDataFrame(_lines({"s1.csv": [HEADER, _record(id=1), _record(id=2)]}), CSV_LINES_SCHEMA)
    lines.coalesce(1).write.parquet(landing)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "9")
    try:
        for root, given in ((tmp_path / "default", None), (tmp_path / "given", 2)):
            fs.DeliveredFileStream(spark, landing, str(root), state_partitions=given).run_available()
            for name in ("first_seen", "monthly_state", "store_state"):
                held = [p for p in os.listdir(root / f"checkpoint_{name}" / "state" / "0") if p.isdigit()]
                assert len(held) == (given or spark.sparkContext.defaultParallelism)
        assert spark.conf.get(setting) == "9"
    finally:
        spark.conf.set(setting, before)


def test_downstream_queries_run_at_the_same_time(spark, tmp_path, monkeypatch):
    stream = fs.DeliveredFileStream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    stream.process_batch(spark.createDataFrame(_lines({"p1.csv": [HEADER, _record(id=1)]}), CSV_LINES_SCHEMA), 0)
    all_running = threading.Barrier(3)

    class Query:
        def __init__(self, wait):
            self.awaitTermination, self.exception = wait, lambda: None

    monkeypatch.setattr(stream, "start", lambda available_now=True: Query(lambda: None))
    for name in ("start_dedup", "start_monthly", "start_stores"):
        monkeypatch.setattr(stream, name, lambda available_now=True: Query(lambda: all_running.wait(timeout=20)))
    stream.run_available()
    assert not all_running.broken


def test_outputs_of_a_batch_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    stream = fs.DeliveredFileStream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    write, all_writing, done = stream._write, threading.Barrier(3), []

    def wait_and_write(df, output, batch_id):
        if output == "commits":
            assert sorted(done) == ["batch_first", "files", "records"]
        else:
            all_writing.wait(timeout=60)
        write(df, output, batch_id)
        done.append(output)

    monkeypatch.setattr(stream, "_write", wait_and_write)
    lines = spark.createDataFrame(_lines({"w1.csv": [HEADER, _record(id=1)], "w2.csv": BAD}), CSV_LINES_SCHEMA)
    stream.process_batch(lines, 0)
    assert [r.files for r in stream.read("commits").collect()] == [2]
    assert {r.file_name: r.first_bad_line for r in stream.read("files").collect()} == {"w1.csv": None, "w2.csv": 3}


def test_record_splitting_reads_the_lines_twice(spark, tmp_path):
    lines = spark.createDataFrame(_lines({"t1.csv": CLEAN}), CSV_LINES_SCHEMA)
    lines.write.parquet(str(tmp_path / "lines"))
    plan = csv_files.split_records(spark.read.parquet(str(tmp_path / "lines")))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2
