"""Operators against brute-force versions on small generated inputs,
including NULLs, ties and one value that holds most rows."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.functions import cents, exact_avg, exact_sum, mdy_texts, parse_mdy, two_decimals
from snowcart.operators import first_rows, number_rows, rank_desc, safe_corr
from snowcart.plans.approx import frequent_items
from snowcart.sources.tables import TableStore


def _values(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        v = None if rng.random() < 0.1 else (7 if rng.random() < 0.4 else rng.randint(0, 50))
        out.append((i, v, rng.choice(["a", "b", None])))
    return out


def _nulls_first(t):
    """Sort key putting NULLs first, as Spark's ascending order does."""
    return tuple((x is not None, x) for x in t)


@pytest.mark.parametrize("rows_known", [True, False])
def test_number_rows_is_gapless_and_ordered(spark, rows_known):
    data = _values(500, 1)
    df = spark.createDataFrame(data, "k int, v int, s string").repartition(5)
    out = number_rows(df, [F.col("v").asc(), F.col("s").asc(), F.col("k").asc()], "n",
                      tempfile.mkdtemp(), rows=len(data) if rows_known else None).collect()
    ids = sorted(r.n for r in out)
    assert ids == list(range(1, len(data) + 1))
    by_id = [(r.v, r.s, r.k) for r in sorted(out, key=lambda r: r.n)]
    assert by_id == sorted(by_id, key=_nulls_first)


@pytest.mark.parametrize("rows_known", [True, False])
def test_rank_desc_matches_window_rank(spark, rows_known):
    data = _values(400, 2)
    df = spark.createDataFrame(data, "k int, v int, s string").repartition(4)
    got = {r.k: r.r for r in rank_desc(df, "v", "r", tempfile.mkdtemp(),
                                       rows=len(data) if rows_known else None).collect()}
    want = {r.k: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
            .collect()}
    assert got == want


@pytest.mark.parametrize("common", [None, 0.5, 99.5])
def test_rank_of_a_value_that_fills_several_ranges(spark, common):
    """Most rows tie, at the top, in the middle or as NULLs at the end."""
    values = [common] * 3000 + [float(i % 90) for i in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v double").repartition(8)
    ranked = rank_desc(df, "v", "r", tempfile.mkdtemp()).collect()
    order = sorted(values, key=lambda v: (v is None, -(v or 0.0)))
    first = {v: order.index(v) + 1 for v in set(values)}
    assert len(ranked) == len(values)
    assert all(r.r == first[r.v] for r in ranked)


def test_first_rows_takes_smallest_with_nulls_first(spark):
    data = [(1, None, "z"), (1, 3, "a"), (1, None, "b"), (2, 5, None), (2, 5, "x"), (None, 9, "n"), (None, 8, "m")]
    df = spark.createDataFrame(data, "k int, id int, v string")
    got = {r.k: (r.id, r.v) for r in first_rows(df, ["k"], [("id", F.col("id")), ("v", F.col("v"))]).collect()}
    assert got == {1: (None, "b"), 2: (5, None), None: (8, "m")}


def test_first_rows_keeps_one_row_per_key_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), "id")
    plan = first_rows(df, ["k"], [("id", F.col("id"))])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Aggregate" not in plan


def test_first_rows_merges_repeating_rows_without_sorting_them(spark, tmp_path):
    rows = [(1, None, "z"), (1, 3, "a"), (1, None, "b"), (1, 2, "b"), (2, 5, None), (2, 4, "x"), (2, 4, "w"),
            (None, 9, "n"), (None, 8, "n"), (None, 8, "m")] * 3
    spark.createDataFrame(rows, "k int, id int, v string").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    first = first_rows(df, ["k"], [("id", F.col("id")), ("v", F.col("v"))], repeating=True)
    assert {r.k: (r.id, r.v) for r in first.collect()} == {1: (None, "b"), 2: (4, "w"), None: (8, "m")}
    plan = first._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]


def test_a_stored_table_is_opened_without_a_job(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "numbers")
    spark.sparkContext.setJobGroup("open", "open a stored table")
    try:
        numbers = store.read("numbers")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("open")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.id for r in numbers.collect()) == [0, 1, 2]


def test_safe_corr_matches_numpy_and_degenerates_to_zero(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    rows = [(1, float(a), float(b)) for a, b in zip(x, y)] + [(2, 1.0, float(b)) for b in y[:10]] + [(3, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {r.g: r.c for r in df.groupBy("g").agg(safe_corr("x", "y").alias("c")).collect()}
    assert got[1] == pytest.approx(float(np.corrcoef(x, y)[0, 1]), rel=1e-9)
    assert got[2] == 0.0 and got[3] == 0.0


def test_heavy_hitters_finds_all_frequent_items(spark):
    rng = random.Random(5)
    values = [7] * 9000 + [11] * 900 + [rng.randint(100, 40_000) for _ in range(60_000)] + [13] * 900
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "p int").repartition(6)
    n = len(values)
    got = {r.value: r.rows_estimate for r in frequent_items(df, "p", 0.01).collect()}
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert counts[item] >= 0.009 * n
        assert abs(est - counts[item]) <= 0.001 * n


def test_parse_mdy(spark):
    cases = {"1/5/2021": "2021-01-05", "01/05/2021": "2021-01-05", "12/31/2021": "2021-12-31",
             "2/30/2021": None, "13/1/2022": None, "2021-01-05": None, "1/5/21": None, " 1/5/2021": None,
             "1/5/2021 ": None, "": None, None: None, "1/5/20211": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.d.isoformat() if r.d else None) for r in df.select("s", parse_mdy("s").alias("d")).collect()}
    assert got == cases


def test_mdy_texts_are_all_that_parse_to_the_date(spark):
    texts = [f"{m}/{d}/{y}" for m in ("2", "02", "12") for d in ("3", "03", "29", "30") for y in ("0004", "2023", "2024")]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_mdy("s").alias("d")).where("d is not null")
    found = df.select("d").distinct().select("d", F.explode(mdy_texts("d")).alias("s"))
    assert sorted((r.d, r.s) for r in found.collect()) == sorted((r.d, r.s) for r in df.collect())


def test_two_decimals_rounds_like_round(spark):
    rng = random.Random(3)
    values = [None, 0.0, -0.001, 0.005, -0.005, 1.005, 2.675, 1e6 + 0.005, 1e9, 1e300, float("nan"), float("-inf")]
    values += [rng.randint(-10**6, 10**6) / 1000 for _ in range(2000)] + [rng.uniform(-1e8, 1e8) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    df = df.union(df.select(F.col("v").cast("float").cast("double")))
    # As text, since -0.0 equals 0.0.
    assert df.where(~two_decimals("v").cast("string").eqNullSafe(F.round("v", 2).cast("string"))).collect() == []


def test_exact_sum_equals_the_sum_of_decimals(spark):
    df = spark.createDataFrame([(n % 3, None if n % 3 == 2 else n * 0.37 - 500) for n in range(3000)], "k int, v float")
    both = df.groupBy("k").agg(exact_sum("v").alias("fast"), F.sum(cents("v")).alias("plain"))
    assert both.schema["fast"].dataType == both.schema["plain"].dataType
    assert both.where("fast <=> plain").count() == 3


def test_numbering_stores_only_the_columns_kept(spark, tmp_path):
    df = spark.createDataFrame([(n, f"text {n % 10}") for n in range(100)], "k int, s string")
    order = [F.col("s").asc(), F.col("k").desc()]
    expected = {k: n for n, k in enumerate(sorted(range(100), key=lambda k: (k % 10, -k)), 1)}
    for rows in (None, 100):
        out = number_rows(df, order, "n", str(tmp_path / "stored"), split_ties=True, rows=rows, keep=["k"])
        assert out.columns == ["k", "n"] and {r.k: r.n for r in out.collect()} == expected
    stored = spark.read.parquet(str(tmp_path / "stored")).columns
    assert "k" in stored and "s" not in stored and "_nr_salt" not in stored


def test_exact_avg_keeps_precision(spark):
    df = spark.createDataFrame([(686940, 128), (1, 3)], "cents long, n long")
    got = [r.a for r in df.select(exact_avg((F.col("cents") / 100).cast("decimal(18,2)"), "n").alias("a"))
           .collect()]
    assert got == [53.6671875, pytest.approx(1 / 300, rel=1e-15)]


def test_distributed_numbering_with_a_huge_group_of_copies(spark):
    """Two thirds of the rows are identical: the salt spreads them over
    several ranges, ids stay gapless, and the copies stay consecutive."""
    copies = [(7, "same")] * 4000
    others = [(i, f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(copies + others, "k int, s string").repartition(8)
    out = number_rows(df, [F.col("k").asc(), F.col("s").asc()], "n", tempfile.mkdtemp(),
                      id_type="long", split_ties=True)
    rows = sorted(out.collect(), key=lambda r: r.n)
    assert [r.n for r in rows] == list(range(1, 6001))
    keys = [(r.k, r.s) for r in rows]
    assert keys == sorted(keys)
    ranked = rank_desc(df, "k", "r", tempfile.mkdtemp())
    ranks = {r.r for r in ranked.where(F.col("k") == 7).collect()}
    assert ranks == {1 + len([1 for i, _ in others if i > 7])}
