"""The steps of the corpus pipeline on rows with unusual columns and repeats."""

import pytest
from pyspark.sql import functions as F

from snowcart.llm import decontaminate, jaccard_join, license_scan, source_mix
from tests.llm.rows import DOCS, documents, prose

CLASHING = ("_id", "_key", "_source", "set_id", "text_key", "_words", "a.b")


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 80)
    df = documents(spark, [base, base, prose(2, 60) + " " + prose(9, 20), None, "", prose(3, 40)])
    return df.select("*", *[F.concat(F.lit(f"{c} of "), F.col("doc_id")).alias(c) for c in CLASHING])


def own_values(df):
    """The ids of ``df``, whose other columns still belong to them."""
    rows = df.collect()
    assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING)
    return sorted(r.doc_id for r in rows)


def test_other_columns_pass_through(spark, docs):
    benchmark = spark.createDataFrame([("q1", prose(9, 20))], "item_id string, text string")
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert own_values(kept) == [0, 1, 3, 4, 5] and kept.schema == docs.schema
    one = jaccard_join.keep_one_per_group(docs, size=5, percent=80)
    assert own_values(one) == [0, 2, 3, 4, 5] and one.columns == docs.columns
    mixed = source_mix.mixed_documents(docs, (5, 2, 1), 1.0)
    assert set(own_values(mixed)) <= {0, 1, 2, 5} and mixed.columns == docs.columns


def test_equal_documents_of_two_sources_keep_their_source(spark):
    text = prose(4, 30)
    df = spark.createDataFrame([(1, text, "en", s, 9) for s in ("a", "b", None, "a")], DOCS)
    mixed = source_mix.mixed_documents(df, (1,), 1.0)
    words = dict.fromkeys(("a", "b", None), 0)
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words == {"a": 40, "b": 40, None: 40}


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([("q1", "some words")], "item_id string, text string")
    assert decontaminate.drop_contaminated(none, benchmark).collect() == []
    assert jaccard_join.keep_one_per_group(none).collect() == []
    assert source_mix.mixed_documents(none, (1,), 1.0).collect() == []


def test_phrase_longer_than_all_texts(spark):
    found = license_scan.scan_licenses(documents(spark, ["one two", None]), {"two one two one two": "x"}, [])
    assert [r.phrases for r in found.collect()] == [[], []]
