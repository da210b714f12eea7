"""Repeated passages against a count of every phrase."""

import re
from collections import Counter

from snowcart.llm import substring_dedup
from tests.llm.rows import DOCS, documents, prose


def brute_force(texts, size=35):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    found = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - size + 1) if found[tuple(w[i:i + size])] > 1 for k in range(size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def result(df):
    rows = substring_dedup.remove_repeats(df).collect()
    return [(r.n_words, r.n_removed, r.text) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_matches_a_count_of_all_phrases(spark):
    passage, other, short = prose(1, 60), prose(2, 36), prose(3, 34)
    texts = [
        prose(10, 50) + " " + passage + "\n" + prose(11, 40),
        passage + " " + other,  # two passages side by side, each repeated elsewhere
        prose(12, 9) + "\t" + other + " " + passage,
        short, short, prose(13, 35), prose(13, 35), prose(13, 35) + " end",
        "again " * 200, "again " * 36, "again " * 35, "again " * 34, None, "", " \n ",
        passage.replace("w", "W"), " ".join(passage.split()[5:41]), prose(20, 3000) + " " + passage,
        "é x " * 40 + prose(4, 20),
    ]
    assert result(documents(spark, texts)) == brute_force(texts)


def test_common_passages_are_looked_up_everywhere(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON", 20)
    passage = prose(1, 50)
    texts = [f"{prose(100 + i, 20)} {passage} {prose(200 + i, 20)}" for i in range(30)] + [prose(2, 90)] * 2 + [prose(3, 90)]
    assert result(documents(spark, texts)) == brute_force(texts)


def test_other_columns_stay(spark):
    df = documents(spark, ["a b", None], [1, 2]).selectExpr("*", "'mine' AS n_words", "7 AS starts", "8 AS text_key")
    out = substring_dedup.remove_repeats(df)
    assert [r.n_words for r in out.orderBy("doc_id").collect()] == [2, 0]
    assert out.columns[:5] == df.columns[:5]


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
