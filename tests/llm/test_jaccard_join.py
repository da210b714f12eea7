"""The Jaccard self-join against all pairs compared one by one."""

import re

import pytest

from snowcart.llm import jaccard_join
from tests.llm.rows import DOCS, documents, edited, prose


def brute_force(rows, percent=90):
    """{row index: (set size, component, links)} from every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    lowest = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            lowest[label[k]] = min(i, lowest.get(label[k], i))
    return sorted(((i, len(sets[k]), lowest.get(label[k]), links[k]) for k, (i, _) in enumerate(rows)), key=str)


def result(df):
    out = jaccard_join.similar_groups(df).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    return sorted((tuple(r) for r in out), key=str)


def test_matches_all_pairs(spark):
    base = [prose(i, n) for i, n in enumerate([11, 12, 40, 90, 150, 300])]
    texts = [*base, None, "", " \n\t", "one", "one", "one two", "ONE two", "a b c d", prose(99, 4000)]
    for k, text in enumerate(base):
        n = len(text.split(" "))
        texts += [edited(text, 10 * k + c, max(1, n * c // 150)) for c in range(1, 8)]
        texts += [text, text.upper(), text + " tail", text.replace(" ", "\n")]
    ids = [7 * i % 101 for i in range(len(texts))]
    ids[3:5] = [None, None]
    df = documents(spark, texts, ids)
    assert result(df) == brute_force(list(zip(ids, texts)))


@pytest.mark.parametrize("block", [300, 2_000])
def test_large_cluster_is_multiplied_in_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", block)
    monkeypatch.setattr(jaccard_join, "SLAB_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "SLAB_COLUMNS", 16)
    base = prose(5, 120)
    texts = [base] + [edited(base, i, 1 + i % 4) for i in range(60)]
    assert result(documents(spark, texts)) == brute_force(list(enumerate(texts)))


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 80)
    texts = [prose(2, 50), base, base, edited(base, 1, 1), None, "", "", base]
    df = documents(spark, texts, [9, 5, 4, 6, 1, 2, 3, 4]).selectExpr("*", "1 AS set_id", "2 AS n_shingles")
    kept = jaccard_join.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 9]


def test_empty_table(spark):
    assert result(spark.createDataFrame([], DOCS)) == []
