"""Decontamination, quality rules and licence scan against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from snowcart.llm import decontaminate, license_scan, quality_rules
from tests.llm.rows import DOCS, documents, prose

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        other = words(item)
        n = min(10, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1) if n else ():
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_contamination_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "CHUNK_WORDS", 16)
    monkeypatch.setattr(decontaminate, "HASH_BYTES", 1 << 22)  # several passes over the windows
    items = [(10, prose(1, 30)), (9, prose(2, 10)), (8, "Short one"), (7, prose(1, 30)), (6, ""), (5, None), (4, "É a!")]
    texts = [prose(5, 20) + " " + prose(1, 30).upper() + prose(6, 3), ". ".join(prose(2, 10).split()), prose(2, 9),
             "a short, one", "short", "é a É A x É-a", None, "", prose(1, 12) + " x " + prose(1, 30), prose(9, 500)]
    docs = documents(spark, [*texts, texts[0]], [*range(len(texts)), 0])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination_report(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows) == sorted(
        (i, *overlap(t, items)) for i, t in [*enumerate(texts), (0, texts[0])])
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(texts) if not overlap(t, items)[1]}


def test_contamination_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination_report(documents(spark, ["a b", None]), none).count() == 2
    assert decontaminate.contamination_report(spark.createDataFrame([], DOCS), none).count() == 0


def counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, r in enumerate(runs) if r in often for k in range(3)}))


def test_quality_counts(spark):
    texts = [None, "", " ", "a", "a b", "a b c", "a b c a b c", "x " * 9, "a a a", "l 1\nl 1\n\n \n \nl 1 \n#<é> |", "\nq\x0bw\x0c",
             prose(1, 900, 12), prose(2, 40) + "\n" + prose(2, 40), " a b c\td a b c"]
    rows = quality_rules.measure(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_thresholds_follow_each_group(spark):
    plain = [prose(i, 60) for i in range(300)]
    tables = [" | ".join(prose(i, 60).split()) for i in range(300)]  # one symbol per word is normal there
    rows = [(i, t, "en", "prose" if i < 300 else "tables", 0) for i, t in enumerate(plain + tables)]
    rows += [(900, tables[0], "en", "prose", 0), (901, plain[0], "en", "new", 0), (902, None, None, None, 0)]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, DOCS)), F.lit(True))
    assert [r.doc_id for r in judged.where("not typical").collect()] == [900]
    assert judged.count() == len(rows)


def test_limits_come_from_the_group_and_lines_count_as_lines(spark):
    def lines(seed, repeated):
        own = [prose(seed * 100 + k, 10, 4000) for k in range(12 - repeated)]
        return "\n".join(own + own[:repeated])

    texts = [lines(i, 0) for i in range(300)] + [lines(300, 4), lines(301, 0).replace(" ", " # ", 10)]
    songs = [lines(i, 4) for i in range(400, 700)]  # a third of the lines is a refrain: normal there
    rows = [(i, t, "en", "prose" if i < 302 else "songs", 0) for i, t in enumerate(texts + songs)]
    judged = quality_rules.judge(quality_rules.measure(spark.createDataFrame(rows, DOCS)), F.lit(True))
    assert sorted(r.doc_id for r in judged.where("not typical").collect()) == [300, 301]


def test_limits_of_rare_measures_differ_between_groups(spark):
    """Made-up groups: a tenth of one holds much markup, a tenth of the other a little."""
    rows = []
    for i in range(1200):
        words = prose(i, 100).split()
        if i % 10 == 0:
            words[:80 if i < 600 else 20] = [f"{w}#" for w in words[:80 if i < 600 else 20]]
        rows.append((i, " ".join(words), "en", "heavy" if i < 600 else "light", 0))
    measured = quality_rules._ratios(quality_rules.measure(spark.createDataFrame(rows, DOCS)))
    limits = {r.source: r.symbols_per_word_max for r in quality_rules.adaptive_bounds(measured, F.lit(True)).collect()}
    assert limits["heavy"] > limits["light"] + 0.03 > 0.03
    assert quality_rules.judge(quality_rules.measure(spark.createDataFrame([], DOCS)), F.lit(True)).count() == 0


def test_licence_phrases_and_notices(spark):
    mit = dict(license_scan.NOTICES[::-1])["mit"]
    texts = [prose(1, 33) + "\nReleased under\nthe MIT License.", "Released under the Apache thing", None, "",
             "CC-BY cc by, all RIGHTS reserved; All rights", prose(2, 70) + " Licensed under the Apache License, Version 2.0",
             "the GNU General Public License", "license the mit " + prose(3, 50) + " released under", mit, mit]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [sorted({n.label for n in rows[i].notices}) for i in range(len(texts))] == [
        ["mit"], [], [], [], [], ["apache-2.0"], [], [], ["mit"], ["mit"]]
    assert [(p.label, p.word) for p in rows[4].phrases] == [("cc-by", 0), ("cc-by", 2), ("reserved", 4)]
    assert [rows[i].n_words for i in range(len(texts))] == [len(words(t)) for t in texts]
    assert license_scan.scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_licence_notices_in_other_common_words(spark):
    cases = [("mit", "Licensed under the MIT License."), ("mit", "Distributed under the MIT license"),
             ("mit", "available under MIT License"), ("mit", "The MIT License (MIT)\n\nCopyright (c) 2020"),
             ("mit", "SPDX-License-Identifier: MIT"),
             ("apache-2.0", "Released under the Apache License 2.0"), ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
             ("gpl-3.0", "Released under the GNU General Public License v. 3"),
             ("gpl-3.0", "the terms of the GNU General Public License as published by the Free Software Foundation, "
                         "either version 3 of the License, or (at your option) any later version"),
             ("cc-by-nc-4.0", "This work is shared under CC BY-NC 4.0"),
             ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
             ("mpl-2.0", "Released under the Mozilla Public License 2.0"), ("bsd", "the BSD 3-Clause License"),
             (None, "GNU General Public License as published by the Free Software Foundation, either version 2"),
             (None, "Alle fahren mit dem Zug"), (None, "the license of the press office at MIT")]
    texts = [prose(i, i) + " " + text + " " + prose(i + 50, 20) for i, (_, text) in enumerate(cases)]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [sorted({n.label for n in rows[i].notices}) for i in range(len(cases))] == [[x] if x else [] for x, _ in cases]


def test_every_block_above_the_share_is_found():
    import numpy as np
    import pyarrow as pa

    from snowcart.llm.words import ALNUM as RULES, split_words

    text = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    docs = [prose(i, 400, 30) for i in range(40)]
    split = split_words(pa.array(docs), RULES)
    notice = license_scan.Notice("x", text, {})
    found = {(i, w) for i, w, _ in notice.find(split, np.repeat(np.arange(len(docs)), split.counts))}
    want = set()
    for i, doc in enumerate(docs):
        own = doc.split()
        want |= {(i, s) for s in range(0, len(own), 11) if len(set(own[s:s + 22]) & set(text.split())) >= 10}
    assert found == want
