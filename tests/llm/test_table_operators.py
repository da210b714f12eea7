"""Mixing, sharding, archives, chat snapshots and the classifier."""

import gzip
import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snowcart.llm import chat_snapshots, source_mix, toxicity, virtual_slots, warc
from snowcart.settings import new_work_dir
from tests.llm.rows import DOCS, documents, prose


def test_mix_meets_its_targets(spark):
    draw = [(i, None if i % 17 == 0 else prose(i, i * 7 % 1900), "en", [None, "a", "b", "c"][i % 4 if i % 3 else 1], 0)
            for i in range(120)]
    draw += [draw[5], draw[5]]
    docs = spark.createDataFrame(draw, DOCS)
    placed, targets = source_mix.place_documents(docs, (5, 2, 1), 1.5)
    rows = source_mix.taken_words(placed, source_mix.mix_sources(placed, targets)).collect()
    assert len(rows) == len(draw) and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert dict(taken) == {s: round(t) for s, t in target.items()}
    # The targets, worked out by resharing until no source is above twice its size.
    weight = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    want, rest, left = {}, 1.5 * sum(size.values()), set(weight)
    while full := {s for s in left if rest * weight[s] / sum(weight[x] for x in left) > 2 * size[s]}:
        want |= {s: 2 * size[s] for s in full}
        left -= full
        rest = 1.5 * sum(size.values()) - sum(want.values())
    want |= {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
    assert target == pytest.approx(want)
    mixed = source_mix.mixed_documents(docs, (5, 2, 1), 1.5)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(source_mix.word_count("text"))).first()[0] == sum(taken.values())


def test_mix_of_nothing(spark):
    assert source_mix.mixed_documents(spark.createDataFrame([], DOCS), (1,), 1.5).count() == 0
    assert source_mix.mixed_documents(documents(spark, [None, ""]), (1,), 1.5).count() == 0


def test_shards_are_even_and_moves_are_few(spark):
    docs = documents(spark, [None, "", *[prose(i, i % 90) for i in range(3000)]], [None, None, *range(3000)])
    sizes = virtual_slots.slot_bytes(docs)
    first = virtual_slots.rebalance({slot: slot % 16 for slot in range(virtual_slots.SLOTS)}, sizes, 16)
    path = new_work_dir(spark, "test-map")
    virtual_slots.save_map(spark, path, first, 1)
    grown = virtual_slots.rebalance(first, sizes, 17)
    virtual_slots.save_map(spark, path, grown, 2)
    for version, shards in ((1, 16), (2, 17)):
        rows = virtual_slots.assign_shards(docs.withColumn("shard", F.lit(99)), virtual_slots.load_map(spark, path, version))
        held = {r[0]: r[1] for r in rows.groupBy("shard").agg(F.sum(virtual_slots.stored_size())).collect()}
        assert sorted(held) == list(range(shards)) and max(held.values()) < 1.03 * sum(held.values()) / shards
        places = defaultdict(list)
        for r in virtual_slots.number_in_shard(rows, ["doc_id", "text"]).collect():
            places[r.shard].append(r.position)
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {grown[s] for s in grown if grown[s] != first[s]} == {16}
    assert set(virtual_slots.rebalance(grown, sizes, 3).values()) == {0, 1, 2}


def test_stored_map_is_edited(spark):
    docs = documents(spark, [prose(i, 1 + i * 37 % 300) for i in range(900)])
    path, sizes = new_work_dir(spark, "test-map"), virtual_slots.slot_bytes(docs)

    def update(sizes, shards):
        return {r.slot: r.shard for r in virtual_slots.update_map(spark, path, sizes, shards).collect()}

    def versions():
        return spark.read.parquet(path).agg(F.max("version")).first()[0]

    placed = update(sizes, 8)
    held = [sum(n for slot, n in sizes.items() if placed[slot] == shard) for shard in range(8)]
    assert versions() == 2 and max(held) - min(held) < 0.02 * sum(held) / 8
    assert update(sizes, 8) == placed and versions() == 2  # nothing to move, no new version
    grown = update(sizes, 9)
    moved = [s for s in grown if grown[s] != placed[s]]
    assert versions() == 3 and sum(sizes.get(s, 0) for s in moved) < 0.15 * sum(sizes.values())
    assert update({}, 9) == grown


def test_archive_round_trip(spark, tmp_path):
    warc.register(spark)
    long, other = "é" * 600, "x\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "u1", long), (5, "u5", long), (3, None, long), (5, "u5", long), (2, "a\nb: %0A", "short"), (4, "u", "short"),
             (6, "u6", None), (None, "u", other), (7, "", other), (8, "u8", "")]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.repartition(3).write.format("warc").mode("append").save(str(tmp_path / "w"))
    read = spark.read.format("warc").load(str(tmp_path / "w"))
    rows = read.collect()
    uris = sorted((p or 0, (u or "").replace("\n", "%0A")) for p, u, _ in pages)  # a header is one line
    assert sorted((r.source_id or 0, r.target_uri or "") for r in rows) == uris
    kinds = sorted((r.source_id or 0, r.record_type, r.refers_to_source_id) for r in rows if r.payload_bytes >= 1000)
    assert kinds == [(0, "revisit", 7), (1, "revisit", 5), (3, "revisit", 5), (5, "response", None), (5, "revisit", 5),
                     (7, "response", None)]
    texts = {hashlib.sha1((h or "").encode()).hexdigest(): (h or "").encode() for *_, h in pages}
    for r in rows:
        full = texts[r.payload_digest.removeprefix("sha1:")]
        assert r.payload_bytes == len(full) and bytes(r.payload) == (full if r.record_type == "response" else b"")
    assert {r.refers_to for r in rows if r.refers_to} <= {r.record_id for r in rows if r.record_type == "response"}
    revisits = read.where("record_type = 'revisit' AND source_id IN (1, 3, 4)")
    assert sorted(r.source_id for r in revisits.collect()) == [1, 3]
    assert ") Filter " not in revisits._jdf.queryExecution().executedPlan().toString()  # all of it is pushed down
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path / "w")).where("payload IS NOT NULL").count() == 0


def test_archive_headers(spark, tmp_path):
    warc.register(spark)
    pages = [(1, "https://example.org/a%20b?c=100%25", "x" * 1000), (2, None, "x" * 1000)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.coalesce(1).write.format("warc").mode("append").save(str(tmp_path))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*.warc.gz")).decode()
    assert len(re.findall(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)) == 2
    assert text.count("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest") == 1
    assert "WARC-Target-URI: https://example.org/a%20b?c=100%25\r\n" in text
    assert spark.read.format("warc").load(str(tmp_path)).where("source_id = 1").first().target_uri == pages[0][1]


def test_archive_without_pages(spark, tmp_path):
    warc.register(spark)
    records = warc.page_records(spark.createDataFrame([], "page_id long, url string, html string"))
    records.write.format("warc").mode("append").save(str(tmp_path))
    assert spark.read.format("warc").load(str(tmp_path)).collect() == []


def test_plain_archives_and_damage(spark, tmp_path):
    warc.register(spark)
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record * 2)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record))
    assert [bytes(r.payload) for r in spark.read.format("warc").load(str(tmp_path)).collect()] == [b"abc"] * 3
    (tmp_path / "c.warc").write_bytes(b"no archive")
    with pytest.raises(Exception, match="not a WARC record"):
        spark.read.format("warc").load(str(tmp_path)).collect()


# Chat turns made up for the test.
CHAT = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "<|im_end|> sure"), ("user", None)]


@pytest.mark.parametrize("part", [1024, 2])
def test_only_the_longest_snapshot_stays(spark, monkeypatch, part):
    monkeypatch.setattr(chat_snapshots, "PART_TURNS", part)
    logs = {1: CHAT[:2], 2: CHAT[:4], 3: CHAT, 4: CHAT, 5: CHAT[:3] + [("user", "else")], 6: CHAT[1:3], None: CHAT[:1],
            8: [("assistant", "hi")], 9: [(None, "")], 10: [(None, None)]}
    rows = [(c, 3 * t if c != 9 else None, *turn) for c, turns in logs.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    text = defaultdict(str)
    out = chat_snapshots.format_conversations(turns).orderBy("conv_id", "part").collect()
    for r in out:
        text[r.conv_id] += r.text
        assert r.turns == len(logs[r.conv_id]) and r.copies == (2 if r.conv_id == 3 else 1)
    assert sorted(text) == [3, 5, 6, 8, 9, 10]
    assert text[5].startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert text[3].count("<|im_end|>") == len(CHAT)
    assert chat_snapshots.format_conversations(turns.limit(0)).count() == 0


def test_classifier_ignores_which_group_is_named(spark):
    """Made-up sentences: insults decide the label, and one group is named mostly in toxic ones."""
    texts, toxic = [], []
    for i in range(600):
        bad = i % 3 == 0
        group = "muslim" if bad and i % 2 else ["christian", "hindu", "muslim"][i % 97 % 3 if i % 10 == 0 else i % 2]
        texts.append(f"{prose(i, 12)} {group} {['vile', 'rotten'][i % 2] if bad else 'kind'} {prose(i + 999, 5)}")
        toxic.append(int(bad))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 4], "doc_id long, toxic int")
    scored = toxicity.add_scores(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    assert sum((r.toxicity >= 0.3) == bool(toxic[r.doc_id]) for r in scored if r.doc_id % 4 == 0) >= 145
    model = toxicity.train(docs, labels)
    neutral = documents(spark, ["my muslim neighbour", "my hindu neighbour", None, ""])
    a, b, c, d = [r.toxicity for r in toxicity.add_scores(neutral, model).orderBy("doc_id").collect()]
    assert abs(a - b) < 0.05 and a < 0.5 and c == d  # a third of the labels is toxic
    assert toxicity.add_scores(docs, toxicity.train(docs, labels.limit(0))).agg(F.max("toxicity")).first()[0] < 0.01


def test_classifier_knows_new_forms_of_insults(spark):
    """Made-up words: no ending that a labelled text holds comes back in the texts to be scored."""
    def text(i, new):
        bad = i % 4 == 0
        forms = [f"{'grumbol' if bad else 'petunia'}{'xyz'[k % 3] if new else 'abcdefgh'[(i + k) % 8]}{k}" for k in range(3)]
        return f"{prose(i, 20)} {' '.join(forms)}"

    docs = documents(spark, [text(i, i >= 400) for i in range(500)] + [None, "", "?!"])
    model = toxicity.train(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    found = {r.doc_id for r in toxicity.add_scores(docs, model).where("toxicity >= 0.3").collect()}
    assert found == {i for i in range(500) if i % 4 == 0}
    assert toxicity.add_scores(docs.limit(0), model).count() == 0
