"""Removing long passages that occur more than once, in any documents.

A phrase is a run of ``MIN_WORDS`` words.  Phrases are counted by hash over the whole
corpus, and every word in a phrase that occurs twice goes.  Such phrases
cover every longer passage that repeats, so none has to be compared word by word.

Few phrases need counting.  Equal phrases contain equal anchors (the smallest
hash among their shorter runs of words), so anchors, about one word in fifteen,
are counted first, and only phrases around an anchor that occurs twice are
counted, once for all copies of a text.  Counts are summed before they are shuffled, and
the few phrases frequent enough to burden one task are looked up in every task instead.

Words are runs of anything but ASCII white space, as written.  NULL texts have
none.  Documents shorter than ``MIN_WORDS`` words are never touched.  All copies
of a passage go, the first one too.  Phrases, and texts, are told apart by
64-bit hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.llm.storage import stored
from snowcart.llm.words import PLAIN, small_batches, split_words, window_hashes

MIN_WORDS = 35
#: Words of an anchor.
ANCHOR_WORDS = 8
#: A value is common if it makes up more than one in so many rows.  No more values than
#: this can be, so a table of them has a bounded size.
COMMON = 100_000


def _sliding(pick: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours, by doubling."""
    count, done = len(x) - width + 1, 1
    while 2 * done <= width:
        x = pick(x[:-done], x[done:])
        done *= 2
    return pick(x[:count], x[width - done:width - done + count])


def _phrases(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """For every phrase of ``size`` words inside one text: text index, first
    word in it, hash, hash of its anchor; then (text index, hash) per anchor."""
    words = split_words(texts, PLAIN)
    counts, total = words.counts, len(words.hashes)
    if total < size:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.int64, np.uint64))
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(total - size + 1)
    inside = text[begin] == text[begin + size - 1]
    runs = window_hashes(words.hashes, ANCHOR_WORDS)
    width = size - ANCHOR_WORDS + 1
    lowest = _sliding(np.minimum, runs, width)
    # A run is an anchor if it is the smallest of some phrase inside one text.
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, np.where(inside, lowest, np.uint64(0)), edge]), width)
    anchors = np.flatnonzero((highest == runs) & (runs > 0))
    begin = begin[inside]
    return (text[begin], begin - words.first[text[begin]], window_hashes(words.hashes, size)[begin], lowest[begin],
            text[anchors], runs[anchors])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches without their repeated texts: (rows, text keys, copies of each)."""
    for batch in small_batches(batches, "text"):
        keys, first, copies = np.unique(batch.column("text_key").to_numpy(zero_copy_only=False),
                                        return_index=True, return_counts=True)
        yield batch.take(pa.array(first)), keys, copies


def _anchors(texts: DataFrame, size: int) -> DataFrame:
    """(text_key, anchor, found): how often each text holds each of its anchors."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, keys, copies in _batches(batches):
            *_, at, anchor = _phrases(batch.column("text"), size)
            pairs, found = np.unique(np.rec.fromarrays([at, anchor]), return_counts=True)
            at, anchor = pairs["f0"], pairs["f1"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at]), pa.array(anchor.view(np.int64) if len(anchor) else np.empty(0, np.int64)),
                 pa.array((found * copies[at]).astype(np.int64))], names=["text_key", "anchor", "found"])

    return texts.mapInArrow(rows, "text_key long, anchor long, found long")


def _lookups(texts: DataFrame, size: int) -> DataFrame:
    """(text_key, position, phrase, found) of the phrases around ``anchors``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            at, position, phrase, anchor, *_ = _phrases(batch.column("text"), size)
            known = np.unique(batch.column("anchors").flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            near = np.isin(anchor, known)
            keys, copies = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("text_key", "copies"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at[near]]), pa.array(position[near].astype(np.int32)),
                 pa.array(phrase[near].view(np.int64)), pa.array(copies[at[near]])],
                names=["text_key", "position", "phrase", "found"])

    return texts.select("text_key", "text", "copies", "anchors").mapInArrow(
        rows, "text_key long, position int, phrase long, found long")


def _found_again(rows: DataFrame, key: str) -> DataFrame:
    """The ``rows`` (stored ones) whose ``key`` was found more than once in all."""
    counts = stored(rows.groupBy(key).agg(F.sum("found").alias("times")).where("times > 1"), f"repeated-{key}s")
    limit = (rows.agg(F.sum("found")).first()[0] or 0) / COMMON
    common = counts.where(F.col("times") > limit).select(key, F.lit(True).alias("common"))
    marked = rows.join(F.broadcast(common), key, "left")
    rest = marked.where("common IS NULL").join(counts.where(F.col("times") <= limit), key, "left_semi")
    return marked.where("common").unionByName(rest).drop("common")


def repeated_phrases(docs: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """(text_key, starts): first words of the phrases of ``size`` words that also
    begin at another place, per text that has any."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    near = (_found_again(stored(_anchors(texts, size), "anchors"), "anchor")
            .groupBy("text_key").agg(F.collect_set("anchor").alias("anchors")))
    once = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    phrases = stored(_lookups(once.join(near, "text_key"), size), "phrases")
    return (_found_again(phrases, "phrase")
            .groupBy("text_key").agg(F.collect_set("position").alias("starts")))


def remove_repeats(docs: DataFrame, size: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut from ``text``, whose other words
    are joined by single spaces, and ``n_words`` and ``n_removed`` (columns of
    those names are replaced)."""
    kept = docs.drop("n_words", "n_removed", "text_key", "starts")
    marked = kept.withColumn("text_key", F.xxhash64("text")).join(repeated_phrases(docs, size), "text_key", "left")
    names = kept.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, counts, removed = [], [], []
            for text, starts in zip(batch.column("text").cast(pa.binary()), batch.column("starts")):
                words = (text.as_py() or b"").split()
                left = words
                if starts.is_valid:
                    begin = starts.values.to_numpy()
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    change[begin] += 1
                    np.subtract.at(change, begin + size, 1)
                    left = list(itertools.compress(words, np.cumsum(change[:-1]) == 0))
                texts.append(b" ".join(left).decode())
                counts.append(len(words))
                removed.append(len(words) - len(left))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*names, "n_words", "n_removed"])

    schema = T.StructType([*kept.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return marked.select(*names, "starts").mapInArrow(cut, schema)
