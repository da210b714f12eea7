"""A toxicity classifier that doesn't react to which group a text mentions.

The model is a logistic regression on the words that a text holds, and on the
beginnings of its words, which catch inflected and compound forms that no
labelled text holds.  A word counts once however long the text is; a beginning
counts by its share of the text's words, since harmless words have it too.
Besides fitting the labels, training swaps the identity terms of each labelled
text for others of their kind and penalises any change of the score, so a term
that merely occurs often in toxic texts earns no weight of its own, and neutral
mentions of a group aren't flagged.

It is fitted on at most ``SAMPLE`` labelled documents, chosen by a hash of their
id, and uses every word and beginning whose presence differs between the classes
by more than chance (``EVIDENCE``); scoring reads every document whole.  Copies
of a text count once in training.  NULL and empty texts get the score of a text
without known words.  Without labels of both classes the score is the share of
toxic ones, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.llm.storage import stored
from snowcart.llm.words import ALNUM, Words, small_batches, split_words, stem_hashes

SAMPLE = 10_000
#: Chi-square by which a term's presence must differ between the classes.  Chance
#: alone exceeds it for about one term in 100,000.
EVIDENCE = 20.0
#: Bytes of the beginnings of longer words that are terms of their own.
STEMS = (4, 6, 8)
#: Labelled texts that must hold a word before it can be a term.
MIN_TEXTS = 3

#: Terms of one line name groups of one kind and can stand in for each other.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["gay", "lesbian", "bisexual", "straight"], ["transgender", "cisgender"],
    ["black", "white", "asian", "latino", "indigenous"],
    ["immigrants", "refugees", "foreigners", "natives"], ["old", "young"], ["deaf", "blind", "disabled"],
]


@dataclass
class Model:
    terms: np.ndarray  # word hashes in order
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text."""
        text, term, value = text_terms(texts, self.terms)
        total = np.bincount(text, weights=self.weights[term] * value, minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _word_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word indices, hashes of their terms): whole words first, then each length of beginnings."""
    yield np.arange(len(words.hashes)), words.hashes
    for size in STEMS:
        longer = np.flatnonzero(words.end - words.start > size)
        yield longer, ~stem_hashes(words, longer, size, ALNUM)  # inverted: "cat" in "cattle" isn't the word


def text_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, term index, value) of the known terms that each text holds."""
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    words = split_words(texts, ALNUM)
    text = np.repeat(np.arange(len(texts)), words.counts)
    codes, values = [], []
    for of, hashes in _word_terms(words):
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        code, count = np.unique(text[of[known]] * len(terms) + at[known], return_counts=True)
        codes.append(code)
        share = count / np.maximum(words.counts, 1)[code // len(terms)]
        values.append(np.minimum(np.sqrt(100 * share), 3.0) if len(values) else np.ones(len(code)))
    code = np.concatenate(codes)
    return code // len(terms), code % len(terms), np.concatenate(values)


def _distinct_terms(texts: DataFrame) -> DataFrame:
    """(toxic, term): every different term of every text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), ALNUM)
            text = np.repeat(np.arange(batch.num_rows), words.counts)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for of, hashes in _word_terms(words):
                pairs = np.unique(np.rec.fromarrays([text[of], hashes]))
                yield pa.RecordBatch.from_arrays([pa.array(toxic[pairs["f0"]]), pa.array(np.ascontiguousarray(
                    pairs["f1"]).view(np.int64))], names=["toxic", "term"])

    return texts.select("toxic", "text").mapInArrow(rows, "toxic int, term long")


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """(text, toxic) of at most about ``limit`` labelled documents, copies once."""
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = limit / max(limit, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .groupBy(F.xxhash64("text").alias("key"))
                  .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("key"), "labelled-texts")


def choose_terms(sample: DataFrame, evidence: float = EVIDENCE) -> np.ndarray:
    """Hashes of the terms whose presence differs between the classes by a
    chi-square of ``evidence``, and of all identity terms.

    Beginnings of identity terms are left out: swapping a term must change
    nothing but the term itself."""
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    bad, good = float(sizes.get(1, 0)), float(sizes.get(0, 0))
    a, b = F.col("bad").cast("double"), F.col("good").cast("double")
    gap = a * good - b * bad
    expected = F.lit(max(bad * good, 1.0)) * (a + b) * (F.lit(bad + good + 1) - a - b)
    telling = (_distinct_terms(sample).groupBy("term")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where(F.col("bad") + F.col("good") >= MIN_TEXTS)
               .where(gap * gap * (bad + good) / expected >= evidence))
    found = np.array([r[0] for r in telling.select("term").collect()], dtype=np.int64).view(np.uint64)
    named = split_words(pa.array([w for group in IDENTITY_TERMS for w in group]), ALNUM)
    whole, *stems = [hashes for _, hashes in _word_terms(named)]
    return np.union1d(np.setdiff1d(found, np.concatenate(stems)), whole)


def _swap_pairs(share: np.ndarray, terms: np.ndarray, groups: Sequence[Sequence[str]]) -> list[tuple[int, int, float]]:
    """(term, other term of its kind, share of texts in which the swap can be made)."""
    pairs = []
    for group in groups:
        at = np.searchsorted(terms, split_words(pa.array(group), ALNUM).hashes)
        pairs += [(int(i), int(j), share[i] / (len(at) - 1)) for i in at for j in at if j != i and share[i]]
    return pairs


def fit(text: np.ndarray, term: np.ndarray, value: np.ndarray, toxic: np.ndarray, terms: np.ndarray,
        fairness: float = 20.0, shrink: float = 3e-4, steps: int = 300,
        groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model:
    """Minimise the log loss plus ``fairness`` times the mean squared change of
    the score's log odds when an identity term is swapped.

    Text ``text[k]`` holds term ``term[k]`` with ``value[k]``; ``toxic`` has the texts' labels."""
    rate = float(toxic.mean()) if len(toxic) else 0.0
    if rate in (0.0, 1.0):
        return Model(terms, np.zeros(len(terms)), 30.0 if rate else -30.0)
    pairs = _swap_pairs(np.bincount(term, minlength=len(terms)) / len(toxic), terms, groups)
    w, bias = np.zeros(len(terms)), float(np.log(rate / (1 - rate)))
    m, v = np.zeros(len(terms) + 1), np.zeros(len(terms) + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(text, weights=w[term] * value, minlength=len(toxic)) + bias
        off = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
        slope = np.bincount(term, weights=off[text] * value, minlength=len(terms)) / len(toxic) + shrink * w
        for i, j, share in pairs:
            change = 2 * fairness * share * (w[i] - w[j])
            slope[i] += change
            slope[j] -= change
        g = np.append(slope, off.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    return Model(terms, w, bias)


def train(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Model:
    """A model for ``docs`` (doc_id, text) from ``labels`` (doc_id, toxic).

    The driver receives the terms found in the sample's texts, not the corpus."""
    sample = labelled_sample(docs, labels, limit)
    terms = choose_terms(sample)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, term, value = text_terms(batch.column("text"), terms)
            order = np.argsort(text, kind="stable")
            ends = pa.array(np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(term[order].astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(value[order]))], names=["toxic", "terms", "amounts"])

    rows = sample.select("text", "toxic").mapInArrow(known, "toxic int, terms array<int>, amounts array<double>").toPandas()
    text = np.repeat(np.arange(len(rows)), rows["terms"].map(len).to_numpy(dtype=np.int64))
    term, value = (np.concatenate([*rows[c], np.empty(0)]) for c in ("terms", "amounts"))
    return fit(text, term.astype(np.int64), value, rows["toxic"].to_numpy(dtype=float), terms)


def add_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1 (a column of that name is replaced)."""
    kept = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")))],
                                             names=[*batch.schema.names, "toxicity"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())]))
