"""Finding licence notices: exact phrases, and text that contains a known notice.

Text is cut into blocks twice as long as the notice looked for, one starting at
each multiple of its length, so that every occurrence lies whole in some block
whatever its line breaks.  A block matches when it holds at least ``CONTAINED``
of the notice's different words.  Blocks are found as in a prefix-filtered set
join: a notice's words are ordered by how rare they are in the whole corpus;
a matching block must hold one of the rarest, so only blocks around those are
counted.  No matching block is missed.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  NULL texts have none.  Every row gets its own result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.llm.words import ALNUM, Words, small_batches, split_words

CONTAINED = 0.9

#: Phrases whose words stand one after another, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as their licences, or common practice, word them.  Short ones leave out words
#: that vary, such as "released", "licensed" or "version", since all of theirs must be there.
NOTICES = [
    ("mit", "under the MIT License"),
    ("mit", "under MIT License"),
    ("mit", "MIT License Copyright (c)"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("apache-2.0", "Apache License 2.0"),
    ("apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "GNU General Public License 3"),
    ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("gpl-3.0", "General Public License, Free Software Foundation, either version 3"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("cc-by-nc-4.0", "creativecommons.org/licenses/by-nc/4.0"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("cc-by-sa-4.0", "creativecommons.org/licenses/by-sa/4.0"),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "under the BSD License"),
    ("bsd", "BSD 2-Clause License"),
    ("bsd", "BSD 3-Clause License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer"),
]

RESULT = ("doc_id {id}, n_words long, phrases array<struct<label:string,word:long>>, "
          "notices array<struct<label:string,word:long,contained:double>>")


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), ALNUM).hashes


def word_frequencies(docs: DataFrame, words: Sequence[int]) -> dict[int, int]:
    """How often each of a few given words (by hash) occurs in all texts."""
    known = np.unique(np.array(words, dtype=np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for batch in small_batches(batches, "text"):
            hashes = split_words(batch.column("text"), ALNUM).hashes
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            total += np.bincount(at[known[at] == hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "found"])

    counts = docs.select("text").mapInArrow(count, "word long, found long").groupBy("word").agg(F.sum("found"))
    found = dict(tuple(r) for r in counts.collect())  # one row per given word
    return {int(h): found.get(i, 0) for i, h in enumerate(known)}


class Notice:
    """One notice, its different words ordered from rare to frequent."""

    def __init__(self, label: str, text: str, frequency: Mapping[int, int]):
        hashes = _hashes(text)
        self.label, self.length = label, len(hashes)
        self.words = np.array(sorted({int(h) for h in hashes}, key=lambda h: (frequency.get(h, 0), h)), dtype=np.uint64)
        self.need = math.ceil(CONTAINED * len(self.words) - 1e-9)

    def find(self, words: Words, text: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text index, first word of the block, contained share) of matching blocks."""
        rare = np.flatnonzero(np.isin(words.hashes, self.words[:len(self.words) - self.need + 1]))
        if not len(rare):
            return
        # Every word lies in two blocks: the one starting last before it and the one before that.
        def blocks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            number = (at - words.first[text[at]]) // self.length
            return np.concatenate([text[at], text[at]]), np.concatenate([number, number - 1])

        owner, number = blocks(rare)
        stride = int(words.counts.max()) // self.length + 2
        wanted = np.unique(owner * stride + number + 1)
        held = np.flatnonzero(np.isin(words.hashes, self.words) & np.isin(text, np.unique(text[rare])))
        owner, number = blocks(held)
        block = owner * stride + number + 1
        keep = np.isin(block, wanted)
        pairs = np.unique(np.stack([block[keep], np.concatenate([words.hashes[held]] * 2)[keep].view(np.int64)]), axis=1)
        names, found = np.unique(pairs[0], return_counts=True)
        for name, n in zip(names[found >= self.need], found[found >= self.need]):
            yield int(name // stride), max(0, int(name % stride - 1) * self.length), n / len(self.words)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """doc_id, n_words, phrases (label and first word of every place) and notices
    (label, first word and contained share of every matching block) per document."""
    frequency = word_frequencies(docs, [int(h) for _, text in notices for h in _hashes(text)]) if notices else {}
    known = [Notice(label, text, frequency) for label, text in notices]
    exact = [(label, _hashes(phrase)) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"), ALNUM)
            text = np.repeat(np.arange(batch.num_rows), words.counts)
            places: list[list] = [[] for _ in range(batch.num_rows)]
            blocks: list[list] = [[] for _ in range(batch.num_rows)]
            for label, phrase in exact:
                at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                for k, word in enumerate(phrase):
                    at = at[(words.hashes[at + k] == word) & (text[at + k] == text[at])]
                for i in at:
                    places[text[i]].append({"label": label, "word": int(i - words.first[text[i]])})
            for notice in known if len(text) else []:
                for i, word, share in notice.find(words, text):
                    blocks[i].append({"label": notice.label, "word": word, "contained": float(share)})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts.astype(np.int64)),
                 pa.array(places, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                 pa.array(blocks, pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()),
                                                      ("contained", pa.float64())])))],
                names=["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, RESULT.format(id=docs.schema["doc_id"].dataType.simpleString()))
