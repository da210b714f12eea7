"""Words and word n-grams of whole Arrow text columns as 64-bit hashes.

A batch of texts is one byte buffer, so words are found and hashed with a few
numpy passes over that buffer instead of one Python object per word.  UTF-8
bytes of non-ASCII characters are all >= 0x80, so splitting on ASCII separators
byte by byte is the same as splitting the decoded text.

Hashes are polynomial hashes modulo 2**64 (any stretch's hash follows from two
prefix sums) passed through a final mixing step; equal words always agree, and
different words collide with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a cut never falls inside a word.
CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = [0x20, *range(0x09, 0x0E)]


def _alphabet(separators: list[int], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    is_word = np.ones(256, dtype=bool)
    is_word[separators] = False
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[0x41:0x5B] = value[0x61:0x7B]
    value[~is_word] = 0
    return is_word, value


#: Runs of anything but ASCII white space, as written.
PLAIN = _alphabet(_WHITE, lower=False)
#: The same runs with A-Z lower-cased.
FOLDED = _alphabet(_WHITE, lower=True)
#: Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased.
ALNUM = _alphabet([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, CHUNK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch: those of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each one; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, alphabet: tuple[np.ndarray, np.ndarray]) -> Words:
    """All words of all texts, in order."""
    is_word, value = alphabet
    data, offsets = text_buffer(texts)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        to = min(at + CHUNK_BYTES, len(data))
        while to < len(data) and is_word[data[to]] and is_word[data[to - 1]]:
            gap = np.flatnonzero(~is_word[data[to:to + 4096]])
            to = to + int(gap[0]) if len(gap) else min(to + 4096, len(data))
        part = data[at:to]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = is_word[part]
        cut = np.zeros(len(part) + 1, dtype=bool)  # a text begins here
        own = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)]
        cut[own - at] = True
        begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        stop = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(value[part] * _power_table(_BASE, len(part))[:len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * _power_table(_INVERSE, len(part) + 1)[begin]))
        starts.append(begin + at)
        ends.append(stop + at)
        at = to
    start = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
                 np.searchsorted(start, offsets), start,
                 np.concatenate(ends) if ends else np.empty(0, np.int64), data)


def stem_hashes(words: Words, of: np.ndarray, size: int, alphabet: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The hashes of the first ``size`` bytes of the words ``of``, none of them
    shorter; that of a word's first bytes equals that of a word of just these."""
    total = np.zeros(len(of), np.uint64)
    for i in range(size):
        total += alphabet[1][words.data[words.start[of] + i]] * _power_table(_BASE, size)[i]
    return mix(total)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive words; ``len(hashes) - size + 1``
    of them, whatever texts they span (callers keep those inside one text)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, CHUNK_BYTES):
        part = hashes[at:at + CHUNK_BYTES + size - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part))[:len(part)], out=sums[1:])
        n = len(part) - size + 1
        out[at:at + n] = mix((sums[size:] - sums[:n]) * _power_table(_INVERSE, n)[:n])
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes (one longer text
    stays whole), so that a task's memory doesn't follow the row count."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
