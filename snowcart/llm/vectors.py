"""Embedding columns as numpy matrices, a bounded number of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Numbers of a matrix.
BLOCK_NUMBERS = 1 << 20


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their vectors as one matrix, which of them are usable).

    NULL vectors and those with a NULL or non-finite entry aren't usable.  Shorter
    vectors count as filled up with zeros."""
    for batch in batches:
        lists = batch.column(batch.schema.get_field_index(column))
        width = pc.max(pc.list_value_length(lists)).as_py() or 1
        step = max(1, BLOCK_NUMBERS // width)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, *matrix(lists.slice(at, step), width)


def matrix(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``lists`` as rows of ``width`` doubles, and which are usable."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lists)), lengths)
    out = np.zeros((len(lists), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(out).all(axis=1) & ~lists.is_null().to_numpy(zero_copy_only=False)
    return out, usable
