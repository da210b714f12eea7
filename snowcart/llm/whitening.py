"""Whitening embeddings: decorrelated components of equal variance.

Vectors are first rounded down to a grid, which makes sums exact.  The covariance
is taken over each distinct grid vector once, so copies don't weigh more, in two
passes: sums, then products of centred vectors.  Its eigenvectors are the
components.

Eigenvectors come from a cheap float32 solver and are then corrected in double
precision by the iteration of Ogita and Aishima, which needs matrix products only:
from R = I - X'X and S = X'AX follow a correction of each pair of vectors and
better eigenvalues.  Pairs with nearly equal eigenvalues can't be separated that
way; each such cluster is solved as a small problem of its own, and the iteration
goes on.

Only matrices of dimension x dimension reach the driver; vectors never do.

NULL vectors and those with a NULL or non-finite entry are left out.  Shorter
vectors count as filled up with zeros.  Grid values stop at plus and minus 2**31.
A component without variance (all vectors equal, say) is 0 for every row.  Rows that
share an id each get their own result.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.llm.storage import stored
from snowcart.llm.vectors import blocks

#: Grid steps per unit, and the largest grid value.
STEPS, LARGEST = 256, 1 << 31
#: Eigenvalues closer than this, the largest entry being 1, are solved as a cluster:
#: rounding would dominate a correction that divides by their distance.
CLOSE = 1e-8
#: Groups that partial matrices are added up in before the last sum.
PARTS = 64


def on_grid(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The usable rows with their vector in ``grid`` as whole numbers."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    step = F.transform(vector, lambda c: F.least(F.lit(LARGEST), F.greatest(
        F.lit(-LARGEST), F.floor(c.cast("double") * STEPS))))
    return rows.where(F.col(vector).isNotNull() & usable).withColumn("grid", step)


def _added(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (dimension, part, numbers) with the numbers of equal ``keys`` added up."""
    def add(table: pa.Table) -> pa.Table:
        lists = table["numbers"].combine_chunks()
        total = lists.flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        return pa.table({"dimension": table["dimension"][:1], "part": table["part"][:1],
                         "numbers": pa.array([total], pa.list_(pa.float64()))})

    return rows.groupBy(*keys).applyInArrow(add, "dimension int, part int, numbers array<double>")


def _covariance(vectors: DataFrame, width: int, project) -> np.ndarray:
    """Mean product of each two columns of ``project(grid vectors)``, which is centred."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x, _ in blocks(batches, "grid"):
            centred = project(x)
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(width), pa.int32()),
                                          "part": pa.array([0] * width, pa.int32()),
                                          "numbers": pa.array(list(total), pa.list_(pa.float64()))})

    rows = (vectors.select("grid").mapInArrow(products, "dimension int, part int, numbers array<double>")
            .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(PARTS))))
    summed = _added(_added(rows, ["dimension", "part"]), ["dimension"])
    return np.array([r.numbers for r in summed.orderBy("dimension").collect()])


def _clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more neighbouring eigenvalues closer than ``gap``."""
    ends = np.flatnonzero(np.diff(values) > gap) + 1
    return [slice(a, b) for a, b in zip([0, *ends], [*ends, len(values)]) if b - a > 1]


def eigenvectors(a: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors in columns) of a symmetric matrix, largest first,
    to double precision."""
    size = np.abs(a).max() or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(rounds):
        r, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # else rounding would tilt vectors of close eigenvalues
        value = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(value, kind="stable")
        x, value, r, s = x[:, order], value[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        unsolved = max(CLOSE, 2 * (np.linalg.norm(s - np.diag(value)) + np.linalg.norm(a) * np.linalg.norm(r)))
        distance = value[None, :] - value[:, None]
        apart = np.abs(distance) > unsolved
        change = np.where(apart, (s + value[None, :] * r) / np.where(apart, distance, 1), r / 2)
        x = x + x @ change
        for near in _clusters(value, unsolved):
            # Inside a cluster only the span is known; solve for the vectors in it.
            middle = value[near].mean()
            inner = x[:, near].T @ (a @ x[:, near] - middle * x[:, near])
            x[:, near] = x[:, near] @ np.linalg.eigh((inner + inner.T) / 2)[1]
        if np.abs(change).max() < 1e-15:
            break
    x /= np.linalg.norm(x, axis=0)
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value, kind="stable")
    return value[order] * size, x[:, order]


@dataclass
class Whitening:
    """What a fit learns: ``count`` vectors, their sums, and the components."""

    count: int
    sums: list[int]
    variance: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors."""
        centred = _padded(x, len(self.sums)) - np.array([s / self.count for s in self.sums])
        scale = np.where(self.variance > 0, np.sqrt(np.maximum(self.variance, 0)), np.inf)
        return centred @ self.directions / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of ``count`` times each vector from the sums, exactly;
        None beyond 63 bits."""
        x = _padded(x, len(self.sums)).astype(np.int64)
        widest = self.count * (int(np.abs(x).max(initial=0)) + 1) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * widest**2 < 1 << 63 else object
        apart = x.astype(kind) * self.count - np.array(self.sums, dtype=kind)
        return [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(axis=1)]


def _padded(x: np.ndarray, width: int) -> np.ndarray:
    return x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1])))


def fit(grid: DataFrame, components: int = 4) -> Whitening | None:
    """Learn a whitening from the distinct vectors in ``grid``; None without rows."""
    vectors = stored(grid.select("grid").distinct(), "grid-vectors")
    count = vectors.count()
    if not count:
        return None
    sums = [int(r.total) for r in vectors.select(F.posexplode("grid").alias("dimension", "x")).groupBy("dimension")
            .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect()] or [0]
    mean = np.array([s / count for s in sums])
    width = len(sums)
    covariance = _covariance(vectors, width, lambda x: _padded(x, width) - mean) / count
    value, direction = eigenvectors(covariance)
    value = np.where(value > 1e-12 * max(value[0], 1e-300), value, 0)[:components]
    result = Whitening(count, sums, value, direction[:, :components], value / (np.trace(covariance) or 1))
    used = value > 0
    if used.any():
        measured = _covariance(vectors, len(value), result.project) / count
        result.identity_error = float(np.abs(measured - np.eye(len(value)))[np.ix_(used, used)].max())
    return result


def whiten(rows: DataFrame, id_column: str, vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row per usable vector and component: the id, component (from 1, by falling
    variance), n (vectors fitted), deviation, whitened, explained (share of the
    variance) and identity_error (how far whitened covariances are from 0 and 1)."""
    grid = on_grid(rows.select(F.col(id_column).alias("_row"), F.col(vector).alias("_vector")), "_vector")
    model = fit(grid, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x, _ in blocks(batches, "grid"):
            parts = len(model.variance)
            row = np.repeat(np.arange(len(x)), parts)
            deviations = pa.array(model.deviations(x), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, parts + 1), len(x)).astype(np.int32)),
                 pa.array(np.full(len(row), model.count)), deviations.take(pa.array(row)),
                 pa.array(model.project(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(row), model.identity_error))],
                names=["_row", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[id_column].dataType.simpleString()
    schema = (f"_row {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    source = grid.select("_row", "grid") if model else grid.select("_row", "grid").limit(0)
    return source.mapInArrow(apply, schema).withColumnRenamed("_row", id_column)
