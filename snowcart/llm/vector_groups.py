"""Groups of near-equal embeddings, found by random-hyperplane hashing.

The sign of a vector's product with a random plane is one bit; vectors at a small angle
mostly agree on it.  Each of several tables joins some bits into a bucket number, and
only vectors of one label that share a bucket in some table are compared, by their exact
cosine.  The number of bits follows the number of vectors and the number of tables
follows from the bits, so that a pair right at the threshold is missed with a
probability of ``MISSED`` at any size; closer pairs are safer still.

Copies are one vector with a count.  First only bucket numbers are shuffled; vectors
move to those buckets that they share.  A crowded bucket is cut into blocks and each
pair of blocks is one matrix product, in any number of tasks.  A product yields
how many links each vector has and which vectors belong together, not the pairs; a pair
that shares several buckets counts in the first of these tables only.

Vectors that are NULL, all zero or hold NULL or non-finite entries link with nothing, nor
do those without a label.  Shorter vectors count as filled up with zeros.  A group's
id is its smallest row id.  An empty table gives no rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.llm.components import components
from snowcart.llm.storage import stored
from snowcart.llm.vectors import blocks, matrix

#: Probability that a pair right at the threshold shares no bucket.
MISSED = 1e-4
#: Vectors in a block of a crowded bucket, on average.
BLOCK_VECTORS = 2048
#: Vectors of small buckets that are compared in one go, on average.
POOL_VECTORS = 256
#: Memory of the table of shared buckets when it is broadcast.
BROADCAST_BYTES = 32 << 20
_SEED = 20_011


@functools.lru_cache(maxsize=4)
def _planes(dimensions: int, count: int) -> np.ndarray:
    """Random planes in columns; more dimensions only add rows."""
    return np.random.default_rng(_SEED).integers(-512, 513, (dimensions, count)).astype(np.float64)


@dataclass(frozen=True)
class Hashing:
    """``tables`` bucket numbers of ``bits`` bits each."""

    bits: int
    tables: int

    @classmethod
    def for_vectors(cls, count: int, cosine: float) -> Hashing:
        """Few strangers per bucket, and enough tables for ``MISSED``."""
        bits = min(40, max(4, math.ceil(math.log2(max(count, 1))) + 2))
        agree = (1 - math.acos(cosine) / math.pi) ** bits
        return cls(bits, math.ceil(math.log(MISSED) / math.log(1 - agree)))

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each row of ``x`` in each table.

        Vectors and planes are rounded to whole numbers, so that products are exact
        and a vector gets the same buckets wherever it is hashed."""
        largest = np.abs(x).max(axis=1, initial=0, keepdims=True)
        whole = np.rint(x / np.where(largest > 0, largest, 1) * (1 << 20))
        above = (whole @ _planes(x.shape[1], self.bits * self.tables) > 0).reshape(len(x), self.tables, self.bits)
        return above @ (1 << np.arange(self.bits, dtype=np.int64))


def _with_key(rows: DataFrame) -> DataFrame:
    """``rows`` with ``key``: equal for copies under one label, NULL if nothing can link."""
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    able = F.col("label").isNotNull() & finite & F.exists("vector", lambda c: c != 0)
    return rows.withColumn("key", F.when(able, F.xxhash64("label", "vector")))


def _shared_buckets(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    """(key, places): the buckets that each vector shares with others, and into how
    many blocks each is cut."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x, _ in blocks(batches, "vector"):
            keys, first = np.unique(batch.column("key").to_numpy(), return_index=True)
            table = np.tile(np.arange(hashing.tables, dtype=np.int32), len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys, hashing.tables)), batch.column("label").take(pa.array(np.repeat(first, hashing.tables))),
                 pa.array(table), pa.array(hashing.buckets(x[first]).ravel())], names=["key", "label", "table", "bucket"])

    kind = vectors.schema["label"].dataType.simpleString()
    found = stored(vectors.select("key", "label", "vector")
                   .mapInArrow(hashed, f"key long, label {kind}, table int, bucket long")
                   .select("key", "table", F.xxhash64("label", "table", "bucket").alias("bucket")).distinct(), "buckets")
    crowded = (found.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
               .select("bucket", F.ceil(F.col("members") / BLOCK_VECTORS).alias("blocks")))
    return (found.join(crowded, "bucket").groupBy("key")
            .agg(F.collect_list(F.struct("table", "bucket", "blocks")).alias("places")))


def _linked(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each row and each column of a link matrix; -1 without links."""
    row, column = np.full(link.shape[0], -1), np.full(link.shape[1], -1)
    for start in np.flatnonzero(link.any(axis=1)):
        if row[start] >= 0:
            continue
        row[start] = start
        edge = np.array([start])
        while len(edge):
            across = np.flatnonzero(link[edge].any(axis=0) & (column < 0))
            column[across] = start
            edge = np.flatnonzero(link[:, across].any(axis=1) & (row < 0))
            row[edge] = start
    return row, column


def _compare(table: pa.Table, hashing: Hashing, cosine: float) -> pa.Table:
    """(key, root, links) of the vectors that link within one pair of blocks of a
    crowded bucket, or within each of some small buckets."""
    low, high, at = (table[c][0].as_py() for c in ("low", "high", "table"))
    keys, copies, bucket, block = (table[c].to_numpy() for c in ("key", "copies", "bucket", "block"))
    lists = table["vector"].combine_chunks()
    x, _ = matrix(lists, max(map(len, lists)))
    earlier = hashing.buckets(x)[:, :at] if at else None
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme entries finite
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
    link = (x[a] @ x[b].T >= cosine) & (bucket[a][:, None] == bucket[b][None, :])
    for t in range(at):
        link &= earlier[a, t][:, None] != earlier[b, t][None, :]
    if low == high:
        np.fill_diagonal(link, False)
    links = np.concatenate([link @ copies[b], np.zeros(0, np.int64) if low == high else copies[a] @ link])
    if low == high:
        np.fill_diagonal(link, link.any(axis=1))  # a vector's row and column are one
        group, ids = _linked(link)[0], keys[a]
    else:
        group, ids = np.concatenate(_linked(link)), np.concatenate([keys[a], keys[b]])
    some = group >= 0
    return pa.table({"key": ids[some], "root": keys[a][group[some]], "links": links[some]})


def _links(marked: DataFrame, places: DataFrame, hashing: Hashing, cosine: float) -> DataFrame:
    """(key, root, links) from every pair of blocks of every shared bucket."""
    rows, shared = places.agg(F.count(F.lit(1)), F.sum(F.size("places"))).first()
    size = rows * 64 + (shared or 0) * 24
    pools = 1 + (shared or 0) // (POOL_VECTORS * hashing.tables)
    once = (marked.join(F.broadcast(places) if size <= BROADCAST_BYTES else places, "key")
            .where(F.col("id").eqNullSafe(F.col("lowest"))).dropDuplicates(["key"]))
    dealt = (once.select("key", "copies", "vector", F.explode("places").alias("p"))
             .select("key", "copies", "vector", "p.table", "p.bucket", "p.blocks")
             .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"),
                           "pool": F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(pools)))})
             .drop("other"))
    return dealt.groupBy("table", "blocks", "pool", "low", "high").applyInArrow(
        lambda table: _compare(table, hashing, cosine), "key long, root long, links long")


def similar_vectors(rows: DataFrame, id_column: str, vector: str = "embedding", label: str = "label",
                    cosine: float = 0.98) -> DataFrame:
    """(id, n_links, component_id) of every row: how many other rows of its label have
    a cosine of at least ``cosine`` to it, and the smallest id that links lead to."""
    marked = _with_key(rows.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")))
    keys = stored(marked.select("id", "label", "key"), "vector-keys")
    sets = stored(keys.where("key IS NOT NULL").groupBy("key", "label")
                  .agg(F.min("id").alias("lowest"), F.count(F.lit(1)).alias("copies")), "vector-sets")
    largest = sets.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    hashing = Hashing.for_vectors(largest, cosine)
    marked = marked.where("key IS NOT NULL")
    places = stored(_shared_buckets(marked, hashing).join(sets.drop("label"), "key"), "places")
    links = stored(_links(marked, places, hashing, cosine), "vector-links")
    roots = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    groups = (sets.join(roots.withColumnRenamed("node", "key"), "key", "left")
              .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    named = groups.join(groups.groupBy("root").agg(F.min("lowest").alias("component_id")), "root").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = keys.where("key IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (keys.join(named, "key").select("id", "n_links", "component_id").unionByName(alone)
            .withColumnRenamed("id", id_column))
