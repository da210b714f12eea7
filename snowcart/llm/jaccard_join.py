"""Groups of near-equal documents: an exact n-gram Jaccard self-join.

Every document is its set of word n-grams, a row of a sparse matrix whose
columns are n-grams.  Two documents link when their sets' intersection is at
least ``percent`` of their union.  The overlap of two documents is an entry of
the matrix times its transpose, and that product is computed in dense blocks,
but only where size bounds leave a chance of a link:

1. Equal sets become one row with a count.
2. A set of size s links only with sets that hold at least percent * s of its
   n-grams.  A row whose n-grams occur in no other set too often can't, and
   goes.  A quarter of the columns settles this for most rows, then all of them.
3. Linked rows share at least one of their rarest n-grams, so rows that share
   none of those, directly or through others, fall into separate clusters.
4. Each cluster's rows are dealt over blocks of bounded size; each pair of
   blocks is one product, in which pairs of too different sizes are skipped.
   It yields the links' components, not every pair.

Only hashes of n-grams are kept; unequal ones collide with a probability of
about 2**-64.  A text with fewer words than an n-gram counts as one n-gram.
Texts without words (NULL ones too) have no set and link with nothing, each
staying alone.  Rows that share a doc_id get the same ids when their texts are
equal.  The id of a component is its smallest doc_id; NULL if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.llm.components import components
from snowcart.llm.storage import stored, with_others_packed
from snowcart.llm.words import FOLDED, mix, small_batches, split_words, window_hashes

#: N-grams in a block of the matrix, on average.
BLOCK_NGRAMS = 400_000
#: Rows and columns multiplied at a time.
SLAB_ROWS, SLAB_COLUMNS = 512, 4096
#: Memory of the survivors' table when it is broadcast.
BROADCAST_BYTES = 32 << 20


def _sets(batch: pa.RecordBatch, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, n-gram hash) of each distinct n-gram, ordered by both."""
    words = split_words(batch.column(batch.schema.get_field_index(column)), FOLDED)
    counts, grams = words.counts, window_hashes(words.hashes, size)
    at = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    inside = np.arange(len(at)) - np.searchsorted(at, at) + words.first[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([window_hashes(words.hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0]
                      for i in short], dtype=np.uint64)
    text, gram = np.concatenate([at, short]), np.concatenate([grams[inside], whole])
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
    return text[new], gram[new]


def _set_ids(text: np.ndarray, gram: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(id of each text's set, size of it); the id of an empty set is 0."""
    first = np.searchsorted(text, np.arange(rows + 1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(gram ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64), np.diff(first)


def with_set_id(docs: DataFrame, size: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with ``set_id`` and ``n_shingles`` (columns of those names are replaced)."""
    kept = docs.drop("set_id", "n_shingles")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            ids, sizes = _set_ids(*_sets(batch, text, size), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids), pa.array(sizes.astype(np.int64))],
                                             names=[*batch.schema.names, "set_id", "n_shingles"])

    schema = T.StructType([*kept.schema.fields, T.StructField("set_id", T.LongType()),
                           T.StructField("n_shingles", T.LongType())])
    return kept.mapInArrow(add, schema)


def _allowed(percent: int) -> F.Column:
    """N-grams of a set that a linked set may lack."""
    return F.expr(f"n_shingles - (n_shingles * {percent} + 99) div 100")


def _ngrams(docs: DataFrame, size: int, share: int, text: str = "text") -> DataFrame:
    """(set_id, n_shingles, ngrams) with one in ``share`` of all n-grams; sets
    that repeat within a batch come once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text):
            at, gram = _sets(batch, text, size)
            ids, sizes = _set_ids(at, gram, batch.num_rows)
            _, once = np.unique(ids, return_index=True)
            once = once[sizes[once] > 0]
            wanted = np.zeros(len(ids), dtype=bool)
            wanted[once] = True
            keep = wanted[at] & (gram % np.uint64(share) == 0)
            ends = np.cumsum(np.bincount(at[keep], minlength=len(ids))[wanted])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(gram[keep].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[wanted]), pa.array(sizes[wanted].astype(np.int64)), lists],
                                             names=["set_id", "n_shingles", "ngrams"])

    return docs.select(text).mapInArrow(rows, "set_id long, n_shingles long, ngrams array<long>")


def _exploded(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "n_shingles", F.explode("ngrams").alias("ngram"))


def _with_partners(ngrams: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``sets`` of which other sets share enough: those whose own n-grams,
    found nowhere else, are no more than a linked set may lack."""
    alone = (ngrams.groupBy("ngram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("_last"))
             .where("set_id = _last").groupBy("set_id").agg(F.count(F.lit(1)).alias("_alone")))
    return (sets.join(alone, "set_id", "left").where(F.coalesce("_alone", F.lit(0)) <= _allowed(percent))
            .select(*sets.columns))


def _clusters(ngrams: DataFrame, percent: int) -> DataFrame:
    """(set_id, cluster): linked sets always share a cluster."""
    common = ngrams.groupBy("ngram").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    shared = (ngrams.join(common, "ngram").groupBy("set_id", "n_shingles")
              .agg(F.sort_array(F.collect_list(F.struct("found", "ngram"))).alias("shared")))
    # N-grams of one set alone are the rarest, so they come first in each set's order.
    rare = _allowed(percent) + 1 - (F.col("n_shingles") - F.size("shared"))
    rarest = (shared.where(rare > 0)
              .select("set_id", F.explode(F.slice("shared", F.lit(1), rare.cast("int"))).alias("x"))
              .select("set_id", "x.ngram"))
    hubs = rarest.groupBy("ngram").agg(F.min("set_id").alias("hub"))
    links = rarest.join(hubs, "ngram").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return components(links).withColumnsRenamed({"node": "set_id", "root": "cluster"})


def _overlaps(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Overlap counts of ``a`` x ``b``, both ordered by size, summed over column
    blocks: (first row of a, first row of b, counts) per slab, leaving out rows
    of b whose size rules a link out."""
    names, column, found = np.unique(np.concatenate([*a, *b]), return_inverse=True, return_counts=True)
    number = np.where(found > 1, np.cumsum(found > 1) - 1, -1)  # an n-gram with one entry adds nothing
    width = int((found > 1).sum())
    rows = np.split(number[column], np.cumsum([len(x) for x in [*a, *b]])[:-1])
    size_b = np.array([len(x) for x in b])

    def dense(part: list[np.ndarray], start: int) -> np.ndarray:
        row, col = np.repeat(np.arange(len(part)), [len(x) for x in part]), np.concatenate(part) - start
        inside = (col >= 0) & (col < SLAB_COLUMNS) & (col + start >= 0)
        block = np.zeros((len(part), min(SLAB_COLUMNS, width - start)), dtype=np.float32)
        block[row[inside], col[inside]] = 1
        return block

    for at in range(0, len(a), SLAB_ROWS):
        sizes = [len(x) for x in a[at:at + SLAB_ROWS]]
        first = int(np.searchsorted(size_b * 100, sizes[0] * percent, "left"))
        last = int(np.searchsorted(size_b * percent, sizes[-1] * 100, "right"))
        if first < last:
            left, right = rows[at:min(at + SLAB_ROWS, len(a))], rows[len(a) + first:len(a) + last]
            counts = np.zeros((len(left), last - first), dtype=np.float32)
            for start in range(0, width, SLAB_COLUMNS):
                counts += dense(left, start) @ dense(right, start).T
            yield at, first, counts


def multiply(a: list[np.ndarray], b: list[np.ndarray] | None, weight_a: np.ndarray, weight_b: np.ndarray | None,
             percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(label, documents linked to) of every row of ``a`` and then of ``b``.

    Rows that links connect share a label, the smallest row number among them.
    Without ``b`` the rows of ``a`` are compared with each other."""
    alone = b is None
    other, offset = (a, 0) if alone else (b, len(a))
    weights = weight_a if alone else np.concatenate([weight_a, weight_b])
    label, linked, slabs = np.arange(len(weights)), np.zeros(len(weights), dtype=np.int64), []
    for at, first, counts in _overlaps(a, other, percent):
        n, m = counts.shape
        size_a, size_b = (np.array([len(x) for x in s]) for s in (a[at:at + n], other[first:first + m]))
        link = (100 + percent) * counts.astype(np.int64) >= percent * (size_a[:, None] + size_b[None, :])
        if alone:
            link[np.arange(at, at + n)[:, None] == np.arange(first, first + m)[None, :]] = False
        linked[at:at + n] += link @ weights[offset + first:offset + first + m]
        if not alone:
            linked[offset + first:offset + first + m] += weights[at:at + n] @ link
        slabs.append((slice(at, at + n), slice(offset + first, offset + first + m), link))
    changed = True
    while changed:
        before = label.copy()
        for x, y, link in slabs:
            label[x] = np.minimum(label[x], np.where(link, label[y][None, :], len(label)).min(axis=1))
            label[y] = np.minimum(label[y], np.where(link, label[x][:, None], len(label)).min(axis=0))
        changed = bool((before != label).any())
    return label, linked


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, root, linked) of the sets that link with others.

    ``sets``: set_id, cluster, copies, ngrams.  Clusters are cut into blocks at
    random and each pair of a cluster's blocks is multiplied in a task."""
    blocks = sets.groupBy("cluster").agg(F.greatest(
        F.ceil(F.sum(F.size("ngrams")) / BLOCK_NGRAMS), F.ceil(F.count(F.lit(1)) / (4 * SLAB_ROWS))).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    dealt = (sets.join(blocks, "cluster").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "set_id", "copies", "ngrams"))

    def product(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        ids, copies, block = (table[c].to_numpy() for c in ("set_id", "copies", "block"))
        rows = [np.asarray(x) for c in table["ngrams"].chunks for x in np.split(
            c.values.to_numpy()[c.offsets[0].as_py():c.offsets[-1].as_py()],
            c.offsets.to_numpy()[1:-1] - c.offsets[0].as_py())]
        size = np.array([len(x) for x in rows])
        a, b = (np.flatnonzero(block == x) for x in (low, high))
        a, b = a[np.argsort(size[a], kind="stable")], b[np.argsort(size[b], kind="stable")]
        order = a if low == high else np.concatenate([a, b])
        if not len(a) or not len(b):
            return pa.table({"set_id": ids[:0], "root": ids[:0], "linked": copies[:0]})
        label, linked = multiply([rows[i] for i in a], None if low == high else [rows[i] for i in b],
                                 copies[a], None if low == high else copies[b], percent)
        some = linked > 0
        return pa.table({"set_id": ids[order][some], "root": ids[order][label[some]], "linked": linked[some]})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(product, "set_id long, root long, linked long")


def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, set_id, n_shingles, component_id, n_links) of every document.

    ``docs`` has doc_id and text.  n_links counts the other documents that a
    document links with, equal ones included."""
    rows = stored(with_set_id(docs.select("doc_id", "text"), size).drop("text"), "set-ids")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_id", "n_shingles")
                  .agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies")), "sets")
    able = sets.where(f"(n_shingles * 100) div {percent} > n_shingles").select("set_id", "n_shingles", "copies")
    screened = stored(_with_partners(_exploded(_ngrams(docs, size, 4)), able, percent), "screened-sets")
    named = F.broadcast(screened) if screened.count() * 48 <= BROADCAST_BYTES else screened
    full = stored(_ngrams(docs, size, 1).join(named.select("set_id", "copies"), "set_id")
                  .dropDuplicates(["set_id"]), "set-rows")
    close = stored(_with_partners(_exploded(full), full, percent), "close-sets")
    clusters = _clusters(_exploded(close), percent)
    links = stored(_linked_sets(close.join(clusters, "set_id"), percent), "set-links")
    roots = components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
    grouped = (sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").join(counts, "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    ids = grouped.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(ids, "root").select("set_id", "component_id", (
        F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "set_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def keep_one_per_group(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    doc_id.  Documents without words all stay."""
    return with_others_packed(docs, ("doc_id", "text"), lambda rows: _one_per_group(rows, size, percent))


def _one_per_group(docs: DataFrame, size: int, percent: int) -> DataFrame:
    groups = similar_groups(docs, size, percent)
    chosen = groups.where("n_shingles > 0 AND doc_id <=> component_id").select("set_id", F.col("doc_id").alias("_id")).distinct()
    marked = with_set_id(docs, size)
    kept = (marked.where("n_shingles > 0").join(chosen.withColumnRenamed("set_id", "_set"), (
        F.col("set_id") == F.col("_set")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["set_id", "doc_id"]))
    return kept.unionByName(marked.where("n_shingles = 0")).select(*docs.columns)
