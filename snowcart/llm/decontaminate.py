"""Benchmark decontamination: find training text that repeats test items.

Both sides are normalised to lower-case words.  Every run of ``WINDOW`` words
of a test item (a whole item, where it is shorter) goes, as a hash, into
a broadcast table, and every window of every training document is looked up in
it.  The words at each hit are then compared with the item's own.

The table's size is measured first; a larger set of windows is dealt over
several passes whose tables each stay below ``BROADCAST_BYTES``.

NULL and empty texts have no words and no hits.  Items with a NULL id still
mark words, but can't be listed.  Repeated rows each get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.llm.storage import stored, with_others_packed

WINDOW = 10
BROADCAST_BYTES = 48 << 20
#: Memory of one hash in a broadcast table.
HASH_BYTES = 48
#: Words of a document handled in one row, so that a row's windows stay small.
CHUNK_WORDS = 2048

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: str) -> Column:
    """Words of letters and digits (any non-ASCII character counts as one), A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, length): every window of every item, once per item."""
    words = benchmark.select("item_id", normalised_words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    return (words.withColumn("length", length)
            .select("item_id", "length", F.explode(F.transform(
                F.sequence(F.lit(1), F.size("words") - length + 1),
                lambda i: F.array_join(F.slice("words", i, F.col("length")), " "))).alias("window"))
            .distinct())


def _document_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, position, hash) of every window of ``length`` words."""
    chunks = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), normalised_words("text").alias("words"))
              .where(F.size("words") >= length)
              .select("doc_id", "text_key", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.expr(f"(size(words) - {length}) div {CHUNK_WORDS}")),
                  lambda c: F.slice("words", c * CHUNK_WORDS + 1, CHUNK_WORDS + length - 1)))
                  .alias("chunk", "words")))
    return (chunks.select("doc_id", "text_key", "chunk", F.posexplode(F.transform(
                F.sequence(F.lit(1), F.size("words") - (length - 1)),
                lambda i: F.xxhash64(F.slice("words", i, length)))).alias("position", "hash"))
            .select("doc_id", "text_key", (F.col("chunk") * CHUNK_WORDS + F.col("position")).alias("position"), "hash"))


def _small(df: DataFrame, row_bytes: int) -> DataFrame:
    """A broadcast hint for a stored table of at most ``BROADCAST_BYTES``."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def find_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) repeat a window: doc_id, text_key,
    position, length, window.  ``windows`` comes from ``item_windows``.

    Hashes find the candidates; the words at each candidate position are then
    compared with the window itself."""
    hashed = stored(windows.select("length", F.xxhash64(F.split("window", " ")).alias("hash")).distinct(), "test-hashes")
    candidates = None
    for length, count in hashed.groupBy("length").count().orderBy("length").collect():  # at most WINDOW rows
        passes = 1 + count * HASH_BYTES // BROADCAST_BYTES
        for i in range(passes):
            part = hashed.where((F.col("length") == length) & (F.pmod("hash", F.lit(passes)) == i)).select("hash")
            found = (_document_windows(docs, length).join(F.broadcast(part), "hash")
                     .select("doc_id", "text_key", "position", F.lit(length).alias("length")))
            candidates = found if candidates is None else candidates.unionByName(found)
    if candidates is None:  # no item has a word
        return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lit(0).alias("position"),
                           F.lit(0).alias("length"), F.lit("").alias("window")).where(F.lit(False))
    spots = stored(candidates.distinct().groupBy("doc_id", "text_key")
                   .agg(F.collect_list(F.struct("position", "length")).alias("spots")), "candidate-hits")
    named = _small(spots.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}), 2048)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = texts["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    there = (texts.join(named, same).select("doc_id", "text_key", "spots", normalised_words("text").alias("words"))
             .select("doc_id", "text_key", F.explode(F.transform("spots", lambda s: F.struct(
                 s["position"].alias("position"), s["length"].alias("length"),
                 F.array_join(F.slice("words", s["position"] + 1, s["length"]), " ").alias("window")))).alias("spot"))
             .select("doc_id", "text_key", "spot.*"))
    return there.join(windows.select("window").distinct(), "window", "left_semi").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated text: doc_id, text_key, n_hit (words inside hits),
    item_ids (sorted as strings)."""
    windows = stored(item_windows(benchmark), "item-windows")
    hits = stored(find_hits(docs, windows), "hits")
    earlier = (Window.partitionBy("doc_id", "text_key").orderBy("position", "length")
               .rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("position") + F.col("length")
    new = F.greatest(F.lit(0), end - F.greatest(F.col("position"), F.coalesce(F.max(end).over(earlier), F.lit(0))))
    words = hits.withColumn("new", new).groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit"))
    items = (hits.select("doc_id", "text_key", "window").distinct()
             .join(windows.select("item_id", "window"), "window")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (words.join(items, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .drop("_id", "_key"))


def _beside(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), how)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document's doc_id, n_words, n_hit and item_ids (empty where clean)."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text_key"),
                       F.size(normalised_words("text")).cast("long").alias("n_words"))
    found = contamination(docs, benchmark).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    return (rows.join(found, rows["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat any window of a test item."""
    found = contamination(docs.select("doc_id", "text"), benchmark).select("doc_id", "text_key")
    return with_others_packed(docs, ("doc_id", "text"), lambda rows: _beside(rows, found, "left_anti"))
