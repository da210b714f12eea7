"""Mixing sources to target weights by drawing fixed-length token blocks.

The words of each source form one long stream that is cut into blocks of a
fixed length.  A source's target says how many blocks the mix takes from it.
Each draw falls into a random output shard, so the source counts of a shard are
a multinomial draw with the target weights, while every source's total is
exact.  The i-th draw of a source maps to a block through a pseudorandom
permutation of its block indices, and draws meet blocks in a join on that index.

A source is never taken more than ``MAX_EPOCHS`` times: what its weight asks
for beyond that goes to the other sources.  Only sizes and positions are
shuffled; texts are read again for the words that were drawn.

NULL texts hold no words and are never drawn; a NULL source is a source of its
own, ordered last.  Repeated rows are drawn like any others.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.llm.storage import stored, with_others_packed

BLOCK_WORDS = 512
SHARD_BLOCKS = 8192
MAX_EPOCHS = 2

#: Stretches per source whose positions are summed separately.
SEGMENTS = 1024
#: Draws generated from one row.
DRAWS_PER_ROW = 10_000
#: Primes above any number of blocks, hence coprime to it: i -> (p * i + c) mod n
#: visits every index below n once.
MULTIPLIERS = [9709413413501, 13181011350439, 13291304156237, 15104290963609]

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Words to take from each source: ``share`` times all words, split by weight.

    ``sizes`` has (source, source_size).  Sources take the weights in code point
    order, NULL last, starting again when they run out.  A target stops at
    ``MAX_EPOCHS`` times its source's size and the rest is split again by weight
    until none is above.  The common level of the open sources is the largest
    found while closing sources in the order in which they fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    full = F.col("source_size").cast("double") * MAX_EPOCHS
    filling = Window.orderBy("_fills_at", "source_no")
    everything = Window.partitionBy()
    return (sizes.withColumn("source_no", number).withColumn("weight", weight)
            .withColumn("_full", full).withColumn("_fills_at", F.col("_full") / F.col("weight"))
            .withColumn("_closed", F.coalesce(F.sum("_full").over(
                filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_all", F.sum("source_size").over(everything) * share)
            .withColumn("_level", F.max((F.col("_all") - F.col("_closed")) / F.col("_open")).over(everything))
            .withColumn("target", F.least("_full", F.col("weight") * F.col("_level")))
            .select("source", "source_no", "source_size", "weight", "target"))


def place_documents(docs: DataFrame, weights: Sequence[float], share: float) -> tuple[DataFrame, DataFrame]:
    """(documents with their place in their source's stream, targets per source).

    ``docs`` has doc_id, text and source.  Places come from sums per segment and
    sums over the segments, so a source with most rows is no single task."""
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"),
                               F.xxhash64("text").alias("text_key")), "mix-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share), "mix-targets")
    rows = (sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_segment", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SEGMENTS)))
            .drop("_source", "weight"))
    before = Window.partitionBy("source_no").orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (rows.groupBy("source_no", "_segment").agg(F.sum("size").alias("_words"))
                .withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0))).drop("_words"))
    inside = (Window.partitionBy("source_no", "_segment").orderBy("doc_id", "text_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(segments, ["source_no", "_segment"])
              .withColumn("start", F.col("_start") + F.col("_inside"))
              .drop("_segment", "_start", "_inside"))
    return stored(placed, "mix-places"), targets


def block_pieces(placed: DataFrame) -> DataFrame:
    """The part of each document in each block of its source."""
    block = F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")))
    lower = F.greatest("start", F.col("block") * BLOCK_WORDS)
    upper = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return (placed.where("size > 0").select("source_no", "start", "size", "doc_id", "text_key", block.alias("block"))
            .withColumn("at", lower - F.col("block") * BLOCK_WORDS)
            .withColumn("first_word", lower - F.col("start")).withColumn("words", upper - lower))


def draw_blocks(targets: DataFrame, seed: int = 0) -> DataFrame:
    """One row per draw: source_no, epoch, draw, shard, block, words to take from it.

    A whole pass over a source takes every block; the last, partial one takes
    the first draws of its permutation and trims the final block.  A source's
    short last block comes after all full ones, so totals are exact."""
    shards = F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / (BLOCK_WORDS * SHARD_BLOCKS)))
    wanted = F.round("target").cast("long") - F.col("epoch") * F.col("source_size")
    passes = (targets.withColumn("shards", shards)
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))))
              .withColumn("wanted", F.least(wanted, "source_size")).where("wanted > 0")
              .withColumn("draws", F.expr(f"(wanted + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"))
              .withColumn("full", F.expr(f"source_size div {BLOCK_WORDS}")))
    runs = (passes.withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(draws - 1) div {DRAWS_PER_ROW}"))))
            .repartition("source_no", "epoch", "run"))
    first = F.col("run") * DRAWS_PER_ROW
    draws = runs.withColumn("draw", F.explode(F.sequence(first, F.least(first + DRAWS_PER_ROW, "draws") - 1)))
    factor = F.element_at(F.array(*[F.lit(p) for p in MULTIPLIERS]),
                          (F.pmod(F.xxhash64(F.lit(seed), "source_no", "epoch"), F.lit(len(MULTIPLIERS))) + 1).cast("int"))
    moved = F.pmod(F.xxhash64("epoch", F.lit(seed), "source_no"), F.lit(1 << 40))
    index = (factor.cast("decimal(15,0)") * F.col("draw").cast("decimal(15,0)") + moved) % F.greatest("full", F.lit(1))
    return draws.select(
        "source_no", "epoch", "draw",
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "epoch", "draw"), F.col("shards")).alias("shard"),
        F.when(F.col("draw") < F.col("full"), index.cast("long")).otherwise(F.col("full")).alias("block"),
        F.least(F.lit(BLOCK_WORDS), F.col("wanted") - F.col("draw") * BLOCK_WORDS).alias("take"))


def mix_sources(placed: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: which words of which document each draw holds.

    Columns: shard, source_no, epoch, draw, block, doc_id, text_key, start (the
    document's place in its source), size, first_word, words."""
    held = F.least(F.col("at") + F.col("words"), F.col("take").cast("long")) - F.col("at")
    return (draw_blocks(targets, seed).join(block_pieces(placed), ["source_no", "block"])
            .withColumn("words", held).where("words > 0").drop("at", "take"))


def taken_words(placed: DataFrame, mix: DataFrame) -> DataFrame:
    """Every placed document with ``taken``, the words that the mix holds of it, repeats counted."""
    taken = mix.groupBy("source_no", F.col("start").alias("_start")).agg(F.sum("words").alias("taken"))
    own = F.when(F.col("size") > 0, F.col("start"))  # documents without words share their place with the next one
    return (placed.withColumn("_start", own).join(taken, ["source_no", "_start"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0))).drop("_start"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float, seed: int = 0) -> DataFrame:
    """``docs`` as the mix holds them: one row per document and pass over its
    source, with the text cut to the drawn words (their spacing kept) and
    ``n_chars``, where present, following it."""
    return with_others_packed(docs, ("doc_id", "text", "source", "n_chars"),
                              lambda rows: _mixed(rows, weights, share, seed))


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, seed: int) -> DataFrame:
    placed, targets = place_documents(docs, weights, share)
    parts = (mix_sources(placed, targets, seed).groupBy("source_no", "start", "epoch", "doc_id", "text_key", "size")
             .agg(F.sum("words").alias("_taken"),
                  F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_parts"))
             .join(targets.select("source_no", F.col("source").alias("_source")), "source_no")
             .select("_source", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_parts",
                     (F.col("_taken") == F.col("size")).alias("_whole")))
    texts = docs.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key", "source"])
    # Each item is a word with the white space before it.
    spaced = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(
        F.col("_words"), (p["first_word"] + 1).cast("int"), p["words"].cast("int")))), "")
    same = texts["doc_id"].eqNullSafe(F.col("_id")) & texts["source"].eqNullSafe(F.col("_source"))
    joined = (texts.join(parts, same & (texts["_text_key"] == F.col("_key")))
              .withColumn("_words", F.when(~F.col("_whole"), spaced))
              .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
