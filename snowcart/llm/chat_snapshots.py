"""Chat formatting for logs that save a conversation anew after every turn.

Such a log holds each conversation many times, each snapshot a little longer.
Every turn gets a hash of all turns up to and including it, and a conversation
whose last such hash is an inner one of another conversation is a prefix of it:
an anti-join drops those, and one of several equal ones stays.  What is left is
rendered with a role header per turn.

The running hash is a bitwise sum of hashes of (position, role, text), so it is
computed in stretches of ``PART_TURNS`` turns that are then combined, and a
conversation of any length is no single task.  Longer conversations are rendered
in parts of that many turns.

Turns go by ``turn`` (NULL last), then role and text, and count from their
position, so gaps in the numbering don't matter.  Exactly repeated rows count
once.  Rows with a NULL conv_id form one conversation.  NULL texts render as
empty ones, a NULL role as "unknown".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.llm.storage import stored
from snowcart.operators.numbering import number_rows
from snowcart.settings import new_work_dir

PART_TURNS = 1024


def _same_conversation(a: DataFrame, b: DataFrame) -> Column:
    return a["conv_id"].eqNullSafe(b["_conv"])


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The distinct turns with ``position`` (from 0), ``part`` and ``prefix``, the
    hash of the conversation up to each turn."""
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("role").asc(), F.col("text").asc()]
    numbered = number_rows(rows, order, "_row", new_work_dir(turns.sparkSession, "chat-order"), id_type="long")
    starts = numbered.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_row").alias("_first"))
    placed = stored(numbered.join(starts, _same_conversation(numbered, starts))
                    .withColumn("position", F.col("_row") - F.col("_first"))
                    .withColumn("part", F.expr(f"position div {PART_TURNS}"))
                    .withColumn("_hash", F.xxhash64("position", F.col("role").isNull(), "role", F.col("text").isNull(), "text"))
                    .select("conv_id", "role", "text", "position", "part", "_hash"), "chat-turns")
    before = Window.partitionBy("_conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"))
             .agg(F.bit_xor("_hash").alias("_sum"))
             .withColumn("_before", F.coalesce(F.bit_xor("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy("conv_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(parts, _same_conversation(placed, parts) & (placed["part"] == parts["_part"]))
            .withColumn("prefix", F.bit_xor("_hash").over(inside).bitwiseXOR(F.col("_before")))
            .drop("_conv", "_part", "_before", "_hash"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv_id, turns, copies) of the conversations that continue in no other;
    of equal ones the smallest id stays and ``copies`` counts them."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("last"))
    whole = (last.groupBy(F.col("last.position").alias("position"), F.col("last.prefix").alias("prefix"))
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    ends = last.select(F.col("conv_id").alias("_conv"), F.col("last.position").alias("_end"))
    inner = (prefixes.join(ends, _same_conversation(prefixes, ends)).where("position < _end")
             .select("position", "prefix").distinct())
    return whole.join(inner, ["position", "prefix"], "left_anti").select(
        "conv_id", (F.col("position") + 1).alias("turns"), "copies")


def rendered_turn() -> Column:
    """One turn with its role header.  Header marks inside a text are broken up,
    so that no text can pose as another turn."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, part (0 but for very long conversations), turns and copies of the
    conversation, and the rendered text of every maximal conversation."""
    prefixes = stored(turn_prefixes(turns), "chat-prefixes")
    kept = maximal_conversations(prefixes).withColumnRenamed("conv_id", "_conv")
    lines = F.sort_array(F.collect_list(F.struct("position", rendered_turn().alias("line"))))
    return (prefixes.join(kept, _same_conversation(prefixes, kept))
            .groupBy("conv_id", "part", "turns", "copies").agg(lines.alias("_lines"))
            .withColumn("text", F.array_join("_lines.line", "")).drop("_lines"))
