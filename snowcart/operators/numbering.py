"""Gapless surrogate keys and global ranks without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  Here the rows are range-partitioned on the ordering instead: each task
sorts one key range, records its partition index and each row's position in it,
and writes the result to shared storage (range bounds are sampled, so the
partitioning must be pinned before positions are read).  Counting rows per
partition gives one small row per partition; their running totals are the
offsets that turn local positions into global ids.  Everything stays in the JVM
and the only shuffle is the range partitioning itself.

Ranks are taken inside each range.  A salt column spreads equal values over
several ranges, so one measure value that holds a third of all rows doesn't land
in one task; the rank of a value that continues from the range before is carried
over from one small row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Inputs with a known count up to this many rows are numbered in one sorted
# task: cheaper than sampling range bounds, and bounded by the check.
SINGLE_TASK_ROWS = 1_000_000

_PART = "_nr_part"
_POS = "_nr_pos"
_SALT = "_nr_salt"


def _pinned_positions(df: DataFrame, order: Sequence[Column], scratch_dir: str,
                      split_ties: bool, keep: Sequence[str] | None = None) -> DataFrame:
    keys, kept = list(order), list(keep or df.columns)
    if split_ties:
        # rand with a fixed seed is reproducible per input partition, so the
        # sampling pass and the shuffle pass see the same salt.
        df = df.withColumn(_SALT, F.rand(17))
        keys.append(F.col(_SALT).asc())
    pid = F.spark_partition_id()
    staged = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, pid)
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("long"), 33))
              .select(*kept, _PART, _POS))
    staged.write.mode("overwrite").parquet(scratch_dir)
    return df.sparkSession.read.parquet(scratch_dir)


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str, scratch_dir: str,
                *, id_type: str = "int", split_ties: bool = False, rows: int | None = None,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order``.

    ``order`` holds sort expressions (``F.col(c).asc()`` is NULLs first,
    ``desc_nulls_last()`` for the reverse).  Rows equal on the whole ordering
    get consecutive ids in no fixed order; ``split_ties`` adds a salt so a huge
    group of equal rows is spread over several tasks.  ``scratch_dir`` is a
    folder on shared storage that this call may overwrite.  ``rows``, when the
    caller knows the row count, lets a small input skip the range sampling.
    ``keep`` names the columns to return (all by default): columns that only order
    the rows needn't be stored with their positions.
    """
    order = [F.col(c).asc() if isinstance(c, str) else c for c in order]
    if rows is not None and rows <= SINGLE_TASK_ROWS:
        ordered = df.repartition(1).sortWithinPartitions(*order)
        return (ordered.withColumn(id_col, (F.monotonically_increasing_id() + 1).cast(id_type))
                .select(*(keep or df.columns), id_col))
    pinned = _pinned_positions(df, order, scratch_dir, split_ties, keep)
    # One row per non-empty partition: bounded by the partition count, not the data.
    sizes = dict((r[0], r[1]) for r in pinned.groupBy(_PART).count().collect())
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), F.col(_PART) + 1)
    return (pinned.withColumn(id_col, (offset + F.col(_POS) + 1).cast(id_type))
            .drop(_PART, _POS))


def rank_desc(df: DataFrame, measure: str, rank_col: str, scratch_dir: str,
              *, rows: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly larger ``measure``.

    Ties share a rank and leave gaps; NULL measures rank after all others,
    tied with each other.  ``rows``, when known and small, allows one task.
    """
    if rows is not None and rows <= SINGLE_TASK_ROWS:
        return df.withColumn(rank_col, F.rank().over(
            Window.orderBy(F.col(measure).desc_nulls_last())).cast("int"))
    order = F.col(measure).desc_nulls_last()
    pinned = _pinned_positions(df, [order], scratch_dir, split_ties=True)
    before, first_rank = _range_ranks(pinned, measure)
    part = F.col(_PART) + 1
    inside = F.rank().over(Window.partitionBy(_PART).orderBy(order))
    rank = F.when(inside == 1, F.element_at(F.lit(first_rank).cast("array<bigint>"), part)).otherwise(
        F.element_at(F.lit(before).cast("array<bigint>"), part) + inside)
    return pinned.withColumn(rank_col, rank.cast("int")).drop(_PART, _POS)


def _range_ranks(pinned: DataFrame, measure: str) -> tuple[list[int], list[int]]:
    """Per range: the rows in earlier ranges, and the rank of its first value,
    which may have begun in an earlier range.  One small row per range is collected."""
    values = pinned.groupBy(_PART, measure).agg(F.min(_POS).alias("at"), F.count(F.lit(1)).alias("n"))
    value = F.struct("at", F.col(measure).alias("value"))
    ranges = values.groupBy(_PART).agg(F.sum("n").alias("n"), F.min(value).alias("first"), F.max(value).alias("last"))
    continued = F.col("first.value").eqNullSafe(F.lag("last.value").over(Window.orderBy(_PART)))
    rows = ranges.select(_PART, "n", F.col("last.at").alias("last_at"), continued.alias("continued")).collect()
    by_part = {r[_PART]: r for r in rows}
    before, first_rank = [], []
    total, last_rank = 0, None
    for part in range(max(by_part, default=-1) + 1):
        row = by_part.get(part)
        before.append(total)
        first_rank.append(last_rank if row and row["continued"] and last_rank else total + 1)
        if row:
            last_rank = total + row["last_at"] + 1 if row["last_at"] else first_rank[-1]
            total += row["n"]
    return before or [0], first_rank or [1]
