"""Sharding through a fixed number of virtual slots.

A record's key is hashed into one of thousands of slots, and a small versioned
table says which shard holds each slot.  Rebalancing, or adding a shard, edits
that table: whole slots move, and every other record stays where it is.  Only
bytes per slot are gathered, so planning costs the same for any corpus.

Records without a key are spread by their text.  Equal keys share a slot, since
a lookup by key has to find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.sources.tables import if_present

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """The virtual slot of a record: a hash of its key, or of its text where the key is NULL."""
    return F.pmod(F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("text"), text)),
                  F.lit(slots)).cast("int")


def stored_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one for its end; NULL has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def slot_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> dict[int, int]:
    """Bytes in every used slot (at most ``slots`` rows reach the driver)."""
    sizes = docs.select(slot_of(key, text, slots).alias("slot"), stored_size(text).alias("size"))
    return {r[0]: r[1] for r in sizes.groupBy("slot").agg(F.sum("size")).collect()}


def rebalance(current: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.02) -> dict[int, int]:
    """The map edited for new sizes or another number of shards.

    Slots of shards that no longer exist move first; then the fullest shard
    gives slots to the emptiest until it is within ``slack`` of the mean or no
    move lowers the larger of the two."""
    edited = dict(current)
    held = {shard: 0 for shard in range(shards)}
    members: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    homeless = []
    for slot, shard in sorted(edited.items()):
        if shard in held:
            held[shard] += sizes.get(slot, 0)
            members[shard].append((sizes.get(slot, 0), slot))
        else:
            homeless.append((sizes.get(slot, 0), slot))

    def put(size: int, slot: int, shard: int) -> None:
        edited[slot] = shard
        held[shard] += size
        members[shard].append((size, slot))

    for size, slot in sorted(homeless, reverse=True):
        put(size, slot, min(held, key=lambda s: (held[s], s)))
    mean = sum(held.values()) / shards
    for _ in range(len(edited)):
        full, empty = max(held, key=lambda s: (held[s], s)), min(held, key=lambda s: (held[s], -s))
        fits = [m for m in members[full] if 0 < m[0] < held[full] - held[empty]]
        if held[full] <= mean * (1 + slack) or not fits:
            break
        size, slot = min(fits, key=lambda m: (abs(m[0] - (held[full] - held[empty]) / 2), m[1]))
        members[full].remove((size, slot))
        held[full] -= size
        put(size, slot, empty)
    return edited


def save_map(spark: SparkSession, path: str, placed: dict[int, int], version: int) -> None:
    """Store a new version of the map; earlier ones stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(f"{path.rstrip('/')}/version={version:06d}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version: slot, shard."""
    return (spark.read.schema("slot int, shard int")
            .parquet(f"{path.rstrip('/')}/version={version:06d}"))


def update_map(spark: SparkSession, path: str, sizes: dict[int, int], shards: int, slack: float = 0.001) -> DataFrame:
    """The map stored at ``path``, edited for the measured ``sizes`` and number of shards.

    A new map deals the slots in turn.  An edit that moves slots is stored as the next
    version, so readers of an earlier one aren't disturbed."""
    found = if_present(lambda: spark.read.schema("version int").parquet(path.rstrip("/")))
    version = found.agg(F.max("version")).first()[0] if found is not None else None
    if version is None:
        version = 1
        save_map(spark, path, {slot: slot % shards for slot in range(SLOTS)}, version)
    current = {r.slot: r.shard for r in load_map(spark, path, version).collect()}
    edited = rebalance(current, sizes, shards, slack)
    if edited != current:
        version += 1
        save_map(spark, path, edited, version)
    return load_map(spark, path, version)


def assign_shards(docs: DataFrame, slot_map: DataFrame, key: str = "doc_id", text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Every column of ``docs`` with ``virtual_slot`` and ``shard`` (earlier
    columns of those names are replaced).  No row moves: the map has one row per slot."""
    kept = docs.drop("virtual_slot", "shard").withColumn("virtual_slot", slot_of(key, text, slots))
    return kept.join(F.broadcast(slot_map.withColumnRenamed("slot", "virtual_slot")), "virtual_slot", "left").select(
        *[kept[c] for c in kept.columns], "shard")


def number_in_shard(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, 0, 1, ... within each shard.

    Rows are sorted per virtual slot, and each slot starts where the ones
    before it in its shard end, so no task sorts a whole shard."""
    sizes = rows.groupBy("shard", "virtual_slot").count()
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("virtual_slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (rows.withColumn("_own", own).join(F.broadcast(starts), "virtual_slot")
            .withColumn("position", F.col("_start") + F.col("_own") - 1).drop("_start", "_own"))
