"""A training corpus from raw documents: clean, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder) and returns a DataFrame that is stored
before the next one reads it.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.llm import decontaminate, jaccard_join, source_mix, toxicity, virtual_slots
from snowcart.llm.jobs import MIX_SHARE, MIX_WEIGHTS, SHARDS, TOXIC_FROM
from snowcart.llm.storage import read_table, stored
from snowcart.settings import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.add_scores(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word runs."""
    return jaccard_join.keep_one_per_group(docs, size=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat nothing of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a weighted mix of the sources takes."""
    return source_mix.mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard, shards being of nearly equal bytes."""
    slot_map = virtual_slots.update_map(spark, new_work_dir(spark, "slot-map"), virtual_slots.slot_bytes(docs), SHARDS)
    return virtual_slots.assign_shards(docs, slot_map)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
