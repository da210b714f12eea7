"""The corpus operators applied to the tables of a data folder.

Every job takes (spark, folder), reads whole tables and returns one row per
document, page or conversation, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.llm import (
    chat_snapshots, decontaminate, jaccard_join, license_scan, quality_rules, source_mix, substring_dedup, toxicity,
    vector_groups, virtual_slots, warc, whitening,
)
from snowcart.llm.storage import read_table, stored
from snowcart.settings import new_work_dir

#: Source weights, in the order of the sources' names, and the size of the mix.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
TOXIC_FROM = 0.3
SHARDS = 16


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered for training."""
    return chat_snapshots.format_conversations(read_table(spark, folder, "conversations"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of 1.5 times the corpus takes of each document."""
    placed, targets = source_mix.place_documents(read_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)
    taken = source_mix.taken_words(placed, source_mix.mix_sources(placed, targets))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds."""
    warc.register(spark)
    path = new_work_dir(spark, "web-archive")
    warc.page_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    held = F.col("record_type") == "response"
    return records.select(
        F.col("source_id").alias("page_id"),
        F.when(held, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.col("refers_to_source_id").alias("refers_to"), "target_uri")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items."""
    report = decontaminate.contamination_report(read_table(spark, folder, "documents"),
                                                read_table(spark, folder, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return (toxicity.add_scores(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")))


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether fixed and adaptive rules keep it."""
    measured = stored(quality_rules.measure(read_table(spark, folder, "documents")), "quality-counts")
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return (quality_rules.judge(measured, ~failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept")))


def corpus_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 16 of nearly equal bytes, and its place in it."""
    docs = read_table(spark, folder, "documents")
    slot_map = virtual_slots.update_map(spark, new_work_dir(spark, "slot-map"), virtual_slots.slot_bytes(docs), SHARDS)
    rows = virtual_slots.assign_shards(docs, slot_map).select(
        "doc_id", virtual_slots.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard", "virtual_slot")
    return virtual_slots.number_in_shard(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of at least 90 % shared word triples connect."""
    return (jaccard_join.similar_groups(read_table(spark, folder, "documents"))
            .select("doc_id", "n_shingles", "component_id", "n_links"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_union("phrases.label", "notices.label"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.contained"), F.lit(0.0))).alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur twice."""
    cut = substring_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of each embedding, decorrelated and of equal variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), "vec_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that links of a cosine of at least 0.98 connect within a label."""
    return (vector_groups.similar_vectors(read_table(spark, folder, "embeddings"), "vec_id")
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
