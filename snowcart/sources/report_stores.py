"""The two report stores the marts are published to, in file form.

* Sorted report store: one Parquet folder per mart, range-partitioned and
  sorted on the mart's sort key, so the part files read in name order give the
  rows in key order (what a sorted analytic table provides).
* Keyed lookup store: one Parquet folder per mart, partitioned by the mart's
  partition key and sorted within each file by its clustering key, so a lookup
  by partition key reads one folder (partition pruning).  A key with very many
  values (customer id) is hashed into a fixed number of buckets instead of one
  folder per value.

Publishing replaces a mart's folder completely, so no stale row of an earlier
run survives.  Range partitioning on (partition key, clustering key) spreads a
partition value that holds a third of all rows over several tasks and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.schemas import LOOKUP_LAYOUT, MART_SCHEMAS, SORTED_LAYOUT

# Partition keys with unbounded distinct values are hashed into buckets.
HASHED_KEYS = {"customer_id"}
LOOKUP_BUCKETS = 64


def _order(cols: list[str]) -> list[F.Column]:
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_first()
            for c in cols]


def write_sorted(df: DataFrame, path: str, sort_key: list[str]) -> None:
    """Replace the table at ``path`` with ``df`` stored in ``sort_key`` order."""
    order = _order(sort_key)
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def bucket_column(key: str) -> str:
    return f"{key}_bucket"


def key_bucket(key: F.Column) -> F.Column:
    """The bucket that holds a hashed partition key."""
    return F.pmod(F.xxhash64(key), F.lit(LOOKUP_BUCKETS)).cast("int")


def write_lookup(df: DataFrame, path: str, partition_key: str, clustering: list[str]) -> None:
    """Replace the table at ``path`` with ``df`` partitioned by ``partition_key``
    and clustered by ``clustering`` within each partition."""
    part_col = partition_key
    if partition_key in HASHED_KEYS:
        part_col = bucket_column(partition_key)
        df = df.withColumn(part_col, key_bucket(F.col(partition_key)))
        clustering = [partition_key, *clustering]
    order = [F.col(part_col).asc_nulls_first(), *_order(clustering)]
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(part_col).parquet(path))


def read_sorted(spark: SparkSession, path: str, mart: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMAS[mart]).parquet(path)


def read_lookup(spark: SparkSession, path: str, mart: str) -> DataFrame:
    """Read a mart back from the lookup store with its declared schema (the
    partition column is not type-inferred, so text keys stay text)."""
    partition_key, _ = LOOKUP_LAYOUT[mart]
    schema = MART_SCHEMAS[mart]
    if partition_key in HASHED_KEYS:
        schema = T.StructType([*schema.fields, T.StructField(bucket_column(partition_key), T.IntegerType())])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*MART_SCHEMAS[mart].fieldNames())


def lookup_partition(spark: SparkSession, path: str, mart: str, value) -> DataFrame:
    """Rows of one partition-key value, read with partition pruning (for a
    hashed key, only the value's bucket folder is read)."""
    partition_key, clustering = LOOKUP_LAYOUT[mart]
    schema = MART_SCHEMAS[mart]
    key_type = schema[partition_key].dataType
    if partition_key in HASHED_KEYS:
        bucket = bucket_column(partition_key)
        full = T.StructType([*schema.fields, T.StructField(bucket, T.IntegerType())])
        key = F.lit(value).cast(key_type)
        df = (spark.read.schema(full).parquet(path)
              .where((F.col(bucket) == key_bucket(key))
                     & (F.col(partition_key) == key))
              .select(*schema.fieldNames()))
    else:
        df = read_lookup(spark, path, mart).where(F.col(partition_key) == F.lit(value).cast(key_type))
    return df.orderBy(*_order(clustering)) if clustering else df


def publish_mart(mart: DataFrame, name: str, sorted_root: str, lookup_root: str) -> None:
    """Write one stored mart to both stores (the mart is read, not recomputed)."""
    write_sorted(mart, f"{sorted_root}/{name}", SORTED_LAYOUT[name])
    partition_key, clustering = LOOKUP_LAYOUT[name]
    write_lookup(mart, f"{lookup_root}/{name}", partition_key, clustering)
