"""Named Parquet tables under one root folder.

Writing a table replaces it (no history), and every later step reads the
stored copy back, which cuts the lineage: a mart never re-plans the warehouse
build, and a lost executor loses nothing that is already written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where the path doesn't exist yet.

    Any other error is raised: unreadable data isn't missing data."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableStore:
    """Parquet tables ``<root>/<name>`` written with overwrite and read by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._counts: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}  # of the tables written here: needn't be read from their files

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def scratch(self, name: str) -> str:
        """A folder for intermediate data of one step."""
        return f"{self.root}/scratch/{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        schema = df.schema
        df.write.mode("overwrite").parquet(self.path(name))
        self._counts.pop(name, None)
        self._schemas[name] = schema
        return self.read(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader, schema = self.spark.read, schema or self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` under ``name``, read it back and register it as the
        temporary view ``name`` so later SQL steps can refer to it."""
        stored = self.write(df, name)
        stored.createOrReplaceTempView(name)
        return stored

    def count(self, name: str) -> int:
        """Row count of a stored table (Parquet footers make this cheap); memoized."""
        if name not in self._counts:
            self._counts[name] = self.read(name).count()
        return self._counts[name]

    def exists(self, name: str) -> bool:
        return if_present(lambda: self.read(name)) is not None


class VersionedTable:
    """A table that is replaced by writing a new version and then switching.

    A small log names every version in order, and readers follow its last entry,
    so a reader never sees a half-written table, and a new version may be computed
    from the current one (Parquet cannot be overwritten while it is being read).
    Entries are only added: there is no moment without a current version.
    """

    LOG = "_versions"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last_entry(self) -> tuple[int, str] | None:
        log = if_present(lambda: self.spark.read.schema("number long, version string").json(f"{self.root}/{self.LOG}"))
        row = None if log is None else log.orderBy(F.desc("number")).first()
        if log is not None and (row is None or row["version"] is None):
            raise ValueError(f"the version log of {self.root} can't be read")
        return None if row is None else (row["number"], row["version"])

    def current_version(self) -> str | None:
        entry = self._last_entry()
        return None if entry is None else entry[1]

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.root}/{version}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version, add it to the log, and return the stored rows."""
        version, last = f"v-{uuid.uuid4().hex[:16]}", self._last_entry()
        schema = df.schema
        df.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        (self.spark.createDataFrame([(1 if last is None else last[0] + 1, version)], "number long, version string")
         .coalesce(1).write.mode("append").json(f"{self.root}/{self.LOG}"))
        return self.spark.read.schema(schema).parquet(f"{self.root}/{version}").select(*schema.fieldNames())


class PartitionedTable:
    """A table whose partitions are replaced one by one.

    Every write adds the new partitions in a folder of its own; a catalogue names the
    write that holds each partition.  Readers follow the catalogue, which changes in one
    step, so they never see half a write, and a partition that isn't written keeps its files.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: str):
        self.spark, self.partition_by = spark, partition_by
        self.rows = f"{root.rstrip('/')}/rows"
        self.catalogue = VersionedTable(spark, f"{root.rstrip('/')}/catalogue")

    def read(self, schema: T.StructType) -> DataFrame | None:
        parts = self.catalogue.read()
        if parts is None:
            return None
        # No more writes than partitions, so this list is small; it prunes the others' files.
        writes = [r[0] for r in parts.select("write").distinct().collect()]
        rows = (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("write", T.StringType())]))
                .parquet(self.rows).where(F.col("write").isin(writes)))
        return rows.join(F.broadcast(parts.withColumnRenamed("write", "_write")), (F.col("write") == F.col("_write")) & (
            F.col(self.partition_by).cast("string") == F.col("_part"))).select(*schema.fieldNames())

    def replace(self, df: DataFrame, order: list, only_parts: bool = False) -> DataFrame:
        """Store the partitions in ``df``, range-sorted by ``order``, and return the table's
        rows.  They replace the whole table, or (``only_parts``) the partitions they belong to."""
        write = uuid.uuid4().hex[:16]
        df.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(self.partition_by).parquet(
            f"{self.rows}/write={write}")
        new = (self.spark.read.schema(df.schema).parquet(f"{self.rows}/write={write}")
               .select(F.col(self.partition_by).cast("string").alias("_part")).distinct().withColumn("write", F.lit(write)))
        old = self.catalogue.read() if only_parts else None
        self.catalogue.replace(new if old is None else new.unionByName(old.join(new, "_part", "left_anti")))
        return self.read(df.schema)
