"""The job end to end: read staging, build and store the warehouse, reload it,
compute the marts, publish them to both report stores, report row counts.

Every step replaces what it writes (no history), marts are computed before any
store is touched, and each store is fully refreshed, so rerunning after a stop
at any point leaves exactly what one clean run leaves.  Any failing step raises;
nothing reports success after a partial publish.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators.literal import literal_rows
from snowcart.plans.marts import compute_marts
from snowcart.plans.warehouse import Warehouse, build_warehouse, run_together
from snowcart.schemas import MART_NAMES, STAGING_SCHEMA
from snowcart.sources.report_stores import publish_mart, read_lookup, read_sorted
from snowcart.sources.tables import TableStore

log = logging.getLogger("snowcart.etl")

METRICS_SCHEMA = T.StructType([T.StructField("metric", T.StringType()),
                               T.StructField("value", T.LongType())])
PUBLISH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("sink", T.StringType()),
                               T.StructField("row_count", T.LongType())])


@dataclass
class JobLocations:
    """Where the job stores its tables; all are folders on shared storage."""

    warehouse: str
    marts: str
    sorted_store: str
    lookup_store: str

    @classmethod
    def under(cls, root: str) -> "JobLocations":
        root = root.rstrip("/")
        return cls(f"{root}/warehouse", f"{root}/marts", f"{root}/sorted_store", f"{root}/lookup_store")


def warehouse_build(staging: DataFrame, warehouse_root: str) -> Warehouse:
    """Build the 15 dimensions and the fact and store each under its name."""
    return build_warehouse(staging, TableStore(staging.sparkSession, warehouse_root))


def marts_publish(wh: Warehouse, locations: JobLocations) -> tuple[dict[str, DataFrame], DataFrame]:
    """Compute the six marts once from the stored warehouse, then fully refresh
    both report stores with them.  Returns the stored marts and the published
    row counts per (mart, store)."""
    spark = wh.store.spark
    marts = compute_marts(wh, TableStore(spark, locations.marts))
    publish_marts(marts, locations)
    stored = {}
    for name in MART_NAMES:
        stored[(name, "sorted")] = read_sorted(spark, f"{locations.sorted_store}/{name}", name)
        stored[(name, "lookup")] = read_lookup(spark, f"{locations.lookup_store}/{name}", name)
    counts = run_together(*[(lambda df=df: df.count()) for df in stored.values()])
    rows = [(name, sink, n) for (name, sink), n in zip(stored, counts)]
    return marts, literal_rows(spark, rows, PUBLISH_SCHEMA)


def publish_marts(marts: dict[str, DataFrame], locations: JobLocations) -> None:
    """Write every stored mart to both report stores, marts in parallel."""
    run_together(*[(lambda n=name: publish_mart(marts[n], n, locations.sorted_store, locations.lookup_store))
                   for name in MART_NAMES])


def run_etl_job(staging: DataFrame, locations: JobLocations) -> DataFrame:
    """Run the whole job and return (metric, value) rows: source_rows, one row
    per mart with its row count, and fact_rows of the stored fact."""
    spark = staging.sparkSession
    source_rows = staging.count()
    log.info("source rows: %d", source_rows)
    wh = warehouse_build(staging, locations.warehouse)
    wh = Warehouse(TableStore(spark, locations.warehouse))  # later steps read the stored tables
    marts, _ = marts_publish(wh, locations)
    metrics = [("source_rows", source_rows)]
    mart_rows = run_together(*[(lambda n=name: marts[n].count()) for name in MART_NAMES])
    for name, n in zip(MART_NAMES, mart_rows):
        log.info("%s rows: %d", name, n)
        metrics.append((name, n))
    fact_rows = wh.table("fact_sales").count()
    log.info("fact rows: %d", fact_rows)
    metrics.append(("fact_rows", fact_rows))
    return literal_rows(spark, metrics, METRICS_SCHEMA)


class StagingWithBatches:
    """Staging rows plus batches appended from delivered CSV files.

    Appended rows live in a folder partitioned by source file name; the set of
    partitions is the ledger of appended files.  Appending overwrites only the
    partitions of the files being appended (dynamic partition overwrite), so a
    rerun after a stop rewrites a half-written file instead of doubling it, and
    a file already appended is skipped."""

    SCHEMA = T.StructType([*STAGING_SCHEMA.fields, T.StructField("file_name", T.StringType())])

    def __init__(self, spark: SparkSession, base: DataFrame, appended_root: str):
        self.spark = spark
        self.base = base
        self.root = appended_root.rstrip("/")
        # Appending nothing creates the folder when it is missing and leaves
        # existing batches untouched, so every later read finds a table.
        (spark.createDataFrame([], self.SCHEMA).write.mode("append")
         .partitionBy("file_name").parquet(self.root))

    def appended(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.root)

    def appended_files(self) -> DataFrame:
        return self.appended().select("file_name").distinct()

    def append(self, records: DataFrame) -> None:
        """Append the accepted ``records`` (with their file_name) of files not appended before."""
        rows = records.join(self.appended_files(), "file_name", "left_anti")
        (rows.drop("arrived_at").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(self.root))

    def staging(self) -> DataFrame:
        return self.base.unionByName(self.appended().drop("file_name"))


def append_batch_and_rebuild(staging: DataFrame, records: DataFrame, appended_root: str,
                             locations: JobLocations) -> DataFrame:
    """Append accepted delivered ``records`` (see ``csv_files.ingest_files``) to staging,
    then rerun the whole job over the combined rows."""
    batches = StagingWithBatches(staging.sparkSession, staging, appended_root)
    batches.append(records)
    return run_etl_job(batches.staging(), locations)


def metric(df: DataFrame, name: str) -> int:
    return df.where(F.col("metric") == name).select("value").first()[0]
