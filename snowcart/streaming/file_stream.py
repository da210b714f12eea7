"""Continuous ingest of delivered CSV files with Structured Streaming.

Source: a landing folder that receives either the CSV files themselves
(``source="csv"``: each file is read whole, its name and modification time
giving file_name and arrived_at) or line records (``source="lines"``:
file_name, line_no, arrived_at, line, each landed Parquet file holding whole
CSV files).  The streaming file source records its progress in a checkpoint, so a
stopped stream resumes where it left off.  A micro-batch takes everything that has
landed since the one before, so a backlog of many small files costs one round of
jobs rather than one per file; ``files_per_trigger`` sets a limit, oldest first.

Sink: ``foreachBatch``.  Each micro-batch is parsed and validated exactly as a
batch load (``snowcart.sources.csv_files``) and its results are written to
folders partitioned by ``batch_id``:

* ``files``       per-file report (accepted or rejected, first bad line),
* ``records``     accepted records with their file name and arrival time,
* ``batch_first`` each distinct record of the batch once, credited to the
  batch's first file holding it (by arrival, then name),

and a one-row marker in ``commits`` records that batch ``batch_id`` is
complete.  A replayed batch whose marker exists is skipped; one without a
marker (a stop in the middle of writing) overwrites its own partitions before
any downstream query runs again, so every output file is consumed once.  A
file name processed in an earlier batch is skipped; a resent copy under
another name is new.

Three stateful streaming queries consume those outputs, each with its own
checkpoint:

* deduplication over ``batch_first``: a grouped aggregation keeps every record
  seen so far in the state store with its first file (no watermark, since no record
  is ever too late) and passes on those that are new in a trigger.  Each trigger
  costs work in proportion to its own size, and the first occurrence in stream
  order wins however many batches it takes in;
* running monthly totals over ``records``: a grouped aggregation by sale
  month whose state absorbs late records into old months;
* running store totals over ``records``: the same by (store name, e-mail).

The aggregations run in complete mode and write the whole current result to
``monthly_state`` / ``store_state`` on every trigger; both results are small
(months, stores).  On a cluster, use the RocksDB state store provider for the
large dedup key set.

Every trigger opens, writes and commits all state partitions of a query, whether or
not they hold anything new, and their number stays as it was at the first start.  So
there is one per core, not one per shuffle partition of the session;
``state_partitions`` sets another number.  The three queries don't depend on each
other and run at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snowcart.functions import cents, parse_mdy
from snowcart.plans.warehouse import run_together
from snowcart.schemas import CSV_LINES_SCHEMA, STAGING_NAMES, STAGING_SCHEMA
from snowcart.sources import csv_files
from snowcart.sources.tables import if_present

def output_schemas() -> dict[str, T.StructType]:
    """Schemas of the stream's outputs as stored (batch outputs carry batch_id)."""
    record = [*STAGING_SCHEMA.fields, T.StructField("file_name", T.StringType()),
              T.StructField("arrived_at", T.TimestampType())]
    batch = [T.StructField("batch_id", T.IntegerType())]
    money = T.DecimalType(28, 2)
    return {
        "files": T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("arrived_at", T.TimestampType()),
                               T.StructField("lines", T.LongType()), T.StructField("records", T.LongType()),
                               T.StructField("bad_records", T.LongType()),
                               T.StructField("first_bad_line", T.IntegerType()),
                               T.StructField("accepted", T.BooleanType()), *batch]),
        "records": T.StructType([*record, *batch]),
        "batch_first": T.StructType([*record, *batch]),
        "first_seen": T.StructType(record),
        "monthly_state": T.StructType([T.StructField("year", T.IntegerType()),
                                       T.StructField("month", T.IntegerType()),
                                       T.StructField("orders_count", T.LongType()),
                                       T.StructField("revenue", money)]),
        "store_state": T.StructType([T.StructField("store_name", T.StringType()),
                                     T.StructField("store_email", T.StringType()),
                                     T.StructField("orders_count", T.LongType()),
                                     T.StructField("revenue", money),
                                     T.StructField("last_arrival", T.TimestampType())]),
        "commits": T.StructType([T.StructField("files", T.LongType()), *batch]),
    }


def lines_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming line records of delivered files, oldest landed file first."""
    return (spark.readStream.schema(CSV_LINES_SCHEMA).options(**csv_files.trigger_limit(files_per_trigger))
            .parquet(landing_dir))


class DeliveredFileStream:
    """Stream delivered files from ``landing_dir`` into tables under ``output_root``."""

    def __init__(self, spark: SparkSession, landing_dir: str, output_root: str,
                 files_per_trigger: int | None = None, source: str = "lines",
                 state_partitions: int | None = None):
        if source not in ("lines", "csv"):
            raise ValueError(f"unknown source {source!r}")
        self.spark = spark
        self.landing_dir = landing_dir
        self.root = output_root.rstrip("/")
        self.files_per_trigger = files_per_trigger
        self.source = source
        self.state_partitions = state_partitions or spark.sparkContext.defaultParallelism

    def _source_stream(self) -> DataFrame:
        if self.source == "csv":
            return csv_files.stream_csv_lines(self.spark, self.landing_dir, self.files_per_trigger)
        return lines_stream(self.spark, self.landing_dir, self.files_per_trigger)

    def path(self, output: str) -> str:
        return f"{self.root}/{output}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def dedup_checkpoint(self) -> str:
        return f"{self.root}/checkpoint_first_seen"

    # -- reading results ------------------------------------------------------------

    def _earlier(self, output: str, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        df = if_present(lambda: self.spark.read.parquet(self.path(output)))
        return None if df is None else df.where(F.col("batch_id") < batch_id)

    def read(self, output: str) -> DataFrame:
        """Rows of one output so far (no rows before the first batch)."""
        schema = output_schemas()[output]
        stored = if_present(lambda: self.spark.read.schema(schema).parquet(self.path(output)))
        return self.spark.createDataFrame([], schema) if stored is None else stored

    # -- one micro-batch --------------------------------------------------------------

    def _committed(self, batch_id: int) -> bool:
        return self.read("commits").where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        if self._committed(batch_id):
            return
        seen_files = self._earlier("files", batch_id)
        if seen_files is not None:
            lines = lines.join(seen_files.select("file_name").distinct(), "file_name", "left_anti")
        parsed = csv_files.parse_lines(lines).persist()
        try:
            report = csv_files.file_report(lines, parsed)
            accepted = csv_files.accepted_records(parsed)
            # None of the three outputs waits for another; the marker waits for all.
            run_together(lambda: self._write(report, "files", batch_id),
                         lambda: self._write(accepted, "records", batch_id),
                         lambda: self._write(batch_first(accepted), "batch_first", batch_id))
            written = self.read("files").where(F.col("batch_id") == batch_id)
            self._write(written.agg(F.count(F.lit(1)).alias("files")), "commits", batch_id)
        finally:
            parsed.unpersist()

    def _write(self, df: DataFrame, output: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(output)}/batch_id={batch_id}")

    # -- running ---------------------------------------------------------------------

    @contextmanager
    def _few_state_partitions(self) -> Iterator[None]:
        """Queries started inside keep their state in ``state_partitions`` partitions: each
        takes over the session's settings when it starts."""
        setting = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, str(self.state_partitions))
        try:
            yield
        finally:
            self.spark.conf.set(setting, before)

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it processes what has landed and stops."""
        writer = (self._source_stream().writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def start_dedup(self, available_now: bool = True) -> StreamingQuery:
        """Start the deduplicating query over the per-batch first records."""
        # All rows of a trigger carry its own time, so a record is new where no other time is known.
        first = (self.spark.readStream.schema(output_schemas()["batch_first"]).parquet(self.path("batch_first"))
                 .withColumn("_trigger", F.current_timestamp()))
        new = (first.groupBy(*STAGING_NAMES)
               .agg(F.min(F.struct("arrived_at", "file_name")).alias("_first"),
                    F.min("_trigger").alias("_since"), F.max("_trigger").alias("_last"))
               .where(F.col("_since") == F.col("_last"))
               .select(*STAGING_NAMES, "_first.file_name", "_first.arrived_at"))
        writer = (new.writeStream.outputMode("update")
                  .foreachBatch(lambda rows, trigger: self._write(rows, "first_seen", trigger))
                  .option("checkpointLocation", self.dedup_checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        with self._few_state_partitions():
            return writer.start()

    def _records_stream(self) -> DataFrame:
        return self.spark.readStream.schema(output_schemas()["records"]).parquet(self.path("records"))

    def _start_totals(self, name: str, totals: DataFrame, available_now: bool) -> StreamingQuery:
        target = self.path(name)

        def store(result: DataFrame, _: int) -> None:
            result.write.mode("overwrite").parquet(target)

        writer = (totals.writeStream.outputMode("complete").foreachBatch(store)
                  .option("checkpointLocation", f"{self.root}/checkpoint_{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        with self._few_state_partitions():
            return writer.start()

    def start_monthly(self, available_now: bool = True) -> StreamingQuery:
        """Running sale count and revenue per sale month, kept in streaming state."""
        return self._start_totals("monthly_state", monthly_totals(self._records_stream()), available_now)

    def start_stores(self, available_now: bool = True) -> StreamingQuery:
        """Running sale count, revenue and latest arrival per store, kept in streaming state."""
        return self._start_totals("store_state", store_totals(self._records_stream()), available_now)

    def run_available(self) -> None:
        """Process every landed file not processed yet, then return."""
        self.start().awaitTermination()
        if self.read("commits").limit(1).count() == 0:
            return  # nothing ingested yet: the downstream queries have no input
        queries = [start() for start in (self.start_dedup, self.start_monthly, self.start_stores)]
        run_together(*[query.awaitTermination for query in queries])


def batch_first(accepted: DataFrame) -> DataFrame:
    """Each distinct record of a batch once, with the first file holding it."""
    return (accepted.groupBy(*STAGING_NAMES)
            .agg(F.min(F.struct("arrived_at", "file_name")).alias("_first"))
            .select(*STAGING_NAMES, "_first.file_name", "_first.arrived_at"))


def monthly_totals(accepted: DataFrame) -> DataFrame:
    """Sale count and exact revenue by sale month (records without a date skipped)."""
    day = parse_mdy("sale_date")
    return (accepted.where(day.isNotNull())
            .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.sum(cents("sale_total_price")).alias("revenue")))


def store_totals(accepted: DataFrame) -> DataFrame:
    """Sale count, exact revenue and latest arrival by (store name, store e-mail)."""
    return (accepted.groupBy("store_name", "store_email")
            .agg(F.count(F.lit(1)).alias("orders_count"),
                 F.sum(cents("sale_total_price")).alias("revenue"),
                 F.max("arrived_at").alias("last_arrival")))


def ingested_records(stream: DeliveredFileStream) -> DataFrame:
    """Every accepted record so far: the staging layout plus file_name."""
    return stream.read("records").select(*STAGING_NAMES, "file_name")


def distinct_records(stream: DeliveredFileStream) -> DataFrame:
    """Each distinct record once, with the first file that held it."""
    return stream.read("first_seen").select(*STAGING_NAMES, "file_name")


def rejected_files(stream: DeliveredFileStream) -> DataFrame:
    return stream.read("files").where(~F.col("accepted")).drop("batch_id")


def running_monthly_revenue(stream: DeliveredFileStream) -> DataFrame:
    """Current sale count and revenue per sale month."""
    return stream.read("monthly_state").select(
        "year", "month", "orders_count", F.col("revenue").cast("double").alias("total_revenue"))


def running_store_revenue(stream: DeliveredFileStream) -> DataFrame:
    """Current sale count, revenue and latest contributing arrival per store."""
    return stream.read("store_state").select(
        "store_name", "store_email", "orders_count", F.col("revenue").cast("double").alias("total_revenue"),
        "last_arrival")
