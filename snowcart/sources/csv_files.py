"""Delivered CSV files: records, validation and per-file acceptance.

Spark's CSV reader parses the files (:func:`parse_files`) against a declared all-text
schema, with quoted fields that may span lines and a corrupt-record column that flags
records with the wrong number of fields.  Files that are kept as a table of their
lines (file_name, line_no, arrived_at, line) are first written out as files again.

Integer and float columns must hold plain numbers (optional minus sign, digits,
and for floats one decimal point); anything else marks the record malformed.  An
unquoted empty field is NULL, a quoted empty field is ''.  A file with any malformed
record contributes no rows: it is rejected as a whole, as one load statement per
file would be.

The reader doesn't tell line numbers.  To name the first bad line of a rejected file, and
only for that, records are found among its lines (:func:`split_records`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from snowcart.functions import parse_mdy
from snowcart.schemas import STAGING_SCHEMA
from snowcart.settings import new_work_dir

_BAD = "_corrupt_record"
# Parser options: a quote is escaped by doubling it; an unquoted empty field
# becomes NULL (the NUL character never occurs in text) while a quoted empty
# field stays ''.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}
INT_TEXT = r"^-?[0-9]+\z"
FLOAT_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in STAGING_SCHEMA.fields]
                            + [T.StructField(_BAD, T.StringType())])


def file_text_to_lines(files: DataFrame) -> DataFrame:
    """(file_name, arrived_at, value = whole file text) to one row per physical
    line.  A final line break ends the last line rather than starting an
    empty one; CRLF line ends are accepted."""
    text = F.regexp_replace(F.regexp_replace("value", "\r\n", "\n"), "\n$", "")
    return (files.select("file_name", "arrived_at", F.posexplode(F.split(text, "\n")).alias("_pos", "line"))
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "arrived_at", "line"))


def _whole_files(reader) -> DataFrame:
    return reader.select(F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value"))


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of CSV files on disk, with file name and arrival
    (modification) time; each file is read whole by one task."""
    return file_text_to_lines(_whole_files(spark.read.text(paths, wholetext=True)))


def trigger_limit(files_per_trigger: int | None) -> dict[str, int]:
    """Options of a streaming file source that takes so many files at a time, or all that landed."""
    return {} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}


def stream_csv_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming physical lines of CSV files landing in ``landing_dir``,
    oldest file first."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .options(**trigger_limit(files_per_trigger)).load(landing_dir))
    return file_text_to_lines(_whole_files(reader))


# Lines per chunk when finding record boundaries: running sums are computed
# inside chunks of this many lines and then shifted by the totals of the
# file's earlier chunks, so even a file holding most of all lines is spread
# over many tasks and no window ever spans more than one chunk.
CHUNK_LINES = 10_000


def _ends_quoted(line: Column, quoted: bool) -> Column:
    """1 if a line that begins inside (or outside) a quoted field ends inside one, else 0.

    A quote opens a field only at its start; elsewhere in an unquoted field,
    as in ``12" bowl``, it is text."""
    unquoted, open_, closed, line_start = range(4)

    def at_quote(state: Column, before: Column) -> Column:
        opens = before.endswith(",") | ((state >= closed) & (before == ""))
        return F.when(state == open_, closed).when(opens, open_).otherwise(unquoted)

    parts = F.split(F.coalesce(line, F.lit("")), '"')
    start = F.lit(open_ if quoted else line_start)
    return (F.aggregate(F.slice(parts, F.lit(1), F.size(parts) - 1), start, at_quote) == open_).cast("int")


def _running_state(rows: DataFrame, keys: list[str], order: str) -> tuple[DataFrame, Column]:
    """``rows`` with ``_flips`` and ``_known``, and the state before each row that
    its earlier rows in the group fix (NULL if none does).

    A row either sets the state (``_sets``) or turns it over ``_flip`` times."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = (rows.withColumn("_flips", F.coalesce(F.sum("_flip").over(earlier), F.lit(0)))
               .withColumn("_known", (F.col("_sets") + F.col("_flips")) % 2))
    return running, F.last("_known", ignorenulls=True).over(earlier)


def split_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    Returns (file_name, start_line, text, is_header); the record
    starting at line 1 is the header.  A line starts a record unless a quoted
    field is open where the line before it ends.  What a line does to that state
    doesn't depend on other lines, so states follow from running sums per chunk
    of ``chunk_lines`` lines and one row per earlier chunk of the same file."""
    col = F.col
    line = F.when(col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(col("line"))
    marked = (lines.select("file_name", "line_no", line.alias("line"),
                           F.floor((col("line_no") - 1) / chunk_lines).alias("_chunk"))
              .withColumn("_out", _ends_quoted(col("line"), False)).withColumn("_in", _ends_quoted(col("line"), True))
              .withColumn("_sets", F.when(col("_out") == col("_in"), col("_out")))
              .withColumn("_flip", F.when(col("_out") > col("_in"), 1).otherwise(0)).drop("_out", "_in"))
    running, state = _running_state(marked, ["file_name", "_chunk"], "line_no")
    running = running.withColumn("_state", state)

    def starts(before: int | Column) -> Column:
        """line_no if the line starts a record, given the state before its chunk."""
        return F.when((F.coalesce(col("_state"), F.lit(before)) + col("_flips")) % 2 == 0, col("line_no"))

    # What each chunk as a whole does to the state, and its latest start line for either state
    # before it: one small row per (file, chunk).
    last = F.max_by("_known", F.when(col("_known").isNotNull(), col("line_no")))
    chunks = (running.groupBy("file_name", "_chunk")
              .agg(F.sum("_flip").alias("_total"), last.alias("_last"),
                   F.max(starts(0)).alias("_last_0"), F.max(starts(1)).alias("_last_1"))
              .withColumn("_sets", (col("_last") + col("_total")) % 2)
              .withColumn("_flip", F.when(col("_last").isNull(), col("_total") % 2).otherwise(0)))
    chunk_running, chunk_state = _running_state(chunks, ["file_name"], "_chunk")
    # The record a line belongs to starts at the latest start line at or before
    # it: a running maximum, again per chunk plus the earlier chunks' maximum.
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (chunk_running.withColumn("_base", (F.coalesce(chunk_state, F.lit(0)) + col("_flips")) % 2)
              .select("file_name", "_chunk", "_base", F.max(
                  F.when(col("_base") == 0, col("_last_0")).otherwise(col("_last_1"))).over(earlier).alias("_prev_start")))
    upto = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = (running.join(before, ["file_name", "_chunk"])
             .withColumn("start_line", F.coalesce(F.max(starts(col("_base"))).over(upto), col("_prev_start"))))
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (owned.groupBy("file_name", "start_line")
            .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
            .withColumn("is_header", col("start_line") == 1))


def _typed(raw: DataFrame, *also: str) -> DataFrame:
    """Text columns as staging columns, the columns ``also`` and ``malformed``."""
    bad, typed = F.col(_BAD).isNotNull(), []
    for f in STAGING_SCHEMA.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            value = F.when(text.rlike(INT_TEXT), text.try_cast("int"))
        elif isinstance(f.dataType, T.FloatType):
            value = F.when(text.rlike(FLOAT_TEXT), text.try_cast("float"))
        else:
            typed.append(text)
            continue
        bad = bad | (text.isNotNull() & value.isNull())
        typed.append(value.alias(f.name))
    return raw.select(*typed, *also, bad.alias("malformed"))


def parse_records(records: DataFrame) -> DataFrame:
    """Records of ``split_records`` (not the header, not empty lines) as staging
    columns, file_name, start_line and malformed."""
    data = records.where(~F.col("is_header") & (F.col("text") != ""))
    parsed = data.select("file_name", "start_line", F.from_csv("text", _TEXT_SCHEMA.simpleString(), CSV_OPTIONS).alias("r"))
    return _typed(parsed.select("file_name", "start_line", "r.*"), "file_name", "start_line")


def _reader(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    # Without all columns the reader couldn't tell how many fields a record has.
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .options(multiLine=True, header=True, enforceSchema=True, columnPruning=False))


def parse_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of CSV files on disk: staging columns, file_name, arrived_at (the
    file's modification time) and malformed."""
    raw = _reader(spark, _TEXT_SCHEMA).csv(paths)
    return _typed(raw.select("*", F.col("_metadata.file_name").alias("file_name"),
                             F.col("_metadata.file_modification_time").alias("arrived_at")), "file_name", "arrived_at")


def parse_lines(lines: DataFrame) -> DataFrame:
    """``parse_files`` for files kept as a table of their lines."""
    spark, folder = lines.sparkSession, new_work_dir(lines.sparkSession, "delivered-files")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
     .write.partitionBy("file_name").text(folder))
    schema = T.StructType([*_TEXT_SCHEMA.fields, T.StructField("file_name", T.StringType())])
    arrived = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return _typed(_reader(spark, schema).option("lineSep", "\n").csv(folder).join(arrived, "file_name"), "file_name", "arrived_at")


def first_bad_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(file_name, first_bad_line): where the first malformed record of each file starts."""
    parsed = parse_records(split_records(lines, chunk_lines))
    return parsed.where("malformed").groupBy("file_name").agg(F.min("start_line").cast("int").alias("first_bad_line"))


def file_report(lines: DataFrame, parsed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Per file: arrival, physical lines, data records, malformed records, the
    line where the first malformed record starts, and whether the file loads."""
    per_file_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"),
                                                    F.max("arrived_at").alias("arrived_at"))
    per_file_records = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("malformed"), 1)).alias("bad_records"))
    rejected = lines.join(per_file_records.where("bad_records > 0"), "file_name", "left_semi")
    return (per_file_lines.join(per_file_records, "file_name", "left")
            .join(first_bad_lines(rejected, chunk_lines), "file_name", "left")
            .select("file_name", "arrived_at", "lines",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
                    "first_bad_line",
                    (F.coalesce("bad_records", F.lit(0)) == 0).alias("accepted")))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Rows of files without any malformed record, typed as staging plus
    ``file_name`` and ``arrived_at``.

    Malformed flags are reduced per file by a partially aggregated group-by
    (one small row per file) and the records of clean files kept by a
    semi-join, so a very large file is never gathered into one task."""
    bad_files = parsed.groupBy("file_name").agg(F.max(F.col("malformed").cast("int")).alias("_bad"))
    return (parsed.join(bad_files.where(F.col("_bad") == 0), "file_name", "left_semi")
            .select(*[f.name for f in STAGING_SCHEMA.fields], "file_name", "arrived_at"))


def ingest_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with file_name, per-file report) of files kept as a table of lines."""
    parsed = parse_lines(lines)
    return accepted_records(parsed), file_report(lines, parsed, chunk_lines)


def ingest_files(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with file_name, per-file report) of CSV files on disk."""
    parsed = parse_files(spark, paths)
    return accepted_records(parsed), file_report(read_csv_lines(spark, paths), parsed)


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Accepted records in the 50-column staging layout plus file_name."""
    rows, _ = ingest_lines(lines)
    return rows.drop("arrived_at")


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def late_csv_records(lines: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Per accepted file: records, records with a parsable sale date, records
    more than ``max_lag_days`` older than the file's arrival, and the largest
    lag (an accepted file without records reports zeros)."""
    return late_records(*ingest_lines(lines), max_lag_days=max_lag_days)


def late_records(rows: DataFrame, report: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """``late_csv_records`` from already parsed rows and their file report."""
    lag = F.datediff(utc_date("arrived_at"), parse_mdy("sale_date"))
    per_file = (rows.groupBy("file_name")
                .agg(F.count(lag).alias("dated_records"),
                     F.count(F.when(lag > max_lag_days, 1)).alias("late_records"),
                     F.max(lag).cast("int").alias("max_lag_days_seen")))
    accepted = report.where(F.col("accepted")).select("file_name", "records")
    return (accepted.join(per_file, "file_name", "left")
            .select("file_name", "records",
                    F.coalesce("dated_records", F.lit(0)).alias("dated_records"),
                    F.coalesce("late_records", F.lit(0)).alias("late_records"),
                    "max_lag_days_seen"))
