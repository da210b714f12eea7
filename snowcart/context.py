"""Per-session build context.

A data folder holds the raw tables (``mock_data.parquet`` and friends).  The
warehouse and the marts built from it are stored once per Spark application and
state of the data folder, under the shared checkpoint root, and every question reuses the
stored tables instead of re-planning the build.
"""

from __future__ import annotations

import functools
import os
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.plans.marts import compute_marts
from snowcart.plans.warehouse import Warehouse, build_warehouse
from snowcart.settings import new_work_dir
from snowcart.sources.csv_files import accepted_records, file_report, parse_lines
from snowcart.sources.staging import read_staging_parquet, read_table
from snowcart.sources.tables import TableStore, if_present

INPUTS = ["mock_data", "mock_csv_lines", "prior_product_report"]


@dataclass
class BuildContext:
    spark: SparkSession
    data_dir: str
    root: str
    inputs: tuple = ()
    _warehouse: Warehouse | None = None
    _marts: dict[str, DataFrame] | None = None
    published_at: object | None = None  # JobLocations of the published stores, once published
    _delivered: tuple[DataFrame, DataFrame] | None = None
    _lock: threading.Lock = field(default_factory=threading.Lock)

    def table(self, name: str) -> DataFrame:
        """A raw input table of the data folder."""
        return read_table(self.spark, self.data_dir, name)

    def staging(self) -> DataFrame:
        return read_staging_parquet(self.spark, f"{self.data_dir}/mock_data.parquet")

    @property
    def warehouse(self) -> Warehouse:
        with self._lock:
            if self._warehouse is None:
                store = TableStore(self.spark, f"{self.root}/warehouse")
                self._warehouse = build_warehouse(self.staging(), store)
            return self._warehouse

    def rebuild(self) -> Warehouse:
        """Build the warehouse anew, in a new folder, and forget what came from the old one."""
        with self._lock:
            self.root = new_work_dir(self.spark, "build")
            self._warehouse = self._marts = self.published_at = None
        return self.warehouse

    def marts(self) -> dict[str, DataFrame]:
        wh = self.warehouse
        with self._lock:
            if self._marts is None:
                self._marts = compute_marts(wh, TableStore(self.spark, f"{self.root}/marts"))
            return self._marts

    def mart(self, name: str) -> DataFrame:
        return self.marts()[name]

    def delivered(self) -> tuple[DataFrame, DataFrame]:
        """The delivered CSV files of the folder, parsed and validated once:
        (accepted rows with file_name and arrived_at, per-file report)."""
        with self._lock:
            if self._delivered is None:
                store = TableStore(self.spark, f"{self.root}/delivered")
                lines = self.table("mock_csv_lines")
                parsed = store.write(parse_lines(lines), "parsed_records")
                self._delivered = (accepted_records(parsed), store.write(file_report(lines, parsed), "file_report"))
            return self._delivered

    def work_dir(self, purpose: str) -> str:
        return new_work_dir(self.spark, purpose)


_CONTEXTS: dict[tuple[str, str], BuildContext] = {}
_GUARD = threading.Lock()


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Count and hash of the path, size and time of all input files, whose contents
    aren't read; it differs whenever an input has changed."""
    files = [if_present(lambda: spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                        .load(f"{data_dir}/{name}.parquet").select("path", "length", "modificationTime"))
             for name in INPUTS]
    files = [f for f in files if f is not None]
    if not files:
        return ()
    every = functools.reduce(DataFrame.unionByName, files)
    return tuple(every.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def context_for(spark: SparkSession, data_dir: str) -> BuildContext:
    """The build context of this Spark application and data folder: a new one
    whenever an input file has changed."""
    data_dir = os.path.abspath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, data_dir)
    with _GUARD:
        ctx, inputs = _CONTEXTS.get(key), input_state(spark, data_dir)
        if ctx is None or ctx.inputs != inputs:
            ctx = BuildContext(spark, data_dir, new_work_dir(spark, "build"), inputs)
            _CONTEXTS[key] = ctx
        return ctx
