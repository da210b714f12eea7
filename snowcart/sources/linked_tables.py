"""Tables whose files may come from several runs, under one catalogue.

The catalogue names the folders that make up each table.  An update writes new
folders only: for a table that it replaces, or for rows that it adds.  Tables that it
doesn't touch stay where they are.  Nothing changes for readers until the new
catalogue is stored, in one step, so a stopped update leaves the old state whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snowcart.sources.tables import TableStore, VersionedTable


class LinkedTables(TableStore):
    """A table store that finds each table through a catalogue of folders."""

    def __init__(self, spark: SparkSession, root: str, folders: dict[str, list[str]] | None = None):
        super().__init__(spark, root)
        self.catalogue = VersionedTable(spark, f"{self.root}/catalogue")
        known = self.catalogue.read() if folders is None else None
        self.folders = dict(folders or {}) if known is None else {r.table_name: list(r.folders) for r in known.collect()}

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self.folders[name])

    def exists(self, name: str) -> bool:
        return name in self.folders

    def _new_folder(self, df: DataFrame, name: str) -> str:
        folder = f"{self.root}/{name}/{uuid.uuid4().hex[:16]}"
        df.write.parquet(folder)
        self._counts.pop(name, None)
        return folder

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows."""
        self.folders[name] = [self._new_folder(df, name)]
        return self.read(name)

    def add(self, df: DataFrame, name: str) -> None:
        """Add the rows of ``df`` to table ``name``; its stored files stay."""
        self.folders[name] = [*self.folders.get(name, []), self._new_folder(df, name)]

    def commit(self, names: list[str]) -> None:
        """Make the present folders of the tables ``names`` what later readers find."""
        rows = [(name, self.folders[name]) for name in names]
        self.catalogue.replace(self.spark.createDataFrame(rows, "table_name string, folders array<string>").coalesce(1))
