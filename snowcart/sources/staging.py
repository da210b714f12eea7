"""The flat staging table of sale lines (50 nullable columns, no key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.schemas import STAGING_NAMES, STAGING_SCHEMA


def read_staging_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read staging rows stored as Parquet, with the declared schema."""
    return conform_staging(spark.read.parquet(path))


def conform_staging(df: DataFrame) -> DataFrame:
    """Select the 50 staging columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


__all__ = ["read_staging_parquet", "conform_staging", "read_table", "STAGING_NAMES"]
