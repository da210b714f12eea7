"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.settings import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, on any store that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then neither repeat its work nor lose it with an executor."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_others_packed(docs: DataFrame, used: Collection[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)``, which keeps the columns of its input, for a step that only needs ``used``.

    The other columns travel in one, so none of their names can clash with the step's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    packed = F.struct(*others) if others else F.lit(0)
    done = step(docs.select(*[c for c in docs.columns if c in used], packed.alias("_packed_columns")))
    return done.select(*[F.col(c) if c in used else F.col("_packed_columns").getField(c).alias(c) for c in docs.columns])
