"""Relational databases over JDBC: staging reads and table writes.

Connection settings come from the caller.  A large table is read in parallel
by splitting a numeric column into ``num_partitions`` ranges; without a split
column one task reads the whole table, which is only acceptable for small
tables.  Writes either replace a table (truncating it so its definition and
grants survive) or append to an existing one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcTarget:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def base_options(self) -> dict[str, str]:
        opts = dict(self.options)
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def jdbc_read(spark: SparkSession, target: JdbcTarget, table: str, *,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with a split column the read runs as ``num_partitions`` tasks."""
    reader = (spark.read.format("jdbc").option("url", target.url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in target.base_options().items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a split column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def _writer(df: DataFrame, target: JdbcTarget, table: str, batch_size: int):
    writer = (df.write.format("jdbc").option("url", target.url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in target.base_options().items():
        writer = writer.option(k, v)
    return writer


def jdbc_overwrite(df: DataFrame, target: JdbcTarget, table: str, *, batch_size: int = 10_000,
                   create_table_options: str | None = None) -> None:
    """Replace the rows of ``table`` (truncate, keep the definition; create it if missing)."""
    writer = _writer(df, target, table, batch_size).option("truncate", "true")
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.mode("overwrite").save()


def jdbc_append(df: DataFrame, target: JdbcTarget, table: str, *, batch_size: int = 10_000) -> None:
    """Append rows to an existing ``table``."""
    _writer(df, target, table, batch_size).mode("append").save()
