"""Sale facts loaded continuously from delivered files.

Reads the accepted records that ``DeliveredFileStream`` writes, so each file name
counts once, and resolves every record by itself against the stored
dimensions, which the stream never changes.  The result therefore doesn't depend on how files
fall into batches.  Records land in one table whose partitions are ``loaded`` and,
for those set aside, the lookup that failed.  The file sink and the checkpoint
keep a restart from losing or repeating any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.functions import two_decimals
from snowcart.plans.insights import resolve_sales
from snowcart.plans.warehouse import FACT_COLUMNS, Warehouse
from snowcart.schemas import STAGING_NAMES
from snowcart.sources.tables import if_present
from snowcart.streaming.file_stream import DeliveredFileStream, output_schemas

LOADED = "loaded"


class FactLoad:
    """Facts of one stream of delivered files, stored beside its other outputs."""

    def __init__(self, stream: DeliveredFileStream, wh: Warehouse):
        self.stream, self.wh = stream, wh
        self.path, self.checkpoint = stream.path("sales"), stream.path("checkpoint_sales")

    def run_available(self) -> None:
        """Load every record that has arrived since the last run, then return."""
        if self.stream.read("commits").limit(1).count() == 0:
            return  # no file has been ingested yet
        records = (self.stream.spark.readStream.schema(output_schemas()["records"])
                   .parquet(self.stream.path("records")).drop("batch_id"))
        resolved = resolve_sales(records, self.wh).withColumn("outcome", F.coalesce("reason", F.lit(LOADED)))
        query = (resolved.drop("reason").writeStream.format("parquet").partitionBy("outcome")
                 .option("path", self.path).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def _stored(self) -> DataFrame:
        records = self.stream.spark.createDataFrame([], output_schemas()["records"]).drop("batch_id")
        empty = resolve_sales(records, self.wh).withColumnRenamed("reason", "outcome")
        stored = if_present(lambda: self.stream.spark.read.schema(empty.schema).parquet(self.path))
        return empty if stored is None else stored

    def facts(self) -> DataFrame:
        """The loaded facts with their file name; they have no sale_id."""
        return self._stored().where(F.col("outcome") == LOADED).select(
            "file_name", "date_id", F.col("sale_customer_id").alias("customer_id"),
            F.col("sale_seller_id").alias("seller_id"), F.col("sale_product_id").alias("product_id"),
            "store_id", "supplier_id", F.col("sale_quantity").alias("quantity"),
            two_decimals("sale_total_price").alias("total_price")).select("file_name", *FACT_COLUMNS[1:])

    def quarantined(self) -> DataFrame:
        """The other records, with the first lookup that failed as ``outcome``."""
        return self._stored().where(F.col("outcome") != LOADED).select(*STAGING_NAMES, "file_name", "outcome")
