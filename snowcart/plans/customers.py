"""Customers as a whole: documents, history, likely return, and erasure of personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.functions import parse_mdy
from snowcart.operators import broadcast_if_small
from snowcart.plans.etl import JobLocations, run_etl_job
from snowcart.plans.warehouse import Warehouse, customer_candidates, customer_fields
from snowcart.schemas import STAGING_NAMES
from snowcart.sources.tables import TableStore, VersionedTable

#: What identifies a person in a sale row.
PERSONAL = ["customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_postal_code",
            "customer_pet_name"]


def customer_documents(wh: Warehouse) -> DataFrame:
    """One nested document per buying customer: profile, pet and every purchase in order.

    Dimension rows are joined before purchases are gathered, so only the finished
    entries of a customer meet in one row."""
    products = (wh.table("dim_product").select("product_id", "product_name", "category_id")
                .join(wh.small("dim_category"), "category_id").drop("category_id"))
    lines = (wh.table("fact_sales")
             .join(wh.small("dim_date").select("date_id", F.col("full_date").alias("sale_date")), "date_id")
             .join(broadcast_if_small(products, rows=wh.count("dim_product")), "product_id")
             .join(broadcast_if_small(wh.table("dim_store").select("store_id", "store_name"), rows=wh.count("dim_store")),
                   "store_id"))
    entry = ["sale_date", "product_id", "product_name", "category_name", "store_name", "quantity", "total_price"]
    purchases = lines.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("sale_date", "sale_id", *entry[1:]))).alias("_lines"))
    places = (wh.table("dim_location").select("location_id", "country_id", "postal_code")
              .join(wh.small("dim_country"), "country_id").select("location_id", "country", "postal_code"))
    pets = (wh.small("dim_pet").join(wh.small("dim_pet_type"), "pet_type_id").join(wh.small("dim_pet_breed"), "pet_breed_id")
            .select("pet_id", "type", "breed"))
    return (wh.table("dim_customer").join(purchases, "customer_id").join(places, "location_id").join(pets, "pet_id")
            .select("customer_id", "first_name", "last_name", "age", "email", "country", "postal_code",
                    F.struct(F.col("pet_name").alias("name"), "type", "breed").alias("pet"),
                    F.transform("_lines", lambda x: F.struct(*[x[c].alias(c) for c in entry])).alias("purchases")))


class CustomerHistory:
    """Every version of the customer dimension, extended load by load.

    A customer's row is the smallest of their usable staging rows, so it changes
    only when a load brings a smaller one.  The log of those smallest rows is all
    that a later load needs; the staging rows aren't read again."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = VersionedTable(spark, f"{root}/smallest_rows")
        self.history = VersionedTable(spark, f"{root}/history")

    def load(self, rows: DataFrame) -> DataFrame:
        """Add staging rows with their file_name and arrived_at (both NULL for a table
        without files) and return the history.  Files loaded before are skipped, and
        several files at once give the same as one by one in order of arrival."""
        known = self.log.read()
        if known is not None:
            rows = rows.join(known.select(F.col("file_name").alias("_loaded")).distinct(),
                             F.col("file_name").eqNullSafe(F.col("_loaded")), "left_anti")
        load = F.lit(0) if known is None else F.coalesce(known.select(F.max("load") + 1).scalar(), F.lit(0))
        source = ["file_name", "arrived_at"]
        smallest = (customer_candidates(rows).groupBy(F.col("sale_customer_id").alias("customer_id"), *source)
                    .agg(F.min(F.struct(*[c.alias(n) for n, c in customer_fields()])).alias("row")))
        # A file that changes nobody leaves a line without a row, which tells that it was loaded.
        files = rows.select(*source).distinct()
        new = smallest.unionByName(files, allowMissingColumns=True).withColumn("load", load)
        every = new if known is None else known.unionByName(new)
        so_far = Window.partitionBy("customer_id").orderBy("load", *source)
        before = F.min("row").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
        log = self.log.replace(every.withColumn("_before", before)
                               .where(F.col("row").isNull() | F.col("_before").isNull() | (F.col("row") < F.col("_before")))
                               .drop("_before"))
        return self.history.replace(self._versions(log))

    @staticmethod
    def _versions(log: DataFrame) -> DataFrame:
        names = {"_country": "country", "_postal": "postal_code", "_pet_type": "pet_type", "_pet_breed": "pet_breed"}
        shown = [n for n, _ in customer_fields() if n != "id"]
        in_order = Window.partitionBy("customer_id").orderBy("load", "arrived_at", "file_name")
        rows = log.where(F.col("row").isNotNull()).withColumn("_shown", F.struct(*[f"row.{n}" for n in shown]))
        changed = (rows.withColumn("_last", F.lag("_shown").over(in_order))
                   .where(~F.col("_shown").eqNullSafe(F.col("_last"))))
        return changed.select(
            "customer_id", F.row_number().over(in_order).alias("version"), "file_name", F.col("arrived_at").alias("valid_from"),
            F.lead("arrived_at").over(in_order).alias("valid_to"), *[F.col(f"row.{n}").alias(names.get(n, n)) for n in shown])


def customer_repurchase_forecast(wh: Warehouse, days: int = 90) -> DataFrame:
    """How likely each customer is to buy within ``days`` after the cutoff, ``days``
    before the last sale, and whether they did.

    Customers with a similar past are compared: how often and how recently they had
    bought at earlier cutoffs, and how many of them came back.  The cutoffs of the
    same season in earlier years count too.  Nothing after the cutoff is learned from."""
    visits = (wh.table("fact_sales").select("customer_id", "date_id").distinct()
              .join(wh.small("dim_date").select("date_id", "full_date"), "date_id"))
    last = visits.select(F.max("full_date")).scalar()
    day, at = F.col("full_date"), F.col("_at")
    past = day <= at
    seen = (visits.withColumn("_ago", F.explode(F.array(*[F.lit(n) for n in (0, days, 365, 730)])))
            .withColumn("_at", F.date_sub(last, F.col("_ago") + days))
            .groupBy("customer_id", "_ago", "_at").agg(
                F.count_if(past).alias("_visits"), F.count_if(past & (day > F.date_sub(at, 365))).alias("_year"),
                F.max(F.when(past, day)).alias("_latest"), F.min(day).alias("_first"),
                F.coalesce(F.bool_or((day > at) & (day <= F.date_add(at, days))), F.lit(False)).alias("bought"))
            .where("_visits > 0"))
    rate = F.col("_visits") * 365 / (F.datediff(at, "_first") + 365)
    alike = {"_often": F.least(F.floor(F.log2(rate + 0.125) * 2), F.lit(12)), "_lately": F.least("_year", F.lit(6)),
             "_since": F.floor(F.log2(F.datediff(at, "_latest") / 30 + 1))}
    seen = seen.withColumns(alike)
    examples = seen.where("_ago > 0").withColumn("_came", F.col("bought").cast("int"))
    usual = F.coalesce(examples.select(F.avg("_came")).scalar(), F.lit(0.5))
    # Few alike customers say little: each group starts from the rate of its wider group.
    wide = examples.groupBy("_often").agg(((F.sum("_came") + 20 * usual) / (F.count(F.lit(1)) + 20)).alias("_wide"))
    close = examples.groupBy(*alike).agg(F.sum("_came").alias("_came"), F.count(F.lit(1)).alias("_n"))
    expected = F.coalesce("_wide", usual)
    return (seen.where("_ago = 0").join(wide, "_often", "left").join(close, [*alike], "left")
            .select("customer_id", ((F.coalesce("_came", F.lit(0)) + 20 * expected) / (F.coalesce("_n", F.lit(0)) + 20))
                    .alias("probability"), "bought"))


def erase_inactive_customers(staging: DataFrame, retention_days: int = 1095) -> DataFrame:
    """``staging`` without personal data of customers whose last sale is more than
    ``retention_days`` older than the latest one, and of rows that name no customer.

    Country, pet type and breed stay: they name nobody, and the warehouse needs them.
    The ids of active customers go to every task unless there are too many, so the wide
    staging rows stay where they are."""
    day = parse_mdy("sale_date")
    latest = staging.select(F.max(day)).scalar()
    active = (staging.where(F.col("sale_customer_id").isNotNull()).groupBy(F.col("sale_customer_id").alias("_active"))
              .agg(F.max(day).alias("_last")).where(F.col("_last") >= F.date_sub(latest, retention_days)).select("_active"))
    kept = F.col("_active").isNotNull()
    active = broadcast_if_small(active, max_rows=10_000_000, max_bytes=256 * 1024 * 1024)
    return staging.join(active, F.col("sale_customer_id") == F.col("_active"), "left").select(
        *[F.when(kept, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in STAGING_NAMES])


def erase_and_rebuild(staging: DataFrame, store: TableStore, locations: JobLocations) -> DataFrame:
    """Store the erased staging table and build warehouse and report stores from it.

    Give it new ``locations``: stores updated in place keep replaced files, which still hold erased values."""
    erased = store.write(erase_inactive_customers(staging), "mock_data")
    run_etl_job(erased, locations)
    return erased
