"""Cleaning the staging table before a warehouse load.

Countries and e-mails are unified, rows that can never become a sale fact are
set aside with a reason, and rows equal in all columns are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.functions import parse_mdy
from snowcart.functions.text import trimmed
from snowcart.operators import broadcast_if_small
from snowcart.plans.profiling import COUNTRY_COLUMNS
from snowcart.schemas import STAGING_NAMES
from snowcart.sources.tables import TableStore

EMAILS = ["customer_email", "seller_email", "store_email", "supplier_email"]
#: Columns that a sale fact can't do without.
REQUIRED = ["sale_customer_id", "sale_seller_id", "sale_product_id", "store_name", "store_email",
            "supplier_name", "supplier_email"]


def respelled_countries(staging: DataFrame) -> DataFrame:
    """(spelling, preferred) for every trimmed country that another spelling of
    equal lower case outnumbers (ties go to the first by code point)."""
    spellings = (staging.select(F.explode(F.array(*[trimmed(c) for c in COUNTRY_COLUMNS])).alias("spelling"))
                 .where(F.col("spelling").isNotNull())
                 .groupBy("spelling").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("folded", F.lower("spelling")))
    best = (spellings.groupBy("folded").agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("first"))
            .select("folded", F.col("first.spelling").alias("preferred")))
    return (spellings.join(best, "folded").where(F.col("spelling") != F.col("preferred"))
            .select("spelling", "preferred"))


def cleanse_staging(staging: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Store and return the cleaned staging rows (``clean_staging``) and the rows
    set aside (``rejected_staging``, with ``reason``: the first column that fails)."""
    respelled = store.write(respelled_countries(staging), "respelled_countries")
    respelled = broadcast_if_small(respelled, rows=store.count("respelled_countries"))
    rows = staging.withColumns({c: trimmed(c) for c in COUNTRY_COLUMNS} | {c: F.lower(trimmed(c)) for c in EMAILS})
    for c in COUNTRY_COLUMNS:
        names = respelled.select(F.col("spelling").alias("_spelling"), F.col("preferred").alias("_preferred"))
        rows = (rows.join(names, F.col(c) == F.col("_spelling"), "left")
                .withColumn(c, F.coalesce("_preferred", c)).drop("_spelling", "_preferred"))
    reason = F.when(parse_mdy("sale_date").isNull(), "sale_date")
    for c in REQUIRED:
        reason = reason.when(F.col(c).isNull(), c)
    judged = store.write(rows.select(*STAGING_NAMES, reason.alias("reason")), "judged_staging")
    clean = judged.where(F.col("reason").isNull()).select(*STAGING_NAMES).distinct()
    return store.write(clean, "clean_staging"), store.write(judged.where(F.col("reason").isNotNull()), "rejected_staging")
