"""Data-quality profiles of the staging table.

These explain why the warehouse looks the way it does: which columns are
empty, which rows are repeated, why the source id is no key, which dates fail
to parse, which countries are spelled several ways, and which customers and
products disagree with themselves across rows.  Per-column work is done by
turning the columns into (column, value) pairs inside one scan and reducing
them with partially aggregated group-bys, never one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.functions import non_blank, parse_mdy
from snowcart.functions.text import trimmed
from snowcart.schemas import STAGING_SCHEMA


def _pairs(df: DataFrame, columns: list[str], value: callable) -> DataFrame:
    """(column_name, value) for each of ``columns`` of every row."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """Per staging column: NULL count, '' count (text columns only) and exact
    distinct non-NULL values, from one scan: every (column, value) pair is
    counted by a partially aggregated group-by, then summarized per column."""
    text = {f.name for f in STAGING_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    names = [f.name for f in STAGING_SCHEMA.fields]
    pairs = _pairs(staging, names, lambda c: F.col(c).cast("string"))
    counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    is_text = F.col("column_name").isin(*sorted(text))
    every = staging.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return (F.broadcast(every).join(counted, "column_name", "left").groupBy("column_name")
            .agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("null_count"),
                 F.coalesce(F.sum(F.when(is_text & (F.col("value") == ""), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("blank_count"),
                 F.count(F.col("value")).alias("distinct_count")))


def _row_groups(staging: DataFrame) -> DataFrame:
    """Distinct full rows (NULLs equal) with their occurrence counts."""
    return staging.groupBy(*[f.name for f in STAGING_SCHEMA.fields]).agg(F.count(F.lit(1)).alias("_n"))


def staging_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Total rows, distinct full rows, rows occurring more than once, surplus copies."""
    return (_row_groups(staging)
            .agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"))
            .select(F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    "distinct_rows", "repeated_groups",
                    (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                    .alias("surplus_rows")))


def staging_id_conflicts(staging: DataFrame) -> DataFrame:
    """Per id value (NULL included): rows carrying it, distinct full rows among
    them, and whether they conflict."""
    return (_row_groups(staging).groupBy("id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("conflict", F.col("distinct_rows") > 1))


DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]


def invalid_date_values(staging: DataFrame) -> DataFrame:
    """Non-NULL date texts that do not parse as M/d/yyyy, per column, with row counts."""
    return (_pairs(staging, DATE_COLUMNS, F.col)
            .where(F.col("value").isNotNull() & parse_mdy("value").isNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


COUNTRY_COLUMNS = ["customer_country", "seller_country", "store_country", "supplier_country"]


def normalize_spelling(c: F.Column) -> F.Column:
    """Surrounding white space (any Unicode space) removed, Unicode lower case."""
    return F.lower(trimmed(c))


def country_spelling_variants(staging: DataFrame) -> DataFrame:
    """Country spellings that differ only in case or surrounding white space."""
    spellings = (_pairs(staging, COUNTRY_COLUMNS, F.col).where(non_blank("value"))
                 .groupBy(F.col("value").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normalized", normalize_spelling(F.col("spelling"))))
    variants = (spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).drop("_n"))
    return spellings.join(variants, "normalized").select("normalized", "spelling", "rows")


def product_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Products whose rows disagree on name, category, price or rating."""
    g = (staging.where(F.col("sale_product_id").isNotNull())
         .groupBy(F.col("sale_product_id").alias("product_id"))
         .agg(F.count(F.lit(1)).alias("rows"),
              F.countDistinct("product_name").alias("names"),
              F.countDistinct("product_category").alias("categories"),
              F.countDistinct("product_price").alias("prices"),
              F.countDistinct("product_rating").alias("ratings")))
    return g.where((F.col("names") > 1) | (F.col("categories") > 1) | (F.col("prices") > 1)
                   | (F.col("ratings") > 1))


def customer_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Customers whose rows disagree on e-mail, names, country or pet breed."""
    g = (staging.where(F.col("sale_customer_id").isNotNull())
         .groupBy(F.col("sale_customer_id").alias("customer_id"))
         .agg(F.count(F.lit(1)).alias("rows"),
              F.countDistinct("customer_email").alias("emails"),
              F.countDistinct("customer_first_name").alias("first_names"),
              F.countDistinct("customer_last_name").alias("last_names"),
              F.countDistinct("customer_country").alias("countries"),
              F.countDistinct("customer_pet_breed").alias("breeds")))
    return g.where((F.col("emails") > 1) | (F.col("first_names") > 1) | (F.col("last_names") > 1)
                   | (F.col("countries") > 1) | (F.col("breeds") > 1))
