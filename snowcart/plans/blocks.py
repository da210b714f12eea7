"""The building blocks of the warehouse, each shown on the real tables.

Every function applies one operator the warehouse and marts are made of to
the staging table or the stored warehouse, so it can be run, inspected and
tested on its own: renaming projections, blank filters, casts and defaults,
date parsing, the lookup joins (inner, composite, null-safe, the postal-code
fallback, role-playing dates, left outer), distinct values, grouped sums,
averages, counts, maxima and correlations, table counts, ordering and unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.functions import cents, exact_avg, non_blank, parse_mdy, two_decimals
from snowcart.functions.dates import calendar_parts
from snowcart.operators import safe_corr
from snowcart.plans.warehouse import Warehouse


def project_rename(staging: DataFrame) -> DataFrame:
    """Customer attributes of every staging row under their dimension names."""
    return staging.select(F.col("sale_customer_id").alias("customer_id"),
                          F.col("customer_first_name").alias("first_name"),
                          F.col("customer_last_name").alias("last_name"),
                          F.col("customer_age").alias("age"), F.col("customer_email").alias("email"))


def filter_non_blank(staging: DataFrame) -> DataFrame:
    """Staging rows whose product category is neither NULL nor '' (no trimming)."""
    return staging.where(non_blank("product_category")).select("id", "sale_product_id", "product_category")


def cast_types(staging: DataFrame) -> DataFrame:
    """Stored floats as two-decimal doubles and counts widened, per staging row."""
    return staging.select("id", F.col("sale_product_id").cast("int").alias("product_id"),
                          two_decimals("product_price").alias("price"),
                          two_decimals("product_weight").alias("weight"),
                          two_decimals("product_rating").alias("rating"),
                          F.col("product_reviews").cast("bigint").alias("reviews"),
                          two_decimals("sale_total_price").alias("total_price"))


def parse_date(staging: DataFrame) -> DataFrame:
    """Each sale date text with its parsed date (NULL when it does not parse)."""
    return staging.select("id", "sale_date", parse_mdy("sale_date").alias("full_date"))


def date_parts(staging: DataFrame) -> DataFrame:
    """Year, month and day of week (Sunday = 1) of every parsable sale date."""
    d = parse_mdy("sale_date")
    return staging.where(d.isNotNull()).select("id", d.alias("full_date"), *calendar_parts(d))


def coalesce_default(wh: Warehouse) -> DataFrame:
    """Store locations with their city, 'Unknown' where the location has none."""
    return (wh.table("dim_store").select("store_id", "store_name", "location_id")
            .join(wh.table("dim_location").select("location_id", "city_id"), "location_id")
            .join(wh.small("dim_city").select("city_id", "city"), "city_id", "left")
            .select("store_id", "store_name", F.coalesce("city", F.lit("Unknown")).alias("city")))


def join_inner_lookup(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows with the id of their product category; rows without one drop out."""
    category = wh.small("dim_category")
    return (staging.select("id", "sale_product_id", "product_category")
            .join(category, F.col("product_category") == category["category_name"])
            .select("id", "sale_product_id", "category_id"))


def join_composite_key(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows with the store id matched on (name, e-mail); NULL never matches."""
    stores = wh.small("dim_store").select("store_id", F.col("store_name").alias("_n"), F.col("email").alias("_e"))
    return (staging.select("id", "store_name", "store_email")
            .join(stores, (F.col("store_name") == F.col("_n")) & (F.col("store_email") == F.col("_e")))
            .select("id", "store_name", "store_email", "store_id"))


def join_null_safe(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows with the city id of their store: city equal, and state
    equal or NULL on both sides."""
    cities = wh.small("dim_city")
    return (staging.select("id", "store_city", "store_state")
            .join(cities, (F.col("store_city") == cities["city"])
                  & F.col("store_state").eqNullSafe(cities["state"]))
            .select("id", "store_city", "store_state", "city_id"))


def join_blank_fallback(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Customer rows matched to city-less locations of their country whose
    postal code equals theirs, or is NULL while theirs is NULL or ''.

    The OR-condition is split into two equi-joins (exact code; NULL location
    for a blank code) and unioned, so no country-wide pairs are ever formed."""
    country = wh.small("dim_country")
    rows = (staging.select("id", "sale_customer_id", "customer_country", "customer_postal_code")
            .join(country, F.col("customer_country") == country["country"]))
    locs = (wh.table("dim_location").where(F.col("city_id").isNull())
            .select("location_id", F.col("country_id").alias("_c"), F.col("postal_code").alias("_p")))
    exact = rows.join(locs, (F.col("country_id") == F.col("_c")) & (F.col("customer_postal_code") == F.col("_p")))
    blank = (rows.where(F.coalesce("customer_postal_code", F.lit("")) == "")
             .join(locs.where(F.col("_p").isNull()), F.col("country_id") == F.col("_c")))
    cols = ["id", "sale_customer_id", "customer_postal_code", "location_id"]
    return exact.select(*cols).unionByName(blank.select(*cols))


def join_role_playing_date(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows with the date ids of their product's release and expiry:
    one date dimension joined in two roles."""
    dates = wh.small("dim_date").select("date_id", "full_date")
    rel = dates.select(F.col("date_id").alias("release_date_id"), F.col("full_date").alias("_r"))
    exp = dates.select(F.col("date_id").alias("expiry_date_id"), F.col("full_date").alias("_x"))
    return (staging.select("id", "sale_product_id", parse_mdy("product_release_date").alias("_rd"),
                           parse_mdy("product_expiry_date").alias("_xd"))
            .join(rel, F.col("_rd") == F.col("_r")).join(exp, F.col("_xd") == F.col("_x"))
            .select("id", "sale_product_id", "release_date_id", "expiry_date_id"))


def join_left_outer(wh: Warehouse) -> DataFrame:
    """Every location with its city name, kept when it has no city."""
    return (wh.table("dim_location")
            .join(wh.small("dim_city").select("city_id", "city"), "city_id", "left")
            .select("location_id", "country_id", "city_id", "city", "postal_code", "address"))


def agg_distinct(staging: DataFrame) -> DataFrame:
    """Distinct (customer pet type, breed) pairs of the staging rows, NULLs equal."""
    return staging.select("customer_pet_type", "customer_pet_breed").distinct()


def agg_sum(wh: Warehouse) -> DataFrame:
    """Units and exact revenue per (store, product)."""
    return (wh.table("fact_sales").groupBy("store_id", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum(cents("total_price")).cast("double").alias("total_revenue")))


def agg_avg(wh: Warehouse) -> DataFrame:
    """Average sale value per seller: exact sum over the non-NULL count."""
    g = wh.table("fact_sales").groupBy("seller_id").agg(F.sum(cents("total_price")).alias("_s"),
                                                        F.count("total_price").alias("_n"))
    return g.select("seller_id", exact_avg("_s", "_n").alias("avg_check"))


def agg_count(wh: Warehouse) -> DataFrame:
    """Sale lines and priced sale lines per sale date."""
    return (wh.table("fact_sales").groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("total_price").alias("priced_rows")))


def agg_max(wh: Warehouse) -> DataFrame:
    """Largest review count per product category."""
    return (wh.table("dim_product").groupBy("category_id")
            .agg(F.max("reviews").cast("bigint").alias("max_reviews")))


def agg_corr(wh: Warehouse) -> DataFrame:
    """Correlation of units with sale value per store (0.0 when undefined)."""
    return (wh.table("fact_sales").groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("rows"), safe_corr("quantity", "total_price").alias("correlation")))


def agg_table_count(staging: DataFrame) -> DataFrame:
    """Rows of the staging table."""
    return staging.agg(F.count(F.lit(1)).alias("rows"))


def order_by(time_sales: DataFrame) -> DataFrame:
    """The monthly mart in calendar order."""
    return time_sales.orderBy("year", "month")


def union_distinct(staging: DataFrame) -> DataFrame:
    """Distinct non-blank countries named by any of the four roles, one scan."""
    v = F.explode(F.array("customer_country", "seller_country", "store_country", "supplier_country"))
    return staging.select(v.alias("country")).where(non_blank("country")).distinct()


def union_all(wh: Warehouse) -> DataFrame:
    """Row counts of the stored dimensions, labelled and concatenated."""
    parts = [wh.table(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for t in ("dim_country", "dim_city", "dim_location", "dim_customer", "dim_product")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
