"""Business questions answered from the six report marts.

Each function takes the stored mart(s) and returns a DataFrame.  Top-k
questions break ties on the mart's grain so that the answer is repeatable;
descending orders put NULL last and ascending ones NULL first.  Totals over
money columns are summed exactly in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.functions import cents
from snowcart.operators import safe_corr


def _exact_total(c: str) -> F.Column:
    """Exact cents sum of a money column of a mart, as a double."""
    return F.sum(cents(c)).cast("double")


def _diff(a: str, b: str) -> F.Column:
    """Exact difference of two money columns, NULL when either is NULL."""
    return (cents(a) - cents(b)).cast("double")


def _top(df: DataFrame, k: int, desc: str, *grain: str) -> DataFrame:
    return df.orderBy(F.col(desc).desc_nulls_last(), *[F.col(g).asc_nulls_first() for g in grain]).limit(k)


# --- product sales mart -------------------------------------------------------

def top_products(product_sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products (name, category) with the most units sold."""
    return (_top(product_sales, k, "total_quantity_sold", "product_name", "category_name")
            .select("product_name", "category_name", "total_quantity_sold", "total_revenue",
                    "sales_rank"))


def revenue_by_category(product_sales: DataFrame) -> DataFrame:
    """Total revenue and units per product category."""
    return (product_sales.groupBy("category_name")
            .agg(_exact_total("total_revenue").alias("total_revenue"),
                 F.sum("total_quantity_sold").cast("bigint").alias("total_quantity_sold")))


def product_rating_reviews(product_sales: DataFrame) -> DataFrame:
    """Average rating and review count for each product."""
    return product_sales.select("product_name", "category_name", "avg_rating", "reviews_count")


# --- customer sales mart ------------------------------------------------------

def top_customers(customer_sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest total spend."""
    return (_top(customer_sales, k, "total_spent", "customer_id")
            .select("customer_id", "first_name", "last_name", "country", "total_spent",
                    "spending_rank"))


def customers_by_country(customer_sales: DataFrame) -> DataFrame:
    """Buying customers per country, their share of all buying customers, and spend."""
    total = customer_sales.select(F.count(F.lit(1))).scalar()
    return (customer_sales.groupBy("country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 _exact_total("total_spent").alias("total_spent"))
            .select("country", "customers",
                    (F.col("customers") / total).cast("double").alias("share"), "total_spent"))


def customer_avg_check(customer_sales: DataFrame) -> DataFrame:
    """Average sale value for each customer."""
    return customer_sales.select("customer_id", "orders_count", "avg_check")


def top_customers_per_country(customer_sales: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending customers of each country.

    ``row_number() <= k`` is planned with a partial window group limit before
    the shuffle, so a country holding most customers sends only k rows per
    task."""
    w = Window.partitionBy("country").orderBy(F.col("total_spent").desc_nulls_last(),
                                              F.col("customer_id").asc_nulls_first())
    return (customer_sales.select("country", "customer_id", "total_spent",
                                  F.row_number().over(w).alias("position"))
            .where(F.col("position") <= k)
            .select("country", F.col("position").cast("int"), "customer_id", "total_spent"))


# --- time sales mart ----------------------------------------------------------

def sales_trends(time_sales: DataFrame) -> DataFrame:
    """Revenue and sale count per month, and per year as exact sums of its months."""
    months = time_sales.select(F.lit("month").alias("period"), "year", "month", "orders_count",
                               "total_revenue")
    years = (time_sales.groupBy("year")
             .agg(F.sum("orders_count").cast("bigint").alias("orders_count"),
                  _exact_total("total_revenue").alias("total_revenue"))
             .select(F.lit("year").alias("period"), "year", F.lit(None).cast("int").alias("month"),
                     "orders_count", "total_revenue"))
    return months.unionByName(years)


def period_comparison(time_sales: DataFrame) -> DataFrame:
    """Each month's revenue against the previous calendar month and the same
    month a year earlier (NULL when that month has no sales).

    Months are matched by their calendar index (year * 12 + month), never by
    row position, so a missing month is never skipped over."""
    idx = (F.col("year") * 12 + F.col("month") - 1)
    cur = time_sales.select("year", "month", "total_revenue", idx.alias("_idx"))
    prev_m = time_sales.select((idx + 1).alias("_idx"), F.col("total_revenue").alias("prev_month_revenue"))
    prev_y = time_sales.select((idx + 12).alias("_idx"), F.col("total_revenue").alias("prev_year_revenue"))
    joined = cur.join(prev_m, "_idx", "left").join(prev_y, "_idx", "left")
    return joined.select("year", "month", "total_revenue", "prev_month_revenue", "prev_year_revenue",
                         _diff("total_revenue", "prev_month_revenue").alias("mom_change"),
                         _diff("total_revenue", "prev_year_revenue").alias("yoy_change"))


def monthly_avg_order(time_sales: DataFrame) -> DataFrame:
    """Average sale value per month."""
    return time_sales.select("year", "month", "orders_count", "avg_order_size")


def time_report_for_year(time_sales: DataFrame, year: int = 2023) -> DataFrame:
    """The monthly rows of one year, as the keyed store serves a partition."""
    return time_sales.where(F.col("year") == year).orderBy("month")


# --- store sales mart ---------------------------------------------------------

def top_stores(store_sales: DataFrame, k: int = 5) -> DataFrame:
    """The k stores with the highest revenue."""
    return (_top(store_sales, k, "total_revenue", "store_name", "city", "country")
            .select("store_name", "city", "country", "total_revenue", "revenue_rank"))


def sales_by_city_country(store_sales: DataFrame) -> DataFrame:
    """Revenue and sale count per (country, city) and per country."""
    g = (store_sales.rollup("country", "city")
         .agg(F.sum("orders_count").cast("bigint").alias("orders_count"),
              _exact_total("total_revenue").alias("total_revenue"),
              F.grouping_id().alias("_gid")))
    return (g.where(F.col("_gid") < 3)
            .select(F.when(F.col("_gid") == 0, "city").otherwise("country").alias("level"),
                    "country", "city", "orders_count", "total_revenue"))


def store_avg_check(store_sales: DataFrame) -> DataFrame:
    """Average sale value for each store."""
    return store_sales.select("store_name", "city", "country", "orders_count", "avg_check")


def store_share_of_country(store_sales: DataFrame) -> DataFrame:
    """Each store's share of its country's revenue (exact country sums)."""
    per_country = (store_sales.groupBy(F.col("country").alias("_country"))
                   .agg(F.sum(cents("total_revenue")).alias("_country_total")))
    share = F.when((F.col("_country_total") != 0) & F.col("total_revenue").isNotNull(),
                   F.col("total_revenue") / F.col("_country_total").cast("double"))
    return (store_sales.join(per_country, store_sales["country"].eqNullSafe(F.col("_country")), "left")
            .select("store_name", "city", "country", "total_revenue", share.alias("share")))


# --- supplier sales mart ------------------------------------------------------

def top_suppliers(supplier_sales: DataFrame, k: int = 5) -> DataFrame:
    """The k suppliers with the highest revenue."""
    return (_top(supplier_sales, k, "total_revenue", "supplier_name", "supplier_country")
            .select("supplier_name", "supplier_country", "total_revenue", "revenue_rank"))


def supplier_avg_price(supplier_sales: DataFrame) -> DataFrame:
    """Average price of the products each supplier sold."""
    return supplier_sales.select("supplier_name", "supplier_country", "avg_product_price")


def sales_by_supplier_country(supplier_sales: DataFrame) -> DataFrame:
    """Revenue, sale count and supplier count per supplier country."""
    return (supplier_sales.groupBy("supplier_country")
            .agg(F.count(F.lit(1)).alias("suppliers"),
                 F.sum("orders_count").cast("bigint").alias("orders_count"),
                 _exact_total("total_revenue").alias("total_revenue")))


# --- product quality mart -----------------------------------------------------

def rating_extremes(quality: DataFrame) -> DataFrame:
    """Every sold product at the highest or the lowest rating, labelled."""
    rated = quality.where(F.col("rating").isNotNull())
    hi = rated.select(F.max("rating")).scalar()
    lo = rated.select(F.min("rating")).scalar()
    cols = ["product_id", "product_name", "category_name", "rating"]
    return (rated.where(F.col("rating") == hi).select(*cols, F.lit("highest").alias("extreme"))
            .unionByName(rated.where(F.col("rating") == lo).select(*cols, F.lit("lowest").alias("extreme"))))


def rating_sales_correlation(quality: DataFrame) -> DataFrame:
    """Pearson correlation of rating with units sold across products, overall
    (category NULL) and per category; 0.0 when undefined."""
    rows = quality.where(F.col("rating").isNotNull() & F.col("total_sold").isNotNull())
    g = (rows.rollup("category_name")
         .agg(F.count(F.lit(1)).alias("products"),
              safe_corr("rating", "total_sold").alias("correlation"),
              F.grouping_id().alias("_gid")))
    return g.select(F.when(F.col("_gid") == 0, F.col("category_name")).alias("category_name"),
                    "products", "correlation")


def most_reviewed_products(quality: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reviews."""
    return (_top(quality, k, "reviews_count", "product_id")
            .select("product_id", "product_name", "category_name", "reviews_count", "rating"))


def quality_report_for_category(quality: DataFrame, category: str = "Toys") -> DataFrame:
    """The quality rows of one category, in the keyed store's clustering order."""
    return (quality.where(F.col("category_name") == category)
            .orderBy(F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_first()))


def report_any_rows(mart: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of a mart, as a console spot check reads them."""
    return mart.limit(n)
