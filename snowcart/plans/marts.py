"""The six report marts, computed from the stored warehouse.

Each mart first aggregates the fact by the dimension key it needs (a partial
aggregation, so a product on a tenth of all sales collapses before the
shuffle) and only then joins the much smaller per-key result to the
dimensions.  Money is summed exactly in cents and turned into doubles at the
end; ranks use the range-partitioned rank operator instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.functions import exact_avg, exact_sum
from snowcart.operators import broadcast_if_small, rank_desc
from snowcart.plans.warehouse import Warehouse, run_together
from snowcart.schemas import MART_NAMES, MART_SCHEMAS
from snowcart.sources.tables import TableStore


def _fact_by(wh: Warehouse, *keys: str) -> DataFrame:
    """Fact aggregated by ``keys``: rows, units, exact revenue and its non-NULL count."""
    return (wh.table("fact_sales").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("quantity").alias("units"),
                 exact_sum("total_price").alias("revenue"),
                 F.count("total_price").alias("priced")))


def _money(c: str) -> F.Column:
    return F.col(c).cast("double")


def product_sales(wh: Warehouse) -> DataFrame:
    """Units, revenue, row-weighted average rating, largest review count and rank
    per (product name, category name)."""
    by_product = _fact_by(wh, "product_id")
    products = (wh.table("dim_product").select("product_id", "product_name", "category_id",
                                               "rating", "reviews")
                .join(wh.small("dim_category"), "category_id"))
    rating = F.col("rating").cast("decimal(10,2)")
    grouped = (by_product.join(products, "product_id")
               .groupBy("product_name", "category_name")
               .agg(F.sum("units").cast("bigint").alias("total_quantity_sold"),
                    F.sum("revenue").alias("_revenue"),
                    F.sum(rating * F.col("rows")).alias("_rating_sum"),
                    F.sum(F.when(F.col("rating").isNotNull(), F.col("rows"))).alias("_rated_rows"),
                    F.max("reviews").cast("bigint").alias("reviews_count")))
    mart = grouped.select("product_name", "category_name", "total_quantity_sold",
                          _money("_revenue").alias("total_revenue"),
                          exact_avg("_rating_sum", "_rated_rows").alias("avg_rating"),
                          "reviews_count")
    return mart


def customer_sales(wh: Warehouse) -> DataFrame:
    """Sale count, exact spend, average check and spending rank per customer."""
    by_customer = _fact_by(wh, "customer_id")
    customers = (wh.table("dim_customer").select("customer_id", "first_name", "last_name", "email",
                                                 "location_id")
                 .join(wh.table("dim_location").select("location_id", "country_id"), "location_id")
                 .join(wh.small("dim_country"), "country_id"))
    mart = (by_customer.join(customers, "customer_id")
            .select("customer_id", "first_name", "last_name", "email", "country",
                    F.col("rows").alias("orders_count"),
                    _money("revenue").alias("total_spent"),
                    exact_avg("revenue", "priced").alias("avg_check")))
    return mart


def time_sales(wh: Warehouse) -> DataFrame:
    """Sale count, revenue, average sale value and year-to-date revenue per month."""
    by_date = _fact_by(wh, "date_id")
    monthly = (by_date.join(wh.small("dim_date"), "date_id")
               .groupBy("year", "month")
               .agg(F.sum("rows").alias("orders_count"),
                    F.sum("revenue").alias("_revenue"),
                    F.sum("priced").alias("_priced")))
    # At most twelve rows per year: a window per year is small by construction.
    ytd = Window.partitionBy("year").orderBy("month").rangeBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", F.col("orders_count").cast("bigint").alias("orders_count"),
        _money("_revenue").alias("total_revenue"),
        exact_avg("_revenue", "_priced").alias("avg_order_size"),
        F.sum("_revenue").over(ytd).cast("double").alias("cumulative_revenue"))


def store_sales(wh: Warehouse) -> DataFrame:
    """Sale count, revenue, average check and rank per (store name, city, country).

    A store location without a city is grouped under NULL and shown as 'Unknown'."""
    by_store = _fact_by(wh, "store_id")
    stores = (wh.table("dim_store").select("store_id", "store_name", "location_id")
              .join(wh.table("dim_location").select("location_id", "country_id", "city_id"),
                    "location_id")
              .join(wh.small("dim_city").select("city_id", "city"), "city_id", "left")
              .join(wh.small("dim_country"), "country_id"))
    grouped = (by_store.join(stores, "store_id")
               .groupBy("store_name", "city", "country")
               .agg(F.sum("rows").cast("bigint").alias("orders_count"),
                    F.sum("revenue").alias("_revenue"),
                    F.sum("priced").alias("_priced")))
    mart = grouped.select("store_name", F.coalesce("city", F.lit("Unknown")).alias("city"), "country",
                          "orders_count", _money("_revenue").alias("total_revenue"),
                          exact_avg("_revenue", "_priced").alias("avg_check"))
    return mart


def supplier_sales(wh: Warehouse) -> DataFrame:
    """Sale count, revenue, row-weighted average product price and rank per
    (supplier name, supplier country)."""
    # Suppliers sell most products, so summing per supplier and product first would hardly save rows.
    prices = broadcast_if_small(wh.table("dim_product").select("product_id", "price"), rows=wh.count("dim_product"))
    per_supplier = (wh.table("fact_sales").join(prices, "product_id")
                    .groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("rows"), exact_sum("total_price").alias("revenue"),
                         F.count("total_price").alias("priced"), exact_sum("price").alias("_price_sum"),
                         F.count("price").alias("_price_rows")))
    suppliers = (wh.table("dim_supplier").select("supplier_id", F.col("name").alias("supplier_name"),
                                                 "location_id")
                 .join(wh.table("dim_location").select("location_id", "country_id"), "location_id")
                 .join(wh.small("dim_country").select("country_id",
                                                      F.col("country").alias("supplier_country")),
                       "country_id"))
    grouped = (per_supplier.join(suppliers, "supplier_id")
               .groupBy("supplier_name", "supplier_country")
               .agg(F.sum("rows").cast("bigint").alias("orders_count"),
                    F.sum("revenue").alias("_revenue"),
                    F.sum("_price_sum").alias("_price_sum"),
                    F.sum("_price_rows").alias("_price_rows")))
    mart = grouped.select("supplier_name", "supplier_country", "orders_count",
                          _money("_revenue").alias("total_revenue"),
                          exact_avg("_price_sum", "_price_rows").alias("avg_product_price"))
    return mart


def product_quality(wh: Warehouse) -> DataFrame:
    """Rating, reviews, units and revenue per sold product.

    ``rating_sales_corr`` correlates rating with units inside a group whose key
    includes the rating, which is undefined; the mart keeps the column with its
    fallback value 0.0.  The useful correlation across products is a separate
    question built on this mart."""
    by_product = _fact_by(wh, "product_id")
    products = (wh.table("dim_product").select("product_id", "product_name", "category_id", "rating",
                                               "reviews")
                .join(wh.small("dim_category"), "category_id"))
    return (by_product.join(products, "product_id")
            .select(F.col("product_id").cast("int"), "product_name", "category_name",
                    F.col("rating").cast("double"), F.col("reviews").cast("bigint").alias("reviews_count"),
                    F.col("units").cast("bigint").alias("total_sold"),
                    _money("revenue").alias("total_revenue"),
                    F.lit(0.0).alias("rating_sales_corr")))


# Ranked marts: the measure ranked (descending, NULL last) and the rank column.
RANKED_BY = {
    "report_product_sales": ("total_quantity_sold", "sales_rank"),
    "report_customer_sales": ("total_spent", "spending_rank"),
    "report_store_sales": ("total_revenue", "revenue_rank"),
    "report_supplier_sales": ("total_revenue", "revenue_rank"),
}

MART_BUILDERS = {
    "report_product_sales": product_sales,
    "report_customer_sales": customer_sales,
    "report_time_sales": time_sales,
    "report_store_sales": store_sales,
    "report_supplier_sales": supplier_sales,
    "report_product_quality": product_quality,
}


def compute_mart(wh: Warehouse, store: TableStore, name: str) -> DataFrame:
    """Compute one mart from the stored warehouse and store it under its name.

    A ranked mart is stored unranked first; its row count then decides whether
    the rank runs in one task (small) or range-partitioned (large)."""
    schema = MART_SCHEMAS[name]
    df = MART_BUILDERS[name](wh)
    if name in RANKED_BY:
        measure, rank_col = RANKED_BY[name]
        base = store.write(df, f"stage_{name}_unranked")
        df = rank_desc(base, measure, rank_col, store.scratch(f"rank_{name}"),
                       rows=store.count(f"stage_{name}_unranked"))
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return store.write(df, name)


def compute_marts(wh: Warehouse, store: TableStore) -> dict[str, DataFrame]:
    """Compute all six marts once (as concurrent jobs) and store them; returns
    the stored marts."""
    stored = run_together(*[(lambda n=name: compute_mart(wh, store, n)) for name in MART_NAMES])
    return dict(zip(MART_NAMES, stored))
