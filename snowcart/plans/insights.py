"""Sales analyses over the stored warehouse.

Attributes always come from dimension rows, reached through the keys stored in
the fact.  As in the marts, the fact is first aggregated by the key a question
needs (partially, before any shuffle) and only the per-key result is joined to
the dimensions, so hot customers or products never move as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snowcart.functions import cents, exact_avg, exact_sum, parse_mdy, two_decimals
from snowcart.operators import broadcast_if_small
from snowcart.plans.warehouse import Warehouse


def fact_by(wh: Warehouse, *keys: str) -> DataFrame:
    """Fact aggregated by ``keys``: rows, units, exact revenue and its non-NULL count."""
    return (wh.table("fact_sales").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("quantity").alias("units"),
                 exact_sum("total_price").alias("revenue"),
                 F.count("total_price").alias("priced")))


def _totals(*extra: F.Column) -> list[F.Column]:
    return [F.sum("rows").cast("bigint").alias("orders_count"),
            F.sum("revenue").alias("_revenue"), F.sum("priced").alias("_priced"), *extra]


def _money(c: str) -> F.Column:
    return F.col(c).cast("double")


def _location_country(wh: Warehouse, alias: str = "country") -> DataFrame:
    """location_id -> country name."""
    return (wh.table("dim_location").select("location_id", "country_id")
            .join(wh.small("dim_country").select("country_id", F.col("country").alias(alias)),
                  "country_id").drop("country_id"))


def sales_by_pet_type(wh: Warehouse) -> DataFrame:
    """Revenue, sale count and buying customers per type of the customer's pet."""
    per_customer = fact_by(wh, "customer_id")
    pets = (wh.small("dim_pet").join(wh.small("dim_pet_type"), "pet_type_id")
            .select("pet_id", "type"))
    return (per_customer.join(wh.table("dim_customer").select("customer_id", "pet_id"), "customer_id")
            .join(pets, "pet_id")
            .groupBy("type")
            .agg(F.count(F.lit(1)).alias("customers"), *_totals())
            .select("type", "customers", "orders_count", _money("_revenue").alias("total_revenue")))


def sales_by_brand(wh: Warehouse) -> DataFrame:
    """Units, revenue and revenue rank per product brand (brands are few; the
    rank window runs over one row per brand)."""
    per_product = fact_by(wh, "product_id")
    brands = (wh.table("dim_product").select("product_id", "brand_id")
              .join(wh.small("dim_brand"), "brand_id"))
    g = (per_product.join(brands, "product_id").groupBy("brand_name")
         .agg(*_totals(F.sum("units").cast("bigint").alias("total_quantity"))))
    return g.select("brand_name", "orders_count", "total_quantity",
                    _money("_revenue").alias("total_revenue"))


def seller_performance(wh: Warehouse) -> DataFrame:
    """Sale count, revenue and average check per seller (rank added by the caller)."""
    per_seller = fact_by(wh, "seller_id")
    sellers = (wh.table("dim_seller").select("seller_id", "first_name", "last_name", "location_id")
               .join(_location_country(wh), "location_id"))
    return (per_seller.join(sellers, "seller_id")
            .select("seller_id", "first_name", "last_name", "country",
                    F.col("rows").alias("orders_count"), _money("revenue").alias("total_revenue"),
                    exact_avg("revenue", "priced").alias("avg_check")))


def sales_by_day_of_week(wh: Warehouse) -> DataFrame:
    """Sale count, revenue and average check per day of week (1 = Sunday)."""
    return (fact_by(wh, "date_id").join(wh.small("dim_date"), "date_id")
            .groupBy("day_of_week").agg(*_totals())
            .select("day_of_week", "orders_count", _money("_revenue").alias("total_revenue"),
                    exact_avg("_revenue", "_priced").alias("avg_check")))


# Customer age bands: (label, lowest age, highest age); NULL or under 18 is 'unknown'.
AGE_BANDS = [("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
             ("55-64", 55, 64), ("65+", 65, None)]


def age_band(age: F.Column) -> F.Column:
    expr = F.lit("unknown")
    for label, lo, hi in reversed(AGE_BANDS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, label).otherwise(expr)
    return expr


def customer_age_bands(wh: Warehouse) -> DataFrame:
    """Buying customers, sales and revenue per customer age band."""
    return (fact_by(wh, "customer_id")
            .join(wh.table("dim_customer").select("customer_id", "age"), "customer_id")
            .groupBy(age_band(F.col("age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("customers"), *_totals())
            .select("age_band", "customers", "orders_count", _money("_revenue").alias("total_revenue")))


def _customer_days(wh: Warehouse) -> DataFrame:
    """Fact aggregated per (customer, sale date)."""
    return (fact_by(wh, "customer_id", "date_id")
            .join(wh.small("dim_date").select("date_id", "full_date", "year", "month"), "date_id"))


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    days = _customer_days(wh)
    latest = wh.table("fact_sales").join(wh.small("dim_date"), "date_id").select(F.max("full_date")).scalar()
    per_customer = (days.groupBy("customer_id")
                    .agg(F.max("full_date").alias("last_purchase"),
                         F.sum("rows").cast("bigint").alias("frequency"),
                         F.count(F.lit(1)).alias("active_days"),
                         F.sum("revenue").alias("_revenue")))
    return per_customer.select("customer_id", "last_purchase",
                               F.datediff(latest, F.col("last_purchase")).alias("recency_days"),
                               "frequency", "active_days", _money("_revenue").alias("monetary"))


def new_vs_returning_by_month(wh: Warehouse) -> DataFrame:
    """Per month: customers buying for the first time versus returning ones,
    with the revenue of each group that month."""
    ym = F.col("year") * 12 + F.col("month")
    per_month = (_customer_days(wh).groupBy("customer_id", "year", "month")
                 .agg(F.sum("revenue").alias("revenue"))
                 .withColumn("_ym", ym))
    first = per_month.groupBy("customer_id").agg(F.min("_ym").alias("_first_ym"))
    is_new = F.col("_ym") == F.col("_first_ym")
    return (per_month.join(first, "customer_id")
            .groupBy("year", "month")
            .agg(F.count(F.when(is_new, 1)).alias("new_customers"),
                 F.count(F.when(~is_new, 1)).alias("returning_customers"),
                 F.sum(F.when(is_new, F.col("revenue"))).cast("double").alias("new_revenue"),
                 F.sum(F.when(~is_new, F.col("revenue"))).cast("double").alias("returning_revenue")))


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """How many customers first seen in a month buy again in each later month,
    and what they spend; months without buyers are included up to the fact's last."""
    per_month = (_customer_days(wh)
                 .groupBy("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("_month"))
                 .agg(F.sum("revenue").alias("revenue")))
    cohorts = per_month.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    active = (per_month.join(cohorts, "customer_id").groupBy("_cohort", "_month")
              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    last = per_month.select(F.max("_month")).scalar()
    grid = (cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size")).withColumn("_last", last)
            .select("_cohort", "cohort_size", F.explode(F.sequence("_cohort", "_last")).alias("_month")))
    buyers = F.coalesce("active", F.lit(0))
    return grid.join(active, ["_cohort", "_month"], "left").select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("_month") - F.col("_cohort")).alias("months_since"), "cohort_size",
        buyers.alias("active_customers"), (buyers / F.col("cohort_size")).alias("retention"),
        F.coalesce(_money("revenue"), F.lit(0.0)).alias("revenue"))


def category_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, units and sale count per product category and month."""
    pairs = fact_by(wh, "product_id", "date_id")
    products = (wh.table("dim_product").select("product_id", "category_id")
                .join(wh.small("dim_category"), "category_id"))
    return (pairs.join(products, "product_id")
            .join(wh.small("dim_date").select("date_id", "year", "month"), "date_id")
            .groupBy("category_name", "year", "month")
            .agg(*_totals(F.sum("units").cast("bigint").alias("total_quantity")))
            .select("category_name", "year", "month", "orders_count", "total_quantity",
                    _money("_revenue").alias("total_revenue")))


def supplier_product_mix(wh: Warehouse) -> DataFrame:
    """Per supplier: distinct products and categories sold, sale count, revenue."""
    pairs = fact_by(wh, "supplier_id", "product_id")
    products = wh.table("dim_product").select("product_id", "category_id")
    per_supplier = (pairs.join(products, "product_id").groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.countDistinct("category_id").alias("categories"),
                         *_totals()))
    return (per_supplier.join(wh.table("dim_supplier").select("supplier_id", "name"), "supplier_id")
            .select("supplier_id", "name", "products", "categories", "orders_count",
                    _money("_revenue").alias("total_revenue")))


def category_brand_cube(wh: Warehouse) -> DataFrame:
    """Revenue and sale count over every (category, brand) combination, with
    per-category and per-brand subtotals and a grand total."""
    per_product = fact_by(wh, "product_id")
    products = (wh.table("dim_product").select("product_id", "category_id", "brand_id")
                .join(wh.small("dim_category"), "category_id")
                .join(wh.small("dim_brand"), "brand_id"))
    g = (per_product.join(products, "product_id")
         .cube("category_name", "brand_name")
         .agg(*_totals(F.grouping_id().alias("_gid"))))
    level = (F.when(F.col("_gid") == 0, "both").when(F.col("_gid") == 1, "category")
             .when(F.col("_gid") == 2, "brand").otherwise("all"))
    return g.select(level.alias("level"), "category_name", "brand_name", "orders_count",
                    _money("_revenue").alias("total_revenue"))


def fact_sales_wide(wh: Warehouse) -> DataFrame:
    """Every fact row with the readable attributes of its date, customer,
    product, store and supplier, read through the stored keys."""
    col = F.col
    customers = (wh.table("dim_customer").select("customer_id", "location_id")
                 .join(_location_country(wh, "customer_country"), "location_id").drop("location_id"))
    products = (wh.table("dim_product").select("product_id", "product_name", "category_id", "brand_id",
                                               "pet_category_id")
                .join(wh.small("dim_category"), "category_id")
                .join(wh.small("dim_brand"), "brand_id")
                .join(wh.small("dim_pet_category").select("pet_category_id",
                                                          col("category_name").alias("pet_category")),
                      "pet_category_id")
                .drop("category_id", "brand_id", "pet_category_id"))
    stores = (wh.table("dim_store").select("store_id", "store_name", "location_id")
              .join(wh.table("dim_location").select("location_id", "country_id", "city_id"), "location_id")
              .join(wh.small("dim_city").select("city_id", col("city").alias("store_city")), "city_id", "left")
              .join(wh.small("dim_country").select("country_id", col("country").alias("store_country")),
                    "country_id")
              .select("store_id", "store_name", "store_city", "store_country"))
    suppliers = (wh.table("dim_supplier").select("supplier_id", col("name").alias("supplier_name"),
                                                 "location_id")
                 .join(_location_country(wh, "supplier_country"), "location_id").drop("location_id"))
    dates = wh.small("dim_date").select("date_id", "full_date", "year", "month")
    fact = wh.table("fact_sales")
    joined = (fact.join(dates, "date_id")
              .join(broadcast_if_small(customers, rows=wh.count("dim_customer")), "customer_id")
              .join(broadcast_if_small(products, rows=wh.count("dim_product")), "product_id")
              .join(broadcast_if_small(stores, rows=wh.count("dim_store")), "store_id")
              .join(broadcast_if_small(suppliers, rows=wh.count("dim_supplier")), "supplier_id"))
    return joined.select("sale_id", "full_date", "year", "month", "customer_id", "customer_country",
                         "seller_id", "product_id", "product_name", "category_name", "brand_name",
                         "pet_category", "store_name", "store_city", "store_country", "supplier_name",
                         "supplier_country", "quantity", "total_price")


def product_price_history(staging: DataFrame) -> DataFrame:
    """Periods of unchanged price per product.

    A day's price is the one most of its rows carry (the lowest of ties).  The
    windows run over one row per product and day, however often it sold."""
    price = two_decimals("product_price")
    daily = (staging.select(F.col("sale_product_id").alias("product_id"), parse_mdy("sale_date").alias("day"),
                            price.alias("price"))
             .dropna().groupBy("product_id", "day", "price").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("product_id", "day").agg(F.min(F.struct(-F.col("rows"), "price")).alias("usual"))
             .select("product_id", "day", "usual.price"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    changes = (daily.withColumn("previous_price", F.lag("price").over(by_day))
               .where(~F.col("price").eqNullSafe(F.col("previous_price"))))
    return changes.select("product_id", F.col("day").alias("valid_from"),
                          F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"), "price", "previous_price")


def revenue_change_drivers(wh: Warehouse) -> DataFrame:
    """Per year and category, how prices, units and the product range changed revenue
    since the year before.

    A product sold in both years splits its change at last year's average price; any
    other counts as range.  Sums are exact decimals, rounded to cents at the end."""
    sold = (wh.table("fact_sales").where("quantity IS NOT NULL AND total_price IS NOT NULL")
            .groupBy("product_id", "date_id").agg(F.sum("quantity").alias("units"), F.sum(cents("total_price")).alias("revenue"))
            .join(wh.small("dim_date").select("date_id", "year"), "date_id")
            .groupBy("product_id", "year").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    years = sold.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    later = F.col("_later")

    def total(c: str, when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("decimal(20,2)" if c == "revenue" else "decimal(12,0)")

    pairs = (sold.withColumn("_later", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("year", F.when(later, F.col("year")).otherwise(F.col("year") + 1))
             .join(F.broadcast(compared), "year")  # one row per year
             .groupBy("product_id", "year").agg(total("units", ~later).alias("q0"), total("units", later).alias("q1"),
                                                total("revenue", ~later).alias("r0"), total("revenue", later).alias("r1")))
    q0, q1, r0, r1 = (F.col(c) for c in ("q0", "q1", "r0", "r1"))
    both = (q0 > 0) & (q1 > 0)
    at_old_price = (r0 * q1).cast("decimal(24,2)") / F.nullif(q0, F.lit(0).cast("decimal(12,0)"))
    effects = {"price_effect": F.when(both, r1 - at_old_price), "volume_effect": F.when(both, at_old_price - r0),
               "range_effect": F.when(~both, r1 - r0)}
    products = (wh.table("dim_product").select("product_id", "category_id").join(wh.small("dim_category"), "category_id"))
    # The first rounding removes what division left beyond the 10th place, so that halves are seen as such.
    return (pairs.join(products, "product_id").groupBy("year", "category_name")
            .agg(F.sum("r0").cast("double").alias("previous_revenue"), F.sum("r1").cast("double").alias("revenue"),
                 *[F.round(F.round(F.coalesce(F.sum(c), F.lit(0)), 10), 2).cast("double").alias(n) for n, c in effects.items()]))


def resolve_sales(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """``staging`` with date_id, store_id, supplier_id and ``reason``: the first
    lookup that fails (sale_date, customer, seller, product, store, supplier),
    NULL for rows that belong in the fact.  Also works on a stream of rows."""
    col = F.col

    def keys(table: str, *columns: F.Column) -> DataFrame:
        return broadcast_if_small(wh.table(table).select(*columns), rows=wh.count(table))

    rows = staging.join(keys("dim_date", "date_id", col("full_date").alias("_day")),
                        parse_mdy("sale_date") == col("_day"), "left")
    for name in ("customer", "seller", "product"):
        rows = rows.join(keys(f"dim_{name}", col(f"{name}_id").alias(f"_{name}")),
                         col(f"sale_{name}_id") == col(f"_{name}"), "left")
    rows = (rows.join(keys("dim_store", "store_id", col("store_name").alias("_s1"), col("email").alias("_s2")),
                      (col("store_name") == col("_s1")) & (col("store_email") == col("_s2")), "left")
            .join(keys("dim_supplier", "supplier_id", col("name").alias("_u1"), col("email").alias("_u2")),
                  (col("supplier_name") == col("_u1")) & (col("supplier_email") == col("_u2")), "left"))
    reason = F.when(col("date_id").isNull(), "sale_date")
    for name, found in (("customer", "_customer"), ("seller", "_seller"), ("product", "_product"),
                        ("store", "store_id"), ("supplier", "supplier_id")):
        reason = reason.when(col(found).isNull(), name)
    return rows.select(*staging.columns, "date_id", "store_id", "supplier_id", reason.alias("reason"))


def unresolved_sales(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows that never reach the fact, counted by the first lookup that fails."""
    return (resolve_sales(staging, wh).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


__all__ = ["fact_by", "sales_by_pet_type", "sales_by_brand", "seller_performance",
           "sales_by_day_of_week", "customer_age_bands", "age_band", "customer_rfm",
           "new_vs_returning_by_month", "category_monthly_revenue", "supplier_product_mix",
           "category_brand_cube", "fact_sales_wide", "unresolved_sales", "resolve_sales", "customer_cohort_retention",
           "product_price_history", "revenue_change_drivers"]
