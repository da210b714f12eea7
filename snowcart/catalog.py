"""Named jobs over a data folder.

Every function here takes a SparkSession and a folder holding the raw tables
(``mock_data.parquet``, ``mock_csv_lines.parquet``,
``prior_product_report.parquet``) and returns a DataFrame.  The warehouse and
the marts are built once per Spark application and folder (see
``snowcart.context``) and shared by all questions over that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowcart.context import context_for
from snowcart.operators import rank_desc
from snowcart.plans import approx, baskets, blocks, checks, cleansing, customers, insights, modeling, profiling, questions
from snowcart.plans import etl, incremental
from snowcart.plans.keyed_marts import KeyedMart, stale_rows, upsert_marts
from snowcart.plans.marts import compute_marts
from snowcart.plans.warehouse import load_warehouse as _load_warehouse
from snowcart.plans.warehouse import warehouse_counts
from snowcart.schemas import MART_NAMES, WAREHOUSE_TABLES
from snowcart.sources import csv_files
from snowcart.sources.report_stores import lookup_partition, read_lookup, read_sorted
from snowcart.sources.tables import TableStore, VersionedTable


def _ctx(spark: SparkSession, data_dir: str):
    return context_for(spark, data_dir)


def _ranked(spark: SparkSession, data_dir: str, df: DataFrame, measure: str, rank_col: str,
            name: str) -> DataFrame:
    """Store ``df``, then rank it by ``measure`` (descending, NULL last); the
    stored row count decides between one task and a range-partitioned rank."""
    ctx = _ctx(spark, data_dir)
    store = TableStore(spark, ctx.work_dir(name))
    base = store.write(df, "base")
    return rank_desc(base, measure, rank_col, store.scratch("rank"), rows=store.count("base"))


# --- warehouse tables ---------------------------------------------------------

def _wh_table(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _ctx(spark, data_dir).warehouse.table(name)
    job.__name__ = name
    job.__doc__ = f"The stored ``{name}`` table of the warehouse built from the folder's staging rows."
    return job


dim_country = _wh_table("dim_country")
dim_city = _wh_table("dim_city")
dim_location = _wh_table("dim_location")
dim_pet_type = _wh_table("dim_pet_type")
dim_pet_breed = _wh_table("dim_pet_breed")
dim_pet = _wh_table("dim_pet")
dim_category = _wh_table("dim_category")
dim_pet_category = _wh_table("dim_pet_category")
dim_brand = _wh_table("dim_brand")
dim_date = _wh_table("dim_date")
dim_customer = _wh_table("dim_customer")
dim_seller = _wh_table("dim_seller")
dim_store = _wh_table("dim_store")
dim_supplier = _wh_table("dim_supplier")
dim_product = _wh_table("dim_product")
fact_sales = _wh_table("fact_sales")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 16 warehouse tables; one row per table with its row count.

    Always builds anew, whatever this session has built before."""
    return warehouse_counts(_ctx(spark, data_dir).rebuild())


# --- marts ----------------------------------------------------------------------

def _mart(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _ctx(spark, data_dir).mart(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` mart computed from the stored warehouse."
    return job


report_product_sales = _mart("report_product_sales")
report_customer_sales = _mart("report_customer_sales")
report_time_sales = _mart("report_time_sales")
report_store_sales = _mart("report_store_sales")
report_supplier_sales = _mart("report_supplier_sales")
report_product_quality = _mart("report_product_quality")


# --- questions on the marts -------------------------------------------------------

def _on_mart(mart: str, fn, **params):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_ctx(spark, data_dir).mart(mart), **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_products = _on_mart("report_product_sales", questions.top_products)
revenue_by_category = _on_mart("report_product_sales", questions.revenue_by_category)
product_rating_reviews = _on_mart("report_product_sales", questions.product_rating_reviews)
top_customers = _on_mart("report_customer_sales", questions.top_customers)
customers_by_country = _on_mart("report_customer_sales", questions.customers_by_country)
customer_avg_check = _on_mart("report_customer_sales", questions.customer_avg_check)
top_customers_per_country = _on_mart("report_customer_sales", questions.top_customers_per_country)
sales_trends = _on_mart("report_time_sales", questions.sales_trends)
period_comparison = _on_mart("report_time_sales", questions.period_comparison)
monthly_avg_order = _on_mart("report_time_sales", questions.monthly_avg_order)
time_report_for_year = _on_mart("report_time_sales", questions.time_report_for_year)
top_stores = _on_mart("report_store_sales", questions.top_stores)
sales_by_city_country = _on_mart("report_store_sales", questions.sales_by_city_country)
store_avg_check = _on_mart("report_store_sales", questions.store_avg_check)
store_share_of_country = _on_mart("report_store_sales", questions.store_share_of_country)
top_suppliers = _on_mart("report_supplier_sales", questions.top_suppliers)
supplier_avg_price = _on_mart("report_supplier_sales", questions.supplier_avg_price)
sales_by_supplier_country = _on_mart("report_supplier_sales", questions.sales_by_supplier_country)
rating_extremes = _on_mart("report_product_quality", questions.rating_extremes)
rating_sales_correlation = _on_mart("report_product_quality", questions.rating_sales_correlation)
most_reviewed_products = _on_mart("report_product_quality", questions.most_reviewed_products)
quality_report_for_category = _on_mart("report_product_quality", questions.quality_report_for_category)
report_any_rows = _on_mart("report_customer_sales", questions.report_any_rows)
monthly_revenue_trend_fit = _on_mart("report_time_sales", modeling.monthly_revenue_trend_fit)

revenue_seasonality = _on_mart("report_time_sales", modeling.revenue_seasonality)


# --- analyses over the warehouse ------------------------------------------------------

def _on_warehouse(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_ctx(spark, data_dir).warehouse)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_pet_type = _on_warehouse(insights.sales_by_pet_type)
sales_by_day_of_week = _on_warehouse(insights.sales_by_day_of_week)
customer_age_bands = _on_warehouse(insights.customer_age_bands)
customer_rfm = _on_warehouse(insights.customer_rfm)
new_vs_returning_by_month = _on_warehouse(insights.new_vs_returning_by_month)
customer_cohort_retention = _on_warehouse(insights.customer_cohort_retention)
category_monthly_revenue = _on_warehouse(insights.category_monthly_revenue)
revenue_change_drivers = _on_warehouse(insights.revenue_change_drivers)
customer_repurchase_forecast = _on_warehouse(customers.customer_repurchase_forecast)
supplier_product_mix = _on_warehouse(insights.supplier_product_mix)
category_brand_cube = _on_warehouse(insights.category_brand_cube)
fact_sales_wide = _on_warehouse(insights.fact_sales_wide)
approx_check_quantiles_by_store = _on_warehouse(approx.approx_check_quantiles_by_store)
approx_distinct_products_by_month = _on_warehouse(approx.approx_distinct_products_by_month)
customer_segments = _on_warehouse(modeling.customer_segments)
product_demand_forecast = _on_warehouse(modeling.product_demand_forecast)
check_foreign_keys = _on_warehouse(checks.check_foreign_keys)
check_surrogate_keys = _on_warehouse(checks.check_surrogate_keys)


def sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and revenue rank per product brand."""
    df = insights.sales_by_brand(_ctx(spark, data_dir).warehouse)
    return _ranked(spark, data_dir, df, "total_revenue", "revenue_rank", "sales_by_brand")


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale count, revenue, average check and revenue rank per seller."""
    df = insights.seller_performance(_ctx(spark, data_dir).warehouse)
    return _ranked(spark, data_dir, df, "total_revenue", "revenue_rank", "seller_performance")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, with confidence and lift."""
    ctx = _ctx(spark, data_dir)
    return baskets.products_bought_together(ctx.warehouse, TableStore(spark, ctx.work_dir("baskets")))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each buying customer that they haven't bought yet."""
    ctx = _ctx(spark, data_dir)
    return baskets.product_recommendations(ctx.warehouse, TableStore(spark, ctx.work_dir("recommendations")))


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored collection of customer documents, each with all purchases."""
    ctx = _ctx(spark, data_dir)
    return VersionedTable(spark, ctx.work_dir("customer-documents")).replace(customers.customer_documents(ctx.warehouse))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer: staging first, then the delivered files as they arrived."""
    ctx = _ctx(spark, data_dir)
    history = customers.CustomerHistory(spark, ctx.work_dir("customer-history"))
    history.load(ctx.staging().withColumns({"file_name": F.lit(None).cast("string"),
                                            "arrived_at": F.lit(None).cast("timestamp")}))
    return history.load(ctx.delivered()[0])


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table without personal data of long inactive customers, after warehouse
    and report stores were built from it."""
    ctx = _ctx(spark, data_dir)
    root = ctx.work_dir("erasure")
    return customers.erase_and_rebuild(ctx.staging(), TableStore(spark, root), etl.JobLocations.under(f"{root}/job"))


def unresolved_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that never reach the fact, by the first lookup that fails."""
    ctx = _ctx(spark, data_dir)
    return insights.unresolved_sales(ctx.staging(), ctx.warehouse)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows, fact rows and rows lost between them."""
    ctx = _ctx(spark, data_dir)
    return checks.check_row_counts(ctx.staging(), ctx.warehouse)


def check_mart_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue (and units) of every mart against the fact totals."""
    ctx = _ctx(spark, data_dir)
    return checks.check_mart_revenue_totals(ctx.warehouse, ctx.marts())


# --- staging profiles -------------------------------------------------------------------

def _on_staging(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_ctx(spark, data_dir).staging())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


staging_column_profile = _on_staging(profiling.staging_column_profile)
staging_duplicate_rows = _on_staging(profiling.staging_duplicate_rows)
staging_id_conflicts = _on_staging(profiling.staging_id_conflicts)
invalid_date_values = _on_staging(profiling.invalid_date_values)
country_spelling_variants = _on_staging(profiling.country_spelling_variants)
product_attribute_conflicts = _on_staging(profiling.product_attribute_conflicts)
customer_attribute_conflicts = _on_staging(profiling.customer_attribute_conflicts)
product_price_history = _on_staging(insights.product_price_history)
approx_customers_by_country = _on_staging(approx.approx_customers_by_country)
approx_heavy_hitter_products = _on_staging(approx.approx_heavy_hitter_products)


def staging_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging rows fit for a warehouse load, unified and without repeats;
    rejected rows are stored beside them with a reason."""
    ctx = _ctx(spark, data_dir)
    return cleansing.cleanse_staging(ctx.staging(), TableStore(spark, ctx.work_dir("cleansed")))[0]


# --- delivered CSV files ------------------------------------------------------------------

def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every accepted delivered file, typed as staging, with file_name."""
    rows, _ = _ctx(spark, data_dir).delivered()
    return rows.drop("arrived_at")


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of every delivered file."""
    return _ctx(spark, data_dir).delivered()[1]


def late_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file, records whose sale date is long before the file arrived."""
    return csv_files.late_records(*_ctx(spark, data_dir).delivered())


# --- publishing and the whole job --------------------------------------------------------------

def _published(spark: SparkSession, data_dir: str) -> etl.JobLocations:
    ctx = _ctx(spark, data_dir)
    if ctx.published_at is None:
        locations = etl.JobLocations.under(ctx.root)
        etl.publish_marts(ctx.marts(), locations)
        ctx.published_at = locations
    return ctx.published_at


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six marts to the sorted and the keyed store; rows stored per mart and store."""
    _ctx(spark, data_dir).published_at = None  # publish again, also where an earlier job has
    locations = _published(spark, data_dir)
    counts = checks.check_mart_counts(spark, _read_back(spark, locations))
    return counts.select("table_name", "sink", "row_count")


def _read_back(spark: SparkSession, locations: etl.JobLocations) -> dict:
    out = {}
    for name in MART_NAMES:
        out[(name, "sorted")] = read_sorted(spark, f"{locations.sorted_store}/{name}", name)
        out[(name, "lookup")] = read_lookup(spark, f"{locations.lookup_store}/{name}", name)
    return out


def check_mart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart read back from each store: row count and non-empty flag."""
    locations = _published(spark, data_dir)
    return checks.check_mart_counts(spark, _read_back(spark, locations))


def _first_value(df: DataFrame, column: str, *order) -> object:
    row = df.orderBy(*order).select(column).first()
    return None if row is None else row[0]


def time_report_lookup(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """The monthly mart rows of one year read from the keyed lookup store, by
    partition key (only that year's folder is read), ordered by month."""
    locations = _published(spark, data_dir)
    return lookup_partition(spark, f"{locations.lookup_store}/report_time_sales", "report_time_sales", year)


def customer_report_lookup(spark: SparkSession, data_dir: str, customer_id: int | None = None) -> DataFrame:
    """One customer's mart row read from the keyed lookup store (default: the top spender)."""
    locations = _published(spark, data_dir)
    if customer_id is None:
        customer_id = _first_value(_ctx(spark, data_dir).mart("report_customer_sales"), "customer_id",
                                   "spending_rank", "customer_id")
    return lookup_partition(spark, f"{locations.lookup_store}/report_customer_sales",
                            "report_customer_sales", customer_id)


def store_report_for_country(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    """Store mart rows of one country from the keyed lookup store, in clustering
    order (default: the country of the top store)."""
    locations = _published(spark, data_dir)
    if country is None:
        country = _first_value(_ctx(spark, data_dir).mart("report_store_sales"), "country",
                               "revenue_rank", "store_name", "city", "country")
    return lookup_partition(spark, f"{locations.lookup_store}/report_store_sales", "report_store_sales",
                            country)


def product_report_for_category(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Product mart rows of one category from the keyed lookup store, in
    clustering order (default: the category of the top product)."""
    locations = _published(spark, data_dir)
    if category is None:
        category = _first_value(_ctx(spark, data_dir).mart("report_product_sales"), "category_name",
                                "sales_rank", "product_name", "category_name")
    return lookup_partition(spark, f"{locations.lookup_store}/report_product_sales",
                            "report_product_sales", category)


def run_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job into fresh locations: (metric, value) row counts."""
    ctx = _ctx(spark, data_dir)
    return etl.run_etl_job(ctx.staging(), etl.JobLocations.under(ctx.work_dir("etl-run")))


def append_batch_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted delivered records to staging and rerun the job."""
    ctx = _ctx(spark, data_dir)
    root = ctx.work_dir("etl-append")
    return etl.append_batch_and_rebuild(ctx.staging(), ctx.delivered()[0], f"{root}/appended",
                                        etl.JobLocations.under(root))


def warehouse_incremental_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored warehouse and marts up to date with the delivered files, keeping
    ids and untouched tables; one row per table on what changed."""
    ctx = _ctx(spark, data_dir)
    root = ctx.work_dir("incremental")
    locations = etl.JobLocations.under(root)
    etl.publish_marts(ctx.marts(), locations)
    incremental.link_tables(spark, f"{root}/state", ctx.warehouse, f"{ctx.root}/marts")
    return incremental.append_batch_and_update(ctx.staging(), ctx.delivered()[0], f"{root}/appended",
                                               f"{root}/state", locations)


def marts_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the marts of staging plus the delivered records into a keyed store
    that holds the marts of staging alone; what changed, per mart."""
    ctx = _ctx(spark, data_dir)
    root = ctx.work_dir("grown")
    grown = ctx.staging().unionByName(ctx.delivered()[0].drop("file_name", "arrived_at"))
    marts = compute_marts(etl.warehouse_build(grown, f"{root}/warehouse"), TableStore(spark, f"{root}/marts"))
    return upsert_marts(spark, f"{root}/lookup_store", ctx.marts(), marts)


# --- the keyed product report ------------------------------------------------------------------

def _product_store(spark: SparkSession, data_dir: str) -> KeyedMart:
    ctx = _ctx(spark, data_dir)
    store = KeyedMart(spark, ctx.work_dir("product-report"))
    store.load(ctx.table("prior_product_report"))
    return store


def product_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed product table after upserting the fresh product report into its prior contents."""
    fresh = _ctx(spark, data_dir).mart("report_product_sales")
    return _product_store(spark, data_dir).upsert(fresh)


def product_report_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed product table after replacing its prior contents with the fresh report."""
    fresh = _ctx(spark, data_dir).mart("report_product_sales")
    return _product_store(spark, data_dir).full_refresh(fresh)


def stale_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior product rows an upsert of the fresh report would leave stale, with the reason."""
    ctx = _ctx(spark, data_dir)
    return stale_rows(ctx.table("prior_product_report"), ctx.mart("report_product_sales"))


# --- building blocks on the real tables ------------------------------------------------------

project_rename = _on_staging(blocks.project_rename)
filter_non_blank = _on_staging(blocks.filter_non_blank)
cast_types = _on_staging(blocks.cast_types)
parse_date = _on_staging(blocks.parse_date)
date_parts = _on_staging(blocks.date_parts)
agg_distinct = _on_staging(blocks.agg_distinct)
agg_table_count = _on_staging(blocks.agg_table_count)
union_distinct = _on_staging(blocks.union_distinct)
coalesce_default = _on_warehouse(blocks.coalesce_default)
join_left_outer = _on_warehouse(blocks.join_left_outer)
agg_sum = _on_warehouse(blocks.agg_sum)
agg_avg = _on_warehouse(blocks.agg_avg)
agg_count = _on_warehouse(blocks.agg_count)
agg_max = _on_warehouse(blocks.agg_max)
agg_corr = _on_warehouse(blocks.agg_corr)
union_all = _on_warehouse(blocks.union_all)
order_by = _on_mart("report_time_sales", blocks.order_by)


def _on_staging_and_warehouse(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        ctx = _ctx(spark, data_dir)
        return fn(ctx.staging(), ctx.warehouse)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


join_inner_lookup = _on_staging_and_warehouse(blocks.join_inner_lookup)
join_composite_key = _on_staging_and_warehouse(blocks.join_composite_key)
join_null_safe = _on_staging_and_warehouse(blocks.join_null_safe)
join_blank_fallback = _on_staging_and_warehouse(blocks.join_blank_fallback)
join_role_playing_date = _on_staging_and_warehouse(blocks.join_role_playing_date)


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart stored as a named table and registered as a view of that name."""
    ctx = _ctx(spark, data_dir)
    store = TableStore(spark, ctx.work_dir("views"))
    store.materialize(ctx.mart("report_time_sales"), "monthly_sales")
    return spark.table("monthly_sales")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen the stored warehouse as 16 named views; row counts read through the views."""
    ctx = _ctx(spark, data_dir)
    _load_warehouse(spark, ctx.warehouse.store.root)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WAREHOUSE_TABLES))


def sorted_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mart as read back from the sorted report store (stored in key order)."""
    locations = _published(spark, data_dir)
    return read_sorted(spark, f"{locations.sorted_store}/report_time_sales", "report_time_sales")
