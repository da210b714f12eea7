"""Declared schemas: the flat staging table, the delivered CSV lines, the
warehouse and mart column lists, and the layouts of the two report stores."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 staging columns in file order, with their Spark types.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.FloatType()),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.FloatType()),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.FloatType()),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.FloatType()),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])
STAGING_NAMES = [n for n, _ in STAGING_COLUMNS]

# One physical line of a delivered CSV file.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), True),
])

# Warehouse tables, in build order.
WAREHOUSE_TABLES = [
    "dim_country", "dim_city", "dim_location", "dim_pet_type", "dim_pet_breed", "dim_pet",
    "dim_category", "dim_pet_category", "dim_brand", "dim_date", "dim_customer", "dim_seller",
    "dim_store", "dim_supplier", "dim_product", "fact_sales",
]

# Tables whose first column is a gapless 1..N surrogate key.
NUMBERED_TABLES = {
    "dim_country": "country_id", "dim_city": "city_id", "dim_location": "location_id",
    "dim_pet_type": "pet_type_id", "dim_pet_breed": "pet_breed_id", "dim_pet": "pet_id",
    "dim_category": "category_id", "dim_pet_category": "pet_category_id", "dim_brand": "brand_id",
    "dim_date": "date_id", "dim_store": "store_id", "dim_supplier": "supplier_id",
    "fact_sales": "sale_id",
}

MART_SCHEMAS: dict[str, T.StructType] = {
    "report_product_sales": T.StructType([
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("total_quantity_sold", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("reviews_count", T.LongType()),
        T.StructField("sales_rank", T.IntegerType()),
    ]),
    "report_customer_sales": T.StructType([
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("avg_check", T.DoubleType()),
        T.StructField("spending_rank", T.IntegerType()),
    ]),
    "report_time_sales": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_order_size", T.DoubleType()),
        T.StructField("cumulative_revenue", T.DoubleType()),
    ]),
    "report_store_sales": T.StructType([
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_check", T.DoubleType()),
        T.StructField("revenue_rank", T.IntegerType()),
    ]),
    "report_supplier_sales": T.StructType([
        T.StructField("supplier_name", T.StringType()),
        T.StructField("supplier_country", T.StringType()),
        T.StructField("orders_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("avg_product_price", T.DoubleType()),
        T.StructField("revenue_rank", T.IntegerType()),
    ]),
    "report_product_quality": T.StructType([
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("reviews_count", T.LongType()),
        T.StructField("total_sold", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("rating_sales_corr", T.DoubleType()),
    ]),
}

MART_NAMES = list(MART_SCHEMAS)

# Sort key of each mart in the sorted report store.
SORTED_LAYOUT: dict[str, list[str]] = {
    "report_product_sales": ["sales_rank", "product_name"],
    "report_customer_sales": ["spending_rank", "customer_id"],
    "report_time_sales": ["year", "month"],
    "report_store_sales": ["revenue_rank", "store_name"],
    "report_supplier_sales": ["revenue_rank", "supplier_name"],
    "report_product_quality": ["category_name", "rating", "product_id"],
}

# Partition key and clustering order of each mart in the keyed lookup store.
# A clustering entry "-col" means descending.
LOOKUP_LAYOUT: dict[str, tuple[str, list[str]]] = {
    "report_product_sales": ("category_name", ["sales_rank", "product_name"]),
    "report_customer_sales": ("customer_id", []),
    "report_time_sales": ("year", ["month"]),
    "report_store_sales": ("country", ["revenue_rank", "city", "store_name"]),
    "report_supplier_sales": ("supplier_country", ["revenue_rank", "supplier_name"]),
    "report_product_quality": ("category_name", ["-rating", "product_id"]),
}
