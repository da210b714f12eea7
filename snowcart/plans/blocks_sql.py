"""Reference SQL (DuckDB) for the building blocks shown on the real tables."""

from __future__ import annotations

from snowcart.plans.warehouse_sql import parse_date_sql

_MONEY = "CAST(total_price AS DECIMAL(18,2))"

PROJECT_RENAME_SQL = """SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
  customer_last_name AS last_name, customer_age AS age, customer_email AS email FROM mock_data"""

FILTER_NON_BLANK_SQL = """SELECT id, sale_product_id, product_category FROM mock_data
WHERE product_category IS NOT NULL AND product_category <> ''"""

CAST_TYPES_SQL = """SELECT id, sale_product_id AS product_id, round(CAST(product_price AS DOUBLE), 2) AS price,
  round(CAST(product_weight AS DOUBLE), 2) AS weight, round(CAST(product_rating AS DOUBLE), 2) AS rating,
  CAST(product_reviews AS BIGINT) AS reviews, round(CAST(sale_total_price AS DOUBLE), 2) AS total_price
FROM mock_data"""

PARSE_DATE_SQL = f"SELECT id, sale_date, {parse_date_sql('sale_date')} AS full_date FROM mock_data"

DATE_PARTS_SQL = f"""SELECT id, d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
FROM (SELECT id, {parse_date_sql('sale_date')} AS d FROM mock_data) t WHERE d IS NOT NULL"""

COALESCE_DEFAULT_SQL = """SELECT s.store_id, s.store_name, coalesce(c.city, 'Unknown') AS city
FROM dim_store s JOIN dim_location l ON s.location_id = l.location_id LEFT JOIN dim_city c ON l.city_id = c.city_id"""

JOIN_INNER_LOOKUP_SQL = """SELECT m.id, m.sale_product_id, c.category_id
FROM mock_data m JOIN dim_category c ON m.product_category = c.category_name"""

JOIN_COMPOSITE_KEY_SQL = """SELECT m.id, m.store_name, m.store_email, s.store_id
FROM mock_data m JOIN dim_store s ON m.store_name = s.store_name AND m.store_email = s.email"""

JOIN_NULL_SAFE_SQL = """SELECT m.id, m.store_city, m.store_state, c.city_id
FROM mock_data m JOIN dim_city c ON m.store_city = c.city AND (m.store_state = c.state
  OR (m.store_state IS NULL AND c.state IS NULL))"""

JOIN_BLANK_FALLBACK_SQL = """SELECT m.id, m.sale_customer_id, m.customer_postal_code, l.location_id
FROM mock_data m JOIN dim_country c ON m.customer_country = c.country
JOIN dim_location l ON l.country_id = c.country_id AND l.city_id IS NULL
  AND (l.postal_code = m.customer_postal_code OR (l.postal_code IS NULL AND coalesce(m.customer_postal_code, '') = ''))"""

JOIN_ROLE_PLAYING_DATE_SQL = f"""SELECT m.id, m.sale_product_id, r.date_id AS release_date_id, x.date_id AS expiry_date_id
FROM mock_data m JOIN dim_date r ON r.full_date = {parse_date_sql('m.product_release_date')}
JOIN dim_date x ON x.full_date = {parse_date_sql('m.product_expiry_date')}"""

JOIN_LEFT_OUTER_SQL = """SELECT l.location_id, l.country_id, l.city_id, c.city, l.postal_code, l.address
FROM dim_location l LEFT JOIN dim_city c ON l.city_id = c.city_id"""

AGG_DISTINCT_SQL = "SELECT DISTINCT customer_pet_type, customer_pet_breed FROM mock_data"

AGG_SUM_SQL = f"""SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue FROM fact_sales GROUP BY store_id, product_id"""

AGG_AVG_SQL = f"""SELECT seller_id, CAST(avg({_MONEY}) AS DOUBLE) AS avg_check FROM fact_sales GROUP BY seller_id"""

AGG_COUNT_SQL = """SELECT date_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(total_price) AS BIGINT) AS priced_rows
FROM fact_sales GROUP BY date_id"""

AGG_MAX_SQL = """SELECT category_id, CAST(max(reviews) AS BIGINT) AS max_reviews FROM dim_product GROUP BY category_id"""

AGG_TABLE_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM mock_data"

UNION_DISTINCT_SQL = """SELECT DISTINCT country FROM (
  SELECT customer_country AS country FROM mock_data UNION ALL SELECT seller_country FROM mock_data
  UNION ALL SELECT store_country FROM mock_data UNION ALL SELECT supplier_country FROM mock_data) t
WHERE country IS NOT NULL AND country <> ''"""

UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in ("dim_country", "dim_city", "dim_location", "dim_customer", "dim_product"))
