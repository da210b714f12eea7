"""Reference SQL (DuckDB) for the staging profiles."""

from __future__ import annotations

from snowcart.schemas import STAGING_SCHEMA
from snowcart.plans.warehouse_sql import parse_date_sql

_NAMES = [f.name for f in STAGING_SCHEMA.fields]
_TEXT = {f.name for f in STAGING_SCHEMA.fields if f.dataType.typeName() == "string"}
_ALL = ", ".join(_NAMES)

STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST({f'count(*) FILTER (WHERE {c} = {chr(39)}{chr(39)})' if c in _TEXT else '0'} AS BIGINT) AS blank_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM mock_data" for c in _NAMES)

STAGING_DUPLICATE_ROWS_SQL = f"""SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM mock_data GROUP BY {_ALL}) t"""

STAGING_ID_CONFLICTS_SQL = f"""SELECT id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  count(*) > 1 AS conflict
FROM (SELECT id, count(*) AS n FROM mock_data GROUP BY {_ALL}) t GROUP BY id"""

INVALID_DATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows FROM mock_data "
    f"WHERE {c} IS NOT NULL AND {parse_date_sql(c)} IS NULL GROUP BY {c}"
    for c in ("sale_date", "product_release_date", "product_expiry_date"))

COUNTRY_SPELLING_VARIANTS_SQL = """WITH v AS (
  SELECT customer_country AS s FROM mock_data UNION ALL SELECT seller_country FROM mock_data
  UNION ALL SELECT store_country FROM mock_data UNION ALL SELECT supplier_country FROM mock_data),
sp AS (SELECT s AS spelling, CAST(count(*) AS BIGINT) AS rows,
              lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS normalized
       FROM v WHERE s IS NOT NULL AND s <> '' GROUP BY s)
SELECT normalized, spelling, rows FROM sp
WHERE normalized IN (SELECT normalized FROM sp GROUP BY normalized HAVING count(*) >= 2)"""

PRODUCT_ATTRIBUTE_CONFLICTS_SQL = """SELECT * FROM (
  SELECT sale_product_id AS product_id, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT product_name) AS BIGINT) AS names, CAST(count(DISTINCT product_category) AS BIGINT) AS categories,
    CAST(count(DISTINCT product_price) AS BIGINT) AS prices, CAST(count(DISTINCT product_rating) AS BIGINT) AS ratings
  FROM mock_data WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id) t
WHERE names > 1 OR categories > 1 OR prices > 1 OR ratings > 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """SELECT * FROM (
  SELECT sale_customer_id AS customer_id, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT customer_email) AS BIGINT) AS emails,
    CAST(count(DISTINCT customer_first_name) AS BIGINT) AS first_names,
    CAST(count(DISTINCT customer_last_name) AS BIGINT) AS last_names,
    CAST(count(DISTINCT customer_country) AS BIGINT) AS countries,
    CAST(count(DISTINCT customer_pet_breed) AS BIGINT) AS breeds
  FROM mock_data WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id) t
WHERE emails > 1 OR first_names > 1 OR last_names > 1 OR countries > 1 OR breeds > 1"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH days AS (
  SELECT product_id, day, first(price ORDER BY n DESC, price) AS price
  FROM (SELECT sale_product_id AS product_id, {parse_date_sql("sale_date")} AS day,
          round(CAST(product_price AS DOUBLE), 2) AS price, count(*) AS n FROM mock_data GROUP BY ALL)
  WHERE product_id IS NOT NULL AND day IS NOT NULL AND price IS NOT NULL GROUP BY product_id, day),
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS previous_price FROM days)
SELECT product_id, day AS valid_from,
  CAST(lead(day) OVER (PARTITION BY product_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to, price, previous_price
FROM steps WHERE price IS DISTINCT FROM previous_price"""
