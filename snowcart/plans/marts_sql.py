"""Reference SQL (DuckDB) for questions and analyses over the built tables.

The warehouse tables and marts are views under their own names.  Money is summed
as DECIMAL(18,2) so totals are exact.  Each constant computes what the Spark job
of the same name returns.
"""

from __future__ import annotations

_MONEY = "CAST(f.total_price AS DECIMAL(18,2))"

TOP_PRODUCTS_SQL = ("""SELECT product_name, category_name, total_quantity_sold, total_revenue, sales_rank
FROM report_product_sales
ORDER BY total_quantity_sold DESC NULLS LAST, product_name NULLS FIRST, category_name NULLS FIRST LIMIT 10""")

REVENUE_BY_CATEGORY_SQL = ("""SELECT category_name,
  CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(sum(total_quantity_sold) AS BIGINT) AS total_quantity_sold
FROM report_product_sales GROUP BY category_name""")

PRODUCT_RATING_REVIEWS_SQL = (
    "SELECT product_name, category_name, avg_rating, reviews_count FROM report_product_sales")

TOP_CUSTOMERS_SQL = ("""SELECT customer_id, first_name, last_name, country, total_spent, spending_rank
FROM report_customer_sales ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST LIMIT 10""")

CUSTOMERS_BY_COUNTRY_SQL = ("""SELECT country, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM report_customer_sales) AS share,
  CAST(sum(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM report_customer_sales GROUP BY country""")

CUSTOMER_AVG_CHECK_SQL = ("SELECT customer_id, orders_count, avg_check FROM report_customer_sales")

TOP_CUSTOMERS_PER_COUNTRY_SQL = ("""SELECT country, CAST(position AS INTEGER) AS position, customer_id, total_spent
FROM (SELECT country, customer_id, total_spent, row_number() OVER (PARTITION BY country
        ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST) AS position
      FROM report_customer_sales) t WHERE position <= 3""")

SALES_TRENDS_SQL = ("""SELECT 'month' AS period, year, month, orders_count, total_revenue FROM report_time_sales
UNION ALL
SELECT 'year', year, CAST(NULL AS INTEGER), CAST(sum(orders_count) AS BIGINT),
       CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE)
FROM report_time_sales GROUP BY year""")

PERIOD_COMPARISON_SQL = ("""SELECT t.year, t.month, t.total_revenue,
  pm.total_revenue AS prev_month_revenue, py.total_revenue AS prev_year_revenue,
  CAST(CAST(t.total_revenue AS DECIMAL(18,2)) - CAST(pm.total_revenue AS DECIMAL(18,2)) AS DOUBLE) AS mom_change,
  CAST(CAST(t.total_revenue AS DECIMAL(18,2)) - CAST(py.total_revenue AS DECIMAL(18,2)) AS DOUBLE) AS yoy_change
FROM report_time_sales t
LEFT JOIN report_time_sales pm ON pm.year * 12 + pm.month = t.year * 12 + t.month - 1
LEFT JOIN report_time_sales py ON py.year = t.year - 1 AND py.month = t.month""")

MONTHLY_AVG_ORDER_SQL = ("SELECT year, month, orders_count, avg_order_size FROM report_time_sales")

TIME_REPORT_FOR_YEAR_SQL = ("SELECT * FROM report_time_sales WHERE year = 2023 ORDER BY month")

TOP_STORES_SQL = ("""SELECT store_name, city, country, total_revenue, revenue_rank FROM report_store_sales
ORDER BY total_revenue DESC NULLS LAST, store_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST LIMIT 5""")

SALES_BY_CITY_COUNTRY_SQL = ("""SELECT 'city' AS level, country, city, CAST(sum(orders_count) AS BIGINT) AS orders_count,
  CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM report_store_sales GROUP BY country, city
UNION ALL
SELECT 'country', country, NULL, CAST(sum(orders_count) AS BIGINT),
  CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE)
FROM report_store_sales GROUP BY country""")

STORE_AVG_CHECK_SQL = ("SELECT store_name, city, country, orders_count, avg_check FROM report_store_sales")

STORE_SHARE_OF_COUNTRY_SQL = ("""SELECT s.store_name, s.city, s.country, s.total_revenue,
  CASE WHEN c.total <> 0 AND s.total_revenue IS NOT NULL THEN s.total_revenue / CAST(c.total AS DOUBLE) END AS share
FROM report_store_sales s JOIN (SELECT country, sum(CAST(total_revenue AS DECIMAL(18,2))) AS total
                                FROM report_store_sales GROUP BY country) c
  ON s.country IS NOT DISTINCT FROM c.country""")

TOP_SUPPLIERS_SQL = ("""SELECT supplier_name, supplier_country, total_revenue, revenue_rank FROM report_supplier_sales
ORDER BY total_revenue DESC NULLS LAST, supplier_name NULLS FIRST, supplier_country NULLS FIRST LIMIT 5""")

SUPPLIER_AVG_PRICE_SQL = (
    "SELECT supplier_name, supplier_country, avg_product_price FROM report_supplier_sales")

SALES_BY_SUPPLIER_COUNTRY_SQL = ("""SELECT supplier_country, CAST(count(*) AS BIGINT) AS suppliers,
  CAST(sum(orders_count) AS BIGINT) AS orders_count,
  CAST(sum(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM report_supplier_sales GROUP BY supplier_country""")

RATING_EXTREMES_SQL = ("""SELECT product_id, product_name, category_name, rating, 'highest' AS extreme
FROM report_product_quality WHERE rating = (SELECT max(rating) FROM report_product_quality)
UNION ALL
SELECT product_id, product_name, category_name, rating, 'lowest'
FROM report_product_quality WHERE rating = (SELECT min(rating) FROM report_product_quality)""")

MOST_REVIEWED_PRODUCTS_SQL = ("""SELECT product_id, product_name, category_name, reviews_count, rating
FROM report_product_quality ORDER BY reviews_count DESC NULLS LAST, product_id NULLS FIRST LIMIT 10""")

QUALITY_REPORT_FOR_CATEGORY_SQL = ("""SELECT * FROM report_product_quality WHERE category_name = 'Toys'
ORDER BY rating DESC NULLS LAST, product_id NULLS FIRST""")

CHECK_FOREIGN_KEYS_SQL = """SELECT CAST(count(*) AS BIGINT) AS broken_fk_rows FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
   OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
   OR NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id)
   OR NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
   OR NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id)
   OR NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_id = f.supplier_id)"""

SALES_BY_DAY_OF_WEEK_SQL = f"""SELECT d.day_of_week, CAST(count(*) AS BIGINT) AS orders_count,
  CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue, CAST(avg({_MONEY}) AS DOUBLE) AS avg_check
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.day_of_week"""

SALES_BY_PET_TYPE_SQL = f"""SELECT t.type, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS orders_count, CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_pet p ON c.pet_id = p.pet_id JOIN dim_pet_type t ON p.pet_type_id = t.pet_type_id
GROUP BY t.type"""

SALES_BY_BRAND_SQL = f"""SELECT brand_name, orders_count, total_quantity, total_revenue,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT b.brand_name, CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue
      FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
      JOIN dim_brand b ON p.brand_id = b.brand_id GROUP BY b.brand_name) t"""

SELLER_PERFORMANCE_SQL = f"""SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT s.seller_id, s.first_name, s.last_name, co.country, CAST(count(*) AS BIGINT) AS orders_count,
             CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue, CAST(avg({_MONEY}) AS DOUBLE) AS avg_check
      FROM fact_sales f JOIN dim_seller s ON f.seller_id = s.seller_id
      JOIN dim_location l ON s.location_id = l.location_id JOIN dim_country co ON l.country_id = co.country_id
      GROUP BY s.seller_id, s.first_name, s.last_name, co.country) t"""

CUSTOMER_AGE_BANDS_SQL = f"""SELECT band AS age_band, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS orders_count, CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue
FROM (SELECT f.*, CASE WHEN c.age BETWEEN 18 AND 24 THEN '18-24' WHEN c.age BETWEEN 25 AND 34 THEN '25-34'
        WHEN c.age BETWEEN 35 AND 44 THEN '35-44' WHEN c.age BETWEEN 45 AND 54 THEN '45-54'
        WHEN c.age BETWEEN 55 AND 64 THEN '55-64' WHEN c.age >= 65 THEN '65+' ELSE 'unknown' END AS band
      FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id) f
GROUP BY band"""

CUSTOMER_RFM_SQL = f"""SELECT f.customer_id, max(d.full_date) AS last_purchase,
  CAST(date_diff('day', max(d.full_date), (SELECT max(d2.full_date) FROM fact_sales f2 JOIN dim_date d2 ON f2.date_id = d2.date_id)) AS INTEGER) AS recency_days,
  CAST(count(*) AS BIGINT) AS frequency, CAST(count(DISTINCT d.full_date) AS BIGINT) AS active_days,
  CAST(sum({_MONEY}) AS DOUBLE) AS monetary
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id GROUP BY f.customer_id"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""SELECT year, month,
  CAST(count(*) FILTER (WHERE ym = first_ym) AS BIGINT) AS new_customers,
  CAST(count(*) FILTER (WHERE ym <> first_ym) AS BIGINT) AS returning_customers,
  CAST(sum(rev) FILTER (WHERE ym = first_ym) AS DOUBLE) AS new_revenue,
  CAST(sum(rev) FILTER (WHERE ym <> first_ym) AS DOUBLE) AS returning_revenue
FROM (SELECT customer_id, year, month, ym, rev, min(ym) OVER (PARTITION BY customer_id) AS first_ym
      FROM (SELECT f.customer_id, d.year, d.month, d.year * 12 + d.month AS ym, sum({_MONEY}) AS rev
            FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
            GROUP BY f.customer_id, d.year, d.month) a) b
GROUP BY year, month"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""SELECT c.category_name, d.year, d.month,
  CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_category c ON p.category_id = c.category_id JOIN dim_date d ON f.date_id = d.date_id
GROUP BY c.category_name, d.year, d.month"""

SUPPLIER_PRODUCT_MIX_SQL = f"""SELECT f.supplier_id, s.name,
  CAST(count(DISTINCT f.product_id) AS BIGINT) AS products, CAST(count(DISTINCT p.category_id) AS BIGINT) AS categories,
  CAST(count(*) AS BIGINT) AS orders_count, CAST(sum({_MONEY}) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_supplier s ON f.supplier_id = s.supplier_id
JOIN dim_product p ON f.product_id = p.product_id GROUP BY f.supplier_id, s.name"""

CATEGORY_BRAND_CUBE_SQL = f"""WITH j AS (
  SELECT c.category_name, b.brand_name, {_MONEY} AS money FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_category c ON p.category_id = c.category_id JOIN dim_brand b ON p.brand_id = b.brand_id)
SELECT 'both' AS level, category_name, brand_name, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(money) AS DOUBLE) AS total_revenue FROM j GROUP BY category_name, brand_name
UNION ALL SELECT 'category', category_name, NULL, count(*), CAST(sum(money) AS DOUBLE) FROM j GROUP BY category_name
UNION ALL SELECT 'brand', NULL, brand_name, count(*), CAST(sum(money) AS DOUBLE) FROM j GROUP BY brand_name
UNION ALL SELECT 'all', NULL, NULL, count(*), CAST(sum(money) AS DOUBLE) FROM j"""

MONTHLY_REVENUE_TREND_FIT_SQL = ("""SELECT CAST(count(*) AS BIGINT) AS months,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) ELSE avg(y) END AS intercept,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT CAST(year * 12 + month - (SELECT min(year * 12 + month) FROM report_time_sales
                                       WHERE total_revenue IS NOT NULL) AS DOUBLE) AS x,
             total_revenue AS y
      FROM report_time_sales WHERE total_revenue IS NOT NULL) t""")

REVENUE_SEASONALITY_SQL = """WITH sold AS (SELECT year * 12 + month - 1 AS m, coalesce(total_revenue, 0) AS revenue FROM report_time_sales),
months AS (SELECT g.m, coalesce(s.revenue, 0) AS revenue
  FROM (SELECT unnest(range((SELECT min(m) FROM sold), (SELECT max(m) FROM sold) + 1)) AS m) g LEFT JOIN sold s ON s.m = g.m),
trends AS (SELECT m, revenue, CASE WHEN count(*) OVER near = 13
    THEN (sum(revenue) OVER near - (lag(revenue, 6) OVER (ORDER BY m) + lead(revenue, 6) OVER (ORDER BY m)) / 2) / 12 END AS trend
  FROM months WINDOW near AS (ORDER BY m ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)),
raw AS (SELECT m % 12 AS part, avg(revenue / trend) AS ratio FROM trends WHERE trend > 0 GROUP BY part),
indexes AS (SELECT part, ratio / (SELECT nullif(avg(ratio), 0) FROM raw) AS seasonal_index FROM raw)
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, revenue, trend, seasonal_index,
  revenue / nullif(seasonal_index, 0) AS adjusted_revenue
FROM trends LEFT JOIN indexes ON part = m % 12"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH sales AS (
  SELECT f.customer_id, date_trunc('month', d.full_date) AS sold_in, {_MONEY} AS money
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id),
members AS (SELECT customer_id, min(sold_in) AS joined FROM sales GROUP BY customer_id),
grid AS (SELECT joined, count(*) AS members, unnest(generate_series(CAST(joined AS TIMESTAMP),
    CAST((SELECT max(sold_in) FROM sales) AS TIMESTAMP), INTERVAL 1 MONTH)) AS sold_in FROM members GROUP BY joined),
bought AS (SELECT joined, sold_in, count(DISTINCT customer_id) AS buyers, sum(money) AS money
  FROM sales JOIN members USING (customer_id) GROUP BY joined, sold_in)
SELECT CAST(g.joined AS DATE) AS cohort_month, CAST(date_diff('month', g.joined, g.sold_in) AS INTEGER) AS months_since,
  g.members AS cohort_size, coalesce(b.buyers, 0) AS active_customers, coalesce(b.buyers, 0) / g.members AS retention,
  CAST(coalesce(b.money, 0) AS DOUBLE) AS revenue
FROM grid g LEFT JOIN bought b ON b.joined = g.joined AND b.sold_in = g.sold_in"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH lines AS (SELECT DISTINCT customer_id, date_id, product_id FROM fact_sales),
single AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together,
  any_value(sa.n) AS baskets_a, any_value(sb.n) AS baskets_b, count(*) / any_value(sa.n) AS confidence_ab,
  count(*) / any_value(sb.n) AS confidence_ba,
  count(*) * (SELECT count(DISTINCT (customer_id, date_id)) FROM lines) / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM lines a JOIN lines b ON a.customer_id = b.customer_id AND a.date_id = b.date_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

RATING_SALES_CORRELATION_SQL = ("""WITH q AS (SELECT category_name, rating, CAST(total_sold AS DOUBLE) AS sold
                FROM report_product_quality WHERE rating IS NOT NULL AND total_sold IS NOT NULL)
SELECT CASE WHEN GROUPING(category_name) = 0 THEN category_name END AS category_name,
  CAST(count(*) AS BIGINT) AS products,
  CASE WHEN count(*) >= 2 AND min(rating) < max(rating) AND min(sold) < max(sold)
       THEN greatest(least(covar_pop(rating, sold) / (stddev_pop(rating) * stddev_pop(sold)), 1.0), -1.0)
       ELSE 0.0 END AS correlation
FROM q GROUP BY GROUPING SETS ((category_name), ())""")

FACT_SALES_WIDE_SQL = """SELECT f.sale_id, d.full_date, d.year, d.month, f.customer_id,
  cco.country AS customer_country, f.seller_id, f.product_id, p.product_name, cat.category_name, b.brand_name,
  pc.category_name AS pet_category, s.store_name, sci.city AS store_city, sco.country AS store_country,
  su.name AS supplier_name, uco.country AS supplier_country, f.quantity, f.total_price
FROM fact_sales f
JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_location cl ON c.location_id = cl.location_id JOIN dim_country cco ON cl.country_id = cco.country_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_category cat ON p.category_id = cat.category_id JOIN dim_brand b ON p.brand_id = b.brand_id
JOIN dim_pet_category pc ON p.pet_category_id = pc.pet_category_id
JOIN dim_store s ON f.store_id = s.store_id
JOIN dim_location sl ON s.location_id = sl.location_id LEFT JOIN dim_city sci ON sl.city_id = sci.city_id
JOIN dim_country sco ON sl.country_id = sco.country_id
JOIN dim_supplier su ON f.supplier_id = su.supplier_id
JOIN dim_location ul ON su.location_id = ul.location_id JOIN dim_country uco ON ul.country_id = uco.country_id"""

ORDER_BY_SQL = ("SELECT * FROM report_time_sales ORDER BY year, month")

CUSTOMER_REPORT_LOOKUP_SQL = ("""SELECT * FROM report_customer_sales
ORDER BY spending_rank, customer_id LIMIT 1""")

STORE_REPORT_FOR_COUNTRY_SQL = ("""SELECT * FROM report_store_sales WHERE country = (
  SELECT country FROM report_store_sales ORDER BY revenue_rank, store_name NULLS FIRST, city NULLS FIRST,
         country NULLS FIRST LIMIT 1)
ORDER BY revenue_rank NULLS FIRST, city NULLS FIRST, store_name NULLS FIRST""")

PRODUCT_REPORT_FOR_CATEGORY_SQL = ("""SELECT * FROM report_product_sales WHERE category_name = (
  SELECT category_name FROM report_product_sales ORDER BY sales_rank, product_name NULLS FIRST,
         category_name NULLS FIRST LIMIT 1)
ORDER BY sales_rank NULLS FIRST, product_name NULLS FIRST""")

_REPORT_COLUMNS = ("product_name, category_name, total_quantity_sold, total_revenue, avg_rating, "
                   "reviews_count, sales_rank")
_FRESH = f"""WITH fresh AS (SELECT {_REPORT_COLUMNS} FROM report_product_sales
  WHERE category_name IS NOT NULL AND sales_rank IS NOT NULL AND product_name IS NOT NULL)
"""

PRODUCT_REPORT_FULL_REFRESH_SQL = (_FRESH + "SELECT * FROM fresh")

PRODUCT_REPORT_UPSERT_SQL = (_FRESH + f"""SELECT * FROM fresh
UNION ALL
SELECT {_REPORT_COLUMNS} FROM prior_product_report p WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.category_name = p.category_name AND f.sales_rank = p.sales_rank
                          AND f.product_name = p.product_name)""")

STALE_LOOKUP_ROWS_SQL = (f"""SELECT {_REPORT_COLUMNS},
  CASE WHEN EXISTS (SELECT 1 FROM report_product_sales f WHERE f.product_name = p.product_name
                    AND f.category_name = p.category_name) THEN 'rank_changed' ELSE 'not_in_report' END AS reason
FROM prior_product_report p WHERE NOT EXISTS (
  SELECT 1 FROM report_product_sales f WHERE f.category_name = p.category_name
         AND f.sales_rank = p.sales_rank AND f.product_name = p.product_name)""")
