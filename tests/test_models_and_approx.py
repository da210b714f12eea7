"""Jobs without an exact reference: checked against brute force, held-out
values or their error bounds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from snowcart import catalog
from snowcart.plans import approx
from snowcart.plans.modeling import SEGMENT_RULES, product_demand_forecast
from snowcart.plans.warehouse import Warehouse
from snowcart.sources.tables import TableStore


def _small_warehouse(spark, sales):
    """A made-up warehouse holding only dim_date and fact_sales rows."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="snowcart-model-"))
    days = sorted({d for _, d, _ in sales})
    store.write(spark.createDataFrame([(i + 1, d, d.year, d.month, 1) for i, d in enumerate(days)],
                                      "date_id int, full_date date, year int, month int, day_of_week int"),
                "dim_date")
    ids = {d: i + 1 for i, d in enumerate(days)}
    rows = [(n + 1, ids[d], 1, 1, p, 1, 1, q, float(q)) for n, (p, d, q) in enumerate(sales)]
    store.write(spark.createDataFrame(rows, "sale_id bigint, date_id int, customer_id int, seller_id int, "
                                            "product_id int, store_id int, supplier_id int, quantity int, "
                                            "total_price double"), "fact_sales")
    return Warehouse(store)


def test_forecast_continues_a_linear_trend(spark):
    sales = [(1, dt.date(2024, m, 3), 10 * m) for m in (1, 2, 3)]        # 10, 20, 30 units
    sales += [(2, dt.date(2024, 1, 5), 6), (2, dt.date(2024, 3, 5), 6)]  # a month without sales
    wh = _small_warehouse(spark, sales)
    got = {r.product_id: r for r in product_demand_forecast(wh, history_months=3).collect()}
    assert got[1].forecast_units == pytest.approx(40.0)
    assert (got[1].forecast_year, got[1].forecast_month) == (2024, 4)
    assert got[2].baseline == pytest.approx(4.0) and got[2].months_with_sales == 2
    assert got[2].forecast_units == pytest.approx(4.0)


def test_forecast_on_held_out_month(spark, data_root):
    """Fit on every month but the last, predict the last: the forecast must
    have a lower absolute error than predicting no sales."""
    data_dir = f"{data_root}/sf0.01"
    wh = catalog._ctx(spark, data_dir).warehouse
    month = F.col("year") * 12 + F.col("month") - 1
    dates = wh.table("dim_date")
    fact = wh.table("fact_sales").join(dates.select("date_id", month.alias("m")), "date_id")
    last = fact.agg(F.max("m")).first()[0]
    train = TableStore(spark, tempfile.mkdtemp(prefix="snowcart-heldout-"))
    train.write(dates, "dim_date")
    train.write(fact.where(F.col("m") < last).drop("m"), "fact_sales")
    predicted = {r.product_id: r.forecast_units for r in product_demand_forecast(Warehouse(train)).collect()
                 if r.forecast_month_index == last}
    actual = {r.product_id: r.u for r in fact.where(F.col("m") == last).groupBy("product_id")
              .agg(F.sum("quantity").alias("u")).collect()}
    products = set(predicted) | set(actual)
    err = sum(abs(predicted.get(p, 0.0) - actual.get(p, 0)) for p in products)
    zero = sum(actual.values())
    assert predicted and err < zero


def test_segments_follow_their_rules(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    seg = catalog.customer_segments(spark, data_dir).collect()
    rfm = catalog.customer_rfm(spark, data_dir).count()
    assert len(seg) == rfm == len({r.customer_id for r in seg})
    for r in seg:
        assert all(1 <= s <= 4 for s in (r.r_score, r.f_score, r.m_score))
        expected = "regular"
        for name, rule in SEGMENT_RULES:
            if rule(r.r_score, r.f_score, r.m_score):
                expected = name
                break
        assert r.segment == expected


def test_approximate_answers_stay_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ctx = catalog._ctx(spark, data_dir)
    staging = ctx.staging()
    exact = {r.country: r.n for r in staging.where(F.col("customer_country").isNotNull())
             .groupBy(F.col("customer_country").alias("country"))
             .agg(F.countDistinct("sale_customer_id").alias("n")).collect()}
    est = {r.country: r.customers for r in approx.approx_customers_by_country(staging).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n
    fact = ctx.warehouse.table("fact_sales")
    for r in approx.approx_check_quantiles_by_store(ctx.warehouse).collect():
        values = sorted(x.total_price for x in fact.where((F.col("store_id") == r.store_id)
                                                          & F.col("total_price").isNotNull()).collect())
        n = len(values)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_on_staging(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    staging = catalog._ctx(spark, data_dir).staging().where(F.col("sale_product_id").isNotNull())
    n = staging.count()
    counts = {r.sale_product_id: r["count"] for r in staging.groupBy("sale_product_id").count().collect()}
    got = {r.product_id: r.rows_estimate for r in catalog.approx_heavy_hitter_products(spark, data_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.009 * n and abs(est - counts[p]) <= 0.001 * n
