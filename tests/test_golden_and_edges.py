"""The hand-worked golden case and the edge cases of the warehouse rules.

Each builds a small warehouse from made-up staging rows and checks the stored
tables and marts against values worked out by hand.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snowcart.plans.checks import check_foreign_keys, check_row_counts, check_surrogate_keys
from snowcart.plans.insights import unresolved_sales
from snowcart.plans.marts import compute_marts, store_sales
from snowcart.plans.warehouse import Warehouse, build_warehouse
from snowcart.sources.tables import TableStore
from tests.staging_rows import GOLDEN, sale, staging_frame


def _build(spark, rows):
    root = tempfile.mkdtemp(prefix="snowcart-wh-")
    staging = staging_frame(spark, rows)
    wh = build_warehouse(staging, TableStore(spark, f"{root}/warehouse"))
    marts = compute_marts(wh, TableStore(spark, f"{root}/marts"))
    return staging, wh, marts


@pytest.fixture(scope="module")
def golden(spark):
    return _build(spark, [sale(**r) for r in GOLDEN])


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_golden_product_mart(golden):
    _, _, marts = golden
    got = _rows(marts["report_product_sales"], "product_name", "total_quantity_sold", "total_revenue",
                "avg_rating", "reviews_count", "sales_rank")
    assert [g[:3] for g in got] == [("Bowl", 6, 80.0), ("Collar", 6, 30.0)]
    assert got[0][3] == pytest.approx(10 / 3) and got[1][3] == pytest.approx(5.0)
    assert [(g[4], g[5]) for g in got] == [(300, 1), (50, 1)]


def test_golden_customer_mart(golden):
    _, _, marts = golden
    got = _rows(marts["report_customer_sales"], "customer_id", "orders_count", "total_spent", "avg_check",
                "spending_rank")
    assert got == [(1, 2, 50.0, 25.0, 1), (2, 1, 30.0, 30.0, 2), (3, 1, 30.0, 30.0, 2)]


def test_golden_time_mart(golden):
    _, _, marts = golden
    got = _rows(marts["report_time_sales"], "year", "month", "orders_count", "total_revenue", "avg_order_size",
                "cumulative_revenue")
    assert got == [(2021, 1, 2, 50.0, 25.0, 50.0), (2021, 3, 1, 30.0, 30.0, 80.0),
                   (2022, 1, 1, 30.0, 30.0, 30.0)]


def test_golden_store_supplier_quality(golden):
    _, _, marts = golden
    assert _rows(marts["report_store_sales"], "orders_count", "total_revenue", "avg_check", "revenue_rank") \
        == [(4, 110.0, 27.5, 1)]
    assert _rows(marts["report_supplier_sales"], "orders_count", "total_revenue", "avg_product_price",
                 "revenue_rank") == [(4, 110.0, 13.75, 1)]
    assert _rows(marts["report_product_quality"], "product_id", "total_sold", "total_revenue",
                 "rating_sales_corr") == [(10, 5, 50.0, 0.0), (11, 1, 30.0, 0.0), (12, 6, 30.0, 0.0)]


# --- edge cases -------------------------------------------------------------------------

EDGE_ROWS = [
    # Customer 100: the lowest-id row has a blank breed, a later row is valid.
    sale(id=1, sale_customer_id=100, customer_pet_breed="", customer_first_name="Early"),
    sale(id=5, sale_customer_id=100, customer_first_name="Late"),
    # Customer 200: every row has a blank breed -> no customer, no facts.
    sale(id=2, sale_customer_id=200, customer_pet_breed=None),
    sale(id=3, sale_customer_id=200, customer_pet_breed=""),
    # Product 300: two rows share an id but differ in name.
    sale(id=7, sale_product_id=300, product_name="Beta"),
    sale(id=7, sale_product_id=300, product_name="Alpha"),
    # Same id, dates in October and February: October sorts first as text.
    sale(id=8, sale_date="2/1/2021", sale_customer_id=400),
    sale(id=8, sale_date="10/1/2021", sale_customer_id=400),
    # An impossible date: dropped without an error.
    sale(id=9, sale_date="2/30/2021", sale_customer_id=500),
    # A store with a NULL e-mail: a store row exists, its sale is dropped.
    sale(id=10, store_name="NoMail", store_email=None),
    # A store with a NULL state resolves.
    sale(id=11, store_name="Stateless", store_email="stateless@example.test", store_state=None,
         store_location="2 Side St"),
    # Postal codes '' and NULL in one country: two customers, two locations.
    sale(id=12, sale_customer_id=600, customer_postal_code=""),
    sale(id=13, sale_customer_id=601, customer_postal_code=None),
    # Two stores in one city, each with its own address.
    sale(id=14, store_name="East", store_email="east@example.test", store_location="3 East Rd"),
    sale(id=15, store_name="West", store_email="west@example.test", store_location="4 West Rd"),
    # A supplier city that is also a store city in two states.
    sale(id=16, store_name="Twin A", store_email="ta@example.test", store_city="Springfield", store_state="IL"),
    sale(id=17, store_name="Twin B", store_email="tb@example.test", store_city="Springfield", store_state="MO"),
    sale(id=18, supplier_name="Spring Supply", supplier_email="ss@example.test", supplier_city="Springfield",
         supplier_address="5 Spring Ave"),
    # Country spellings that differ only in case or are a single space.
    sale(id=19, seller_country="peru", sale_seller_id=2),
    sale(id=20, seller_country=" ", sale_seller_id=3),
    # A NULL sale total: counted as a sale, left out of sums and averages.
    sale(id=21, sale_customer_id=700, sale_total_price=None),
    sale(id=22, sale_customer_id=700, sale_total_price=40.0),
]


@pytest.fixture(scope="module")
def edges(spark):
    return _build(spark, EDGE_ROWS)


def test_first_resolving_row_wins(edges):
    _, wh, _ = edges
    c = wh.table("dim_customer").where(F.col("customer_id") == 100).collect()
    assert [r.first_name for r in c] == ["Late"]
    assert wh.table("fact_sales").where(F.col("customer_id") == 100).count() == 2


def test_customer_without_resolving_row_is_lost(spark, edges):
    staging, wh, _ = edges
    assert wh.table("dim_customer").where(F.col("customer_id") == 200).count() == 0
    assert wh.table("fact_sales").where(F.col("customer_id") == 200).count() == 0
    counts = check_row_counts(staging, wh).first()
    assert counts.lost_rows == counts.source_rows - counts.fact_rows > 0
    assert check_foreign_keys(wh).first().broken_fk_rows == 0


def test_same_id_ties_break_on_output_columns(edges):
    _, wh, _ = edges
    assert wh.table("dim_product").where(F.col("product_id") == 300).first().product_name == "Alpha"


def test_sale_id_orders_date_as_text(edges):
    _, wh, _ = edges
    rows = (wh.table("fact_sales").where(F.col("customer_id") == 400)
            .join(wh.table("dim_date"), "date_id").orderBy("sale_id").collect())
    assert [r.month for r in rows] == [10, 2]


def test_invalid_date_and_null_email_are_dropped(edges):
    staging, wh, _ = edges
    assert wh.table("fact_sales").where(F.col("customer_id") == 500).count() == 0
    store = wh.table("dim_store").where(F.col("store_name") == "NoMail").collect()
    assert len(store) == 1 and store[0].email is None
    reasons = {r.reason: r.rows for r in unresolved_sales(staging, wh).collect()}
    assert reasons["sale_date"] == 1 and reasons["store"] == 1 and reasons["customer"] == 2


def test_null_state_store_resolves(edges):
    _, wh, _ = edges
    sid = wh.table("dim_store").where(F.col("store_name") == "Stateless").first().store_id
    assert wh.table("fact_sales").where(F.col("store_id") == sid).count() == 1


def test_blank_and_null_postal_codes_are_different_places(edges):
    _, wh, _ = edges
    locs = {r.customer_id: r.location_id for r in
            wh.table("dim_customer").where(F.col("customer_id").isin(600, 601)).collect()}
    assert len(set(locs.values())) == 2
    codes = {r.postal_code for r in wh.table("dim_location")
             .where(F.col("location_id").isin(list(locs.values()))).collect()}
    assert codes == {"", None}


def test_stores_in_one_city_keep_their_addresses(edges):
    _, wh, _ = edges
    locs = (wh.table("dim_store").where(F.col("store_name").isin("East", "West"))
            .join(wh.table("dim_location"), "location_id").select("address").collect())
    assert sorted(r.address for r in locs) == ["3 East Rd", "4 West Rd"]


def test_supplier_city_matches_every_city_row(edges):
    _, wh, _ = edges
    n = wh.table("dim_location").where(F.col("address") == "5 Spring Ave").count()
    assert n == 3


def test_country_spellings_stay_apart(edges):
    _, wh, _ = edges
    countries = {r.country for r in wh.table("dim_country").collect()}
    assert {"Peru", "peru", " "} <= countries


def test_null_total_counts_as_sale_not_money(edges):
    _, _, marts = edges
    r = marts["report_customer_sales"].where(F.col("customer_id") == 700).first()
    assert (r.orders_count, r.total_spent, r.avg_check) == (2, 40.0, 40.0)


def test_keys_are_gapless(edges):
    _, wh, _ = edges
    assert all(r.ok for r in check_surrogate_keys(wh).collect())


def test_store_without_city_shows_unknown(spark):
    root = tempfile.mkdtemp(prefix="snowcart-wh-")
    store = TableStore(spark, root)
    store.write(spark.createDataFrame([(1, "Peru")], "country_id int, country string"), "dim_country")
    store.write(spark.createDataFrame([(1, "Lima", None)], "city_id int, city string, state string"), "dim_city")
    store.write(spark.createDataFrame([(1, 1, None, None, "1 Main St")],
                                      "location_id int, country_id int, city_id int, postal_code string, "
                                      "address string"), "dim_location")
    store.write(spark.createDataFrame([(1, "Shop", 1, "555", "s@example.test")],
                                      "store_id int, store_name string, location_id int, phone string, "
                                      "email string"), "dim_store")
    store.write(spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1, 2, 9.5)],
                                      "sale_id bigint, date_id int, customer_id int, seller_id int, "
                                      "product_id int, store_id int, supplier_id int, quantity int, "
                                      "total_price double"), "fact_sales")
    row = store_sales(Warehouse(store)).first()
    assert (row.city, row.country, row.orders_count, row.total_revenue) == ("Unknown", "Peru", 1, 9.5)


def test_broken_fact_row_counts_once(spark, golden):
    _, wh, _ = golden
    root = tempfile.mkdtemp(prefix="snowcart-wh-")
    store = TableStore(spark, root)
    for name in ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier"):
        store.write(wh.table(name), name)
    broken = spark.createDataFrame([(99, None, 9999, 1, 10, 1, 1, 1, 1.0)], wh.table("fact_sales").schema)
    store.write(wh.table("fact_sales").unionByName(broken), "fact_sales")
    assert check_foreign_keys(Warehouse(store)).first().broken_fk_rows == 1
