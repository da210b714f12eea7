"""Customer documents, history and erasure, and what drives revenue, on made-up sales."""

import datetime as dt

from pyspark.sql import functions as F

from snowcart.plans.customers import (
    PERSONAL, CustomerHistory, customer_documents, customer_repurchase_forecast, erase_inactive_customers,
)
from snowcart.plans.insights import revenue_change_drivers
from snowcart.plans.warehouse import DESCRIBED, build_warehouse, described
from snowcart.schemas import STAGING_NAMES
from snowcart.sources.tables import TableStore
from tests.staging_rows import sale, staging_frame


def test_documents_drivers_and_forecast(spark, tmp_path):
    rows = [sale(id=1, sale_quantity=3, sale_total_price=10.0, sale_date="2/1/2020"),
            sale(id=2, sale_quantity=2, sale_total_price=8.0),
            sale(id=2, sale_quantity=2, sale_total_price=8.0),
            sale(id=3, sale_product_id=11, sale_total_price=5.5, sale_date="1/1/2021"),
            sale(id=4, sale_quantity=None, sale_customer_id=2, sale_date="1/1/2019")]
    wh = build_warehouse(staging_frame(spark, rows), TableStore(spark, str(tmp_path)))
    docs = {r.customer_id: r for r in customer_documents(wh).collect()}
    assert sorted(docs) == [1, 2] and docs[1].pet.asDict() == {"name": "Tom", "type": "cat", "breed": "siamese"}
    assert [(p.sale_date.year, p.product_id, p.quantity, p.total_price) for p in docs[1].purchases] == [
        (2020, 10, 3, 10.0), (2021, 11, 1, 5.5), (2021, 10, 2, 8.0), (2021, 10, 2, 8.0)]
    assert docs[2].purchases[0].quantity is None and docs[2].postal_code == "100"
    # Four units would have cost 13.33 at the old price; 2019 has no countable sale to compare with.
    assert [tuple(r) for r in revenue_change_drivers(wh).collect()] == [(2021, "Bowls", 10.0, 21.5, 2.67, 3.33, 5.5)]
    forecast = {r.customer_id: r for r in customer_repurchase_forecast(wh).collect()}
    assert sorted(forecast) == [1, 2] and forecast[1].bought and not forecast[2].bought
    assert all(0 <= r.probability <= 1 for r in forecast.values())


def test_history_keeps_every_version_once(spark, tmp_path):
    loads = [  # (file, day of arrival, rows)
        (None, None, [sale(id=5), sale(id=9, sale_customer_id=2)]),
        ("a.csv", 1, [sale(id=5), sale(id=3)]),  # a smaller row that looks the same
        ("b.csv", 2, [sale(id=4, customer_email="late@example.test"), sale(id=2, customer_pet_name=None)]),
        ("c.csv", 3, [sale(id=1, sale_customer_id=3), sale(id=1, sale_customer_id=2, customer_country="")]),
        ("d.csv", 4, [sale(id=None, customer_last_name=None)]),
    ]

    def rows(*chosen):
        return spark.createDataFrame(
            [(*row, name, None if day is None else dt.datetime(2025, 1, day)) for name, day, sales in chosen for row in sales],
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in staging_frame(spark, []).schema)
            + ", file_name string, arrived_at timestamp")

    together, single = CustomerHistory(spark, str(tmp_path / "a")), CustomerHistory(spark, str(tmp_path / "b"))
    together.load(rows(loads[0]))
    got = sorted(map(tuple, together.load(rows(*loads[1:])).collect()), key=str)
    for load in [*loads, loads[2]]:
        one_by_one = single.load(rows(load))
    assert got == sorted(map(tuple, one_by_one.collect()), key=str)
    assert [(r[0], r[1], r[2], r[4] and r[4].day) for r in got] == [
        (1, 1, None, 2), (1, 2, "b.csv", 4), (1, 3, "d.csv", None), (2, 1, None, None), (3, 1, "c.csv", None)]
    staging = rows(*loads).select(*STAGING_NAMES)
    wh = build_warehouse(staging, TableStore(spark, str(tmp_path / "warehouse")))
    shared = ["customer_id", "first_name", "last_name", "age", "email", "pet_name"]
    latest = one_by_one.where("valid_to IS NULL").select(*shared)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, wh.table("dim_customer").select(*shared).collect()))


def test_erasure_spares_active_customers(spark):
    rows = [sale(sale_date="1/1/2024"), sale(sale_date="1/1/2010"), sale(sale_customer_id=2, sale_date="12/31/2020"),
            sale(sale_customer_id=3, sale_date="1/1/2021"), sale(sale_customer_id=None, sale_date="1/1/2024"),
            sale(sale_customer_id=4, sale_date="?"), sale(sale_customer_id=4, sale_date="?")]
    staging = staging_frame(spark, rows)
    erased = erase_inactive_customers(staging)
    empty = dict.fromkeys(PERSONAL)
    assert sorted(map(str, map(tuple, erased.collect()))) == sorted(map(str, [
        rows[0], rows[1], sale(sale_customer_id=2, sale_date="12/31/2020", **empty), rows[3],
        sale(sale_customer_id=None, sale_date="1/1/2024", **empty), *[sale(sale_customer_id=4, sale_date="?", **empty)] * 2]))
    assert erase_inactive_customers(erased).exceptAll(erased).count() == 0
    assert erase_inactive_customers(staging.where(F.lit(False))).count() == 0


def test_erasure_leaves_wide_rows_in_place(spark):
    rows = [sale(id=1, sale_date="1/1/2024"), sale(id=2, sale_customer_id=2, sale_date="1/1/2015")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than Spark broadcasts by itself
    try:
        erased = erase_inactive_customers(staging_frame(spark, rows))
        plan = erased._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r.id: r.customer_email is None for r in erased.collect()} == {1: False, 2: True}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lookup_values_come_from_distinct_descriptions(spark):
    rows = [sale(id=n, sale_quantity=n) for n in range(50)]
    assert described(staging_frame(spark, rows)).count() == len(DESCRIBED)
