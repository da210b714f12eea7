"""Updating the warehouse with a batch against building it over all rows."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snowcart.plans import etl, incremental
from snowcart.plans.marts import compute_marts
from snowcart.plans.warehouse import Warehouse, build_warehouse
from snowcart.schemas import MART_NAMES, NUMBERED_TABLES
from snowcart.sources import csv_files
from snowcart.sources.linked_tables import LinkedTables
from snowcart.sources.report_stores import read_sorted
from snowcart.sources.staging import read_staging_parquet
from snowcart.sources.tables import TableStore
from tests.conftest import same_rows


def _places(wh):
    """Locations by what their ids stand for."""
    return (wh.table("dim_location").join(wh.table("dim_country"), "country_id").join(wh.table("dim_city"), "city_id", "left")
            .select("location_id", F.struct("country", "city", "state", "postal_code", "address").alias("place")))


def _facts(wh):
    """Every fact by what its ids stand for."""
    store = wh.table("dim_store").join(_places(wh), "location_id").select("store_id", "store_name", "email", "place", "phone")
    supplier = (wh.table("dim_supplier").join(_places(wh), "location_id")
                .select("supplier_id", "name", F.col("email").alias("_mail"), F.col("place").alias("_place")))
    rows = (wh.table("fact_sales").join(wh.table("dim_date"), "date_id").join(store, "store_id").join(supplier, "supplier_id")
            .select("full_date", "customer_id", "seller_id", "product_id", "store_name", "email", "place", "phone", "name",
                    "_mail", "_place", "quantity", "total_price"))
    return Counter(map(str, rows.collect()))


def _people(wh):
    pets = wh.table("dim_pet").join(wh.table("dim_pet_type"), "pet_type_id").join(wh.table("dim_pet_breed"), "pet_breed_id")
    return sorted(map(str, wh.table("dim_customer").join(_places(wh), "location_id").join(pets, "pet_id").select(
        "customer_id", "first_name", "last_name", "age", "email", "place", "type", "breed", "pet_name").collect()))


@pytest.fixture(scope="module")
def updated(spark, data_root):
    """Warehouse and marts of half of the staging rows, updated with the other half as delivered rows."""
    staging = read_staging_parquet(spark, f"{data_root}/odd/mock_data.parquet")
    part = F.pmod(F.xxhash64("sale_customer_id", "store_name", "sale_date", "id"), F.lit(10))
    first, batch = staging.where(part > 0), staging.where(part == 0)
    root = tempfile.mkdtemp(prefix="snowcart-incremental-")
    locations = etl.JobLocations.under(root)
    old = build_warehouse(first, TableStore(spark, locations.warehouse))
    etl.publish_marts(compute_marts(old, TableStore(spark, locations.marts)), locations)
    tables = incremental.link_tables(spark, f"{root}/state", old, locations.marts)
    summary = {r.table_name: r for r in incremental.apply_batch(tables, first, batch, locations).collect()}
    whole = build_warehouse(staging, TableStore(spark, f"{root}/whole"))
    marts = compute_marts(whole, TableStore(spark, f"{root}/whole-marts"))
    return old, tables, summary, whole, marts, locations, staging


def test_same_contents_as_a_full_build(spark, updated):
    _, tables, summary, whole, marts, locations, _ = updated
    new = Warehouse(tables)
    assert _facts(new) == _facts(whole)
    assert _people(new) == _people(whole)
    for name in [*NUMBERED_TABLES, "dim_customer", "dim_seller", "dim_product"]:
        assert summary[name].row_count == new.table(name).count() == whole.count(name), name
        assert summary[name].removed_rows == 0
    for name in MART_NAMES:
        assert same_rows(tables.read(name).select(*marts[name].columns).collect(), marts[name].collect()), name
        assert same_rows(read_sorted(spark, f"{locations.sorted_store}/{name}", name).collect(),
                         marts[name].select(*read_sorted(spark, f"{locations.sorted_store}/{name}", name).columns).collect())


def test_ids_stay_and_continue(updated):
    old, tables, summary, *_ = updated
    for name, id_column in NUMBERED_TABLES.items():
        before = {r[id_column]: r for r in old.table(name).collect()}
        after = {r[id_column]: r for r in tables.read(name).collect()}
        assert sorted(after) == list(range(1, len(after) + 1)), name
        assert len(after) - len(before) == summary[name].added_rows
        changed = sum(after[i] != before[i] for i in before)
        assert changed == summary[name].changed_rows
        if name not in ("dim_store", "dim_supplier"):
            assert changed == 0


def test_nothing_new_touches_nothing(updated):
    _, tables, _, _, _, locations, staging = updated
    folders = dict(tables.folders)
    for batch in (staging.limit(0), staging.limit(0).unionByName(staging.where("sale_date IS NULL AND id = 1").limit(1))):
        summary = incremental.apply_batch(tables, staging, batch, locations).collect()
        assert not any(r.touched for r in summary)
        assert all(tables.folders[n] == folders[n] for n in incremental.TABLES)


def test_files_are_taken_once_even_after_a_stop(spark, data_root, monkeypatch):
    staging = read_staging_parquet(spark, f"{data_root}/sf0.001/mock_data.parquet")
    records = csv_files.ingest_lines(spark.read.parquet(f"{data_root}/sf0.001/mock_csv_lines.parquet"))[0]
    root = tempfile.mkdtemp(prefix="snowcart-incremental-")
    locations = etl.JobLocations.under(root)
    old = build_warehouse(staging, TableStore(spark, locations.warehouse))
    compute_marts(old, TableStore(spark, locations.marts))
    incremental.link_tables(spark, f"{root}/state", old, locations.marts)
    run = (staging, records, f"{root}/appended", f"{root}/state", locations)
    with monkeypatch.context() as broken:
        broken.setattr(incremental._Update, "facts", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.append_batch_and_update(*run)
    assert LinkedTables(spark, f"{root}/state").count("fact_sales") == old.count("fact_sales")
    first = {r.table_name: r for r in incremental.append_batch_and_update(*run).collect()}
    assert first["fact_sales"].added_rows > 0
    assert not any(r.touched for r in incremental.append_batch_and_update(*run).collect())
    assert LinkedTables(spark, f"{root}/state").count("fact_sales") == first["fact_sales"].row_count
