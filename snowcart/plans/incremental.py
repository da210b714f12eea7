"""Bringing the warehouse and the marts up to date with a delivered batch.

The result is what a full rebuild over all rows gives, but for the numbered ids:
entries and facts keep theirs, and new ones continue from the highest.

* Lookup dimensions gain the batch's values that they lack.
* Customers, sellers, products, stores and suppliers that the batch names are
  worked out anew from all their rows, since a new row may come first.
* Facts are only added: the batch's rows that resolve, and earlier rows that
  failed for an entry that exists now.
* Marts are computed again only if a table changed, and stored and published
  only if they differ.

A table that nothing changes in keeps its files, and the fact gets new files beside
the old ones.  The new state shows at once, when its catalogue is stored.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.operators import broadcast_if_small, number_rows
from snowcart.operators.literal import literal_rows
from snowcart.plans import warehouse as w
from snowcart.plans.etl import JobLocations, StagingWithBatches
from snowcart.plans.marts import compute_marts
from snowcart.schemas import MART_NAMES, WAREHOUSE_TABLES
from snowcart.sources.linked_tables import LinkedTables
from snowcart.sources.report_stores import publish_mart

APPLIED = "applied_files"
TABLES = [*WAREHOUSE_TABLES, *MART_NAMES]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("added_rows", T.LongType()), T.StructField("removed_rows", T.LongType()),
    T.StructField("changed_rows", T.LongType()), T.StructField("touched", T.BooleanType())])

#: Dimensions of one text column: kind of lookup value, column, id.
_SINGLE = {"dim_country": ("country", "country", "country_id"), "dim_pet_type": ("pet_type", "type", "pet_type_id"),
           "dim_pet_breed": ("pet_breed", "breed", "pet_breed_id"), "dim_category": ("category", "category_name", "category_id"),
           "dim_pet_category": ("pet_category", "category_name", "pet_category_id"), "dim_brand": ("brand", "brand_name", "brand_id")}
_MART_KEYS = {"report_product_sales": ["product_name", "category_name"], "report_customer_sales": ["customer_id"],
              "report_time_sales": ["year", "month"], "report_store_sales": ["store_name", "city", "country"],
              "report_supplier_sales": ["supplier_name", "supplier_country"], "report_product_quality": ["product_id"]}

Change = tuple[int, int, int]  # rows added, removed, changed
NOTHING: Change = (0, 0, 0)


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equal in all ``columns``, which ``right`` holds with a leading ``_``; NULLs are equal."""
    return functools.reduce(operator.and_, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def _keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_{c}") for c in columns])


def without(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``columns`` no row of ``others`` has."""
    keys = _keys(others, columns)
    return rows.join(keys, _same(rows, keys, columns), "left_anti")


def changes(before: DataFrame, after: DataFrame, key: Sequence[str]) -> Change:
    """Rows whose key is only in ``after``, only in ``before``, or in both with other
    values; doubles that differ by rounding alone are equal."""
    def other(f: T.StructField) -> Column:
        new, old = F.col(f.name), F.col(f"_{f.name}")
        differs = ~new.eqNullSafe(old)
        if isinstance(f.dataType, T.DoubleType):
            close = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(new), F.abs(old))
            differs = differs & ~F.coalesce(close, F.lit(False))
        return differs

    old = _keys(before, before.columns).withColumn("_before", F.lit(True))
    new = after.withColumn("_after", F.lit(True))
    differ = functools.reduce(operator.or_, [other(f) for f in after.schema if f.name not in key], F.lit(False))
    row = new.join(old, _same(new, old, key), "full").agg(
        F.count_if(F.col("_before").isNull()), F.count_if(F.col("_after").isNull()),
        F.count_if(F.col("_before") & F.col("_after") & differ)).first()
    return tuple(row)


class _Update:
    """One batch applied to the tables of ``tables``."""

    def __init__(self, tables: LinkedTables, staging: DataFrame, batch: DataFrame):
        self.tables, self.staging, self.batch = tables, staging, batch
        self.wh = w.Warehouse(tables)
        self.done: dict[str, Change] = {}
        self.last_id: dict[str, int] = {}
        self.new_entries: dict[str, DataFrame] = {}

    def _numbered(self, rows: DataFrame, table: str, id_column: str, order: Sequence[str]) -> DataFrame | None:
        """Stored ``rows`` with ids that continue those of ``table``; None if there are none."""
        tables, old = self.tables, self.wh.table(table)
        self.last_id[table] = old.agg(F.max(id_column)).first()[0] or 0
        new = tables.write(rows, f"new_{table}")
        if not tables.count(f"new_{table}"):
            return None
        kind = old.schema[id_column].dataType.simpleString()
        return number_rows(new, [F.col(c).asc() for c in order], id_column, tables.scratch(table), id_type=kind,
                           split_ties=True, rows=tables.count(f"new_{table}")).withColumn(
            id_column, (F.col(id_column) + self.last_id[table]).cast(kind))

    def _gain(self, rows: DataFrame, table: str, id_column: str, natural: Sequence[str], order: Sequence[str] = ()) -> None:
        """Add those ``rows`` to ``table`` whose ``natural`` columns it lacks."""
        old = self.wh.table(table)
        numbered = self._numbered(without(rows, old, natural), table, id_column, order or natural)
        if numbered is not None:
            self.tables.add(numbered.select(*old.columns), table)
            self.done[table] = (self.tables.count(f"new_{table}"), 0, 0)

    def lookups(self) -> None:
        col, wh = F.col, self.wh
        values = self.tables.write(w.lookup_values(self.batch), "new_values")

        def single(table: str, kind: str, name: str, id_column: str) -> None:
            self._gain(values.where(col("kind") == kind).select(col("a").alias(name)), table, id_column, [name])

        cities = values.where("kind = 'city'").select(col("a").alias("city"), col("b").alias("state"))
        dates = values.where("kind = 'date'").select(
            col("d").alias("full_date"), F.year("d").alias("year"), F.month("d").alias("month"),
            F.dayofweek("d").alias("day_of_week"))
        w.run_together(*[functools.partial(single, table, *spec) for table, spec in _SINGLE.items()],
                       lambda: self._gain(cities, "dim_city", "city_id", ["city", "state"]),
                       lambda: self._gain(dates, "dim_date", "date_id", ["full_date"]))
        # Pairs and places are numbered by what their ids stand for.
        pets = w.pet_pairs(values, wh).join(wh.small("dim_pet_type"), "pet_type_id").join(wh.small("dim_pet_breed"), "pet_breed_id")
        places = (w.places(values, wh).join(wh.small("dim_country"), "country_id")
                  .join(wh.small("dim_city"), "city_id", "left"))
        w.run_together(
            lambda: self._gain(pets, "dim_pet", "pet_id", ["pet_type_id", "pet_breed_id"], ["type", "breed"]),
            lambda: self._gain(places, "dim_location", "location_id", ["country_id", "city_id", "postal_code", "address"],
                               ["country", "city", "state", "postal_code", "address"]))

    def _named_rows(self, columns: Sequence[str]) -> DataFrame:
        """All staging rows of the entities that the batch names."""
        every = self.staging.unionByName(self.batch)
        named = broadcast_if_small(self.tables.write(_keys(self.batch, columns).distinct(), f"named_{columns[0]}"))
        return every.join(named, _same(every, named, columns), "left_semi")

    def entities(self, table: str, source: Sequence[str], build: Callable, natural: Sequence[str],
                 id_column: str | None = None) -> None:
        """Bring the rows of ``table`` up to date whose ``source`` columns the batch names."""
        tables, old = self.tables, self.wh.table(table)
        rows = tables.write(build(self._named_rows(source), self.wh), f"named_{table}")
        fresh = without(rows, old, natural)
        if id_column:
            ids = old.select(id_column, *[F.col(c).alias(f"_{c}") for c in natural])
            known = rows.join(ids, _same(rows, ids, natural)).select(*old.columns)
            numbered = self._numbered(fresh, table, id_column, natural)
            rows = known if numbered is None else known.unionByName(numbered.select(*old.columns))
            rows = tables.write(rows, f"named_{table}_numbered")
        keys = _keys(rows, natural)
        change = changes(old.join(keys, _same(old, keys, natural), "left_semi"), rows, natural)
        if change != NOTHING:
            self.new_entries[table] = tables.write(fresh.select(*natural), f"fresh_{table}")
            tables.write(without(old, rows, natural).unionByName(rows.select(*old.columns)), table)
            self.done[table] = change

    def facts(self) -> None:
        """Add the batch's facts, and those of earlier rows that resolve only now."""
        new = w.resolvable_sales(self.batch, self.wh)
        if any(self.done.get(t, NOTHING)[0] for t in ("dim_date", "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")):
            new = new.unionByName(self._resolved_late())
        old = self.wh.table("fact_sales")
        # Stores and suppliers are ordered by name: their ids no longer follow it.
        names = ["store_name", "store_email", "supplier_name", "supplier_email"]
        order = ["id", "sale_date", "customer_id", "seller_id", "product_name", "product_id", *names,
                 "quantity", "total_price"]
        numbered = self._numbered(w.fact_rows(new, *names), "fact_sales", "sale_id", order)
        if numbered is not None:
            self.tables.add(numbered.select(*old.columns), "fact_sales")
            self.done["fact_sales"] = (self.tables.count("new_fact_sales"), 0, 0)

    def _resolved_late(self) -> DataFrame:
        """Earlier staging rows that need an entry of this batch to resolve."""
        rows = w.resolvable_sales(self.staging, self.wh)
        late = F.lit(False)
        for table, column in (("dim_date", "date_id"), ("dim_store", "store_id"), ("dim_supplier", "supplier_id")):
            late = late | (F.col(column) > self.last_id[table])
        columns = rows.columns
        for table, column, key in (("dim_customer", "sale_customer_id", "customer_id"), ("dim_seller", "sale_seller_id", "seller_id"),
                                   ("dim_product", "sale_product_id", "product_id")):
            if table in self.new_entries:
                fresh = self.new_entries[table].select(F.col(key).alias(f"_fresh_{key}"))
                rows = rows.join(broadcast_if_small(fresh), F.col(column) == F.col(f"_fresh_{key}"), "left")
                late = late | F.col(f"_fresh_{key}").isNotNull()
        return rows.where(late).select(*columns)

    def marts(self, locations: JobLocations) -> None:
        """Compute the marts again, and store and publish those that differ."""
        if not self.done:
            return
        before = {name: self.wh.table(name) for name in MART_NAMES}
        folders = {name: self.tables.folders[name] for name in MART_NAMES}
        after = compute_marts(self.wh, self.tables)
        found = w.run_together(*[functools.partial(changes, before[n], after[n], _MART_KEYS[n]) for n in MART_NAMES])
        for name, change in zip(MART_NAMES, found):
            if change == NOTHING:
                self.tables.folders[name] = folders[name]
            else:
                publish_mart(after[name], name, locations.sorted_store, locations.lookup_store)
                self.done[name] = change

    def run(self, locations: JobLocations) -> None:
        self.lookups()
        w.run_together(*[functools.partial(self.entities, table, *spec) for table, spec in {
            "dim_customer": (["sale_customer_id"], w.build_customer_dim, ["customer_id"]),
            "dim_seller": (["sale_seller_id"], w.build_seller_dim, ["seller_id"]),
            "dim_product": (["sale_product_id"], w.build_product_dim, ["product_id"]),
            "dim_store": (["store_name", "store_email"], w.store_rows, ["store_name", "email"], "store_id"),
            "dim_supplier": (["supplier_name", "supplier_email"], w.supplier_rows, ["name", "email"], "supplier_id"),
        }.items()])
        self.facts()
        self.marts(locations)


def link_tables(spark: SparkSession, root: str, warehouse: w.Warehouse, marts_root: str) -> LinkedTables:
    """A catalogue under ``root`` of a fully built warehouse and its marts, which stay where they are."""
    folders = {name: [warehouse.store.path(name)] for name in WAREHOUSE_TABLES}
    folders |= {name: [f"{marts_root.rstrip('/')}/{name}"] for name in MART_NAMES}
    tables = LinkedTables(spark, root, folders)
    tables.write(spark.createDataFrame([], "file_name string"), APPLIED)
    tables.commit([*TABLES, APPLIED])
    return tables


def apply_batch(tables: LinkedTables, staging: DataFrame, batch: DataFrame, locations: JobLocations) -> DataFrame:
    """Bring ``tables`` up to date with the rows of ``batch`` (staging columns), ``staging``
    being the rows they hold already.  One row per table: row_count, rows added, removed and
    changed, and whether any was.  The caller commits the tables."""
    update = _Update(tables, staging, tables.write(batch, "new_rows"))
    if tables.count("new_rows"):
        update.run(locations)
    counts = w.run_together(*[(lambda n=name: tables.count(n)) for name in TABLES])
    rows = [(name, count, *update.done.get(name, NOTHING), name in update.done) for name, count in zip(TABLES, counts)]
    return literal_rows(tables.spark, rows, SUMMARY_SCHEMA)


def append_batch_and_update(staging: DataFrame, records: DataFrame, appended_root: str, state_root: str,
                            locations: JobLocations) -> DataFrame:
    """Append accepted ``records`` of delivered files to staging, each file name once, and
    bring the warehouse and marts catalogued under ``state_root`` up to date with them.

    The catalogue also names the files it covers, so files that were appended before a stop
    but never reached the warehouse are taken up by the next run."""
    spark = staging.sparkSession
    batches = StagingWithBatches(spark, staging, appended_root)
    batches.append(records)
    tables = LinkedTables(spark, state_root)
    applied = tables.read(APPLIED)
    covered = staging.unionByName(batches.appended().join(applied, "file_name", "left_semi").drop("file_name"))
    pending = tables.write(batches.appended().join(applied, "file_name", "left_anti"), "pending")
    summary = apply_batch(tables, covered, pending.drop("file_name"), locations)
    tables.add(pending.select("file_name").distinct(), APPLIED)
    tables.commit([*TABLES, APPLIED])
    return summary
