"""The snowflake warehouse: 15 dimensions and the sale fact, built from the
flat staging table and stored as named tables.

Plan shape, chosen for very large staging tables:

* One scan of the staging table emits every lookup value (countries, cities,
  pet types and breeds, categories, brands, dates, pet pairs, and the raw place
  tuples of all four location roles) and reduces them with a partially
  aggregated ``distinct``.  All lookup dimensions and ``dim_location`` are built
  from that small result.
* A row is a candidate for a customer, seller, store, supplier or product when
  its lookup values are non-blank (or, for dates, parse).  Because the lookup
  dimensions are built from the same rows, that row-local test is the same as
  "resolves in the lookups", so the first-row rule runs straight on the staging
  rows (a partially aggregated ``min``), and only the winners, one per key,
  are joined to the lookups for their ids.
* The fact keeps the staging rows that resolve, with semi-joins against the
  entity keys and size-checked broadcasts of the small dimensions, and numbers
  them with a range-partitioned gapless key.
* Every table is written and read back before the next step uses it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowcart.functions import mdy_texts, non_blank, parse_mdy, two_decimals
from snowcart.operators import broadcast_if_small, first_rows, number_rows
from snowcart.operators.literal import literal_rows
from snowcart.schemas import WAREHOUSE_TABLES

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])
from snowcart.sources.tables import TableStore


def _null_s() -> Column:
    return F.lit(None).cast("string")


def _entry(kind: str, keep: Column, a: Column | None = None, b: Column | None = None,
           c: Column | None = None, e: Column | None = None, d: Column | None = None) -> Column:
    fields = [F.lit(kind).alias("kind")]
    fields += [(v if v is not None else _null_s()).alias(n)
               for n, v in (("a", a), ("b", b), ("c", c), ("e", e))]
    fields.append((d if d is not None else F.lit(None).cast("date")).alias("d"))
    return F.when(keep, F.struct(*fields))


#: The staging columns that lookup values come from, by what they describe.
DESCRIBED = [
    ["customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_breed"],
    ["seller_country", "seller_postal_code"],
    ["store_country", "store_city", "store_state", "store_location"],
    ["supplier_country", "supplier_city", "supplier_address"],
    ["product_category", "pet_category", "product_brand", "product_release_date", "product_expiry_date"],
    ["sale_date"],
]


def described(staging: DataFrame) -> DataFrame:
    """The distinct values of each group in ``DESCRIBED``, one row each, with NULL in the
    columns of other groups.  There are far fewer of them than sales."""
    width = max(map(len, DESCRIBED))
    groups = [F.struct(F.lit(n).alias("_group"), *[(F.col(columns[i]) if i < len(columns) else _null_s()).alias(f"_{i}")
                                                   for i in range(width)]) for n, columns in enumerate(DESCRIBED)]
    rows = staging.select(F.explode(F.array(*groups)).alias("v")).select("v.*").distinct()
    return rows.select(*[F.when(F.col("_group") == n, F.col(f"_{i}")).alias(c)
                         for n, columns in enumerate(DESCRIBED) for i, c in enumerate(columns)])


def lookup_values(staging: DataFrame) -> DataFrame:
    """Distinct raw values of every lookup dimension and location role, from one scan.

    Columns: kind, a, b, c, e (strings) and d (date).  Kinds and their fields:
    country(a); city(a=city, b=state); pet_type, pet_breed, category,
    pet_category, brand (a); pet(a=type, b=breed); date(d);
    loc_customer and loc_seller (a=country, c=postal code);
    loc_store (a=country, b=city, c=state, e=address);
    loc_supplier (a=country, b=city, e=address).
    """
    col = F.col
    dates = [parse_mdy(c) for c in ("sale_date", "product_release_date", "product_expiry_date")]
    entries = [
        *[_entry("country", non_blank(c), col(c)) for c in
          ("customer_country", "seller_country", "store_country", "supplier_country")],
        _entry("city", non_blank("store_city"), col("store_city"), col("store_state")),
        _entry("city", non_blank("supplier_city"), col("supplier_city")),
        _entry("pet_type", non_blank("customer_pet_type"), col("customer_pet_type")),
        _entry("pet_breed", non_blank("customer_pet_breed"), col("customer_pet_breed")),
        _entry("pet", non_blank("customer_pet_type") & non_blank("customer_pet_breed"),
               col("customer_pet_type"), col("customer_pet_breed")),
        _entry("category", non_blank("product_category"), col("product_category")),
        _entry("pet_category", non_blank("pet_category"), col("pet_category")),
        _entry("brand", non_blank("product_brand"), col("product_brand")),
        *[_entry("date", d.isNotNull(), d=d) for d in dates],
        _entry("loc_customer", non_blank("customer_country"), col("customer_country"),
               c=col("customer_postal_code")),
        _entry("loc_seller", non_blank("seller_country"), col("seller_country"),
               c=col("seller_postal_code")),
        _entry("loc_store", non_blank("store_country") & non_blank("store_city"),
               col("store_country"), col("store_city"), col("store_state"), col("store_location")),
        _entry("loc_supplier", non_blank("supplier_country") & non_blank("supplier_city"),
               col("supplier_country"), col("supplier_city"), e=col("supplier_address")),
    ]
    return (described(staging).select(F.explode(F.array(*entries)).alias("v"))
            .where(F.col("v").isNotNull()).select("v.*").distinct())


def _single_value_dim(values: DataFrame, kind: str, name: str, id_col: str,
                      store: TableStore, table: str, rows: int) -> DataFrame:
    dim = values.where(F.col("kind") == kind).select(F.col("a").alias(name))
    numbered = number_rows(dim, [F.col(name).asc()], id_col, store.scratch(table), rows=rows)
    return store.write(numbered.select(id_col, name), table)


def run_together(*steps: Callable[[], object]) -> list:
    """Run independent build steps as concurrent Spark jobs (one driver thread
    each) and return their results; the first failure is raised."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


@dataclass
class Warehouse:
    """The stored warehouse: a table store holding the 16 tables by name."""

    store: TableStore

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def count(self, name: str) -> int:
        return self.store.count(name)

    def small(self, name: str) -> DataFrame:
        """The table, hinted for broadcast when its row count is under the limit."""
        return broadcast_if_small(self.table(name), rows=self.count(name))


def build_lookup_dims(staging: DataFrame, store: TableStore) -> None:
    values = store.write(lookup_values(staging), "stage_lookup_values")
    # Distinct values per kind: one small row per kind, and the size check that
    # decides how each dimension is numbered.
    counts = {k: n for k, n in values.groupBy("kind").count().collect()}

    def single(kind: str, name: str, id_col: str, table: str) -> Callable[[], object]:
        return lambda: _single_value_dim(values, kind, name, id_col, store, table, counts.get(kind, 0))

    def cities() -> None:
        city = values.where(F.col("kind") == "city").select(F.col("a").alias("city"),
                                                            F.col("b").alias("state"))
        city = number_rows(city, [F.col("city").asc(), F.col("state").asc()], "city_id",
                           store.scratch("dim_city"), rows=counts.get("city", 0))
        store.write(city.select("city_id", "city", "state"), "dim_city")

    def dates() -> None:
        days = values.where(F.col("kind") == "date").select(F.col("d").alias("full_date"))
        days = number_rows(days, [F.col("full_date").asc()], "date_id", store.scratch("dim_date"),
                           rows=counts.get("date", 0))
        store.write(days.select("date_id", "full_date", F.year("full_date").alias("year"),
                                F.month("full_date").alias("month"),
                                F.dayofweek("full_date").alias("day_of_week")), "dim_date")

    run_together(single("country", "country", "country_id", "dim_country"),
                 single("pet_type", "type", "pet_type_id", "dim_pet_type"),
                 single("pet_breed", "breed", "pet_breed_id", "dim_pet_breed"),
                 single("category", "category_name", "category_id", "dim_category"),
                 single("pet_category", "category_name", "pet_category_id", "dim_pet_category"),
                 single("brand", "brand_name", "brand_id", "dim_brand"),
                 cities, dates)
    wh = Warehouse(store)
    run_together(lambda: _build_pets(values, wh, counts.get("pet", 0)),
                 lambda: _build_locations(values, wh))


def pet_pairs(values: DataFrame, wh: Warehouse) -> DataFrame:
    """The distinct (pet_type_id, pet_breed_id) among ``values``."""
    pet_type, pet_breed = wh.small("dim_pet_type"), wh.small("dim_pet_breed")
    return (values.where(F.col("kind") == "pet")
            .join(pet_type, F.col("a") == pet_type["type"])
            .join(pet_breed, F.col("b") == pet_breed["breed"])
            .select("pet_type_id", "pet_breed_id").distinct())


def _build_pets(values: DataFrame, wh: Warehouse, rows: int) -> None:
    store = wh.store
    pets = number_rows(pet_pairs(values, wh), [F.col("pet_type_id").asc(), F.col("pet_breed_id").asc()], "pet_id",
                       store.scratch("dim_pet"), rows=rows)
    store.write(pets.select("pet_id", "pet_type_id", "pet_breed_id"), "dim_pet")


def places(values: DataFrame, wh: Warehouse) -> DataFrame:
    """The distinct (country_id, city_id, postal_code, address) among ``values``."""
    country, city = wh.small("dim_country"), wh.small("dim_city")
    located = values.where(F.col("kind").startswith("loc_")).join(country, F.col("a") == country["country"])
    people = (located.where(F.col("kind").isin("loc_customer", "loc_seller"))
              .select("country_id", F.lit(None).cast("int").alias("city_id"),
                      F.col("c").alias("postal_code"), _null_s().alias("address")))
    stores = (located.where(F.col("kind") == "loc_store")
              .join(city, (F.col("b") == city["city"]) & F.col("c").eqNullSafe(city["state"]))
              .select("country_id", "city_id", _null_s().alias("postal_code"), F.col("e").alias("address")))
    suppliers = (located.where(F.col("kind") == "loc_supplier")
                 .join(city, F.col("b") == city["city"])
                 .select("country_id", "city_id", _null_s().alias("postal_code"), F.col("e").alias("address")))
    return people.unionByName(stores).unionByName(suppliers).distinct()


def _build_locations(values: DataFrame, wh: Warehouse) -> None:
    store = wh.store
    locations = store.write(places(values, wh), "stage_locations")
    locations = number_rows(locations, [F.col(c).asc() for c in
                                        ("country_id", "city_id", "postal_code", "address")],
                            "location_id", store.scratch("dim_location"),
                            rows=store.count("stage_locations"))
    store.write(locations.select("location_id", "country_id", "city_id", "postal_code", "address"),
                "dim_location")


def _person_location(wh: Warehouse, df: DataFrame, country: str, postal: str) -> DataFrame:
    """Attach country_id and the (country, no city, postal code, no address) location."""
    countries = wh.small("dim_country")
    locs = (wh.table("dim_location").where(F.col("city_id").isNull() & F.col("address").isNull())
            .select(F.col("location_id"), F.col("country_id").alias("_l_country"),
                    F.col("postal_code").alias("_l_postal")))
    return (df.join(countries, F.col(country) == countries["country"])
            .join(locs, (F.col("country_id") == F.col("_l_country"))
                  & F.col(postal).eqNullSafe(F.col("_l_postal"))))


def _place_location(wh: Warehouse, df: DataFrame, country: str, city: str, state: Column | None,
                    address: str) -> DataFrame:
    """Attach the (country, city, no postal code, address) location of a store or supplier.

    ``state`` is matched null-safe for stores; suppliers match the city row
    that has no state."""
    countries = wh.small("dim_country")
    cities = wh.small("dim_city")
    state_match = (state.eqNullSafe(cities["state"]) if state is not None
                   else cities["state"].isNull())
    locs = (wh.table("dim_location").where(F.col("postal_code").isNull())
            .select(F.col("location_id"), F.col("country_id").alias("_l_country"),
                    F.col("city_id").alias("_l_city"), F.col("address").alias("_l_address")))
    return (df.join(countries, F.col(country) == countries["country"])
            .join(cities, (F.col(city) == cities["city"]) & state_match)
            .join(locs, (F.col("country_id") == F.col("_l_country"))
                  & (F.col("city_id") == F.col("_l_city"))
                  & F.col(address).eqNullSafe(F.col("_l_address"))))


def customer_candidates(staging: DataFrame) -> DataFrame:
    """Staging rows that can give a customer their attributes."""
    return staging.where(non_blank("customer_country") & non_blank("customer_pet_type") & non_blank("customer_pet_breed"))


def customer_fields() -> list[tuple[str, Column]]:
    """A customer's fields in tie order: id, then the output columns; location and pet
    ids follow the order of their underlying values, so the raw values order the same way."""
    return [(name, F.col(source)) for name, source in (
        ("id", "id"), ("first_name", "customer_first_name"), ("last_name", "customer_last_name"), ("age", "customer_age"),
        ("email", "customer_email"), ("_country", "customer_country"), ("_postal", "customer_postal_code"),
        ("_pet_type", "customer_pet_type"), ("_pet_breed", "customer_pet_breed"), ("pet_name", "customer_pet_name"))]


def build_customer_dim(staging: DataFrame, wh: Warehouse) -> DataFrame:
    col = F.col
    winners = first_rows(customer_candidates(staging), ["sale_customer_id"], customer_fields())
    located = _person_location(wh, winners, "_country", "_postal")
    pet_type, pet_breed, pet = wh.small("dim_pet_type"), wh.small("dim_pet_breed"), wh.small("dim_pet")
    with_pet = (located.join(pet_type, col("_pet_type") == pet_type["type"])
                .join(pet_breed, col("_pet_breed") == pet_breed["breed"])
                .join(pet, ["pet_type_id", "pet_breed_id"]))
    return with_pet.select(col("sale_customer_id").alias("customer_id"), "first_name", "last_name",
                           "age", "email", "location_id", "pet_id", "pet_name")


def build_seller_dim(staging: DataFrame, wh: Warehouse) -> DataFrame:
    col = F.col
    winners = first_rows(staging.where(non_blank("seller_country")), ["sale_seller_id"], [
        ("id", col("id")),
        ("first_name", col("seller_first_name")),
        ("last_name", col("seller_last_name")),
        ("email", col("seller_email")),
        ("_country", col("seller_country")),
        ("_postal", col("seller_postal_code")),
    ], repeating=True)
    located = _person_location(wh, winners, "_country", "_postal")
    return located.select(col("sale_seller_id").alias("seller_id"), "first_name", "last_name",
                          "email", "location_id")


def store_rows(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """``dim_store`` without its ids."""
    col = F.col
    candidates = staging.where(non_blank("store_country") & non_blank("store_city"))
    winners = first_rows(candidates, ["store_name", "store_email"], [
        ("id", col("id")),
        ("_country", col("store_country")),
        ("_city", col("store_city")),
        ("_state", col("store_state")),
        ("_address", col("store_location")),
        ("phone", col("store_phone")),
    ], repeating=True)
    located = _place_location(wh, winners, "_country", "_city", col("_state"), "_address")
    return located.select("store_name", "location_id", "phone", col("store_email").alias("email"))


def build_store_dim(staging: DataFrame, wh: Warehouse) -> DataFrame:
    rows = wh.store.write(store_rows(staging, wh), "stage_store_rows")
    numbered = number_rows(rows, [F.col("store_name").asc(), F.col("email").asc()], "store_id",
                           wh.store.scratch("dim_store"), rows=wh.count("stage_store_rows"))
    return numbered.select("store_id", "store_name", "location_id", "phone", "email")


def supplier_rows(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """``dim_supplier`` without its ids."""
    col = F.col
    candidates = staging.where(non_blank("supplier_country") & non_blank("supplier_city"))
    winners = first_rows(candidates, ["supplier_name", "supplier_email"], [
        ("id", col("id")),
        ("contact", col("supplier_contact")),
        ("phone", col("supplier_phone")),
        ("_country", col("supplier_country")),
        ("_city", col("supplier_city")),
        ("_address", col("supplier_address")),
    ], repeating=True)
    located = _place_location(wh, winners, "_country", "_city", None, "_address")
    return located.select(col("supplier_name").alias("name"), "contact", col("supplier_email").alias("email"),
                          "phone", "location_id")


def build_supplier_dim(staging: DataFrame, wh: Warehouse) -> DataFrame:
    rows = wh.store.write(supplier_rows(staging, wh), "stage_supplier_rows")
    numbered = number_rows(rows, [F.col("name").asc(), F.col("email").asc()], "supplier_id",
                           wh.store.scratch("dim_supplier"), rows=wh.count("stage_supplier_rows"))
    return numbered.select("supplier_id", "name", "contact", "email", "phone", "location_id")


def date_texts(wh: Warehouse, text: str, date_id: str, full_date: str) -> DataFrame:
    """The dates by every text that means them: looking a text up is much cheaper than parsing it
    in every row."""
    texts = wh.table("dim_date").select(F.explode(mdy_texts("full_date")).alias(text), F.col("date_id").alias(date_id),
                                        F.col("full_date").alias(full_date))
    return broadcast_if_small(texts, rows=4 * wh.count("dim_date"))


def build_product_dim(staging: DataFrame, wh: Warehouse) -> DataFrame:
    col = F.col
    candidates = (staging.where(non_blank("product_category") & non_blank("pet_category") & non_blank("product_brand"))
                  .join(date_texts(wh, "product_release_date", "release_date_id", "_release"), "product_release_date")
                  .join(date_texts(wh, "product_expiry_date", "expiry_date_id", "_expiry"), "product_expiry_date"))
    winners = first_rows(candidates, ["sale_product_id"], [
        ("id", col("id")),
        ("product_name", col("product_name")),
        ("_category", col("product_category")),
        ("_pet_category", col("pet_category")),
        ("_brand", col("product_brand")),
        ("price", two_decimals("product_price")),
        ("quantity", col("product_quantity")),
        ("weight", two_decimals("product_weight")),
        ("color", col("product_color")),
        ("size", col("product_size")),
        ("material", col("product_material")),
        ("description", col("product_description")),
        ("rating", two_decimals("product_rating")),
        ("reviews", col("product_reviews")),
        ("_release", col("_release")),
        ("_expiry", col("_expiry")),
        ("release_date_id", col("release_date_id")),
        ("expiry_date_id", col("expiry_date_id")),
    ])
    category, pet_category, brand = wh.small("dim_category"), wh.small("dim_pet_category"), wh.small("dim_brand")
    joined = (winners.join(category, col("_category") == category["category_name"])
              .join(pet_category.withColumnRenamed("category_name", "_pc_name"),
                    col("_pet_category") == col("_pc_name"))
              .join(brand, col("_brand") == brand["brand_name"]))
    return joined.select(col("sale_product_id").alias("product_id"), "product_name", "category_id",
                         "pet_category_id", "brand_id", "price", "quantity", "weight", "color", "size",
                         "material", "description", "rating", "reviews", "release_date_id",
                         "expiry_date_id")


def resolvable_sales(staging: DataFrame, wh: Warehouse) -> DataFrame:
    """Staging rows that resolve in all six dimensions, with their dimension ids.

    Customer, seller and product ids are the source ids, so those lookups are
    existence tests (semi-joins); date, store and supplier map to ids.
    """
    col = F.col
    rows = (staging.select("id", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
                           "product_name", "store_name", "store_email", "supplier_name",
                           "supplier_email", "sale_quantity", "sale_total_price")
            .where(col("sale_customer_id").isNotNull() & col("sale_seller_id").isNotNull()
                   & col("sale_product_id").isNotNull()))
    dates = date_texts(wh, "sale_date", "date_id", "_sale_day")
    customers = broadcast_if_small(wh.table("dim_customer").select(col("customer_id").alias("_c")),
                                   rows=wh.count("dim_customer"))
    sellers = broadcast_if_small(wh.table("dim_seller").select(col("seller_id").alias("_s")),
                                 rows=wh.count("dim_seller"))
    products = broadcast_if_small(wh.table("dim_product").select(col("product_id").alias("_p")),
                                  rows=wh.count("dim_product"))
    stores = wh.small("dim_store").select("store_id", col("store_name").alias("_sn"),
                                          col("email").alias("_se"))
    suppliers = wh.small("dim_supplier").select("supplier_id", col("name").alias("_un"),
                                                col("email").alias("_ue"))
    return (rows.join(dates, "sale_date")
            .join(customers, col("sale_customer_id") == col("_c"), "left_semi")
            .join(sellers, col("sale_seller_id") == col("_s"), "left_semi")
            .join(products, col("sale_product_id") == col("_p"), "left_semi")
            .join(stores, (col("store_name") == col("_sn")) & (col("store_email") == col("_se")))
            .join(suppliers, (col("supplier_name") == col("_un")) & (col("supplier_email") == col("_ue"))))


FACT_COLUMNS = ["sale_id", "date_id", "customer_id", "seller_id", "product_id", "store_id",
                "supplier_id", "quantity", "total_price"]


def fact_rows(sales: DataFrame, *also: str) -> DataFrame:
    """Resolved staging rows as facts without ids, after the columns that order them,
    and the columns ``also``."""
    col = F.col
    return sales.select(
        "id", "sale_date", col("sale_customer_id").alias("customer_id"), col("sale_seller_id").alias("seller_id"),
        "product_name", "date_id", col("sale_product_id").alias("product_id"), "store_id", "supplier_id",
        col("sale_quantity").alias("quantity"), two_decimals("sale_total_price").alias("total_price"),
        *also)


def build_fact(staging: DataFrame, wh: Warehouse, scratch: str) -> DataFrame:
    rows = fact_rows(resolvable_sales(staging, wh))
    # Store the resolved rows first: the numbering then samples and shuffles
    # these narrow rows instead of re-running the staging scan and joins, and
    # their stored count decides how they are numbered.
    store = TableStore(staging.sparkSession, scratch)
    resolved = store.write(rows, "resolved")
    numbered = number_rows(resolved, [F.col(c).asc() for c in rows.columns], "sale_id", store.scratch("numbering"),
                           id_type="long", split_ties=True, rows=store.count("resolved"), keep=FACT_COLUMNS[1:])
    return numbered.select(*FACT_COLUMNS)


def build_warehouse(staging: DataFrame, store: TableStore) -> Warehouse:
    """Build and store all 16 warehouse tables, replacing earlier contents."""
    build_lookup_dims(staging, store)
    wh = Warehouse(store)
    run_together(lambda: store.write(build_customer_dim(staging, wh), "dim_customer"),
                 lambda: store.write(build_seller_dim(staging, wh), "dim_seller"),
                 lambda: store.write(build_store_dim(staging, wh), "dim_store"),
                 lambda: store.write(build_supplier_dim(staging, wh), "dim_supplier"),
                 lambda: store.write(build_product_dim(staging, wh), "dim_product"))
    store.write(build_fact(staging, wh, store.scratch("fact_sales")), "fact_sales")
    return wh


def load_warehouse(spark, root: str) -> Warehouse:
    """Reopen a stored warehouse and register its 16 tables as temporary views
    under their names, for SQL over the stored tables."""
    wh = Warehouse(TableStore(spark, root))
    for name in WAREHOUSE_TABLES:
        wh.table(name).createOrReplaceTempView(name)
    return wh


def warehouse_counts(wh: Warehouse) -> DataFrame:
    """One row per stored warehouse table: table_name, row_count."""
    counts = run_together(*[(lambda n=name: wh.count(n)) for name in WAREHOUSE_TABLES])
    return literal_rows(wh.store.spark, list(zip(WAREHOUSE_TABLES, counts)), COUNTS_SCHEMA)
