"""Hand-built staging rows for tests.

All names, addresses and e-mails here are made up for the tests.  ``sale``
returns one complete, valid staging row; keyword arguments override columns.
"""

from __future__ import annotations

from snowcart.schemas import STAGING_NAMES, STAGING_SCHEMA

BASE = dict(
    id=1, customer_first_name="Ann", customer_last_name="Lee", customer_age=30,
    customer_email="ann@example.test", customer_country="Peru", customer_postal_code="100",
    customer_pet_type="cat", customer_pet_name="Tom", customer_pet_breed="siamese",
    seller_first_name="Sam", seller_last_name="Ray", seller_email="sam@example.test",
    seller_country="Peru", seller_postal_code="200", product_name="Bowl", product_category="Bowls",
    product_price=10.0, product_quantity=5, sale_date="1/5/2021", sale_customer_id=1, sale_seller_id=1,
    sale_product_id=10, sale_quantity=1, sale_total_price=10.0, store_name="Shop",
    store_location="1 Main St", store_city="Lima", store_state="LM", store_country="Peru",
    store_phone="555-0100", store_email="shop@example.test", pet_category="Cats", product_weight=1.0,
    product_color="red", product_size="S", product_brand="Acme", product_material="steel",
    product_description="A bowl", product_rating=4.0, product_reviews=100,
    product_release_date="1/1/2020", product_expiry_date="1/1/2030", supplier_name="Supply Co",
    supplier_contact="Bob", supplier_email="supply@example.test", supplier_phone="555-0200",
    supplier_address="9 Dock Rd", supplier_city="Callao", supplier_country="Peru",
)


def sale(**overrides) -> tuple:
    unknown = set(overrides) - set(STAGING_NAMES)
    assert not unknown, unknown
    row = {**BASE, **overrides}
    return tuple(row[c] for c in STAGING_NAMES)


def staging_frame(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)


# The four-row case worked out by hand: one seller, store, supplier and category.
GOLDEN = [
    dict(id=1, sale_date="1/5/2021", sale_customer_id=1, sale_product_id=10, product_name="Bowl",
         product_price=10.0, product_rating=4.0, product_reviews=100, sale_quantity=2, sale_total_price=20.0),
    dict(id=2, sale_date="1/20/2021", sale_customer_id=2, sale_product_id=11, product_name="Bowl",
         product_price=30.0, product_rating=2.0, product_reviews=300, sale_quantity=1, sale_total_price=30.0),
    dict(id=3, sale_date="3/1/2021", sale_customer_id=1, sale_product_id=10, product_name="Leash",
         product_price=99.0, product_rating=1.0, product_reviews=5, sale_quantity=3, sale_total_price=30.0),
    dict(id=4, sale_date="1/2/2022", sale_customer_id=3, sale_product_id=12, product_name="Collar",
         product_price=5.0, product_rating=5.0, product_reviews=50, sale_quantity=6, sale_total_price=30.0),
]
