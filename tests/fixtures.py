"""Small staging tables built in the tests (all values made up)."""

from __future__ import annotations

import datetime
from decimal import Decimal

from salesmart.schemas import STAGING_NAMES, STAGING_SCHEMA

BASE = {
    "id": 1, "customer_first_name": "Fn", "customer_last_name": "Ln", "customer_age": 30,
    "customer_email": "a@x", "customer_country": "C", "customer_postal_code": "00001",
    "customer_pet_type": "cat", "customer_pet_name": "P", "customer_pet_breed": "b",
    "seller_first_name": "S", "seller_last_name": "T", "seller_email": "e@x", "seller_country": "C",
    "seller_postal_code": "1", "product_name": "Bowl", "product_category": "Toys",
    "product_price": Decimal("5.00"), "product_quantity": 1, "sale_date": datetime.date(2021, 1, 2),
    "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, "sale_quantity": 1,
    "sale_total_price": Decimal("1.00"), "store_name": "Main", "store_location": "L", "store_city": "City",
    "store_state": "St", "store_country": "C", "store_phone": "1", "store_email": "s@x",
    "pet_category": "Cats", "product_weight": Decimal("1.00"), "product_color": "red", "product_size": "Small",
    "product_brand": "B", "product_material": "M", "product_description": "D",
    "product_rating": Decimal("4.50"), "product_reviews": 10,
    "product_release_date": datetime.date(2020, 1, 1), "product_expiry_date": datetime.date(2030, 1, 1),
    "supplier_name": "Sup", "supplier_contact": "Con", "supplier_email": "u@x", "supplier_phone": "1",
    "supplier_address": "A", "supplier_city": "City", "supplier_country": "C",
}


def row(**changes):
    values = {**BASE, **changes}
    return tuple(values[name] for name in STAGING_NAMES)


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


# The six-row edge case: variant fan-out, an average of exactly 1.005, a
# repeated id, NULL inside a product key, lost sales and an exact copy.
EDGE_ROWS = [
    row(id=1, customer_email="a@x", product_name="Bowl", product_color="red", product_price=Decimal("5.00"),
        sale_date=d("2021-01-02"), sale_quantity=1, sale_total_price=Decimal("1.00")),
    row(id=2, customer_email="a@x", product_name="Bowl", product_color="blue", product_price=Decimal("5.00"),
        sale_date=d("2021-01-31"), sale_quantity=2, sale_total_price=Decimal("1.01")),
    row(id=1, customer_email="b@x", product_name="Leash", product_color=None, product_price=Decimal("20.00"),
        sale_date=d("2021-02-01"), sale_quantity=3, sale_total_price=Decimal("30.00")),
    row(id=4, customer_email="b@x", supplier_email=None, product_name="Cage", product_color="red",
        product_price=Decimal("40.00"), sale_date=d("2021-02-01"), sale_quantity=1,
        sale_total_price=Decimal("40.00")),
    row(id=5, customer_email="c@x", store_email=None, product_name="Leash", product_color=None,
        product_price=Decimal("20.00"), sale_date=d("2021-03-01"), sale_quantity=1,
        sale_total_price=Decimal("50.00")),
    row(id=1, customer_email="b@x", product_name="Leash", product_color=None, product_price=Decimal("20.00"),
        sale_date=d("2021-02-01"), sale_quantity=3, sale_total_price=Decimal("30.00")),
]


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMA)
