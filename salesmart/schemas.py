"""Table layouts of the sales warehouse.

The staging table carries one row per input sale in 50 positional columns.
The star has six dimensions and one fact table; every dimension is described
by a :class:`DimensionSpec` so that one builder can produce all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(3, 2)

# The 50 staging columns in load order, with their types.  Column order
# matters: CSV exports map fields to these columns by position.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]
STAGING_TYPES = dict(STAGING_COLUMNS)
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

POS_EVENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("event_id", T.LongType()),
    ("event_time", T.TimestampType()),
    ("ingest_time", T.TimestampType()),
    ("store_email", T.StringType()),
    ("seller_email", T.StringType()),
    ("customer_email", T.StringType()),
    ("product_name", T.StringType()),
    ("supplier_email", T.StringType()),
    ("sale_quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("sale_total_price", MONEY),
    ("event_type", T.StringType()),
]
POS_EVENT_NAMES = [name for name, _ in POS_EVENT_COLUMNS]
POS_EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POS_EVENT_COLUMNS])


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is cut out of the staging table.

    ``columns`` maps output column -> staging column, in output order.
    ``natural_key`` names output columns; ids are numbered in that order.
    """

    table: str
    id_column: str
    columns: tuple[tuple[str, str], ...]
    natural_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def output_columns(self) -> list[str]:
        return [out for out, _ in self.columns]

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.output_columns if c not in self.natural_key]


DIM_CUSTOMER = DimensionSpec(
    table="dim_customer",
    id_column="customer_id",
    columns=(
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
        ("pet_type", "customer_pet_type"),
        ("pet_name", "customer_pet_name"),
        ("pet_breed", "customer_pet_breed"),
        ("pet_category", "pet_category"),
    ),
    natural_key=("email",),
    required=("first_name", "last_name", "email"),
    unique=("email",),
)

DIM_SELLER = DimensionSpec(
    table="dim_seller",
    id_column="seller_id",
    columns=(
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
    natural_key=("email",),
    required=("first_name", "last_name", "email"),
    unique=("email",),
)

DIM_STORE = DimensionSpec(
    table="dim_store",
    id_column="store_id",
    columns=(
        ("store_name", "store_name"),
        ("store_location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
    natural_key=("store_name", "email"),
    required=("store_name",),
    unique=("email",),
)

DIM_SUPPLIER = DimensionSpec(
    table="dim_supplier",
    id_column="supplier_id",
    columns=(
        ("supplier_name", "supplier_name"),
        ("supplier_contact", "supplier_contact"),
        ("supplier_email", "supplier_email"),
        ("supplier_phone", "supplier_phone"),
        ("supplier_address", "supplier_address"),
        ("supplier_city", "supplier_city"),
        ("supplier_country", "supplier_country"),
    ),
    natural_key=("supplier_email",),
    required=("supplier_name",),
    unique=("supplier_email",),
)

# dim_product's supplier_id is looked up from dim_supplier; the staging
# column supplier_email stands in for it while rows are grouped.
DIM_PRODUCT = DimensionSpec(
    table="dim_product",
    id_column="product_id",
    columns=(
        ("supplier_id", "supplier_email"),
        ("product_name", "product_name"),
        ("product_category", "product_category"),
        ("product_price", "product_price"),
        ("available_quantity", "product_quantity"),
        ("product_weight", "product_weight"),
        ("product_color", "product_color"),
        ("product_size", "product_size"),
        ("product_brand", "product_brand"),
        ("product_material", "product_material"),
        ("product_description", "product_description"),
        ("product_rating", "product_rating"),
        ("product_reviews", "product_reviews"),
        ("product_release_date", "product_release_date"),
        ("product_expiry_date", "product_expiry_date"),
    ),
    natural_key=("product_name", "supplier_id", "product_brand", "product_color", "product_size"),
    required=("product_name",),
    foreign_keys=(("supplier_id", "dim_supplier", "supplier_id"),),
)

DIM_DATE_REQUIRED = ("full_date", "year_num", "month_num", "month_name", "quarter_num", "day_num", "day_name")

FACT_COLUMNS = [
    "fact_sale_id",
    "source_row_id",
    "customer_id",
    "seller_id",
    "store_id",
    "product_id",
    "date_id",
    "sale_customer_source_id",
    "sale_seller_source_id",
    "sale_product_source_id",
    "sale_quantity",
    "sale_total_price",
]
FACT_REQUIRED = ("customer_id", "seller_id", "store_id", "product_id", "date_id", "sale_quantity", "sale_total_price")
FACT_FOREIGN_KEYS = (
    ("customer_id", "dim_customer", "customer_id"),
    ("seller_id", "dim_seller", "seller_id"),
    ("store_id", "dim_store", "store_id"),
    ("product_id", "dim_product", "product_id"),
    ("date_id", "dim_date", "date_id"),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PRODUCT)
STAR_TABLES = ("dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_date", "fact_sales")
# Publication order: suppliers before products, dimensions before the fact.
PUBLISH_ORDER = ("dim_supplier", "dim_customer", "dim_seller", "dim_store", "dim_product", "dim_date", "fact_sales")
# Stored layout of the fact: clustered for lookups by date, then product.
FACT_CLUSTER_KEY = ("date_id", "product_id")
