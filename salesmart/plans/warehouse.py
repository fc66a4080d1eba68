"""Build the star schema (six dimensions and the sales fact) from staging rows.

Each dimension keeps one row per natural key; when staging rows disagree, the
row with the lowest source ``id`` wins, ties broken by the dimension's columns
in order.  Ids are 1..N in natural-key order, NULLs first, so rebuilding from
the same staging table gives the same ids.

Products are matched to sales either on their full five-part key
(``full_key``: each sale counts once) or on name and supplier only
(``name_supplier``: each sale repeats once per brand/colour/size variant,
which inflates revenue; offered for compatibility with stars built that way).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.measures import calendar_parts
from salesmart.operators.keys import number_rows, pick_survivors
from salesmart.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_COLUMNS,
    DimensionSpec,
)

FULL_KEY = "full_key"
NAME_SUPPLIER = "name_supplier"


def _dimension(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    rows = staging.select("id", *[F.col(src).alias(out) for out, src in spec.columns])
    survivors = pick_survivors(rows, spec.natural_key, ["id"], spec.output_columns)
    numbered = number_rows(survivors, list(spec.natural_key), spec.id_column)
    return numbered.select(spec.id_column, *spec.output_columns)


def build_dim_customer(staging: DataFrame) -> DataFrame:
    """One row per customer email (NULL included) with ``customer_id``."""
    return _dimension(staging, DIM_CUSTOMER)


def build_dim_seller(staging: DataFrame) -> DataFrame:
    """One row per seller email (NULL included) with ``seller_id``."""
    return _dimension(staging, DIM_SELLER)


def build_dim_store(staging: DataFrame) -> DataFrame:
    """One row per (store_name, store email) pair with ``store_id``."""
    return _dimension(staging, DIM_STORE)


def build_dim_supplier(staging: DataFrame) -> DataFrame:
    """One row per supplier email (NULL included) with ``supplier_id``."""
    return _dimension(staging, DIM_SUPPLIER)


PRODUCT_GROUP_KEY = ["product_name", "supplier_email", "product_brand", "product_color", "product_size"]


def build_dim_product(staging: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """One row per (product_name, supplier_id, brand, colour, size) with ``product_id``.

    A supplier email maps to exactly one supplier id (NULL to NULL), so rows
    are grouped by the email first and the much smaller survivor set is then
    joined to the supplier dimension.
    """
    attributes = [out for out, _ in DIM_PRODUCT.columns if out != "supplier_id"]
    rows = staging.select(
        "id", "supplier_email", *[F.col(src).alias(out) for out, src in DIM_PRODUCT.columns if out != "supplier_id"]
    )
    survivors = pick_survivors(rows, PRODUCT_GROUP_KEY, ["id"], [a for a in attributes if a not in PRODUCT_GROUP_KEY])
    linked = survivors.join(dim_supplier.select("supplier_email", "supplier_id"), "supplier_email", "left")
    numbered = number_rows(linked, list(DIM_PRODUCT.natural_key), DIM_PRODUCT.id_column)
    return numbered.select(DIM_PRODUCT.id_column, *DIM_PRODUCT.output_columns)


def calendar_columns(dates: DataFrame, *keep: str) -> DataFrame:
    """dim_date columns, after those to ``keep``, for rows holding ``date_id`` and ``full_date``."""
    parts = calendar_parts("full_date")
    return dates.select(
        *keep,
        "date_id",
        "full_date",
        parts["year_num"].alias("year_num"),
        parts["month_num"].alias("month_num"),
        parts["month_name"].alias("month_name"),
        parts["quarter_num"].alias("quarter_num"),
        parts["day_num"].alias("day_num"),
        parts["day_name"].alias("day_name"),
        F.lit(None).cast(T.IntegerType()).alias("week_num"),
        F.lit(None).cast(T.BooleanType()).alias("is_weekend"),
    )


def build_dim_date(staging: DataFrame) -> DataFrame:
    """One row per distinct sale date (NULL included) with calendar parts."""
    dates = staging.select(F.col("sale_date").alias("full_date")).distinct()
    return calendar_columns(number_rows(dates, ["full_date"], "date_id"))


@dataclass
class Star:
    """The six dimensions and the sales fact."""

    dim_customer: DataFrame
    dim_seller: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_seller": self.dim_seller,
            "dim_store": self.dim_store,
            "dim_supplier": self.dim_supplier,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }

    def totals_by(self, id_col: str) -> DataFrame:
        """Sales per dimension id: rows (n), units (qty), revenue (total) and rows with a price (priced)."""
        return sales_totals(self.fact_sales, id_col)


def sales_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """``sales`` reduced to one row per key (combined map-side before any shuffle)."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sale_quantity").alias("qty"),
        F.sum("sale_total_price").alias("total"),
        F.count("sale_total_price").alias("priced"),
    )


class Dimensions:
    """The six dimensions of one staging table, each built on first use.

    A job that needs only some dimension ids builds only those dimensions.
    """

    def __init__(self, staging: DataFrame):
        self.staging = staging
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def customer(self) -> DataFrame:
        return self._get("customer", lambda: build_dim_customer(self.staging))

    @property
    def seller(self) -> DataFrame:
        return self._get("seller", lambda: build_dim_seller(self.staging))

    @property
    def store(self) -> DataFrame:
        return self._get("store", lambda: build_dim_store(self.staging))

    @property
    def supplier(self) -> DataFrame:
        return self._get("supplier", lambda: build_dim_supplier(self.staging))

    @property
    def product(self) -> DataFrame:
        return self._get("product", lambda: build_dim_product(self.staging, self.supplier))

    @property
    def date(self) -> DataFrame:
        return self._get("date", lambda: build_dim_date(self.staging))

    def key_ids(self, name: str) -> DataFrame | None:
        """The ids of a dimension beside its natural key, named as in staging; None if the dimension is built already.

        Ids follow from the order of the keys alone, so no attribute is read.
        """
        if name in self._built or name == "date":
            return None
        if name == "product":
            return self._get("product keys", self._product_ids)
        keys = _KEY_COLUMNS.get(f"{name}_id", ("supplier_email",))
        return self._get(f"{name} keys", lambda: number_rows(self.staging.select(*keys).distinct(), keys, f"{name}_id"))

    def _product_ids(self) -> DataFrame:
        suppliers = self.key_ids("supplier")
        suppliers = self.supplier.select("supplier_id", "supplier_email") if suppliers is None else suppliers
        products = self.staging.select(*PRODUCT_GROUP_KEY).distinct().join(suppliers, "supplier_email", "left")
        numbered = number_rows(products, list(DIM_PRODUCT.natural_key), "product_id")
        # A sale without a supplier never finds its product.
        return numbered.where(F.col("supplier_email").isNotNull()).select("product_id", *PRODUCT_GROUP_KEY)


def build_dimensions(staging: DataFrame) -> Dimensions:
    return Dimensions(staging)


def product_lookup(dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Products with their supplier email, for matching staging rows.

    Products without a supplier can never match a sale (equality never
    matches NULL), so an inner join drops them here.
    """
    return dim_product.join(dim_supplier.select("supplier_id", "supplier_email"), "supplier_id").select(
        "product_id", "product_name", "supplier_email", "product_brand", "product_color", "product_size"
    )


ALL_IDS = ("customer_id", "seller_id", "store_id", "product_id", "date_id")

# Staging columns that must be non-null for a row to find each dimension row.
_KEY_COLUMNS = {
    "customer_id": ("customer_email",),
    "seller_id": ("seller_email",),
    "store_id": ("store_name", "store_email"),
    "product_id": ("product_name", "supplier_email"),
    "date_id": ("sale_date",),
}


# The order in which sales look up their ids.  Dates, stores and sellers are few, so their tables usually come to the
# sales; ids then replace their texts before sales move to find products and customers.  Products take the most texts
# with them, so they come next, but last where a sale repeats once per variant.
_LOOKUP_ORDER = {
    FULL_KEY: ("date_id", "store_id", "seller_id", "product_id", "customer_id"),
    NAME_SUPPLIER: ("date_id", "store_id", "seller_id", "customer_id", "product_id"),
}

# A sale matches a product variant also where both lack one of these.
_VARIANT_COLUMNS = ("product_brand", "product_color", "product_size")


def _id_lookup(dims: Dimensions, id_col: str) -> DataFrame:
    """One dimension's ids beside its natural key, named as in staging."""
    keys = dims.key_ids(id_col.removesuffix("_id")) if isinstance(dims, Dimensions) else None
    if keys is not None:
        return keys
    if id_col == "customer_id":
        return dims.customer.select(id_col, F.col("email").alias("customer_email"))
    if id_col == "seller_id":
        return dims.seller.select(id_col, F.col("email").alias("seller_email"))
    if id_col == "store_id":
        return dims.store.select(id_col, "store_name", F.col("email").alias("store_email"))
    if id_col == "product_id":
        return product_lookup(dims.product, dims.supplier)
    return dims.date.select(id_col, F.col("full_date").alias("sale_date"))


def _with_id(rows: DataFrame, dims: Dimensions, id_col: str, product_match: str = FULL_KEY) -> DataFrame:
    """``rows`` with the id their natural key stands for; rows without a key are dropped."""
    lookup = _id_lookup(dims, id_col)
    lookup = lookup.select(id_col, *[F.col(c).alias(f"__{c}") for c in lookup.columns if c != id_col])
    same = [F.col(c) == F.col(f"__{c}") for c in _KEY_COLUMNS[id_col]]
    if id_col == "product_id" and product_match == FULL_KEY:
        same += [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in _VARIANT_COLUMNS]
    return rows.join(lookup, same).drop(*[c for c in lookup.columns if c != id_col])


def _with_keys(staging: DataFrame, ids: Iterable[str]) -> DataFrame:
    """The staging rows whose natural keys for ``ids`` are complete."""
    for key in [key for id_col in ids for key in _KEY_COLUMNS[id_col]]:
        staging = staging.where(F.col(key).isNotNull())
    return staging


def resolve_keys(staging: DataFrame, dims: Dimensions, product_match: str = FULL_KEY,
                 ids: tuple[str, ...] = ALL_IDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows with dimension ids; rows with a missing key are dropped.

    Output columns are those to ``keep`` and the fact columns without ``fact_sale_id``.  Every
    non-null natural key of staging has exactly one row in its dimension, so
    a row finds its dimension row exactly when its key is non-null.  Ids not
    listed in ``ids`` are therefore not looked up: the row is only required to
    carry the key, and that id column is NULL.  With ``name_supplier`` matching
    the product join multiplies rows and is always performed.
    """
    if product_match not in (FULL_KEY, NAME_SUPPLIER):
        raise ValueError(f"product_match must be {FULL_KEY!r} or {NAME_SUPPLIER!r}")
    wanted = set(ids)
    if product_match == NAME_SUPPLIER:
        wanted.add("product_id")
    rows = _with_keys(staging.select(
        "id", "customer_email", "seller_email", "store_name", "store_email", "supplier_email", "product_name",
        *_VARIANT_COLUMNS, "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
        "sale_total_price", *keep,
    ), ALL_IDS)
    for id_col in sorted(ALL_IDS, key=_LOOKUP_ORDER[product_match].index):
        if id_col in wanted:
            rows = _with_id(rows, dims, id_col, product_match)
        else:
            rows = rows.withColumn(id_col, F.lit(None).cast("bigint"))
    return rows.select(
        *keep,
        F.col("id").alias("source_row_id"),
        *ALL_IDS,
        F.col("sale_customer_id").alias("sale_customer_source_id"),
        F.col("sale_seller_id").alias("sale_seller_source_id"),
        F.col("sale_product_id").alias("sale_product_source_id"),
        "sale_quantity",
        "sale_total_price",
    )


def build_fact_sales(staging: DataFrame, dims: Dimensions, product_match: str = FULL_KEY) -> DataFrame:
    """The sales fact with ``fact_sale_id`` 1..N ordered by all other columns."""
    resolved = resolve_keys(staging, dims, product_match)
    numbered = number_rows(resolved, FACT_COLUMNS[1:], "fact_sale_id")
    return numbered.select(*FACT_COLUMNS)


def build_star(staging: DataFrame, product_match: str = FULL_KEY) -> Star:
    """All seven tables.  Dimensions are written below the checkpoint folder while their ids are assigned."""
    dims = build_dimensions(staging)
    tables = {f"dim_{name}": getattr(dims, name) for name in ("customer", "seller", "store", "supplier", "product", "date")}
    return Star(**tables, fact_sales=build_fact_sales(staging, dims, product_match))


class ReportStar(Star):
    """A star for reporting whose tables are built only when used.

    Fact rows carry no ``fact_sale_id`` (reports only count them, so the one
    full sort of the largest table is skipped) and only the ids in ``ids``.
    """

    def __init__(self, staging: DataFrame, ids: tuple[str, ...] = ALL_IDS, product_match: str = FULL_KEY):
        self._staging = staging
        self._dims = build_dimensions(staging)
        self._ids = ids
        self._product_match = product_match
        self._kept: dict[str, DataFrame] | None = None

    @contextmanager
    def keeping_totals(self) -> Iterator[None]:
        """Within this block the totals of an id are added up once, however many reports read them."""
        self._kept = {}
        try:
            yield
        finally:
            for totals in self._kept.values():
                totals.unpersist()
            self._kept = None

    def totals_by(self, id_col: str) -> DataFrame:
        """As for any star, but added up per natural key first: the id lookup sees one row per key, not per sale."""
        if self._kept is None:
            return self._totals_by(id_col)
        if id_col not in self._kept:
            self._kept[id_col] = self._totals_by(id_col).persist(StorageLevel.MEMORY_AND_DISK)
        return self._kept[id_col]

    def _totals_by(self, id_col: str) -> DataFrame:
        if self._product_match != FULL_KEY:
            return super().totals_by(id_col)
        keys = _KEY_COLUMNS[id_col] + (_VARIANT_COLUMNS if id_col == "product_id" else ())
        totals = sales_totals(_with_keys(self._staging, ALL_IDS), *keys)
        return _with_id(totals, self._dims, id_col).select(id_col, "n", "qty", "total", "priced")

    @cached_property
    def _fact(self) -> DataFrame:
        return resolve_keys(self._staging, self._dims, self._product_match, self._ids)

    dim_customer = property(lambda self: self._dims.customer)
    dim_seller = property(lambda self: self._dims.seller)
    dim_store = property(lambda self: self._dims.store)
    dim_supplier = property(lambda self: self._dims.supplier)
    dim_product = property(lambda self: self._dims.product)
    dim_date = property(lambda self: self._dims.date)
    fact_sales = property(lambda self: self._fact)

    def tables(self) -> dict[str, DataFrame]:
        lazy = {
            "dim_customer": "customer", "dim_seller": "seller", "dim_store": "store",
            "dim_supplier": "supplier", "dim_product": "product", "dim_date": "date",
        }
        builders = {name: (lambda attr=attr: getattr(self._dims, attr)) for name, attr in lazy.items()}
        return _LazyTables({**builders, "fact_sales": lambda: self._fact})


class _LazyTables(dict):
    """A name -> DataFrame mapping that builds each table on first lookup."""

    def __init__(self, builders):
        super().__init__()
        self._builders = builders

    def __missing__(self, name):
        df = self._builders[name]()
        dict.__setitem__(self, name, df)
        return df


def star_schemas(spark) -> dict:
    """Schemas of the staging table and the seven star tables, in publication order."""
    from salesmart.schemas import PUBLISH_ORDER, STAGING_SCHEMA

    empty = spark.createDataFrame([], STAGING_SCHEMA)
    dims = build_dimensions(empty)
    tables = {
        "dim_supplier": dims.supplier, "dim_customer": dims.customer, "dim_seller": dims.seller,
        "dim_store": dims.store, "dim_product": dims.product, "dim_date": dims.date,
        "fact_sales": resolve_keys(empty, dims).withColumn("fact_sale_id", F.lit(None).cast("bigint"))
        .select(*FACT_COLUMNS),
    }
    return {"pet_sales_flat": STAGING_SCHEMA, **{name: tables[name].schema for name in PUBLISH_ORDER}}
