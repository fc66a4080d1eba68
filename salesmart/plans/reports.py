"""The six sales reports, their audit and the top-10 serving query.

Reports are defined over the *sales view*: fact rows joined on ids to their
customer, seller, store, product and date rows, and from product to supplier
keeping products without one.

Each report first reduces the sales to one row per key it groups on (Spark
combines rows map-side, so a customer or product holding a large share of
sales costs one partial row per task), and only then joins the dimension:
no join sees one row per sale.
Averages are rebuilt from sums and counts with the arithmetic of Spark's own
decimal average.  Sorting puts NULL measures last and breaks ties by the id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from salesmart.functions.measures import avg2_from_parts
from salesmart.plans.warehouse import ReportStar, Star

# Sales-view column -> (dimension, source column) for every dimension column
# the reports use.
VIEW_COLUMNS = {
    "customer_first_name": ("dim_customer", "first_name"),
    "customer_last_name": ("dim_customer", "last_name"),
    "customer_country": ("dim_customer", "country"),
    "seller_first_name": ("dim_seller", "first_name"),
    "seller_last_name": ("dim_seller", "last_name"),
    "seller_country": ("dim_seller", "country"),
    "store_name": ("dim_store", "store_name"),
    "store_city": ("dim_store", "city"),
    "store_country": ("dim_store", "country"),
    "product_name": ("dim_product", "product_name"),
    "product_category": ("dim_product", "product_category"),
    "product_rating": ("dim_product", "product_rating"),
    "product_reviews": ("dim_product", "product_reviews"),
    "product_price": ("dim_product", "product_price"),
    "supplier_id": ("dim_product", "supplier_id"),
    "supplier_name": ("dim_supplier", "supplier_name"),
    "supplier_country": ("dim_supplier", "supplier_country"),
    "full_date": ("dim_date", "full_date"),
    "year_num": ("dim_date", "year_num"),
    "quarter_num": ("dim_date", "quarter_num"),
    "month_num": ("dim_date", "month_num"),
    "month_name": ("dim_date", "month_name"),
    "day_name": ("dim_date", "day_name"),
}
FACT_VIEW_COLUMNS = ["customer_id", "seller_id", "store_id", "product_id", "date_id", "sale_quantity", "sale_total_price"]
_DIM_IDS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_store": "store_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
}


def sales_view(star: Star, columns: Iterable[str] | None = None, all_dimensions: bool = True) -> DataFrame:
    """Fact rows with the dimension columns the reports need.

    With ``all_dimensions`` every inner join of the view is kept, exactly as
    the view is defined.  A caller that built the star in the same run (so
    every fact id has its parent row) may pass ``all_dimensions=False`` to
    join only the dimensions that ``columns`` come from.
    """
    wanted = list(VIEW_COLUMNS) if columns is None else [c for c in columns if c in VIEW_COLUMNS]
    tables = star.tables()
    needed = {VIEW_COLUMNS[c][0] for c in wanted}
    if "dim_supplier" in needed:
        needed.add("dim_product")
    if all_dimensions:
        needed |= set(_DIM_IDS)
    view = star.fact_sales.select(*FACT_VIEW_COLUMNS)
    for dim in ("dim_customer", "dim_seller", "dim_store", "dim_product", "dim_date"):
        if dim not in needed:
            continue
        id_col = _DIM_IDS[dim]
        cols = [F.col(src).alias(out) for out, (d, src) in VIEW_COLUMNS.items() if d == dim and out in wanted]
        if dim == "dim_product" and "dim_supplier" in needed and "supplier_id" not in wanted:
            cols.append(F.col("supplier_id"))
        view = view.join(tables[dim].select(id_col, *cols), id_col)
    if "dim_supplier" in needed:
        sup_cols = [F.col(src).alias(out) for out, (d, src) in VIEW_COLUMNS.items() if d == "dim_supplier" and out in wanted]
        view = view.join(tables["dim_supplier"].select("supplier_id", *sup_cols), "supplier_id", "left")
    return view


def product_sales_report(star: Star) -> DataFrame:
    """Units, revenue, rating and reviews per product, highest revenue first.

    ``total_reviews`` adds the review count once per sale (reviews x sales);
    ``avg_rating`` averages a constant of the group and so equals the rating.
    """
    products = star.dim_product.select("product_id", "product_name", "product_category", "product_rating",
                                       "product_reviews")
    return (
        star.totals_by("product_id").join(products, "product_id")
        .select(
            "product_id", "product_name", "product_category", "product_rating", "product_reviews",
            F.col("qty").alias("total_quantity_sold"),
            F.col("total").alias("total_revenue"),
            F.round(F.col("product_rating").cast("decimal(7,6)"), 2).alias("avg_rating"),
            (F.col("product_reviews").cast("bigint") * F.col("n")).alias("total_reviews"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "product_id")
    )


def _people_report(star: Star, key: str, dim: DataFrame, spent: str) -> DataFrame:
    people = dim.select(key, "first_name", "last_name", "country")
    return (
        star.totals_by(key).join(people, key)
        .select(key, "first_name", "last_name", "country", F.col("n").alias("total_orders"),
                F.col("total").alias(spent), avg2_from_parts("total", "priced").alias("avg_check"))
        .orderBy(F.desc_nulls_last(spent), key)
    )


def customer_sales_report(star: Star) -> DataFrame:
    """Orders, spend and average check per customer, biggest spender first."""
    return _people_report(star, "customer_id", star.dim_customer, "total_spent")


def seller_sales_report(star: Star) -> DataFrame:
    """Orders, revenue and average check per seller, highest revenue first."""
    return _people_report(star, "seller_id", star.dim_seller, "total_revenue")


def time_sales_report(star: Star) -> DataFrame:
    """Orders, units, revenue and average order value per calendar month."""
    dates = star.dim_date.select("date_id", "year_num", "month_num", "month_name")
    return (
        star.totals_by("date_id").join(dates, "date_id")
        .groupBy("year_num", "month_num", "month_name")
        .agg(F.sum("n").alias("total_orders"), F.sum("qty").alias("total_quantity"),
             F.sum("total").cast("decimal(22,2)").alias("total_revenue"), F.sum("priced").alias("priced"))
        .select("year_num", "month_num", "month_name", "total_orders", "total_quantity", "total_revenue",
                avg2_from_parts("total_revenue", "priced").alias("avg_order_value"))
        .orderBy("year_num", "month_num")
    )


def store_sales_report(star: Star) -> DataFrame:
    """Orders, revenue and average check per store; stores sharing a name stay apart."""
    stores = star.dim_store.select("store_id", "store_name", "city", "country")
    return (
        star.totals_by("store_id").join(stores, "store_id")
        .select("store_id", "store_name", "city", "country", F.col("n").alias("total_orders"),
                F.col("total").alias("total_revenue"), avg2_from_parts("total", "priced").alias("avg_check"))
        .orderBy(F.desc_nulls_last("total_revenue"), "store_id")
    )


def supplier_sales_report(star: Star) -> DataFrame:
    """Revenue, average product price (weighted by sales) and units per supplier.

    Sales of products without a supplier form one group with NULL id.
    """
    products = star.dim_product.select("product_id", "supplier_id", "product_price")
    per_product = star.totals_by("product_id").join(products, "product_id")
    per_supplier = per_product.groupBy("supplier_id").agg(
        F.sum("total").cast("decimal(22,2)").alias("total_revenue"),
        F.sum(F.col("product_price") * F.col("n")).alias("price_sum"),
        F.sum(F.when(F.col("product_price").isNotNull(), F.col("n"))).alias("price_n"),
        F.sum("qty").alias("total_quantity_sold"),
    )
    suppliers = star.dim_supplier.select("supplier_id", "supplier_name", "supplier_country")
    return (
        per_supplier.join(suppliers, "supplier_id", "left")
        .select("supplier_id", "supplier_name", "supplier_country", "total_revenue",
                avg2_from_parts("price_sum", "price_n").alias("avg_product_price"), "total_quantity_sold")
        .orderBy(F.desc_nulls_last("total_revenue"), "supplier_id")
    )


def product_quality_report(star: Star) -> DataFrame:
    """Rating and reviews beside units, revenue and purchase count, best rated first."""
    products = star.dim_product.select("product_id", "product_name", "product_rating", "product_reviews")
    return (
        star.totals_by("product_id").join(products, "product_id")
        .select("product_id", "product_name", "product_rating", "product_reviews",
                F.col("qty").alias("total_quantity_sold"), F.col("total").alias("total_revenue"),
                F.col("n").alias("times_purchased"))
        .orderBy(F.desc_nulls_last("product_rating"), "product_id")
    )


# Report name -> (builder, stored sort key, fact ids it needs resolved).
REPORTS = {
    "product_sales_report": (product_sales_report, ["product_id"], ("product_id",)),
    "customer_sales_report": (customer_sales_report, ["customer_id"], ("customer_id",)),
    "time_sales_report": (time_sales_report, ["year_num", "month_num"], ("date_id",)),
    "store_sales_report": (store_sales_report, ["store_id"], ("store_id",)),
    "supplier_sales_report": (supplier_sales_report, ["supplier_id"], ("product_id",)),
    "product_quality_report": (product_quality_report, ["product_id"], ("product_id",)),
}
EXTRA_REPORTS = {
    "seller_sales_report": (seller_sales_report, ["seller_id"], ("seller_id",)),
}


def report_ids(name: str) -> tuple[str, ...]:
    """The fact ids a report needs resolved."""
    return {**REPORTS, **EXTRA_REPORTS}[name][2]


def report_from_star(name: str, star: Star, all_dimensions: bool = False) -> DataFrame:
    """Build one report from a star.

    With ``all_dimensions`` the fact is first joined to every dimension (the
    sales view's inner joins), so fact rows without a parent row are left
    out; a star built in the same run needs no such filter.
    """
    builder = {**REPORTS, **EXTRA_REPORTS}[name][0]
    if all_dimensions:
        star = with_view_as_fact(star)
    return builder(star)


def with_view_as_fact(star: Star) -> Star:
    """The star with its fact replaced by the sales view's fact columns.

    The view joins every dimension once; reports built on the result see
    exactly the fact rows the view keeps.
    """
    source = star.tables()
    tables = {name: source[name] for name in ("dim_customer", "dim_seller", "dim_store", "dim_supplier",
                                               "dim_product", "dim_date")}
    return Star(**tables, fact_sales=sales_view(star, [], all_dimensions=True).select(*FACT_VIEW_COLUMNS))


@contextmanager
def shared_view(star: Star) -> Iterator[Star]:
    """A star for several reports that applies the sales view's joins at most once.

    A stored star's view is persisted while in use.  One built from staging in
    the same run has a parent row for every sale, so it needs no view, and
    keeps its totals instead.
    """
    if isinstance(star, ReportStar):
        with star.keeping_totals():
            yield star
        return
    view = with_view_as_fact(star)
    view.fact_sales.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield view
    finally:
        view.fact_sales.unpersist()


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """One (report_name, rows) row per report, in the given order; 0 for an empty report."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report_name"), "rows")
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionAll, parts)


# Report name -> (its revenue column, its column counting sales if any).
REPORT_TOTALS = {
    "product_sales_report": ("total_revenue", None),
    "customer_sales_report": ("total_spent", "total_orders"),
    "time_sales_report": ("total_revenue", "total_orders"),
    "store_sales_report": ("total_revenue", "total_orders"),
    "supplier_sales_report": ("total_revenue", None),
    "product_quality_report": ("total_revenue", "times_purchased"),
}


def revenue_sum(column: str) -> F.Column:
    """The sum of a money column, 0.00 if there is nothing to add."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")


def fact_report_consistency(star: Star, reports: dict[str, DataFrame]) -> DataFrame:
    """Rows, revenue and sales of each report beside those of the fact, and whether they agree.

    A report should have one row per product, customer, store, supplier or
    calendar month that the fact has sales of, and lose or double no sale.
    """
    fact = star.fact_sales
    fact_revenue, fact_rows = fact.agg(revenue_sum("sale_total_price"), F.count(F.lit(1))).first()
    products = fact.select("product_id").distinct()
    months = fact.select("date_id").distinct().join(star.dim_date, "date_id").select("year_num", "month_num")
    entities = {
        "product_sales_report": products,
        "customer_sales_report": fact.select("customer_id"),
        "time_sales_report": months,
        "store_sales_report": fact.select("store_id"),
        "supplier_sales_report": products.join(star.dim_product, "product_id").select("supplier_id"),
        "product_quality_report": products,
    }
    expected = report_row_counts({name: keys.distinct() for name, keys in entities.items()})
    found = reduce(DataFrame.unionAll, [
        reports[name].agg(
            F.count(F.lit(1)).alias("report_rows"), revenue_sum(revenue).alias("report_revenue"),
            (F.coalesce(F.sum(sales), F.lit(0)) if sales else F.lit(None)).cast("bigint").alias("report_sales"),
        ).select(F.lit(name).alias("report_name"), "*")
        for name, (revenue, sales) in REPORT_TOTALS.items()
    ])
    return found.join(expected.withColumnRenamed("rows", "expected_rows"), "report_name").select(
        "report_name", "report_rows", "expected_rows", "report_revenue",
        F.lit(fact_revenue).cast("decimal(22,2)").alias("fact_revenue"),
        "report_sales", F.lit(fact_rows).cast("bigint").alias("fact_rows"),
    ).withColumn("consistent", (F.col("report_rows") == F.col("expected_rows"))
                 & (F.col("report_revenue") == F.col("fact_revenue"))
                 & F.coalesce(F.col("report_sales") == F.col("fact_rows"), F.lit(True)))


def top_products_by_revenue(product_report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue: name, revenue and units (names may repeat)."""
    return (
        product_report.orderBy(F.desc_nulls_last("total_revenue"), "product_id")
        .limit(k)
        .select("product_name", "total_revenue", "total_quantity_sold")
    )
