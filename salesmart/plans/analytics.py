"""Analytical queries over the star and the staging table.

Design notes for scale:

* Aggregations group on ids first and join descriptive columns afterwards, so
  joins see one row per group instead of one per sale.
* Windows are partitioned by entity and ordered by calendar values, so each
  window partition holds at most one row per day or month of the entity,
  never one row per sale.
* Global rankings (RFM scores) use the distributed numbering of
  :func:`salesmart.operators.keys.number_rows`, not a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import avg2_from_parts
from salesmart.operators.keys import number_rows
from salesmart.plans.warehouse import Star


def _month_index(year: str | Column, month: str | Column) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


# --- calendar and store revenue ------------------------------------------------

def revenue_by_store_month(star: Star) -> DataFrame:
    """Orders, units and revenue per store and calendar month."""
    per_store_date = (
        star.fact_sales.groupBy("store_id", "date_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("units"),
             F.sum("sale_total_price").alias("revenue"))
    )
    dates = star.dim_date.select("date_id", "year_num", "month_num")
    monthly = (
        per_store_date.join(dates, "date_id")
        .groupBy("store_id", "year_num", "month_num")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"),
             F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    )
    return (
        monthly.join(star.dim_store.select("store_id", "store_name"), "store_id")
        .select("store_id", "store_name", "year_num", "month_num", "orders", "units", "revenue")
        .orderBy("store_id", "year_num", "month_num")
    )


def _sales_by_date(star: Star) -> DataFrame:
    """Fact rows reduced to one row per date id (orders, units, revenue)."""
    return star.fact_sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("units"),
        F.sum("sale_total_price").alias("revenue"))


def revenue_rollup_calendar(star: Star) -> DataFrame:
    """Revenue and orders by year, quarter and month with subtotals and a grand total."""
    dated = _sales_by_date(star).join(
        star.dim_date.select("date_id", "year_num", "quarter_num", "month_num"), "date_id")
    rolled = dated.rollup("year_num", "quarter_num", "month_num").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "quarter")
        .when(F.col("__gid") == 3, "year").otherwise("total")
    )
    return rolled.select(level.alias("level"), "year_num", "quarter_num", "month_num",
                         F.col("orders").cast("bigint").alias("orders"), "revenue")


def revenue_cube_country_category(star: Star) -> DataFrame:
    """Revenue and units for every customer country x product category, with all subtotals."""
    per_pair = star.fact_sales.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("units"),
        F.sum("sale_total_price").alias("revenue"))
    labelled = (
        per_pair.join(star.dim_customer.select("customer_id", "country"), "customer_id")
        .join(star.dim_product.select("product_id", "product_category"), "product_id")
    )
    cubed = labelled.cube("country", "product_category").agg(
        F.grouping("country").cast("boolean").alias("is_country_total"),
        F.grouping("product_category").cast("boolean").alias("is_category_total"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return cubed.select("country", "product_category", "is_country_total", "is_category_total",
                        "orders", "units", "revenue")


def monthly_revenue_growth(time_report: DataFrame) -> DataFrame:
    """Month-over-month change of revenue; the previous calendar month must have sales."""
    months = time_report.select("year_num", "month_num", F.col("total_revenue").alias("revenue")).withColumn(
        "__idx", _month_index("year_num", "month_num"))
    previous = months.select((F.col("__idx") + 1).alias("__idx"), F.col("revenue").alias("prev_revenue"))
    joined = months.join(previous, "__idx", "left")
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(22,2)")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None).cast("double")) \
        .otherwise(change.cast("double") / F.col("prev_revenue").cast("double"))
    return joined.select("year_num", "month_num", "revenue", "prev_revenue", change.alias("change"),
                         growth.alias("growth")).orderBy("year_num", "month_num")


def store_cumulative_revenue(store_months: DataFrame) -> DataFrame:
    """Running revenue per store over its calendar months (one window row per month)."""
    w = Window.partitionBy("store_id").orderBy("year_num", "month_num").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return store_months.select(
        "store_id", "year_num", "month_num", "revenue",
        F.sum("revenue").over(w).cast("decimal(22,2)").alias("cumulative_revenue"),
    ).orderBy("store_id", "year_num", "month_num")


# --- rankings -------------------------------------------------------------------

def top_customers_per_country(customer_report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending customers of each customer country.

    ``rank <= k`` over ``row_number`` lets Spark keep only the top rows of
    each partition before the shuffle (a group limit), so a large country
    moves only k rows per task.
    """
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_spent"), "customer_id")
    return (
        customer_report.select("country", "customer_id", "total_spent", "total_orders",
                               F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "customer_id", "total_spent", "total_orders")
    )


def top_products_per_category(product_report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each product category."""
    w = Window.partitionBy("product_category").orderBy(
        F.desc_nulls_last("total_quantity_sold"), F.desc_nulls_last("total_revenue"), "product_id")
    return (
        product_report.select("product_category", "product_id", "product_name", "total_quantity_sold",
                              "total_revenue", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("product_category", "rank", "product_id", "product_name", "total_quantity_sold", "total_revenue")
    )


# --- customers --------------------------------------------------------------------

def _customer_dates(star: Star) -> DataFrame:
    """One row per (customer, sale date) with that day's spend."""
    return (
        star.fact_sales.groupBy("customer_id", "date_id")
        .agg(F.sum("sale_total_price").alias("spend"))
        .join(star.dim_date.select("date_id", "full_date"), "date_id")
    )


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per customer, with 1-5 scores.

    Scores come from each customer's 0-based position ``i`` among ``n``
    customers ordered worst first: ``floor(5 i / n) + 1``.
    """
    days = _customer_dates(star)
    per_customer = days.groupBy("customer_id").agg(
        F.max("full_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast("decimal(22,2)").alias("monetary"),
    ).checkpoint()
    as_of = per_customer.agg(F.max("last_purchase")).first()[0]
    base = per_customer.select(
        "customer_id", "last_purchase", F.datediff(F.lit(as_of), "last_purchase").alias("recency_days"),
        "frequency", "monetary",
    )
    n = F.lit(base.count())

    def score(order: list, name: str) -> DataFrame:
        ranked = number_rows(base.select("customer_id", "recency_days", "frequency", "monetary"), order, "__rank",
                             start=0)
        return ranked.select("customer_id", (F.floor(F.col("__rank") * 5 / n) + 1).cast("int").alias(name))

    r = score([F.col("recency_days").desc_nulls_first(), F.col("customer_id").asc()], "r_score")
    f = score([F.col("frequency").asc_nulls_first(), F.col("customer_id").asc()], "f_score")
    m = score([F.col("monetary").asc_nulls_first(), F.col("customer_id").asc()], "m_score")
    return (
        base.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
        .select("customer_id", "last_purchase", "recency_days", "frequency", "monetary",
                "r_score", "f_score", "m_score")
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort buying N months later."""
    months = (
        _customer_dates(star)
        .select("customer_id", _month_index(F.year("full_date"), F.month("full_date")).alias("m"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohort_month = F.make_date((F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return (
        active.join(sizes, "cohort")
        .select(
            cohort_month.alias("cohort_month"),
            F.col("months_after").cast("int").alias("months_after"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
        )
        .orderBy("cohort_month", "months_after")
    )


def customer_purchase_intervals(star: Star) -> DataFrame:
    """Mean and median days between a customer's distinct purchase dates."""
    days = star.fact_sales.select("customer_id", "date_id").distinct().join(
        star.dim_date.select("date_id", "full_date"), "date_id")
    w = Window.partitionBy("customer_id").orderBy("full_date")
    gaps = days.select("customer_id", F.datediff("full_date", F.lag("full_date").over(w)).alias("gap"))
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.avg("gap").cast("double").alias("mean_gap_days"),
            F.median("gap").cast("double").alias("median_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
    )


def weekday_sales_profile(star: Star) -> DataFrame:
    """Orders, revenue and average check by weekday name."""
    per_date = star.fact_sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_total_price").alias("revenue"),
        F.count("sale_total_price").alias("priced"))
    return (
        per_date.join(star.dim_date.select("date_id", "day_name"), "date_id")
        .groupBy("day_name")
        .agg(F.sum("orders").cast("bigint").alias("orders"),
             F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
             F.sum("priced").alias("priced"))
        .select("day_name", "orders", "revenue", avg2_from_parts("revenue", "priced").alias("avg_check"))
    )


# --- products ---------------------------------------------------------------------

def returns_by_product(star: Star) -> DataFrame:
    """Returned units and refunded amounts per product (sales with negative quantity)."""
    returns = (
        star.fact_sales.where(F.col("sale_quantity") < 0)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("returns"), F.sum(-F.col("sale_quantity")).alias("units_returned"),
             F.sum("sale_total_price").alias("refunded"))
    )
    return returns.join(star.dim_product.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "returns", F.col("units_returned").cast("bigint").alias("units_returned"),
        "refunded")


def product_rating_sales_correlation(product_report: DataFrame) -> DataFrame:
    """Pearson correlation of rating and units per product category."""
    rated = product_report.where(F.col("product_rating").isNotNull() & F.col("total_quantity_sold").isNotNull())
    r = F.col("product_rating").cast("double")
    u = F.col("total_quantity_sold").cast("double")
    stats = rated.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("products"), F.corr(r, u).alias("__corr"),
        F.var_pop(r).alias("__vr"), F.var_pop(u).alias("__vu"))
    ok = (F.col("products") >= 2) & (F.col("__vr") > 0) & (F.col("__vu") > 0)
    return stats.select("product_category", "products",
                        F.when(ok, F.col("__corr")).otherwise(F.lit(None).cast("double")).alias("correlation"))


def product_price_history(staging: DataFrame) -> DataFrame:
    """Each product key's distinct list prices with first and last sale date seen."""
    return (
        staging.where(F.col("product_price").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("product_name", "supplier_email", "product_brand", "product_color", "product_size",
                 "product_price")
        .agg(F.min("sale_date").alias("first_seen"), F.max("sale_date").alias("last_seen"),
             F.count(F.lit(1)).alias("sales"))
    )


# --- customer history ------------------------------------------------------------

HISTORY_ATTRIBUTES = [
    ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"),
    ("age", "customer_age"),
    ("country", "customer_country"),
    ("postal_code", "customer_postal_code"),
]


def customer_history_scd2(staging: DataFrame) -> DataFrame:
    """Dated versions of each customer's name, age, country and postal code.

    Rows are ordered per email by (sale_date, id, attributes).  A version
    starts where the attributes differ from the previous row.  The scan is
    split in two levels so no window partition holds a whole customer:
    versions are first found inside each (email, day), then days are chained
    through a per-email window with one row per day.
    """
    attrs = [a for a, _ in HISTORY_ATTRIBUTES]
    rows = (
        staging.where(F.col("customer_email").isNotNull() & F.col("sale_date").isNotNull())
        .select(F.col("customer_email").alias("email"), "sale_date", "id",
                *[F.col(src).alias(a) for a, src in HISTORY_ATTRIBUTES])
        .distinct()
        .withColumn("t", F.struct(*attrs))
    )
    day = Window.partitionBy("email", "sale_date").orderBy(
        F.col("id").asc_nulls_first(), *[F.col(a).asc_nulls_first() for a in attrs])
    flagged = rows.select(
        "email", "sale_date", "id", *attrs, "t",
        F.lag("t").over(day).alias("prev_t"),
        F.row_number().over(day).alias("pos"),
    ).withColumn(
        "change", F.when(F.col("pos") == 1, F.lit(0)).otherwise((~F.col("t").eqNullSafe(F.col("prev_t"))).cast("int"))
    ).withColumn(
        "local_version", F.sum("change").over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    days = flagged.groupBy("email", "sale_date").agg(
        F.min_by("t", "pos").alias("first_t"), F.max_by("t", "pos").alias("last_t"),
        F.sum("change").alias("changes"))
    chain = Window.partitionBy("email").orderBy("sale_date")
    days = days.withColumn("prev_last", F.lag("last_t").over(chain)).withColumn(
        "starts", F.when(F.col("prev_last").isNull(), 1).otherwise(
            (~F.col("first_t").eqNullSafe(F.col("prev_last"))).cast("int"))
    ).withColumn(
        "day_total", F.col("starts") + F.col("changes")
    ).withColumn(
        "base", F.coalesce(F.sum("day_total").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    versioned = flagged.join(days.select("email", "sale_date", "base", "starts"), ["email", "sale_date"]).select(
        "email", "sale_date", "t", (F.col("base") + F.col("starts") + F.col("local_version")).alias("version"))
    versions = versioned.groupBy("email", "version").agg(
        F.min("sale_date").alias("valid_from"), F.first("t").alias("t"))
    by_version = Window.partitionBy("email").orderBy("version")
    return versions.select(
        "email",
        F.col("version").cast("int").alias("version"),
        *[F.col(f"t.{a}").alias(a) for a in attrs],
        "valid_from",
        F.lead("valid_from").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"),
    )


def fact_reconciliation(staging: DataFrame, star: Star) -> DataFrame:
    """Staging rows and revenue per sale month beside the fact rows and revenue kept."""
    zero = F.lit(0).cast("decimal(22,2)")
    staged = (
        staging.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("staging_rows"), F.sum("sale_total_price").alias("staging_revenue"))
    )
    per_date = star.fact_sales.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("revenue"))
    kept = (
        per_date.join(star.dim_date.select("date_id", F.col("year_num").alias("year"),
                                           F.col("month_num").alias("month")), "date_id")
        .groupBy("year", "month")
        .agg(F.sum("n").alias("fact_rows"), F.sum("revenue").alias("fact_revenue"))
    )
    return staged.join(kept, ["year", "month"], "full").select(
        "year", "month",
        F.coalesce("staging_rows", F.lit(0)).cast("bigint").alias("staging_rows"),
        F.coalesce(F.col("staging_revenue").cast("decimal(22,2)"), zero).alias("staging_revenue"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.col("fact_revenue").cast("decimal(22,2)"), zero).alias("fact_revenue"),
    ).orderBy("year", "month")


def till_staging_reconciliation(events: DataFrame, staging: DataFrame) -> DataFrame:
    """Sales and revenue per store and day as the tills streamed them and as export files brought them.

    Of an event delivered several times the first arrival counts.  Staging
    rows count from the first to the last day that any till has sales of.
    """
    columns = ["ingest_time", *[c for c in events.columns if c != "ingest_time"]]
    first = events.groupBy("event_id").agg(F.min(F.struct(*columns)).alias("first"))
    till = first.select("first.store_email", F.to_date("first.event_time").alias("sale_day"), F.col("first.sale_total_price").alias("till"), F.lit(1).alias("t"))
    days = events.agg(F.to_date(F.min("event_time")).alias("from_day"), F.to_date(F.max("event_time")).alias("to_day"))
    # One row, so every staging row can meet it.
    files = staging.join(F.broadcast(days), F.col("sale_date").between(F.col("from_day"), F.col("to_day"))).select(
        "store_email", F.col("sale_date").alias("sale_day"), F.col("sale_total_price").alias("file"), F.lit(1).alias("f"))
    both = till.unionByName(files, allowMissingColumns=True).groupBy("store_email", "sale_day").agg(
        F.count("t").alias("till_sales"), F.count("f").alias("staging_sales"),
        *[F.coalesce(F.sum(side), F.lit(0)).cast("decimal(22,2)").alias(name) for side, name in (("till", "till_revenue"), ("file", "staging_revenue"))])
    return both.withColumn("revenue_gap", (F.col("till_revenue") - F.col("staging_revenue")).cast("decimal(22,2)"))
