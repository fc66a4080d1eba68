"""Exploration of the staging table: sketches, samples and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.graph import connected_components
from salesmart.operators.sketches import (
    approx_distinct_by_group,
    approx_distinct_per_column,
    approx_quantiles_by_group,
    heavy_hitters,
)
from salesmart.schemas import STAGING_NAMES


def approx_distinct_customers_store_month(staging: DataFrame) -> DataFrame:
    """Estimated distinct customers per store and sale month."""
    rows = staging.where(F.col("customer_email").isNotNull() & F.col("sale_date").isNotNull())
    keys = ["store_name", "store_email", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    out = approx_distinct_by_group(rows, keys, "customer_email")
    return out.select("store_name", "store_email", "year", "month",
                      F.col("approx_distinct").cast("bigint").alias("approx_customers"))


def approx_sale_value_quantiles(staging: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per store."""
    return approx_quantiles_by_group(staging, ["store_name", "store_email"], "sale_total_price",
                                     [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


HEAVY_HITTER_SHARE = 0.005


def approx_heavy_hitter_products(staging: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products (name, supplier email) with at least ``share`` of the staging rows."""
    return heavy_hitters(staging, ["product_name", "supplier_email"], share)


def approx_column_distincts(staging: DataFrame) -> DataFrame:
    """Estimated distinct values of all 50 staging columns in one pass."""
    return approx_distinct_per_column(staging, STAGING_NAMES)


def sample_sales_by_month(staging: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the dated staging rows, drawn independently per row.

    Every row, and every copy of a repeated one, is drawn by a hash of its
    content, the copy's number and the seed.  The draw therefore does not
    depend on how the table is stored or split: a seed always gives the same
    rows.  Only hashes are grouped, and only drawn rows are moved.
    """
    hashed = staging.where(F.col("sale_date").isNotNull()).withColumn("__hash", F.xxhash64(*staging.columns))

    def is_drawn(copy: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("__hash", F.lit(seed), copy), F.lit(1_000_000)) < round(fraction * 1_000_000)

    drawn = (
        hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__copies"))
        .select("__hash", F.filter(F.sequence(F.lit(1).cast("bigint"), "__copies"), is_drawn).alias("__drawn")).where(F.size("__drawn") > 0)
    )
    return hashed.join(drawn, "__hash").dropDuplicates(["__hash"]).withColumn("__copy", F.explode("__drawn")).select(*staging.columns)


def _clean(column: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def customer_identity_clusters(staging: DataFrame) -> DataFrame:
    """Group customer emails that share a full name and postal code.

    Emails are linked through their (first name, last name, postal code)
    keys, compared trimmed and lower-cased; clusters are the connected
    components.  Each email gets the smallest email of its cluster and the
    cluster size.
    """
    rows = staging.where(F.col("customer_email").isNotNull())
    items = rows.select(F.col("customer_email").alias("item")).distinct()
    key = F.struct(_clean("customer_first_name").alias("f"), _clean("customer_last_name").alias("l"),
                   _clean("customer_postal_code").alias("p"))
    edges = rows.where(F.col("customer_first_name").isNotNull() & F.col("customer_last_name").isNotNull()
                       & F.col("customer_postal_code").isNotNull()).select(
        F.col("customer_email").alias("item"), key.alias("key"))
    labels = connected_components(items, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("item").alias("email"), F.col("label").alias("cluster_email"),
                                              "cluster_size")
