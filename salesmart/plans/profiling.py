"""Profiling and data-quality findings over the staging table.

All of these are aggregations.  Where a finding needs distinct values per
group, the work is written as two grouping levels (first by group and value,
then by group) or with ``min``/``max`` comparisons, so that Spark can combine
rows map-side and a hot key, such as the walk-in account, costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import STAGING_COLUMNS, STAGING_NAMES
from salesmart.session import scratch_path

def _unpivot_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs, value as text; one pair per row and column."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    return df.select(F.inline(pairs))


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """One row per staging column: NULLs, empty strings, distinct values, longest text.

    Counts and lengths come from one aggregation pass; exact distinct counts
    from the (column, value) pairs grouped twice.  Lengths are in code points.
    """
    simple = []
    for name, dtype in STAGING_COLUMNS:
        is_text = isinstance(dtype, T.StringType)
        simple += [
            F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"),
            (F.count_if(F.col(name) == F.lit("")) if is_text else F.lit(0).cast("bigint")).alias(f"{name}__empty"),
            (F.max(F.char_length(name)) if is_text else F.lit(None).cast("int")).alias(f"{name}__maxlen"),
        ]
    one_row = staging.agg(*simple)
    per_column = one_row.select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(pos).alias("position"),
            F.col(f"{name}__nulls").alias("null_count"),
            F.col(f"{name}__empty").cast("bigint").alias("empty_count"),
            F.col(f"{name}__maxlen").cast("int").alias("max_length"),
        )
        for pos, name in enumerate(STAGING_NAMES, start=1)
    ])))
    distinct = (
        _unpivot_as_text(staging, STAGING_NAMES)
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "position",
            "null_count",
            "empty_count",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            "max_length",
        )
        .orderBy("position")
    )


def exact_duplicate_sales(staging: DataFrame) -> DataFrame:
    """Rows occurring more than once with all 50 columns equal (NULL equals NULL).

    Equal rows have equal hashes, so only rows whose hash repeats are compared
    in full: no task has to hold a table of all whole rows.
    """
    spark, path = staging.sparkSession, scratch_path(staging.sparkSession, "repeated_hashes")
    row_hash = F.xxhash64(*STAGING_NAMES).alias("__hash")
    # Stored first, so that Spark knows how few they are and need not move the sales to find them.
    staging.select(row_hash).groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash").write.parquet(path)
    return (
        staging.select("*", row_hash).join(spark.read.parquet(path), "__hash", "left_semi")
        .groupBy(*STAGING_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


EMAIL_ROLES = [
    ("customer", "customer_email"),
    ("seller", "seller_email"),
    ("store", "store_email"),
    ("supplier", "supplier_email"),
]


def normalize_email(column: str) -> F.Column:
    """Trim Unicode white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", ""))


def normalized_email(column: str) -> F.Column:
    """An email without outer white space, in lower case."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def email_variant_collisions(staging: DataFrame) -> DataFrame:
    """Natural-key emails that differ only by case or surrounding white space."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(col).alias("raw")) for role, col in EMAIL_ROLES])
    spellings = (
        staging.select(F.inline(roles))
        .where(F.col("raw").isNotNull())
        .groupBy("role", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized_email", normalized_email("raw"))
    )
    return (
        spellings.groupBy("role", "normalized_email")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


# Dimension -> (staging key columns, staging attribute columns).
DIMENSION_ATTRIBUTES = {
    "customer": (
        ["customer_email"],
        ["customer_first_name", "customer_last_name", "customer_age", "customer_country", "customer_postal_code",
         "customer_pet_type", "customer_pet_name", "customer_pet_breed", "pet_category"],
    ),
    "seller": (["seller_email"], ["seller_first_name", "seller_last_name", "seller_country", "seller_postal_code"]),
    "store": (["store_name", "store_email"], ["store_location", "store_city", "store_state", "store_country",
                                              "store_phone"]),
    "supplier": (["supplier_email"], ["supplier_name", "supplier_contact", "supplier_phone", "supplier_address",
                                      "supplier_city", "supplier_country"]),
    "product": (
        ["product_name", "supplier_email", "product_brand", "product_color", "product_size"],
        ["product_category", "product_price", "product_quantity", "product_weight", "product_material",
         "product_description", "product_rating", "product_reviews", "product_release_date",
         "product_expiry_date"],
    ),
}


def natural_key_conflicts(staging: DataFrame) -> DataFrame:
    """Per dimension attribute, how many natural keys see more than one value.

    An attribute conflicts in a key when its non-null minimum and maximum
    differ, or when it is NULL on some rows and not on others; this needs
    only mergeable aggregates.
    """
    parts = []
    for dim, (keys, attrs) in DIMENSION_ATTRIBUTES.items():
        # Repeated combinations go first, by hashing; only what is left is sorted for the text minima.
        per_key = staging.select(*keys, *attrs).distinct().groupBy(*keys).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[agg for a in attrs for agg in (
                F.min(a).alias(f"{a}__min"), F.max(a).alias(f"{a}__max"), F.count(a).alias(f"{a}__n"))],
        )
        flags = [
            ((F.col(f"{a}__min") < F.col(f"{a}__max"))
             | ((F.col(f"{a}__n") > 0) & (F.col(f"{a}__n") < F.col("__rows")))).cast("int").alias(a)
            for a in attrs
        ]
        totals = per_key.select(*flags).agg(
            F.count(F.lit(1)).alias("keys"), *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in attrs]
        )
        parts.append(totals.select(F.inline(F.array(*[
            F.struct(
                F.lit(dim).alias("dimension"),
                F.lit(a).alias("column_name"),
                F.col("keys").cast("bigint").alias("keys"),
                F.col(a).cast("bigint").alias("conflicting_keys"),
            )
            for a in attrs
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_variant_fanout(staging: DataFrame) -> DataFrame:
    """(product_name, supplier_email) pairs sold in several brand/colour/size variants."""
    variants = (
        staging.where(F.col("product_name").isNotNull() & F.col("supplier_email").isNotNull())
        .groupBy("product_name", "supplier_email", "product_brand", "product_color", "product_size")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        variants.groupBy("product_name", "supplier_email")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("sales"))
        .where(F.col("variants") >= 2)
        .withColumn("extra_fact_rows", F.col("sales") * (F.col("variants") - 1))
    )


# Fact join keys in the order a lost row is attributed to them.
LOST_REASONS = [
    ("customer_email", ("customer_email",)),
    ("seller_email", ("seller_email",)),
    ("store_name_or_email", ("store_name", "store_email")),
    ("supplier_email", ("supplier_email",)),
    ("product_name", ("product_name",)),
    ("sale_date", ("sale_date",)),
]


def sales_lost_by_star(staging: DataFrame) -> DataFrame:
    """Staging rows (and revenue) that cannot reach the fact, by first missing key."""
    reason = F.lit(None).cast("string")
    for name, columns in reversed(LOST_REASONS):
        missing = F.lit(False)
        for c in columns:
            missing = missing | F.col(c).isNull()
        reason = F.when(missing, F.lit(name)).otherwise(reason)
    found = (
        staging.select(reason.alias("reason"), "sale_total_price")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lost_rows"), F.sum("sale_total_price").alias("lost_revenue"))
    )
    spark = staging.sparkSession
    all_reasons = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(LOST_REASONS)], "ord int, reason string")
    return (
        all_reasons.join(found, "reason", "left")
        .select(
            "reason",
            F.coalesce("lost_rows", F.lit(0)).cast("bigint").alias("lost_rows"),
            F.coalesce("lost_revenue", F.lit(0)).cast("decimal(22,2)").alias("lost_revenue"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


def staging_date_coverage(staging: DataFrame) -> DataFrame:
    """Rows, units and revenue per sale month, with one row for missing dates."""
    return (
        staging.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("sale_quantity").alias("units"),
            F.sum("sale_total_price").alias("revenue"),
        )
        .orderBy("year", "month")
    )
