"""Integrity checks of the star: required columns, unique keys, foreign keys.

Each check returns findings ``(table_name, rule, column_names, violations)``,
one row per rule with zeros included, so a clean star reads as all zeros.
Checks are aggregations and anti-joins, run before anything is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import (
    DIM_DATE_REQUIRED,
    DIMENSIONS,
    FACT_FOREIGN_KEYS,
    FACT_REQUIRED,
)

FINDING_COLUMNS = ["table_name", "rule", "column_names", "violations"]


# Columns of each table that must not be NULL.
REQUIRED = {
    **{spec.table: [spec.id_column, *spec.required] for spec in DIMENSIONS},
    "dim_date": ["date_id", *DIM_DATE_REQUIRED], "fact_sales": ["fact_sale_id", *FACT_REQUIRED],
}


def _findings(df: DataFrame, table: str, rule: str, counts: dict[str, F.Column], by: Sequence[str] = ()) -> DataFrame:
    totals = df.groupBy(*by).agg(*[expr.alias(f"c{i}") for i, expr in enumerate(counts.values())])
    return totals.select(*by, F.inline(F.array(*[
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(col).alias("column_names"),
            F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("violations"),
        )
        for i, col in enumerate(counts)
    ])))


def check_not_null(df: DataFrame, table: str, columns: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows where each required column is NULL, also for each value of the columns ``by``."""
    return _findings(df, table, "not_null", {c: F.count_if(F.col(c).isNull()) for c in columns}, by)


def check_unique(df: DataFrame, table: str, column: str, rule: str = "unique") -> DataFrame:
    """Distinct non-null values of ``column`` that occur in more than one row."""
    repeated = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("v"))
    )
    return repeated.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_names"),
        F.coalesce("v", F.lit(0)).cast("bigint").alias("violations"),
    )


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    parents = parent.select(F.col(parent_column).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    orphans = (
        child.select(F.col(column).alias("__ref"))
        .where(F.col("__ref").isNotNull())
        .join(parents, "__ref", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    return orphans.select(
        F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_names"),
        F.col("v").cast("bigint").alias("violations"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def star_not_null(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    return _union([check_not_null(tables[table], table, columns, by) for table, columns in REQUIRED.items()])


def star_unique(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for spec in DIMENSIONS:
        parts.append(check_unique(tables[spec.table], spec.table, spec.id_column, "primary_key"))
    parts.append(check_unique(tables["dim_date"], "dim_date", "date_id", "primary_key"))
    parts.append(check_unique(tables["fact_sales"], "fact_sales", "fact_sale_id", "primary_key"))
    for spec in DIMENSIONS:
        for col in spec.unique:
            parts.append(check_unique(tables[spec.table], spec.table, col, "unique"))
    parts.append(check_unique(tables["dim_date"], "dim_date", "full_date", "unique"))
    return _union(parts)


def star_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [check_foreign_key(tables["dim_product"], "dim_product", "supplier_id", tables["dim_supplier"],
                               "supplier_id")]
    for column, parent, parent_column in FACT_FOREIGN_KEYS:
        parts.append(check_foreign_key(tables["fact_sales"], "fact_sales", column, tables[parent], parent_column))
    return _union(parts)


def star_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """All not-null, unique and foreign-key findings of the star."""
    return _union([star_not_null(tables), star_unique(tables), star_foreign_keys(tables)])
