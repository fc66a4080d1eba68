"""Approximate summaries: distinct counts, quantiles and heavy hitters.

All of them run in one pass with bounded memory per group: HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles and a
frequent-items (Misra-Gries style) pass for heavy hitters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Relative standard deviation of the distinct-count sketches: 1% keeps a
# 5% error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_group(df: DataFrame, keys: Sequence[str | F.Column], column: str,
                             rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``column`` values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias("approx_distinct"))


def approx_distinct_per_column(df: DataFrame, columns: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """(column_name, approx_distinct) for every column, in one pass over ``df``.

    Rows are unpivoted to (column, value-as-text) pairs and one sketch is
    kept per column.  (Fifty sketches side by side in one aggregation buffer
    would hold tens of thousands of register fields per row.)  Text form is
    one-to-one with the typed value inside a column, so counts are unchanged.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    counted = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    return (
        names.join(counted, "column_name", "left")
        .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"), "pos")
        .orderBy("pos")
        .drop("pos")
    )


def approx_quantiles_by_group(df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float],
                              names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quantiles of ``column`` per group (NULLs skipped)."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    out = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"), q.alias("__q"))
    return out.select(*keys, "sales", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float, candidate_share: float | None = None
                  ) -> DataFrame:
    """Key combinations holding at least ``share`` of the rows, with their row counts.

    A frequent-items pass proposes candidates (every key above
    ``candidate_share`` is among them, plus some false positives); at most
    ``1 / candidate_share`` candidates exist, so that small set is broadcast
    and the candidates' rows are counted exactly in a second pass.
    """
    candidate_share = candidate_share or share * 0.8
    keyed = df.select(F.struct(*keys).alias("__key"))
    items = keyed.stat.freqItems(["__key"], candidate_share).first()[0]
    spark = df.sparkSession
    if not items:
        return spark.createDataFrame([], df.select(*keys).schema.add("est_rows", LongType()))
    schema = df.select(*keys).schema
    candidates = spark.createDataFrame([tuple(item) for item in items], schema)
    total = df.count()
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(candidates[k])
        cond = c if cond is None else cond & c
    counted = (
        df.join(F.broadcast(candidates), cond, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counted.where(F.col("est_rows") >= F.lit(share * total))
