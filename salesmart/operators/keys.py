"""Deduplication by natural key and dense surrogate ids.

``pick_survivors`` keeps one row per key with a repeatable rule.  It is an
aggregation (``min`` of a struct), so Spark combines rows map-side before the
shuffle and a key holding a large share of the input costs no more than any
other key.

``number_rows`` gives rows the ids 1..N in a total order without moving all
rows through one task: rows are range-partitioned and sorted, the sorted
result is written below the checkpoint folder (range bounds are sampled, so a
recomputation could place rows differently), and each partition's offset comes
from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import scratch_path

_PART = "__numbering_part"
_POS = "__numbering_pos"


def pick_survivors(df: DataFrame, keys: Sequence[str], order: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value), the first by ``order``.

    ``order`` columns are compared ascending with NULLs first, then the
    ``attributes`` in the given order, so ties resolve the same way on every run.
    """
    place = order[-1]
    if place not in (*keys, *attributes, *order[:-1]):
        # Group equal rows first: this needs no sort, and leaves few rows for the choice below.
        first = F.when(~F.max(F.col(place).isNull()), F.min(place)).alias(place)
        df = df.groupBy(*dict.fromkeys([*keys, *attributes, *order[:-1]])).agg(first)
    sort_fields = list(order) + [a for a in attributes if a not in order]
    best = F.min(F.struct(*[F.col(c).alias(c) for c in sort_fields])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{a}").alias(a) for a in attributes if a not in keys])


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    cols = []
    for c in order:
        cols.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return cols


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    id_column: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_column`` = start, start+1, ... following ``order`` (ascending, NULLs first).

    ``start`` may be a literal or a one-value column expression (for ids that
    continue an existing table).  Rows equal in every ``order`` column get
    consecutive ids in an unspecified order.
    """
    sort_cols = _sort_columns(order)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *sort_cols)
    else:
        ranged = df.repartitionByRange(*sort_cols)
    path = scratch_path(df.sparkSession, "numbering")
    (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    tagged = df.sparkSession.read.parquet(path)
    # One row per partition: a proven, small size, so broadcasting it is safe.
    per_part = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__numbering_n"))
    offsets = per_part.select(
        _PART,
        (F.sum("__numbering_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__numbering_before"),
    ).fillna(0, subset=["__numbering_before"])
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_column, (base + F.col("__numbering_before") + local).cast("bigint")
    )
    return numbered.drop(_PART, _POS, "__numbering_before")
