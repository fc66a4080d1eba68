"""Pick or leave out rows of a wide table by key without shuffling all of it.

A join on a key moves every row of both sides, whole texts included.  Here the
wanted keys are first hashed into a bitmap of at most LARGEST_BITS bits
(8 MB), which is safe to send everywhere.  Rows whose bit is not set cannot
match and are settled where they lie; the rest, which are the matches and a
few others, go through an exact join.  The result does not depend on the
bitmap's size: a full one only lets more rows through to the join.  ``keys``
is read several times, so pass a table that is already written or checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_BITS = 1 << 26
_BITS_A_KEY = 32
_MARK, _BUCKET, _BITMAP = "__may_match", "__bucket", "__bitmap"


def _position(key: Column, bits: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(bits - 1))


def mark_possible(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add the boolean column ``__may_match``: false only where ``key`` is null or surely not in ``keys``."""
    distinct = keys.select(key).where(F.col(key).isNotNull())
    bits = 1 << 15
    wanted = min(LARGEST_BITS, _BITS_A_KEY * distinct.count())
    while bits < wanted:
        bits *= 2
    position = _position(F.col(key), bits)
    bitmap = distinct.groupBy(F.bitmap_bucket_number(position).alias(_BUCKET)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias(_BITMAP)
    )
    bit = F.bitmap_bit_position(position).cast("int")
    byte = F.conv(F.hex(F.substring(_BITMAP, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, bit % 8) == 1
    return (
        df.withColumn(_BUCKET, F.bitmap_bucket_number(position))
        .join(F.broadcast(bitmap), _BUCKET, "left")
        .withColumn(_MARK, F.coalesce(F.col(key).isNotNull() & is_set, F.lit(False)))
        .drop(_BUCKET, _BITMAP)
    )


def rows_with(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``."""
    return mark_possible(df, keys, key).where(_MARK).drop(_MARK).join(keys.select(key).distinct(), key, "left_semi")


def rows_without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is null or not in ``keys``."""
    marked = mark_possible(df, keys, key)
    unsure = marked.where(_MARK).drop(_MARK).join(keys.select(key).distinct(), key, "left_anti")
    return marked.where(~F.col(_MARK)).drop(_MARK).unionByName(unsure.select(*df.columns))
