"""Sets of stored keys, small enough to check a new batch without reading the tables they came from.

A set is a table of bitmaps (key_set, bucket, members): one bit per value,
32,768 to a row.  Whole numbers have a bit each, so dense ids take about a bit
a row and are found exactly.  Texts share TEXT_POSITIONS bits by hash: those
found may be others and need a look at the table; those not found are new.

Sets of several loads can lie in one table and are merged when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_POSITIONS = 1 << 28


def text_position(text: Column) -> Column:
    """The bit of a text; NULL for NULL."""
    return F.when(text.isNotNull(), F.pmod(F.xxhash64(text), F.lit(TEXT_POSITIONS)))


def build_key_sets(keys: DataFrame, *per: str) -> DataFrame:
    """Bitmaps of ``keys`` (key_set, position), apart for each value of the columns ``per``; NULL positions are left out."""
    position = F.col("position")
    return keys.where(position.isNotNull()).groupBy(*per, "key_set", F.bitmap_bucket_number(position).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("members"))


def mark_known(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``known`` to ``keys`` (key_set, position and others): whether the set of that name has the position.

    Give distinct keys: then at most 32,768 rows meet one bitmap, however often a key occurs.
    """
    merged = sets.groupBy("key_set", "bucket").agg(F.bitmap_or_agg("members").alias("members"))
    bit = F.bitmap_bit_position("position").cast("int")
    byte = F.conv(F.hex(F.substring("members", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        keys.withColumn("bucket", F.bitmap_bucket_number("position")).join(merged, ["key_set", "bucket"], "left")
        .withColumn("known", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("bucket", "members")
    )
