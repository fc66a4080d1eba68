"""A stored fact that can be looked up by any of its ids without reading all of it.

Rows are laid along a Z-order curve through customer, seller, store, product
and date, so that every file spans a narrow range of each; readers skip files
and row groups whose ranges miss a value.  Bloom filters on the same columns
skip most of the rest for ids with few sales.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.warehouse import ALL_IDS
from salesmart.schemas import FACT_COLUMNS

BITS = 5  # each id is cut into 2**BITS ranges with about equally many sales
ROWS_PER_FILE = 1_000_000
LOOKUPS = {
    **{name: (name,) for name in ALL_IDS},
    "sale_total_price+date_id": ("sale_total_price", "date_id"),
    "product_id+date_id": ("product_id", "date_id"),
}


def z_value(fact: DataFrame) -> F.Column:
    """The place of a fact row on the curve: the bits of its ranges, taken from each id in turn."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    bounds = fact.approxQuantile(list(ALL_IDS), shares, 0.2 / 2**BITS)  # a fixed number of values, whatever the fact's size
    bits = []
    for place, (name, limits) in enumerate(zip(ALL_IDS, bounds)):
        cell = sum((F.col(name) > int(limit)).cast("int") for limit in limits) + F.lit(0)
        bits += [F.shiftleft(F.shiftright(cell, k).bitwiseAND(F.lit(1)).cast("bigint"), k * len(ALL_IDS) + place) for k in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def store_for_lookups(fact: DataFrame, target: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the fact below ``target`` for lookups by each of its ids."""
    files = fact.count() // rows_per_file + 1
    placed = fact.withColumn("__z", z_value(fact))
    writer = placed.repartitionByRange(files, "__z", "fact_sale_id").sortWithinPartitions("__z").drop("__z").write.mode("overwrite")
    for name in ("fact_sale_id", *ALL_IDS):
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true").option(f"parquet.bloom.filter.expected.ndv#{name}", rows_per_file)
    writer.parquet(target)


def look_up_like(stored: DataFrame, fact_sale_id: int | None = None) -> DataFrame:
    """For each lookup the stored rows that agree with one fact row (by default the last) in its columns; NULL agrees with nothing."""
    if fact_sale_id is None:
        fact_sale_id = stored.agg(F.max("fact_sale_id")).first()[0]
    row = stored.where(F.col("fact_sale_id") == F.lit(fact_sale_id)).first()
    found = [stored.limit(0).select(F.lit("").alias("lookup"), *FACT_COLUMNS)]
    for name, columns in LOOKUPS.items() if row else ():
        if all(row[c] is not None for c in columns):
            same = reduce(lambda a, b: a & b, [F.col(c) == F.lit(row[c]) for c in columns])
            found.append(stored.where(same).select(F.lit(name).alias("lookup"), *FACT_COLUMNS))
    return reduce(DataFrame.unionByName, found)
