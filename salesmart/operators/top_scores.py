"""The items with the highest scores for each user, where a score is the product of two factor vectors.

No score exceeds the product of both vectors' lengths.  Every user is scored
against the longest items first; an item after those is scored only for users
whose ``k``-th best score so far it could still beat.  The result is that of
scoring all pairs, at the cost of those pairs that can matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import number_rows
from salesmart.session import scratch_path

_SPLITS = 64  # users of one block of items are spread over so many groups
_ROUNDING = 1 + 1e-9


def _product(left: str, right: str, size: int) -> Column:
    return sum((F.col(left)[i].cast("double") * F.col(right)[i].cast("double") for i in range(size)), F.lit(0.0))


def best_items(users: DataFrame, items: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """(user, rank, item, score) of the ``k`` best items of every user, equal scores by item.

    ``users`` and ``items`` hold ``id`` and ``features``, arrays of one
    length.  The ``block`` longest items go to every task; the others are
    joined in blocks of that size.
    """
    spark, block = users.sparkSession, max(block, k)
    sample = items.first()
    if sample is None:
        return spark.createDataFrame([], "user long, rank int, item long, score double")
    size = len(sample.features)
    placed = number_rows(
        items.select(F.col("id").cast("long").alias("item"), F.col("features").alias("v"), F.sqrt(_product("features", "features", size)).alias("v_length")),
        [F.desc("v_length"), "item"], "place", start=0)
    longest = placed.where(F.col("place") < block).orderBy("place").collect()
    ids, factors = np.array([r.item for r in longest]), np.array([r.v for r in longest], dtype="float64")
    kept = min(k, len(ids))

    def score_longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):  # bounds the score matrix
                part = batch.iloc[start:start + 1000]
                scores = np.stack(part["u"].to_list()).astype("float64") @ factors.T
                best = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
                found = np.take_along_axis(scores, best, axis=1)
                yield part.assign(items=list(ids[best]), scores=list(found), least=found.min(axis=1))

    path = scratch_path(spark, "best_items")
    vectors = users.select(F.col("id").cast("long").alias("user"), F.col("features").alias("u"), F.sqrt(_product("features", "features", size)).alias("u_length"))
    vectors.mapInPandas(
        score_longest, "user long, u array<float>, u_length double, items array<long>, scores array<double>, least double").write.parquet(path)
    scored = spark.read.parquet(path)
    first = scored.select("user", F.explode(F.arrays_zip("items", "scores")).alias("best")).select(
        "user", F.col("best.items").alias("item"), F.col("best.scores").alias("score"))

    others = placed.where(F.col("place") >= block).withColumn("block", F.floor(F.col("place") / block))
    # One row per block of items, so broadcasting it is safe.
    bounds = F.broadcast(others.groupBy("block").agg(F.max("v_length").alias("longest")))
    open_users = scored.select("user", "u", "u_length", "least", F.pmod(F.hash("user"), F.lit(_SPLITS)).alias("split")).join(
        bounds, F.col("u_length") * F.col("longest") * _ROUNDING > F.col("least"))
    candidates = others.join(open_users.select("block", "split").distinct(), "block")
    # Each row meets thousands of others, so few bytes are much work: both sides keep a fixed number of partitions.
    group = ["block", "split"]
    more = (
        open_users.repartition(_SPLITS, *group).join(candidates.repartition(_SPLITS, *group), group)
        .where(F.col("u_length") * F.col("v_length") * _ROUNDING > F.col("least"))
        .select("user", "item", "least", _product("u", "v", size).alias("score")).where("score > least").drop("least")
    )
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return first.unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user", "rank", "item", "score")
