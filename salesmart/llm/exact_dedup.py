"""Exact deduplication of an incoming batch against an immutable snapshot.

Two texts are equal when they are identical without white space (the space and
U+0009 to U+000D); a null text counts as empty.  Of equal texts the row with
the most characters in its original text stays, then the smallest id.

How it works:

1. Every text becomes its SHA-256 digest where it lies.  Equal digests are
   counted map-side, so a text copied into a third of all rows is as cheap as
   any other.  The batch's own duplicates are grouped here, apart from the
   snapshot.
2. The snapshot's digests are cut by hash into shards, each with a binary fuse
   filter.  The filters never change, so a real snapshot stores them once.
3. The batch's distinct digests meet the filter of their shard.  Those it does
   not hold are new and are done; the others join the snapshot's exact groups.
4. For every digest found on both sides, the texts themselves are compared
   byte by byte; only these texts are read again and moved.

Results: an empty table gives none.  Ids are keys: rows that repeat the id of
the row that stays share its ``kept``.  Null ids are allowed and stay only if
no other row of the group is as long.  Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.fuse_filter import FuseFilter, build_fuse_filter
from salesmart.llm.key_filter import rows_with, rows_without
from salesmart.session import checkpoint_root

WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")
DIGESTS_A_SHARD = 250_000
LEAST_SHARDS = 64


def without_white_space(text: str) -> Column:
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(F.col(text), F.lit("")))


def _shards(snapshot: DataFrame, batch: DataFrame) -> Column:
    """A shard number per digest, with enough shards for the larger of both sides."""
    n = max(LEAST_SHARDS, max(snapshot.count(), batch.count()) // DIGESTS_A_SHARD + 1)
    return F.pmod(F.xxhash64("digest"), F.lit(n)).cast("int")


def _keys(table: pa.Table) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.array([int.from_bytes(d[:8], "little") for d in table.column("digest").to_pylist()], np.uint64)


def snapshot_filters(digests: DataFrame, shard: Column) -> DataFrame:
    """One binary fuse filter per shard of the snapshot's distinct digests: (shard, filter)."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        data = build_fuse_filter(_keys(table)).to_bytes()
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([data], pa.binary())})

    return digests.select("digest", shard.alias("shard")).groupBy("shard").applyInArrow(build, "shard int, filter binary")


def screen(digests: DataFrame, filters: DataFrame, shard: Column) -> DataFrame:
    """(digest, known): false for digests that are surely not in the snapshot."""

    def test(incoming: pa.Table, filter_: pa.Table) -> pa.Table:
        known = np.zeros(len(incoming), bool)
        if len(filter_) and len(incoming):
            known = FuseFilter.from_bytes(filter_.column("filter")[0].as_py()).holds(_keys(incoming))
        return pa.table({"digest": incoming.column("digest"), "known": pa.array(known)})

    incoming = digests.select("digest", shard.alias("shard")).groupBy("shard")
    return incoming.cogroup(filters.groupBy("shard")).applyInArrow(test, "digest binary, known boolean")


def _differing_texts(docs: DataFrame, digests: DataFrame) -> int:
    """How many of the ``digests`` stand for more than one text, compared byte by byte."""
    content = without_white_space("text")
    texts = docs.select(content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    # Grouping by the text itself compares whole texts and merges copies before they are moved.
    each = rows_with(texts, digests, "digest").groupBy("digest", "content").count()
    return each.groupBy("digest").count().where("count > 1").count()


def exact_duplicates(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``in_snapshot`` says which rows of ``docs`` (doc_id, text) are the
    snapshot; the others are the incoming batch.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        "doc_id",
        F.coalesce(in_snapshot, F.lit(False)).alias("old"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
        F.unhex(F.sha2(without_white_space("text"), 256)).alias("digest"),
    ).checkpoint()
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("best")
    groups = rows.groupBy("digest", "old").agg(best, F.count(F.lit(1)).alias("n")).checkpoint()
    snapshot, batch = groups.where("old").drop("old"), groups.where("NOT old").drop("old")

    shard = _shards(snapshot, batch)
    screened = batch.join(screen(batch, snapshot_filters(snapshot, shard), shard), "digest").checkpoint()
    maybe_known, new = screened.where("known").drop("known"), screened.where("NOT known").drop("known")

    found = maybe_known.join(snapshot, "digest", "left_semi").select("digest").checkpoint()
    if _differing_texts(docs, found):
        raise RuntimeError("different texts share a SHA-256 digest")
    known = snapshot.unionByName(maybe_known).groupBy("digest").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    decided = known.unionByName(new).select("digest", F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"))
    return rows.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that repeat another row's text; half of the ids, by hash, play the snapshot."""
    repeats = exact_duplicates(docs, half_of_ids()).where(~F.col("kept")).select("doc_id").checkpoint()
    return rows_without(docs, repeats, "doc_id")


def half_of_ids() -> Column:
    """A repeatable half of the documents, for corpora that come without a history of deliveries."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
