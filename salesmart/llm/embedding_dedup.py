"""Near-duplicate vectors by cosine similarity, found with Euclidean hashing.

Vectors are compared only with equal, non-null labels and equal lengths, and
link when their cosine is at least ``least_cosine`` in double precision.
Vectors that are null, zero, or hold null or non-finite components link with
nothing.

Between vectors of length one the cosine fixes the Euclidean distance, so near
ones fall into the same cell of a random projection cut into cells of equal
width.  A table combines several projections into one bucket number, and there
are as many tables as it takes to find a pair right at the limit with
probability RECALL; closer pairs are found almost surely.  More vectors need
more projections, and those more tables; both follow from the row count.

Each bucket's vectors are compared exactly, by matrix products in blocks of at
most BLOCK vectors, so a bucket with a third of all rows is spread over many
tasks.  A pair counts only in the first table that has it in one bucket, so
counts and groups leave a task, never pairs.  Equal vectors are compared once.

Repeated ids are not allowed.  An empty table gives none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import smallest_linked
from salesmart.llm.word_hashes import mix
from salesmart.session import checkpoint_root

LEAST_COSINE = 0.93
RECALL = 0.995
CELL = 2.0  # width of a cell, for vectors of length one
CHANCE = 16  # vectors expected in a bucket by chance, before labels separate them
BLOCK = 1000
SMALL_BUCKETS = 500  # vectors of small buckets that are compared in one go


def _same_cell(distance: float) -> float:
    """The probability that two points this far apart share a cell of one random projection."""
    r = CELL / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, least_cosine: float) -> tuple[int, int]:
    """(tables, projections per table) for so many vectors."""
    projections = max(1, math.ceil(math.log(max(2, vectors / CHANCE)) / -math.log(_same_cell(math.sqrt(2)))))
    found = _same_cell(math.sqrt(2 - 2 * least_cosine)) ** projections
    return math.ceil(math.log(1 - RECALL) / math.log(1 - found)), projections


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(tables: int, projections: int):
    """A column function: the bucket of a vector in every table."""

    @F.arrow_udf("array<long>")
    def buckets(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), tables), np.int64)
        length = np.array([len(v) for v in column])
        for size in np.unique(length):
            own = np.flatnonzero(length == size)
            random = np.random.default_rng(int(size))
            directions, shifts = random.normal(size=(size, tables * projections)), random.uniform(0, CELL, tables * projections)
            cells = np.floor((_matrix(column.take(pa.array(own))) @ directions + shifts) / CELL).astype(np.int64).view(np.uint64)
            code = np.full((len(own), tables), size, np.uint64)
            for k in range(projections):
                code = mix(code * np.uint64(31) + cells[:, k::projections])
            out[own] = code.view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * tables), pa.array(out.ravel()))

    return buckets


def _smallest_in_group(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: the first row that each row can reach."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(least_cosine: float):
    """Count the links and groups inside some small buckets, or one pair of blocks of a large one."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        at, _, left, right, _ = (k.as_py() for k in key)
        table = table.sort_by("vec_id")
        unit, copies, block = _matrix(table.column("embedding")), table.column("copies").to_numpy(), table.column("block").to_numpy()
        codes = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        bucket = table.column("bucket").to_numpy()
        linked &= bucket[:, None] == bucket[None, :]
        if left != right:
            linked &= block[:, None] != block[None, :]
        for earlier in range(at):  # such pairs are counted there
            linked &= codes[:, earlier, None] != codes[None, :, earlier]
        keep = linked.any(axis=1)
        ids = table.column("vec_id").to_numpy()
        return pa.table({"vec_id": ids[keep], "links": (linked @ copies)[keep], "nearest": ids[_smallest_in_group(linked)][keep]})

    return compare


def near_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector (vec_id, embedding, label): vec_id, n_links, component_id, kept."""
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    members = usable.select("vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("hash"))
    distinct = members.groupBy("hash", "label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()

    vectors = distinct.count()
    tables, projections = table_plan(vectors, least_cosine)
    hashed = distinct.select("vec_id", "label", "embedding", "copies", _buckets(tables, projections)("embedding").alias("buckets")).checkpoint()
    # From here on a bucket holds one label only.
    placed = hashed.select("vec_id", "label", F.posexplode("buckets").alias("table", "bucket")).select(
        "vec_id", "table", F.xxhash64("bucket", "label").alias("bucket")
    )
    # Only buckets with company go on.  Large ones are cut into blocks, and each pair of blocks is one group;
    # small ones share groups.
    blocks = placed.groupBy("table", "bucket").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    shares = F.when(F.col("blocks") == 1, F.pmod("bucket", F.lit(vectors // SMALL_BUCKETS + 1))).otherwise(F.col("bucket"))
    paired = (
        placed.join(blocks, ["table", "bucket"]).select("vec_id", "table", "bucket", "blocks", block.alias("block"), shares.alias("unit"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")))
        .withColumn("right", F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("block", "other")))
        .drop("blocks", "other")
    )
    found = (
        paired.join(hashed.drop("label"), "vec_id").groupBy("table", "unit", "left", "right", F.size("embedding"))
        .applyInArrow(_compare(least_cosine), "vec_id long, links long, nearest long").checkpoint()
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = smallest_linked(found.select(F.col("vec_id").alias("a"), F.col("nearest").alias("b")))
    decided = (
        distinct.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("hash", "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    )
    named = members.join(decided, ["hash", "label", "embedding"]).select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id").join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
