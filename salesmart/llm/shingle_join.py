"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of ``words`` words, A-Z counting as
a-z.  A shorter document has one shingle, all its words; one without words has
none and is linked with nothing.  Two documents link when their intersection
is at least ``percent`` hundredths of their union, decided on the whole sets.

The join follows the adaptive multi-match prefix method.  All sets are sorted
by one order, rare shingles first.  If two sets are similar enough, their
prefixes of ``size - least overlap + m`` shingles share at least m.  Each
document picks its own m: a longer prefix costs more lookups but demands more
matches, so m is the one with the least estimated cost.  A pair must share as
many prefix shingles as the smaller m of the two.

What keeps it linear where texts repeat:

* Shingle frequencies are estimated by counts in a fixed number of buckets
  (1 MB when sent out), whatever the corpus.  Any order gives right results; a
  good one keeps passages shared by many documents out of the prefixes.
* Equal sets are merged into one before the join, and get its group.  Sets too
  small to be similar to any other set are then done.
* A first pass compares the documents of each prefix shingle only with the
  most central one.  The second pass lists all remaining candidates, but only
  between documents that are not yet in one group; a pair within a group could
  not change the result.  So a large group of near copies never expands into
  all its pairs, and no link between groups is lost.

Repeated rows are equal sets.  Null ids are not allowed.  An empty table gives
none.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import smallest_linked
from salesmart.llm.key_filter import mark_possible, rows_without
from salesmart.llm.word_hashes import HashedTexts, hashed_runs, mix
from salesmart.session import checkpoint_root

BUCKET_BITS = 20
BLOCK = 1 << 16  # buckets per row while the counts are added up
MOST_MATCHES = 4
CHECK_COST = 4.0  # cost of checking one candidate, in lookups

_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Which documents are near duplicates."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """What a set of this size must share with any similar set."""
        return -(-size * self.percent // 100)

    def has_unequal_match(self, size: Column) -> Column:
        """Whether a set of this size can be similar to another than itself: the closest has one shingle more."""
        return size * 100 >= (size + 1) * self.percent


def _shingles(texts: HashedTexts, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every shingle by its first word, first one of each text, the position after its last)."""
    hashes, first = texts.words()
    whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        whole += hashes[k : k + len(whole)] * _FACTORS[k]
    out = np.zeros(len(hashes), np.uint64)
    out[: len(whole)] = mix(whole)
    count = np.diff(first)
    for i in np.flatnonzero((count > 0) & (count < words)):
        own = hashes[first[i] : first[i + 1]]
        out[first[i]] = mix((own * _FACTORS[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))[0]
    return out, first[:-1], first[:-1] + np.where(count > 0, np.maximum(1, count - words + 1), 0)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each hash bucket occur, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, texts in hashed_runs(batch.column(0)):
                hashes, begin, end = _shingles(texts, words)
                steps = np.zeros(len(hashes) + 1, np.int64)  # marks which entries are shingles
                np.add.at(steps, begin, 1)
                np.add.at(steps, end, -1)
                used = hashes[np.cumsum(steps[:-1]) > 0]
                total += np.bincount((used >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        yield blocks(total)

    def blocks(total: np.ndarray) -> pa.RecordBatch:
        parts = total.reshape(-1, BLOCK)
        data = [part.astype(np.uint32 if part.max() < 2**32 else np.uint64).tobytes() for part in parts]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(data, pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(BLOCK, np.int64), None
        for batch in batches:
            for number, counts in zip(batch.column("block"), batch.column("counts")):
                block, data = number.as_py(), counts.as_py()
                total += np.frombuffer(data, np.uint32 if len(data) == 4 * BLOCK else np.uint64).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["block", "counts"])

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    out = np.zeros(1 << BUCKET_BITS, np.int64)
    for block, counts in rows:
        out[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(counts, np.int64)
    return out


def _levels(frequencies: np.ndarray) -> np.ndarray:
    """Frequencies on a scale of 0 to 255, about seven hundredths a step."""
    return np.minimum(255, 10 * np.log2(1 + frequencies)).astype(np.uint8)


def _sorted_sets(column: pa.Array, words: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in the common order: the level of the bucket, then 56 bits of hash."""
    for first, last, texts in hashed_runs(column):
        hashes, begin, end = _shingles(texts, words)
        level = levels[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
        ordered = (level << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
        for i in range(last - first):
            own = np.sort(ordered[begin[i] : end[i]])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _signatures(docs: DataFrame, similar: Similarity, frequencies: np.ndarray) -> DataFrame:
    """(doc_id, size, key_a, key_b, matches, prefix); equal sets have equal keys."""
    shared = docs.sparkSession.sparkContext.broadcast(_levels(frequencies))
    usual = float(frequencies.mean())  # what a bucket holds by chance

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = np.maximum(0, 2 ** (np.arange(256) / 10) - 1 - 1.3 * usual)  # documents to look up per shingle
        for batch in batches:
            size, key_a, key_b, matches, prefixes = [], [], [], [], []
            for own in _sorted_sets(batch.column("text"), similar.words, shared.value):
                n = len(own)
                spare = n - int(similar.least_overlap(n))
                ends = np.minimum(n, spare + np.arange(1, MOST_MATCHES + 1))
                lookups = 1 + np.cumsum(others[(own[: ends[-1]] >> np.uint64(56)).astype(np.int64)]) if n else np.ones(1)
                # Candidates with m matches use up m lookups each, so there are at most lookups / m.
                m = int(np.argmin((lookups + np.arange(1, len(lookups) + 1))[ends - 1] * (1 + CHECK_COST / np.arange(1, MOST_MATCHES + 1)))) + 1 if n else 1
                m = max(1, min(m, n - spare))
                size.append(n)
                key_a.append(int(mix(own).sum()))
                key_b.append(int(np.bitwise_xor.reduce(mix(own ^ _FACTORS[0]))) if n else 0)
                matches.append(m)
                prefixes.append(own[: spare + m])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(np.array(key_a, np.uint64).view(np.int64)),
                    pa.array(np.array(key_b, np.uint64).view(np.int64)),
                    pa.array(matches, pa.int32()),
                    _lists(prefixes),
                ],
                names=["doc_id", "size", "key_a", "key_b", "matches", "prefix"],
            )

    schema = "doc_id long, size long, key_a long, key_b long, matches int, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def _enough(common: Column, similar: Similarity) -> Column:
    """Whether sets a and b are similar if they share ``common`` shingles."""
    return common * 100 >= (F.col("a_size") + F.col("b_size") - common) * similar.percent


def _can_be_similar(similar: Similarity) -> Column:
    """For a shared shingle of sets a and b: whether what lies before and behind it leaves room for enough others.

    ``at`` is its position from zero, ``before`` how many shingles before it
    occur in any other prefix; the rest of those before it cannot be shared.
    """
    behind = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    return _enough(F.least("a_before", "b_before") + behind, similar)


def _linked(docs: DataFrame, pairs: DataFrame, similar: Similarity, frequencies: np.ndarray) -> DataFrame:
    """The ``pairs`` (a, b) of documents that are similar, compared by their whole sets."""
    shared = docs.sparkSession.sparkContext.broadcast(_levels(frequencies))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(_sorted_sets(batch.column("text"), similar.words, shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(own)], names=["doc_id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    texts = mark_possible(docs.select(F.col("doc_id").cast("long"), "text"), wanted, "doc_id").where("__may_match")
    found = texts.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")
    of_a = found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    of_b = found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.join(of_a, "a").join(of_b, "b").withColumn("common", F.size(F.array_intersect("a_set", "b_set")))
    union = F.size("a_set") + F.size("b_set") - F.col("common")
    return both.where(F.col("common") * 100 >= union * similar.percent).select("a", "b")


def near_duplicates(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id (the smallest id reachable by links)."""
    checkpoint_root(docs.sparkSession)
    frequencies = shingle_frequencies(docs, similar.words)
    signed = _signatures(docs, similar, frequencies).checkpoint()
    same = ["size", "key_a", "key_b"]
    first = signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")).checkpoint()

    postings = (
        signed.where(similar.has_unequal_match(F.col("size"))).join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .select("doc_id", "size", "matches", F.posexplode("prefix").alias("at", "shingle"))
    )
    # The most central document of a shingle has the fewest rare ones before it.
    centre = postings.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "doc_id", "size")).alias("centre")
    ).where("n > 1").select("shingle", "centre").checkpoint()
    earlier = F.row_number().over(Window.partitionBy("doc_id").orderBy("at")) - 1
    # Most prefix shingles occur in one document; a bitmap of the others spares moving them a second time.
    company = mark_possible(postings, centre, "shingle").where("__may_match").drop("__may_match")
    shared = company.join(centre, "shingle").withColumn("before", earlier).checkpoint()

    a_side = [F.col("doc_id").alias("a"), F.col("at").alias("a_at"), F.col("before").alias("a_before"), F.col("size").alias("a_size")]
    b_side = [F.col("centre.doc_id").alias("b"), *(F.col(f"centre.{c}").alias(f"b_{n}") for n, c in (("at", "at"), ("before", "at"), ("size", "size")))]
    central = shared.select(*a_side, *b_side).where((F.col("a") != F.col("b")) & _can_be_similar(similar))
    links = _linked(docs, central.select("a", "b").distinct().checkpoint(), similar, frequencies).checkpoint()
    groups = smallest_linked(links)

    rest = _open_candidates(shared, groups, similar).checkpoint()
    links = links.unionByName(_linked(docs, rest, similar, frequencies))
    groups = smallest_linked(links)

    named = first.join(groups, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("group", "first_id").alias("group"))
    return signed.join(named, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("group", "doc_id").alias("component_id")
    )


def _open_candidates(shared: DataFrame, groups: DataFrame, similar: Similarity) -> DataFrame:
    """All candidate pairs (a, b) whose documents are in different groups so far."""
    grouped = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    # The centre's group is the largest as a rule; leaving it out on one side avoids comparing it with itself.
    centre_group = grouped.where(F.col("doc_id") == F.col("centre.doc_id")).select("shingle", F.col("group").alias("main"))
    open_ = grouped.join(mixed.select("shingle"), "shingle").join(centre_group, "shingle").checkpoint()

    def side(name: str) -> list[Column]:
        return [F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "at", "before", "size", "matches", "group", "main")]

    a = open_.where("group <> main").select("shingle", *side("a"))
    b = open_.select("shingle", *side("b"))
    once = (F.col("b_group") == F.col("b_main")) | (F.col("a_doc_id") < F.col("b_doc_id"))
    # With both sizes known, the first m shared shingles lie further to the front than in either prefix alone.
    needed = F.least("a_matches", "b_matches")
    overlap = F.ceil((F.col("a_size") + F.col("b_size")) * similar.percent / (100 + similar.percent))
    in_front = (F.col("a_at") < F.col("a_size") - overlap + needed) & (F.col("b_at") < F.col("b_size") - overlap + needed)
    pairs = a.join(b, "shingle").where((F.col("a_group") != F.col("b_group")) & once & in_front & _can_be_similar(similar))
    return (
        pairs.groupBy(F.least("a_doc_id", "b_doc_id").alias("a"), F.greatest("a_doc_id", "b_doc_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(needed).alias("needed"))
        .where("n >= needed").select("a", "b")
    )


def drop_near_duplicates(docs: DataFrame, similar: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates."""
    repeats = near_duplicates(docs, similar).where("component_id <> doc_id").select("doc_id").checkpoint()
    return rows_without(docs, repeats, "doc_id")
