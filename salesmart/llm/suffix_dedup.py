"""Cut out every passage that occurs more than once, found by sorting suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another.  Texts are read as UTF-8;
strings never cross documents and are judged on the input, not on what is left.

A list of all suffixes would be many times the corpus, so suffixes are sorted
in two steps, each in the same way:

1. Every string of ``length`` bytes has an anchor, its first short part with
   the least hash.  Neighbouring strings share anchors, which cuts a text into
   sections of some dozen strings.  Equal strings have equal anchors, so a
   section can only share strings with sections of the same anchor.  The
   suffixes at the sections are sorted by two leading tokens: the hash of the
   anchor, then that of the section's whole text.
2. Equal sections repeat as a whole.  Where only the anchors are equal, as at
   the edge of a copied passage, the suffixes of all the section's strings are
   sorted by two independent hashes of ``length`` bytes.

Sampled splitters deal the suffixes over buckets by their tokens, then by
document and place, so a passage found in a third of all documents fills many
buckets.  A bucket is sorted by multikey quicksort, and neighbours are
compared; the first and last suffix of each bucket meet those of the next.
No pair of documents is ever listed.

Results: a null text counts as empty, and an empty table gives none.  Ids may
be null; rows that repeat an id are told apart by their text.  Extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.key_filter import mark_possible
from salesmart.llm.word_hashes import mix
from salesmart.session import checkpoint_root

LENGTH = 200
RUN_BYTES = 1 << 18  # texts are hashed in runs of this size, whatever their own
BUCKET_ROWS = 1_000_000
SMALL_PART = 2048  # parts of a bucket that are sorted in one go

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20250611).integers(1, 2**63, (2, 256), dtype=np.uint64)
_SUFFIX = "doc_id long, version int, start long, strings int, lead long, rest long"


@cache
def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class _Hashes:
    """Hashes of any slices of ``data``, from the prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        size = 1 << max(RUN_BYTES, len(data)).bit_length()
        self.inverse = _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[begin]) * self.inverse[begin])


def _first_least(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive hashes the place of the first of the least ones."""
    low = np.uint64(2**32 - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    places, span = len(hashes) - width + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return (np.minimum(least[:places], least[width - span :][:places]) & low).astype(np.int64)


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text begins (and, last, ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), ends


def _suffixes(batch: pa.RecordBatch, row: np.ndarray, start: np.ndarray, strings: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(row)
    columns = [batch.column("doc_id").take(rows), batch.column("version").take(rows), pa.array(start), pa.array(strings.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(lead.view(np.int64)), pa.array(rest.view(np.int64))],
                                      ["doc_id", "version", "start", "strings", "lead", "rest"])


def _sections(length: int):
    """Cut texts into sections of strings with one anchor."""
    part = max(1, 5 * length // 8)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = _texts(batch.column("text"))
            for begin in range(ends[0], ends[-1] - length + 1, RUN_BYTES):
                # Runs overlap, so that every string lies in one of them.
                data = raw[begin : min(begin + RUN_BYTES + length - 1, ends[-1])]
                hashes, places = _Hashes(data, _BYTE_VALUES[0]), np.arange(len(data) - part + 1)
                parts = hashes.of(places, places + part)
                anchor = _first_least(parts, length - part + 1)
                new = np.append(True, anchor[1:] != anchor[:-1])
                inside = ends[(ends > begin) & (ends < begin + len(anchor))] - begin
                new[inside] = True
                first = np.flatnonzero(new)
                row = np.searchsorted(ends, begin + first, side="right") - 1
                stop = np.minimum(np.append(first[1:], len(anchor)), ends[row + 1] - begin - length + 1)
                some = stop > first  # the last bytes of a text start no string
                first, row, stop = first[some], row[some], stop[some]
                yield _suffixes(batch, row, begin + first - ends[row], stop - first, parts[anchor[first]], hashes.of(first, stop - 1 + length))

    return cut


def _strings(length: int):
    """Every string of the given sections; those known to repeat are only there to be found, and count zero strings."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = _texts(batch.column("text"))
            lists = batch.column("sections")
            fields = lists.flatten()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            start, strings = fields.field("start").to_numpy(), fields.field("strings").to_numpy().astype(np.int64)
            known = fields.field("repeated").to_numpy(zero_copy_only=False)
            for at in range(0, len(row), RUN_BYTES // (2 * length) + 1):
                own = slice(at, at + RUN_BYTES // (2 * length) + 1)
                size = strings[own] + length - 1
                begin = np.cumsum(size) - size
                data = raw[np.repeat(ends[row[own]] + start[own] - begin, size) + np.arange(size.sum())]
                step = np.arange(strings[own].sum()) - np.repeat(np.cumsum(strings[own]) - strings[own], strings[own])
                place = np.repeat(begin, strings[own]) + step
                lead, rest = (_Hashes(data, values).of(place, place + length) for values in _BYTE_VALUES)
                yield _suffixes(batch, np.repeat(row[own], strings[own]), np.repeat(start[own], strings[own]) + step,
                                np.repeat(~known[own], strings[own]), lead, rest)

    return expand


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of rows by their tokens, first to last, by multikey quicksort.

    Each part is split into rows below, at and above a pivot; those at the
    pivot go on to the next token.
    """
    order = np.arange(len(tokens[0]))
    parts = [(0, len(order), 0)]
    while parts:
        low, high, depth = parts.pop()
        rows = order[low:high]
        if depth == len(tokens) or len(rows) < 2:
            continue
        if len(rows) <= SMALL_PART:
            order[low:high] = rows[np.lexsort([t[rows] for t in reversed(tokens[depth:])])]
            continue
        keys = tokens[depth][rows]
        pivot = np.partition(keys[:: len(keys) // 15], 7)[7]
        below, above = keys < pivot, keys > pivot
        middle, last = low + int(below.sum()), high - int(above.sum())
        order[low:high] = np.concatenate([rows[below], rows[~(below | above)], rows[above]])
        parts += [(low, middle, depth), (middle, last, depth + 1), (last, high, depth)]
    return order


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and compare neighbours; gives the suffixes that share something, and always the first and last."""
    table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], _suffix_schema())]).combine_chunks()
    n = len(table)
    if not n:
        return
    lead, rest = table.column("lead").to_numpy(), table.column("rest").to_numpy()
    order = multikey_order([lead, rest])
    lead, rest = lead[order], rest[order]
    same_lead = lead[1:] == lead[:-1]
    same = same_lead & (rest[1:] == rest[:-1])
    repeated, varied = (np.append(m, False) | np.append(False, m) for m in (same, same_lead & ~same))
    keep = repeated | varied
    keep[[0, -1]] = True
    bucket = TaskContext.get().partitionId()
    edge = np.full(n, -1)
    edge[-1], edge[0] = 2 * bucket + 1, 2 * bucket
    out = table.take(pa.array(order[keep]))
    for name, column in (("repeated", repeated), ("varied", varied), ("edge", edge)):
        out = out.append_column(name, pa.array(column[keep]))
    yield from out.to_batches(max_chunksize=100_000)


def _suffix_schema() -> pa.Schema:
    return pa.schema([("doc_id", pa.int64()), ("version", pa.int32()), ("start", pa.int64()), ("strings", pa.int32()),
                      ("lead", pa.int64()), ("rest", pa.int64())])


def shared_suffixes(suffixes: DataFrame, expected: int) -> DataFrame:
    """The suffixes that share tokens with others: ``repeated`` if all, ``varied`` if next to one with only the first.

    ``expected`` is about how many there are, and decides the number of buckets.
    """
    found = (
        suffixes.repartitionByRange(expected // BUCKET_ROWS + 1, "lead", "rest", "doc_id", "start")
        .mapInArrow(_compare_bucket, f"{_SUFFIX}, repeated boolean, varied boolean, edge long").checkpoint()
    )
    # Two rows per bucket: their neighbours lie in other buckets.
    in_order = Window.orderBy("edge")
    edges = found.where("edge >= 0")
    for side, neighbour in (("before", F.lag), ("after", F.lead)):
        edges = edges.withColumn(side, neighbour(F.struct("lead", "rest")).over(in_order))
    same_lead = [F.coalesce(F.col(f"{side}.lead") == F.col("lead"), F.lit(False)) for side in ("before", "after")]
    same = [here & (F.col(f"{side}.rest") == F.col("rest")) for here, side in zip(same_lead, ("before", "after"))]
    edges = edges.withColumns({
        "repeated": F.col("repeated") | same[0] | same[1],
        "varied": F.col("varied") | (same_lead[0] & ~same[0]) | (same_lead[1] & ~same[1]),
    })
    columns = ["doc_id", "version", "start", "strings", "repeated", "varied"]
    return found.where("edge < 0").select(*columns).unionByName(edges.where("repeated OR varied").select(*columns))


def _cut_out(length: int):
    """A column function: what is removed of a text, as merged spans of bytes, and what is kept."""

    @F.arrow_udf("struct<removed: array<struct<start: long, stop: long>>, kept: binary>")
    def cut(texts: pa.Array, sections: pa.Array) -> pa.Array:
        raw, ends = _texts(texts)
        lists = sections.value_lengths().to_numpy()
        start, strings = (sections.flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "strings"))
        removed, kept, at = [], [], 0
        for row, size in enumerate(lists):
            own = slice(at, at + size)
            at += size
            order = np.argsort(start[own])
            begin, stop = start[own][order], np.maximum.accumulate((start[own] + strings[own] + length - 1)[order])
            apart = np.append(True, begin[1:] > stop[:-1])
            begin, stop = begin[apart], stop[np.append(apart[1:], True)]
            text = raw[ends[row] : ends[row + 1]].tobytes()
            removed.append([{"start": b, "stop": s} for b, s in zip(begin.tolist(), stop.tolist())])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *stop.tolist()], [*begin.tolist(), len(text)])))
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        return pa.StructArray.from_arrays([spans, pa.array(kept, pa.binary())], ["removed", "kept"])

    return cut


def _with_sections(docs: DataFrame, sections: DataFrame, everything: bool) -> DataFrame:
    """``docs`` with their sections as a list; with ``everything`` also those that have none, whose list is null.

    Texts without sections are told apart where they lie and not moved.
    """
    key = F.xxhash64("doc_id", "version")
    lists = sections.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "strings", "repeated")).alias("sections"))
    marked = mark_possible(docs.withColumn("key", key), sections.select(key.alias("key")), "key")
    own = lists.select(F.col("doc_id").alias("own_id"), F.col("version").alias("own_version"), "sections")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version"))
    columns = ["doc_id", "version", "text", "sections"]
    joined = marked.where("__may_match").join(own, same, "left" if everything else "inner").select(*columns)
    if not everything:
        return joined
    return joined.unionByName(marked.where("NOT __may_match").withColumn("sections", F.lit(None).cast(lists.schema["sections"].dataType)).select(*columns))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_bytes, removed (spans of bytes), kept (the other bytes)."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.hash(text).alias("version"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sections = shared_suffixes(docs.mapInArrow(_sections(length), _SUFFIX), 5 * size // length).checkpoint()
    varied = sections.where("varied")
    strings = varied.agg(F.sum("strings")).first()[0] or 0
    singles = _with_sections(docs, varied, everything=False).mapInArrow(_strings(length), _SUFFIX)
    found = sections.where("repeated").unionByName(shared_suffixes(singles, strings).where("repeated AND strings > 0")).checkpoint()

    cut = _with_sections(docs, found, everything=True)
    parts = _cut_out(length)("text", "sections")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    some = cut.where("sections IS NOT NULL").select("doc_id", n_bytes, parts.alias("parts")).select("doc_id", "n_bytes", "parts.removed", "parts.kept")
    none = cut.where("sections IS NULL").select(
        "doc_id", n_bytes, F.array().cast("array<struct<start: bigint, stop: bigint>>").alias("removed"), F.col("text").cast("binary").alias("kept"))
    return some.unionByName(none)
