"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best fit: every bin starts with the longest document that is
left, and takes the one that leaves least room again and again.  This is tried
at each permitted length, and the length opened is the one that costs least
per word for what it would hold, so all lengths compete for the documents
still to be placed.  A bin shrinks to the shortest permitted length that holds
its contents.  A document longer than the longest length is cut into pieces,
all but the last of that length.

Pieces are dealt by a hash into groups of about PIECES_A_GROUP, and each group
is packed by itself in one task, so memory is bounded and nothing is shared
between tasks.  A group leaves at most a few bins half full, out of thousands.

A document without words gets one row with no bin.  Repeated rows are packed
as often as they occur; ties are settled by id, so reruns agree.  An empty
table gives none.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
PIECES_A_GROUP = 20_000
PACKED = "doc_id long, piece int, start long, length int, bin_id long, bin_length int, offset int"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed part per sequence."""
    return length * (1 + length / 32_768) + 256


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, int, int]]:
    """(bin, its length, offset) for each of ``sizes``, which must be at least one and fit the longest length."""
    lengths = sorted(lengths)
    waiting: dict[int, list[int]] = {}
    for place in range(len(sizes) - 1, -1, -1):
        waiting.setdefault(sizes[place], []).append(place)
    present = sum(1 << size for size in waiting)  # bit n is set while a piece of n words waits

    def contents(length: int) -> list[tuple[int, int]]:
        """(size, pieces) that a bin of this length would hold."""
        held, room, largest = [], length, length
        while size := max(0, (present & ((2 << min(room, largest)) - 1)).bit_length() - 1):
            held.append((size, min(len(waiting[size]), room // size)))
            room -= size * held[-1][1]
            largest = size - 1
        return held

    placed: list[tuple[int, int, int]] = [(0, 0, 0)] * len(sizes)
    number = 0
    while present:
        options = []
        for length in lengths:
            if length >= present.bit_length() - 1:
                held = contents(length)
                words = sum(size * pieces for size, pieces in held)
                final = next(n for n in lengths if n >= words)
                options.append((cost(final) / words, final, held))
        _, final, held = min(options)
        offset = 0
        for size, pieces in held:
            for _ in range(pieces):
                placed[waiting[size].pop()] = (number, final, offset)
                offset += size
            if not waiting[size]:
                present ^= 1 << size
        number += 1
    return placed


def pack_documents(sizes: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack (doc_id, size): doc_id, piece, start (in the document), length, bin_id, bin_length, offset (in the bin)."""
    longest = max(lengths)
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    pieces = sizes.select(
        F.col("doc_id").cast("long"), size.alias("size"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((size - 1) / longest)).cast("int"))).alias("piece"),
    ).select("doc_id", "piece", F.least(F.col("size") - F.col("piece") * longest, F.lit(longest)).cast("int").alias("length"))
    total = sizes.agg(F.sum(F.greatest(F.lit(1), F.ceil(size / longest)))).first()[0] or 0
    groups = int(total) // PIECES_A_GROUP + 1

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        length = table.column("length").to_numpy()
        filled = int((length > 0).sum())
        bins = np.array(pack(length[:filled].tolist(), lengths), np.int64).reshape(-1, 3)
        none = pa.nulls(len(table) - filled, pa.int64())
        number, size, offset = (pa.concat_arrays([pa.array(bins[:, k]), none]) for k in range(3))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "piece": table.column("piece"),
                "start": pa.array(table.column("piece").to_numpy().astype(np.int64) * longest),
                "length": table.column("length"),
                "bin_id": pa.array(number.to_pandas() * groups + key[0].as_py(), pa.int64(), from_pandas=True) if filled else number,
                "bin_length": size.cast(pa.int32()),
                "offset": offset.cast(pa.int32()),
            }
        )

    # A random-looking but repeatable place: equal rows may meet in one group, which stays small all the same.
    place = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).cast("int")
    return pieces.withColumn("group", place).groupBy("group").applyInArrow(pack_group, PACKED)
