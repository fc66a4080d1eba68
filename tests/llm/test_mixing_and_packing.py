"""Source targets, mixing and packing."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.sequence_packing import LENGTHS, pack, pack_documents, sequence_cost
from salesmart.llm.source_mix import mix_sources, mixed_documents

from .documents import documents, words


def _targets(sizes):
    """Share out by weight again and again, capping sources at three times their size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        rest = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 3 * sizes[s]]
        if not above:
            return {**capped, **share}
        capped.update({s: 3 * sizes[s] for s in above})


def test_mix_reaches_its_targets(spark):
    # A hot source, a tiny one that stops at three times its size, a null one and one without words.
    sources = ["b"] * 60 + ["a"] * 9 + ["c"] * 2 + [None] * 12 + ["empty"] * 2 + ["é"] * 5
    texts = [" ".join(words(i, 5 + i % 17)) for i in range(len(sources))]
    texts[83] = texts[84] = None
    texts[83 - 1] = "nul l x"
    docs = documents(spark, texts, sources)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    rows = mix_sources(docs).collect()
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = _targets(size)
    for r in rows:
        assert r.source_size == size[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 1 for s in want) and taken["c"] == 3 * size["c"]
    assert sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'c'").count() == 6
    assert mix_sources(docs.limit(0)).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(1, LENGTHS[-1]), max_size=300))
def test_bins_hold_their_contents_without_overlap(sizes):
    sizes.sort(reverse=True)
    bins = defaultdict(list)
    for size, (number, length, offset) in zip(sizes, pack(sizes)):
        bins[number, length].append((offset, size))
    assert sum(map(len, bins.values())) == len(sizes) and len({n for n, _ in bins}) == len(bins)
    for (_, length), own in bins.items():
        end = 0
        for offset, size in sorted(own):
            assert offset == end
            end += size
        assert length == min(n for n in LENGTHS if n >= end)


def test_lengths_are_chosen_together():
    """Mixed sizes cost less than with any single length, and every length is opened where it pays."""
    draw = random.Random(3)
    few = [3000, 1500, 700, 400]
    assert {length for _, length, _ in pack(few, cost=lambda n: n)} == {4096, 2048} and pack([900])[0][1] == 1024 and pack([300])[0][1] == 512
    for sizes in ([draw.choice([480, 500, 1000, 1020, 1900, 2040, 3900]) for _ in range(500)], [draw.randrange(1, 4097) for _ in range(80)]):
        for cost in (sequence_cost, lambda n: n * n + 200_000):
            def total(lengths):
                return sum(cost(length) for length in dict((b, length) for b, length, _ in pack(sizes, lengths, cost)).values())

            assert total(LENGTHS) < total(LENGTHS[-1:])
    squares = [draw.choice([500, 1000, 2000, 4000]) for _ in range(100)]
    assert {length for _, length, _ in pack(squares, cost=lambda n: n * n)} == set(LENGTHS)


def test_every_word_is_packed_once(spark):
    sizes = [(1, 10_000), (2, 4096), (3, 4097), (4, 0), (5, None), (6, 1), (6, 1), *((i, i % 900) for i in range(10, 400))]
    rows = pack_documents(spark.createDataFrame(sizes, "doc_id long, size long")).collect()
    packed = defaultdict(int)
    for r in rows:
        packed[r.doc_id] += r.length
        assert (r.bin_id is None) == (r.length == 0)
    assert packed == {**{i: s or 0 for i, s in sizes}, 6: 2}
    assert sum(r.length for r in rows) > 0.97 * sum(dict((r.bin_id, r.bin_length) for r in rows if r.length).values())
    assert pack_documents(spark.createDataFrame([], "doc_id long, size long")).count() == 0


def test_mixing_needs_no_settings():
    """A session that names no checkpoint folder, in a process of its own."""
    code = (
        "from pyspark.sql import SparkSession\n"
        "from salesmart.llm.source_mix import mix_sources\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print(mix_sources(spark.createDataFrame([(1, 'a b', 's')], 'doc_id long, text string, source string')).first().taken)"
    )
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout.split()[-1] == "2"
