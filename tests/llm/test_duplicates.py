"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.components import smallest_linked
from salesmart.llm.embedding_dedup import near_vectors
from salesmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, half_of_ids
from salesmart.llm.fuse_filter import FuseFilter, build_fuse_filter
from salesmart.llm.key_filter import rows_with, rows_without
from salesmart.llm.shingle_join import Similarity, drop_near_duplicates, near_duplicates

from .documents import documents, words


def groups_of(links, nodes):
    """The smallest node each can reach."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 20_000])
def test_fuse_filter_finds_all_its_digests_and_few_others(size):
    random = np.random.default_rng(size)
    digests = random.integers(0, 2**63, size, dtype=np.uint64)
    filter_ = FuseFilter.from_bytes(build_fuse_filter(np.append(digests, digests)).to_bytes())
    assert filter_.holds(digests).all()
    assert filter_.holds(random.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_rows_are_picked_by_key_without_losing_any(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 != 0, F.col("id") % 500).alias("key"), "id")
    keys = spark.range(0, 1000, 3).select(F.col("id").alias("key"))
    picked, left = rows_with(rows, keys, "key"), rows_without(rows, keys, "key")
    assert {r.id for r in picked.collect()} == {i for i in range(3000) if i % 7 and i % 500 % 3 == 0}
    assert picked.count() + left.count() == 3000


def test_components_match_a_plain_search(spark):
    random = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in random.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 460)]
    got = {r.node: r.group for r in smallest_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: g for n, g in groups_of(links, nodes | {n for link in links for n in link}).items() if n in nodes}


ODD_TEXTS = ["a b", "ab", " a\tb\n", "a b", None, "", "  ", "é" * 3, "x" * 300_000, "x " * 300_000, "other"] + ["copy of it"] * 40


@pytest.mark.parametrize("in_snapshot", [half_of_ids, lambda: F.lit(True), lambda: F.lit(None).cast("boolean")])
def test_exact_duplicates_match_brute_force(spark, in_snapshot):
    by_text = {}
    for i, text in enumerate(ODD_TEXTS):
        by_text.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    want = set()
    for text, ids in by_text.items():
        keep = min(ids, key=lambda i: (-len(ODD_TEXTS[i] or ""), i))
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_duplicates(documents(spark, ODD_TEXTS), in_snapshot()).collect()} == want


def test_one_of_equal_texts_stays_with_all_its_columns(spark):
    docs = documents(spark, ODD_TEXTS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 7, 9, 10, 11]
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def _near_texts():
    base = words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), None, "", "one two", "one  two", "one two three", "\n"]
    for i in range(60):  # copies with up to a fifth of the words changed
        own, other = list(base), words(100 + i, 24)
        for k in range(i % 24):
            own[(k * 5 + i) % 120] = other[k]
        texts.append(" ".join(own))
    passage = words(2, 30)  # a passage that many documents share
    texts += [" ".join(words(200 + i, 50) + passage) for i in range(40)]
    texts += [" ".join(words(300, 9 + i)) for i in range(4)]
    return texts + [" ".join(words(400, 20_000)), " ".join(words(400, 20_000)[40:])]


@pytest.mark.parametrize("similar", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)])
def test_near_duplicates_match_brute_force(spark, similar):
    texts, k = _near_texts(), similar.words
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + k]) for i in range(max(1, len(own) - k + 1))} if own else set())
    links = [
        (a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
        and 100 * len(sets[a] & sets[b]) >= similar.percent * len(sets[a] | sets[b])
    ]
    want = groups_of(links, range(len(texts)))
    got = near_duplicates(documents(spark, texts), similar).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_short_texts_link_only_from_the_size_that_allows_it(spark):
    """Of 3-word shingles, 9 against 10 are nine tenths, and 8 against 9 are less."""
    own = words(500, 12)
    texts = [" ".join(own[:n]) for n in (12, 11, 10)] + [" ".join(own[:10]).upper()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), Similarity(3, 90)).collect()} == {
        0: (10, 0), 1: (9, 0), 2: (8, 2), 3: (8, 2)
    }


def test_one_of_near_duplicates_stays(spark):
    docs = documents(spark, [" ".join(words(1, 60)), " ".join(words(1, 61)), "something else", None, None])
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 2, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    centre = random.normal(size=16)
    vectors = [*random.normal(size=(80, 16)), *(centre + 0.05 * random.normal(size=(60, 16))), centre, centre, centre * 3]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, [None] * 16, 0), (n + 4, rows[90][1], None), (n + 5, [], 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(n) for b in range(a) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    group = groups_of(links, range(len(rows)))
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert got == {i: (degree[i], group[i], group[i] == i) for i in range(len(rows))}
    assert near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_several_lengths(spark):
    random = np.random.default_rng(6)
    rows = [(i, (np.ones(size) + 0.01 * random.normal(size=size)).tolist(), 0) for i, size in enumerate([16] * 6 + [7] * 5 + [1])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {**{i: (5, 0) for i in range(6)}, **{i: (4, 6) for i in range(6, 11)}, 11: (0, 11)}
