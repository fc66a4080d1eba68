"""Repeated passages against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import suffix_dedup
from salesmart.llm.suffix_dedup import multikey_order, remove_repeats

from .documents import SCHEMA, documents, words


def plain(texts, length):
    """What is left of each text, and the number of spans removed."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), int((gone[:-1] & ~gone[1:]).sum())))
    return out


def check(spark, texts, length):
    got = {r.doc_id: r for r in remove_repeats(documents(spark, texts), length).collect()}
    assert len(got) == len(texts)
    for i, (kept, spans) in enumerate(plain(texts, length)):
        assert (bytes(got[i].kept), len(got[i].removed)) == (kept, spans), i
        assert got[i].n_bytes == len((texts[i] or "").encode())


@pytest.mark.parametrize("length", [200, 16])
def test_repeats_match_a_plain_count(spark, length):
    draw = random.Random(length)
    passages = [" ".join(words(i, 50)) for i in range(4)]
    base = " ".join(words(9, 400))
    texts = [None, "", "short", base, base, base[:1500] + "!" + base[1500:], base[3:], "é" * 150, "é" * 99 + "x" + "é" * 120, "ab" * 400]
    for i in range(60):
        own = " ".join(words(100 + i, draw.randrange(120)))
        at = draw.randrange(len(own) + 1)
        passage = draw.choice(passages)
        texts.append(own[:at] + passage[draw.randrange(60) : draw.randrange(150, 350)] + own[at:])
    texts.append(passages[0] + " and once more " + passages[0])
    check(spark, texts, length)


def test_buckets_and_runs_can_be_cut_anywhere(spark, monkeypatch):
    """With tiny buckets one passage fills many of them; a long text is hashed in several runs."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 20)
    common = " ".join(words(1, 60))
    texts = [" ".join(words(i, 20)) + common + " ".join(words(-i, 5)) for i in range(2, 40)]
    start = " ".join(words(50, 37_440))
    assert len(start) < suffix_dedup.RUN_BYTES < len(start + common)
    check(spark, [*texts, start + common + " ".join(words(51, 9000)), start[200_000:]], 200)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    a, b = " ".join(words(1, 80)), " ".join(words(2, 80))
    rows = [(1, a), (1, a), (1, b), (None, b + "."), (None, "x")]
    docs = spark.createDataFrame([(i, t, None, None, None, 1, "x") for i, t in rows], SCHEMA)
    left = sorted((r.doc_id is None, bytes(r.kept)) for r in remove_repeats(docs).collect())
    assert left == [(False, b""), (False, b""), (False, b""), (True, b"."), (True, b"x")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_multikey_order_equals_a_full_sort():
    random_ = np.random.default_rng(0)
    tokens = [random_.integers(0, 50, 30_000), random_.integers(-9, 9, 30_000)]
    order = multikey_order(tokens)
    assert (np.sort(order) == np.arange(30_000)).all()
    ranked = [t[order] for t in tokens]
    expected = np.lexsort(tokens[::-1])
    assert all((r == t[expected]).all() for r, t in zip(ranked, tokens))
