"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, digest string"


def documents(spark, texts, sources=None):
    """Documents numbered from zero; the last two columns clash with names used inside the operators."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, None, s, None, 7, "x") for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed: int, n: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdefghij", k=6)) for _ in range(n)]
