"""The best items of each user are those of scoring all pairs, though few pairs are scored."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.operators.top_scores import best_items


@pytest.mark.parametrize("items", [2, 60])
def test_best_items_equal_those_of_all_pairs(spark, items):
    random = np.random.default_rng(5)
    u = random.normal(size=(40, 4)).astype("float32")
    v = (random.normal(size=(items, 4)) * random.uniform(0.1, 3, size=(items, 1))).astype("float32")
    v[: items // 2, 0] = -abs(v[: items // 2, 0]) - 3  # the longest items suit no user of the next line
    u[:10] = [2, 0, 0, 0]
    u[10] = 0
    schema = "id int, features array<float>"
    found = best_items(spark.createDataFrame(list(enumerate(u.tolist())), schema), spark.createDataFrame(list(enumerate(v.tolist())), schema), k=3, block=8)
    scores = {}
    for r in found.orderBy("user", "rank").collect():
        scores.setdefault(r.user, []).append(r.score)
        assert r.score == pytest.approx(float(u[r.user].astype(float) @ v[r.item].astype(float)))
    expected = -np.sort(-(u.astype(float) @ v.T.astype(float)), axis=1)[:, :3]
    assert scores == {user: pytest.approx(best.tolist()) for user, best in enumerate(expected)}
