"""Vector links against all pairs of small made-up tables."""

from collections import Counter

import numpy as np
import pytest

from savings_engine.llm import embeddings
from savings_engine.llm.embeddings import hashing_plan, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, node string"


def made_up(groups, size, spread, seed):
    """Vectors around random centres, ``size`` for each, with two labels."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, 24))
    found = np.repeat(centres, size, axis=0) + rng.standard_normal((groups * size, 24)) * spread
    return [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(found)]


def all_pairs(rows, cosine):
    """Links and smallest reachable id of every row, by comparing all pairs."""
    ids = [i for i, _, _ in rows]
    matrix = np.array([v for _, v, _ in rows], np.float64)
    labels = np.array([label for _, _, label in rows])
    norms = np.linalg.norm(matrix, axis=1)
    near = (matrix @ matrix.T / np.outer(norms, norms) >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    reach = np.array(ids)
    while True:
        least = np.array([reach[row].min() for row in near])
        if (least == reach).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), reach)}
        reach = least


@pytest.mark.parametrize("tile", [1024, 8])
def test_equals_all_pairs(spark, monkeypatch, tile):
    """Also when buckets are crowded and compared in tiles."""
    monkeypatch.setattr(embeddings, "TILE_VECTORS", tile)
    rows = made_up(12, 20, 0.1, seed=1)
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = similar_vectors(frame, recall=0.999999)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == all_pairs(rows, 0.93)


def test_recall_of_many_buckets(spark, monkeypatch):
    """With small buckets most links are still found, and none is made up."""
    monkeypatch.setattr(embeddings, "BUCKET_VECTORS", 8)
    rows = made_up(150, 6, 0.12, seed=2)
    found = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()}
    true = {i: n for i, (n, _) in all_pairs(rows, 0.93).items()}
    assert all(found[i] <= true[i] for i in true)
    assert sum(found.values()) >= 0.95 * sum(true.values())


def test_odd_vectors(spark):
    one = [1.0, 2.0]
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(i + 10, v, 1) for i, v in enumerate(odd)]
    rows += [(20, one, None), (21, one, None), (22, one, 1), (23, one, 1), (23, one, 1), (24, [1.0, 2.0, 0.0], 1), (None, one, 2)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = Counter((r.vec_id, r.n_links, r.component_id) for r in similar_vectors(frame).collect())
    alone = [i for i, _, _ in rows if i is not None and i not in (22, 23)]
    assert found == Counter([(None, 0, None), (22, 2, 22), (23, 2, 22), (23, 2, 22)] + [(i, 0, i) for i in alone])
    assert similar_vectors(frame.limit(0)).count() == 0


def test_hashing_plan_follows_size():
    small, large = hashing_plan(1000, 0.93, 0.98), hashing_plan(10**9, 0.93, 0.98)
    assert small[0] < large[0] and small[1] < large[1] < 200
