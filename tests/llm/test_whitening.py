"""Whitening against exact fractions and NumPy, on random vectors."""

import math

import numpy as np
import pytest

from propgrid.llm.whitening import shared_ones, whiten

SCHEMA = "vec_id long, embedding array<float>, x long, key string, component int"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "k", 2) for i, v in enumerate(vectors)], SCHEMA)


def test_shared_ones_give_exact_products():
    values = np.random.default_rng(0).integers(0, 1 << 40, (130, 5))
    ones = shared_ones(values, 40)
    for i in range(5):
        for j in range(i, 5):
            assert sum(int(c) << w for w, c in enumerate(ones[i, j])) == sum(int(a) * int(b) for a, b in values[:, [i, j]])


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_whitening_equals_a_direct_computation(spark, scale):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * scale).astype(np.float32)
    good[7] = good[8]
    odd = [None, [1.0] * 5 + [None], [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 5, []]
    rows = whiten(_frame(spark, [v.tolist() for v in good] + odd), components=4).collect()
    assert len(rows) == 300 * 4 and {r.vec_id for r in rows} == set(range(300))

    x = [[math.floor(64 * float(v)) + 1_000_000 for v in vector] for vector in good]
    sums = [sum(column) for column in zip(*x)]
    away = np.array([[(300 * v - s) / 300 for v, s in zip(vector, sums)] for vector in x])
    values, axes = np.linalg.eigh(away.T @ away / 300)
    for r in rows:
        exact = sum((300 * v - s) ** 2 for v, s in zip(x[r.vec_id], sums))
        assert r.deviation == (exact if exact < 2 ** 63 else None) and r.n == 300 and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(away[r.vec_id] @ axes[:, -r.component]) / values[-r.component] ** 0.5,
                                                rel=1e-6, abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


def test_vectors_without_variance(spark):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for vectors in ([], [None], [[]], [[1.0, 2.0]] * 3):
        found = whiten(_frame(spark, vectors))
        assert found.columns == columns and found.count() == 0
    one_way = whiten(_frame(spark, [[float(i), 2.0 * i, 5.0] for i in range(50)]))
    assert {r.component for r in one_way.collect()} == {1}
