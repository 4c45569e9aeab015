"""Whitening against a plain computation in whole numbers, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ferrite.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string, id string"


def frame(spark, vectors):
    return spark.createDataFrame([(n, v, 1, "x", "i") for n, v in enumerate(vectors)], SCHEMA).repartition(3)


def expected(vectors):
    """Distinct grid vectors, and covariance, eigenvalues and axes from exact sums."""
    grid = [[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors]
    fit = sorted(set(map(tuple, grid)))
    sums = [sum(c) for c in zip(*fit)]
    far = np.array([[len(fit) * c - s for c, s in zip(v, sums)] for v in fit], float) / len(fit)
    values, axes = np.linalg.eigh(far.T @ far / len(fit))
    return grid, len(fit), sums, values[::-1], axes[:, ::-1]


def test_components_equal_a_plain_eigen_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [9, 5, 3, 1, 1, 1]).tolist()
    vectors += [vectors[0]] * 500
    odd = [None, [1.0, None, 2.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [1.0, 2.0]]
    rows = whitening.whitened_components(frame(spark, vectors + odd), components=4).collect()
    grid, count, sums, values, axes = expected(vectors)
    assert len(rows) == 4 * len(vectors) and {r.vec_id for r in rows} == set(range(len(vectors)))
    signs = {}
    for r in rows:
        far = [count * c - s for c, s in zip(grid[r.vec_id], sums)]
        assert r.n == count and r.deviation == sum(f * f for f in far)
        plain = np.array(far, float) / count @ axes[:, r.component - 1] / np.sqrt(values[r.component - 1])
        sign = signs.setdefault(r.component, 1 if plain * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * plain, abs=1e-8)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_dependent_and_constant_dimensions_give_no_component(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(-50, 50, size=(80, 2)) / 64
    vectors = np.column_stack([base, base[:, 0] + base[:, 1], np.full(80, 3.0)]).tolist()
    rows = whitening.whitened_components(frame(spark, vectors)).collect()
    assert {r.component for r in rows} == {1, 2} and rows[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whitening.whitened_components(frame(spark, vectors)).collect() == []


def test_deviations_beyond_64_bits_stay_exact(spark):
    model = whitening.Whitening(10**9, np.array([7, -5]), np.eye(2), np.ones(2), 2.0, 0.0)
    vectors = spark.createDataFrame([(1, [3000, -2000]), (2, [0, 0])], "id long, x array<long>")
    got = {r.id: int(r.deviation) for r in whitening.whiten(vectors, model, "id", "x").collect()}
    assert got == {1: (3000 * 10**9 - 7) ** 2 + (-2000 * 10**9 + 5) ** 2, 2: 74}
