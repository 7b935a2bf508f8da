"""Singular values and whitened components against NumPy's decompositions."""

import math

import numpy as np
import pytest

from kahu.llm.singular import bidiagonal, singular_vectors, squared_values
from kahu.llm.whitening import Mean, whiten

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"


def matrices():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    yield "random", rng.normal(size=(40, 12))
    yield "graded", rng.normal(size=(40, 12)) * np.geomspace(1, 1e-6, 12)
    yield "equal values", np.diag([3.0, 3, 3, 2, 2, 1, 1, 1, 1, 1, 1, 1]) @ turned
    yield "constant and repeated columns", rng.normal(size=(40, 12)) @ np.diag([1.0] * 5 + [0.0] * 7) @ turned
    yield "one row", rng.normal(size=(1, 12))
    yield "small whole numbers", rng.integers(-1, 2, (20, 12)).astype(float)
    yield "zeros", np.zeros((12, 12))


@pytest.mark.parametrize("name, rows", list(matrices()), ids=lambda x: x if isinstance(x, str) else "")
def test_singular_vectors(name, rows):
    r = np.linalg.qr(np.vstack([rows, np.zeros((12, 12))]), mode="r")
    values, vectors = singular_vectors(r, 12)
    expected = np.linalg.svd(rows, compute_uv=False) ** 2
    assert len(values) == (expected > 1e-20 * max(expected.max(), 1)).sum()
    assert np.allclose(values, expected[: len(values)], rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.allclose(rows.T @ (rows @ vectors.T), vectors.T * values, atol=1e-9 * max(expected.max(), 1))


def test_small_values_are_accurate():
    # Products of the entries give the determinant exactly, so the smallest value can be checked.
    a, b = np.geomspace(1, 1e-9, 10), np.full(9, 1e-3)
    values = squared_values(a * a, b * b)
    assert math.isclose(np.prod(values), np.prod(a * a), rel_tol=1e-10)
    assert np.allclose(np.abs(bidiagonal(np.diag(a) + np.diag(b, 1))[0]), a)


def fitted(rows):
    """Deviations, absolute component values and shares by plain means."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in rows])
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    e, q = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-e)[:8]
    return ((n * x - total) ** 2).sum(axis=1), np.abs(centred @ q[:, order] / np.sqrt(e[order])), e[order] / e.sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 10)) * np.arange(1, 11)).tolist()
    rows[7] = rows[8]
    odd = [None, [], [1.0] * 9, [1.0] * 9 + [None], [math.nan] * 10, [math.inf] + [0.0] * 9, [1e30] + [0.0] * 9]
    table = spark.createDataFrame([(i % 299, v, 0) for i, v in enumerate(rows)] + [(1000 + i, v, None) for i, v in enumerate(odd)], EMBEDDINGS)
    found = whiten(table.repartition(40)).toPandas()
    deviations, whitened, shares = fitted(rows)
    assert len(found) == 8 * 300 and set(found["n"]) == {300}
    assert found["identity_error"].max() < 1e-10
    for k in range(8):
        own = found[found["component"] == k + 1].assign(size=lambda f: f["whitened"].abs()).sort_values(["vec_id", "deviation"])
        order = np.lexsort([deviations, np.arange(300) % 299])
        assert [int(d) for d in own["deviation"]] == deviations[order].tolist()
        assert np.allclose(own["size"], whitened[order, k], atol=1e-8)
        assert np.allclose(own["explained"], shares[k])


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, 0)], [(1, [0.5, 0.25], 0)], [(i, [0.5, 0.25], 0) for i in range(5)]):
        assert whiten(spark.createDataFrame(rows, EMBEDDINGS)).count() == 0
    clashing = spark.createDataFrame([(1, [0.5], "a"), (2, [0.75], "b")], "vec_id bigint, embedding array<float>, VEC_ID string")
    assert sorted(r.whitened for r in whiten(clashing).collect()) == [-1.0, 1.0]


def test_deviations_stay_exact_beyond_64_bits():
    x, n = np.array([[1 << 51, -5], [3, 1 << 50]]), 3_000_000_019
    sums = [12_345_678_901_234_567, -987_654_321]
    expected = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    assert Mean(n, sums).deviations(x) == expected
