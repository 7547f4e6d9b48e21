"""Whitened embeddings against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from tributary.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, vector string"


@pytest.mark.parametrize("seed", range(40))
def test_leading_eigenvalues(seed):
    random = np.random.default_rng(seed)
    size = int(random.integers(1, 24))
    turn = np.linalg.qr(random.normal(size=(size, size)))[0]
    given = random.choice([0, 1, 1, 2, 3, 1e-3, 5.5, 100], size=size).astype(float)  # many are equal
    matrix = (turn * given) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading(matrix, 10)
    wanted = np.sort(given[given > 0])[::-1][:10]
    assert values == pytest.approx(wanted, abs=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9)


def test_pivots_count_eigenvalues_above_a_shift():
    random = np.random.default_rng(3)
    for size in range(1, 12):
        matrix = random.integers(-2, 3, (size, size)).astype(float)
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)  # no single pivot is stable at first
        values = np.linalg.eigvalsh(matrix)
        for shift in (-1.3, 0.17, 2.71):
            assert whitening.above(matrix, shift) == (values > shift).sum()


def test_vectors_are_whitened(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "x", "y") for i, v in enumerate([*vectors, vectors[0], *odd])] + [(None, vectors[1], "x", "y")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), most=4).collect()
    kept = np.floor(64 * np.array([*vectors, vectors[0], vectors[1]], np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(kept), kept.sum(axis=0)
    centred = kept - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    by_place = {(r.vec_id, r.component): r for r in found}
    ids = [*range(301), None]
    for component in range(1, 5):
        wanted = centred @ axes[:, -component] / np.sqrt(values[-component])
        own = np.array([by_place[i, component].whitened for i in ids])
        assert np.allclose(own, wanted, atol=1e-8) or np.allclose(own, -wanted, atol=1e-8)
        assert by_place[0, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    deviations = ((n * kept - sums) ** 2).sum(axis=1)
    assert all(by_place[i, 1].deviation == d for i, d in zip(ids, deviations.tolist(), strict=True))


def test_tables_without_spread_have_no_components(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", "y") for i in range(5)], SCHEMA)
    assert whitening.whiten(same).collect() == []
