"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from emporia.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def whitened(spark, vectors):
    df = spark.createDataFrame([(k, v, "extra") for k, v in enumerate(vectors)], SCHEMA).repartition(3)
    cells = whitening.on_grid(df)
    return whitening.whiten(cells, whitening.fit_whitening(cells)).toPandas()


def expected(vectors):
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    value, axes = np.linalg.eigh(centred.T @ centred / n)
    value, axes = value[::-1], axes[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(1), ((n * x - sums) / n) @ axes, value


@pytest.mark.parametrize("size,rank", [(20, 20), (24, 5), (3, 3)])
def test_components_equal_a_full_decomposition(spark, size, rank):
    rng = np.random.default_rng(size)
    vectors = (np.round(rng.normal(size=(300, rank)) * np.arange(1, rank + 1)) @ np.eye(rank, size)).tolist()
    vectors += [vectors[0]] * 200
    out = whitened(spark, vectors)
    n, deviation, projected, value = expected(vectors)
    count = min(rank, 16)
    assert len(out) == len(vectors) * count and set(out.n) == {n}
    assert out.identity_error.max() < 1e-9
    for component, own in out.groupby("component"):
        own = own.sort_values("vec_id")
        assert (own.deviation.to_numpy() == deviation).all()
        assert np.allclose(own.explained, value[component - 1] / value.sum())
        want = projected[:, component - 1] / np.sqrt(value[component - 1])
        got = own.whitened.to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-8


def test_equal_deviations_in_several_directions_are_all_found(spark):
    corners = [[a, b, c, d] for a in (0, 1) for b in (0, 1) for c in (0, 1) for d in (0, 1)]
    out = whitened(spark, np.array(corners, float).tolist())
    assert set(out.component) == {1, 2, 3, 4} and out.identity_error.max() < 1e-9


def test_odd_vectors_are_left_out(spark):
    good = np.random.default_rng(3).normal(size=(30, 4)).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0], [float("inf"), 0.0, 0.0, 0.0],
           [1.0, 2.0], [1e300, 0.0, 0.0, 0.0]]
    out = whitened(spark, good + odd)
    assert set(out.vec_id) == set(range(30)) and len(out) == 120


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [None]])
def test_nothing_to_whiten(spark, vectors):
    assert len(whitened(spark, vectors)) == 0


def test_long_vectors_stop_when_the_components_stand_still(spark):
    rng = np.random.default_rng(8)
    scale = np.append(np.linspace(900, 100, 16), np.linspace(3, 1, 84))
    vectors = (rng.normal(size=(400, 100)) * scale).tolist()
    out = whitened(spark, vectors)
    _, _, projected, value = expected(vectors)
    own = out[out.component == 16].sort_values("vec_id").whitened.to_numpy()
    want = projected[:, 15] / np.sqrt(value[15])
    assert np.abs(own * np.sign(own @ want) - want).max() < 1e-6
