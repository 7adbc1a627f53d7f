"""Whitened components against numpy's own decomposition, on vectors made up for the test."""

import math

import numpy as np
import pytest

from orderlens.llm.whitening import rank_one_update, secular_roots, whiten

VECTORS = "vec_id long, embedding array<double>, n long, x int, part int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in rows], VECTORS).repartition(5)


def whole(vectors):
    return np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000


def test_roots_lie_between_the_poles_and_solve_the_equation():
    rng = np.random.default_rng(1)
    for _ in range(200):
        k = rng.integers(1, 20)
        poles = np.sort(rng.choice([1e-3, 1.0, 1e4]) * np.cumsum(rng.random(k) ** 6 + 1e-9))
        weights, rho = rng.random(k) ** 8 + 1e-12, rng.random() * 10
        left = secular_roots(poles, weights, rho)
        roots = poles - np.diag(left)
        assert (np.diag(left) < 0).all() and (roots[:-1] <= poles[1:]).all()
        total, size = 1 + rho * (weights / left).sum(1), 1 + rho * np.abs(weights / left).sum(1)
        assert (np.abs(total) <= 1e-10 * size).all()


def test_updates_keep_the_spectrum_of_growing_matrices():
    rng = np.random.default_rng(2)
    for width in (1, 2, 7, 24):
        full, values, vectors = np.zeros((width, width)), np.zeros(width), np.eye(width)
        for _ in range(80):
            step = rng.normal(size=width) * rng.choice([0, 1e-6, 1, 100], size=width)
            if rng.random() < 0.2:
                step = vectors[:, 0] * 3  # along a known direction, which leaves all others as they are
            full += 0.7 * np.outer(step, step)
            values, vectors = rank_one_update(values, vectors, 0.7, step.copy())
            assert np.abs(vectors.T @ vectors - np.eye(width)).max() < 1e-11
            assert np.abs(vectors * values @ vectors.T - full).max() <= 1e-11 * max(1, np.abs(full).max())


@pytest.mark.parametrize("width, count", [(12, 300), (30, 25)])
def test_components_equal_a_plain_decomposition(spark, width, count):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) / 4 + 3).tolist()
    rows = list(enumerate(vectors)) + [(1000 + i, vectors[7]) for i in range(200)]
    odd = [(2000, None), (2001, [None] + [0.5] * (width - 1)), (2002, [math.nan] * width), (2003, [math.inf] * width)]
    got = whiten(table(spark, rows + odd + [(None, vectors[3])])).collect()
    fit = np.unique(whole(vectors), axis=0)
    n, sums = len(fit), fit.sum(0)
    away = (n * fit - sums) / n
    values, ways = np.linalg.eigh(away.T @ away / n)
    values, ways = values[::-1][:16], ways[:, ::-1][:, :16]
    assert {r.vec_id for r in got} == {i for i, _ in rows} | {None}
    assert len(got) == (len(rows) + 1) * min(16, width)
    assert max(r.identity_error for r in got) < 1e-9 and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        x = n * whole(vectors[3 if r.vec_id is None else 7 if r.vec_id >= 1000 else r.vec_id]) - sums
        expected = x / n @ ways[:, r.component - 1] / math.sqrt(values[r.component - 1])
        assert int(r.deviation) == int((x * x).sum())
        assert r.explained == pytest.approx(values[r.component - 1] / (away * away).sum() * n, rel=1e-9)
        if abs(expected) > 1e-6:
            signs.setdefault(r.component, round(r.whitened / expected))
        assert r.whitened == pytest.approx(expected * signs.get(r.component, 1), abs=1e-7)


def test_few_vectors(spark):
    assert whiten(table(spark, [])).collect() == []
    assert whiten(table(spark, [(1, None)])).collect() == whiten(table(spark, [(1, []), (2, [])])).collect() == []
    assert whiten(table(spark, [(i, [0.5, 0.25]) for i in range(5)])).collect() == []
    got = {(r.vec_id, r.component, r.explained, abs(r.whitened)) for r in whiten(table(spark, [(1, [1.0, 0.5]), (2, [0.0]), (2, [0.0, 0.0])])).collect()}
    assert got == {(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)}
