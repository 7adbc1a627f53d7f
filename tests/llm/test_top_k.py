"""Top-k inner products against all products, on invented vectors."""

import math
import random
import re

import numpy as np
import pytest

from orderlens.llm import top_k
from orderlens.llm.top_k import nearest_by_product


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i * 5, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.31, 0.9]) for _ in range(8)]) for i in range(300)]
    rows += [(5000 + i, rows[10][1]) for i in range(60)]  # repeated vectors tie
    odd = [(7000, None), (7050, [0.1, None] * 4), (7100, [float("nan")] * 8), (7150, [math.inf] + [0.0] * 7), (None, [0.5] * 8)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, part int").repartition(3)
    got = {}
    for r in nearest_by_product(table).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array([i for i, _ in rows])
    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(int)
    expected = {}
    for i in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[i]
        best = [k for k in np.lexsort((ids, -score)) if k != i][:5]
        expected[int(ids[i])] = [(n + 1, int(ids[k]), int(score[k])) for n, k in enumerate(best)]
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5]), (50, [0.25, -1.0])], "vec_id long, embedding array<double>")
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_by_product(few).collect()} == {(0, 1, 50, -16384), (50, 1, 0, -16384)}
    assert nearest_by_product(few.limit(0)).collect() == []
    empty = spark.createDataFrame([(0, []), (50, []), (3, [])], "vec_id long, embedding array<double>")
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_by_product(empty).collect()} == {
        (0, 1, 3, 0), (0, 2, 50, 0), (50, 1, 0, 0), (50, 2, 3, 0)}


def from_slices(number):
    """Whole numbers of the rows of one sliced number (digits x words)."""
    bits = np.unpackbits(number.view(np.uint8), axis=-1, bitorder="little").astype(np.int64)
    return (bits << np.arange(len(number))[:, None]).sum(axis=0)


@pytest.mark.parametrize("attributes", [1, 4, 7, 64])
def test_a_query_adds_each_group_of_attributes_once_a_digit(monkeypatch, attributes):
    rng = np.random.default_rng(attributes)
    values, added = rng.integers(0, 37, (130, attributes)), []
    sums = top_k.subset_sums(top_k.to_slices(values, 6))
    add = top_k.add_slices
    monkeypatch.setattr(top_k, "add_slices", lambda a, b: added.append(a[0].size // a.shape[-1]) or add(a, b))
    for weights in (rng.integers(-150, 151, attributes), np.zeros(attributes, np.int64), np.full(attributes, -128), np.full(attributes, 255)):
        added.clear()
        score = from_slices(top_k.weighted_sum(sums, weights))[:130] - values @ weights
        assert len(set(score)) == 1, "scores may differ from the products by one constant only"
        digits = int(np.abs(weights).max()).bit_length() + 1
        assert sum(added) <= (-(-attributes // top_k.TOGETHER) + 1) * digits


def test_large_blocks_are_paired_with_one_query_group_at_a_time(spark, capsys):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(200)], "vec_id long, embedding array<double>")
    nearest_by_product(vectors).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert re.search(":.*Generate explode", plan), "queries must be the left side of the join"
