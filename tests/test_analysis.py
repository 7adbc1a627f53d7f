"""Estimates, samples, baskets and retries: checked against exact answers or their bounds."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest

from orderlens.operators import baskets as B
from orderlens.operators import retries as RT
from orderlens.plans import analysis as P
from tests.conftest import assert_same_rows, data_root, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    from orderlens.operators.approx import APPROX_DISTINCT_EXACT_SQL
    root = f"{data_root()}/{folder}"
    got = {r.month: r.approx_customers for r in P.approx_distinct_customers_by_month_job(spark, root).collect()}
    exact = {m: v for m, v in duckdb_rows(root, APPROX_DISTINCT_EXACT_SQL)}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    root = f"{data_root()}/{folder}"
    totals = defaultdict(list)
    for status, total in duckdb_rows(root, "SELECT status, total FROM shop_orders WHERE total IS NOT NULL"):
        totals[status].append(total)
    got = P.approx_order_total_quantiles_job(spark, root).collect()
    assert {r.status for r in got} == set(totals)
    for r in got:
        values = sorted(totals[r.status])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_bounds(spark, folder):
    root = f"{data_root()}/{folder}"
    counts = dict(duckdb_rows(root, "SELECT product_id, COUNT(*) FROM order_items WHERE product_id IS NOT NULL "
                                    "GROUP BY product_id"))
    n = sum(counts.values())
    got = {r.product_id: r.est_lines for r in P.approx_top_products_job(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(c - counts[p]) <= 0.001 * n for p, c in got.items())


def test_top_products_among_more_than_the_sketch_counts(spark):
    from pyspark.sql import functions as F
    from orderlens.operators.approx import approx_top_products
    rare = spark.range(300_000).select(F.col("id").alias("product_id"))
    common = spark.range(12_000).select((-1 - F.floor(F.sqrt(F.col("id") / 1000))).cast("bigint").alias("product_id"))
    lines = rare.union(common).union(spark.range(50).select(F.lit(None).cast("bigint")))
    counts = {r.product_id: r["count"] for r in common.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in approx_top_products(lines).collect()}
    assert {p for p, c in counts.items() if c >= 3120} <= set(got) <= {p for p, c in counts.items() if c >= 1560}
    assert all(abs(c - counts[p]) <= 312 for p, c in got.items())


def test_sample_is_reproducible_and_balanced(spark, sf001):
    a = {r.order_id for r in P.audit_sample_orders_job(spark, sf001).collect()}
    b = {r.order_id for r in P.audit_sample_orders_job(spark, sf001).repartition(3).collect()}
    assert a == b
    by_status = Counter(s for s, in duckdb_rows(sf001, "SELECT status FROM shop_orders"))
    kept = Counter(r.status for r in P.audit_sample_orders_job(spark, sf001).collect())
    for status, n in by_status.items():
        assert abs(kept.get(status, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def _brute_itemsets(root, min_count):
    """Level-wise exact counting: a k-set is counted in a basket only if all its (k-1)-subsets are frequent."""
    rows = duckdb_rows(root, "SELECT DISTINCT order_id, product_id FROM order_items "
                             "WHERE product_id IS NOT NULL AND order_id IS NOT NULL")
    baskets = defaultdict(set)
    for o, p in rows:
        baskets[o].add(p)
    counts = Counter(p for b in baskets.values() for p in b)
    frequent = {frozenset([p]): c for p, c in counts.items() if c >= min_count}
    found, k = dict(frequent), 2
    while frequent:
        items = {p for s in frequent for p in s}
        counts = Counter()
        for b in baskets.values():
            usable = sorted(b & items)
            for combo in itertools.combinations(usable, k):
                if all(frozenset(sub) in frequent for sub in itertools.combinations(combo, k - 1)):
                    counts[frozenset(combo)] += 1
        frequent = {s: c for s, c in counts.items() if c >= min_count}
        found.update(frequent)
        k += 1
    return found, len(baskets)


@pytest.mark.parametrize("min_support", [0.002, 0.0005])
def test_frequent_itemsets_match_brute_force(spark, sf001, min_support):
    got = {tuple(r.items): (r.size, r.freq) for r in P.frequent_itemsets_job(spark, sf001, min_support).collect()}
    n = duckdb_rows(sf001, "SELECT COUNT(DISTINCT order_id) FROM order_items WHERE product_id IS NOT NULL "
                           "AND order_id IS NOT NULL")[0][0]
    found, _ = _brute_itemsets(sf001, math.ceil(min_support * n - 1e-9))
    expected = {tuple(sorted(s)): (len(s), c) for s, c in found.items()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    got = P.frequently_bought_together_job(spark, root, 5).collect()
    assert_same_rows(got, duckdb_rows(root, B.FREQUENTLY_BOUGHT_TOGETHER_SQL))
    many = P.frequently_bought_together_job(spark, root, 50).collect()
    assert all(r.orders >= 50 for r in many) and len(many) <= len(got)


def test_pairs_of_equal_large_orders(spark):
    lines = spark.range(300).selectExpr("id % 5 as order_id", "id div 5 as product_id")
    got = B.frequently_bought_together(lines, 5).collect()
    assert len(got) == 60 * 59 // 2 and all(tuple(r)[2:] == (5, 5, 5) and r.product_a < r.product_b for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retries_match_sql(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(P.repeated_requests_job(spark, root).collect(), duckdb_rows(root, RT.REPEATED_REQUESTS_SQL))


def test_retries_edge_cases(spark):
    t = dt.datetime(2026, 1, 1, 10, 0, 0)
    rows = [(1, t, "POST", "/orders", None), (2, t + dt.timedelta(seconds=299), "POST", "/orders", None),
            (3, t + dt.timedelta(seconds=700), "POST", "/orders", None),
            (4, t + dt.timedelta(seconds=650), "POST", "/orders", None),
            (5, t + dt.timedelta(seconds=650), "POST", "/orders", "{}"),
            (6, t + dt.timedelta(seconds=690), "POST", "/orders", None)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, method string, path string, body string")
    got = sorted(tuple(r) for r in RT.repeated_requests(df).collect())
    assert got == [(2, 1, 299), (6, 4, 40)]


def test_retries_against_brute_force(spark):
    import random
    rng = random.Random(11)
    t0 = dt.datetime(2026, 1, 1, 8, 0, 0)
    rows, seq = [], 0
    for _ in range(400):
        seq += 1
        body = rng.choice([None, '{"a":1}', '{"a":2}'])
        path = rng.choice(["/orders", "/orders/5/status"])
        ts = t0 + dt.timedelta(seconds=rng.randint(0, 3000))
        rows.append((seq, ts, "POST", path, body))
    rows.append(rows[10])  # an exact repeat of one row
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, method string, path string, body string")
    got = {r.seq: (r.original_seq, r.gap_seconds) for r in RT.repeated_requests(df).collect()}
    expected = {}
    uniq = {r[0]: r for r in rows}
    for s, ts, m, p, b in uniq.values():
        cands = [o for o in uniq.values() if o[0] < s and (o[2], o[3], o[4]) == (m, p, b)
                 and 0 <= (ts - o[1]).total_seconds() <= 300]
        if cands:
            best = max(cands, key=lambda o: o[0])
            expected[s] = (best[0], int((ts - best[1]).total_seconds()))
    assert got == expected and len(expected) > 20
