"""Bounded-memory estimates and reproducible sampling over orders and lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import money

QUANTILES = (0.5, 0.9, 0.99)
#: Counters of a frequent-items sketch.
TRACKED = 20_000


def approx_distinct_customers_by_month(shop_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++, relative error ``rsd``)."""
    return (shop_orders.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").cast("date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_order_total_quantiles(shop_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile total per exact status.

    Each percentile is a stored total whose rank is within ``1/accuracy`` of
    the target rank (Greenwald-Khanna summaries, merged across partitions).
    """
    q = F.percentile_approx("total", list(QUANTILES), accuracy)
    return (shop_orders.where(F.col("total").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("status", "orders", *[money(F.col("_q")[i]).alias(f"p{int(p * 100)}")
                                          for i, p in enumerate(QUANTILES)]))


def approx_top_products(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with estimated line counts, in one pass.

    Each partition keeps a frequent-items sketch of ``TRACKED`` counters, however many products there are, and the
    sketches are merged. A count is off by at most about 3.5 / ``TRACKED`` of all lines. So that no product at
    ``min_share`` is missed, those estimated at three quarters of it are listed; none under half of it is.
    """
    top = F.expr(f"approx_top_k(product_id, {math.ceil(4 / min_share)}, {TRACKED})")
    found = order_items.agg(top.alias("top"), F.count("product_id").alias("lines"))
    listed = found.select("lines", F.explode("top").alias("x")).where(F.col("x.count") >= F.col("lines") * (0.75 * min_share))
    return listed.where("x.item is not null").select(F.col("x.item").alias("product_id"), F.col("x.count").alias("est_lines"))


def sample_orders(shop_orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each order independently with probability ``fraction``.

    The decision hashes (seed, order_id), so the same order is kept on any
    cluster layout and any re-run; per status the kept count follows a
    binomial law around n * fraction.
    """
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col("order_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return shop_orders.where(u < F.lit(fraction))


APPROX_DISTINCT_EXACT_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM shop_orders WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY 1
"""
