"""Market-basket analysis: products bought together in the same order.

A basket is the set of distinct product ids on an order's lines. Pairs are
counted directly; larger sets are mined with Spark's parallel FP-Growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import materialize


def basket_lines(order_items: DataFrame) -> DataFrame:
    """order_id and product_id, once for each product of an order (deleted products included)."""
    return (order_items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
            .select("order_id", "product_id").distinct())


def baskets(lines: DataFrame) -> DataFrame:
    """order_id, items: the sorted product ids of each order."""
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))


def frequent_itemsets(order_items: DataFrame, min_support: float) -> DataFrame:
    """Every product set contained in at least ``min_support`` x N baskets, with its count."""
    b = materialize(baskets(basket_lines(order_items)))
    n = b.count()
    if n == 0:
        return b.select(F.col("items").cast("array<bigint>"), F.lit(0).alias("size"),
                        F.lit(0).cast("bigint").alias("freq")).limit(0)
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    # FP-Growth keeps itemsets with freq >= ceil(minSupport * N); half a basket below the
    # wanted count keeps the threshold exact despite floating point.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    # The itemsets are mined lazily from the baskets; write them once so every later use reads them.
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint")))
    return sets.select("items", F.size("items").alias("size"), "freq")


def frequently_bought_together(order_items: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` baskets, with each one's support.

    A product in fewer baskets cannot be part of such a pair, so it is left out before pairs are made.
    """
    lines = basket_lines(order_items)
    support = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_orders)
    kept = baskets(lines.join(support, "product_id", "left_semi"))
    pairs = (kept.select("items", F.posexplode("items").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return (pairs.join(support.select(F.col("product_id").alias("product_a"), F.col("support").alias("support_a")), "product_a")
            .join(support.select(F.col("product_id").alias("product_b"), F.col("support").alias("support_b")), "product_b")
            .select("product_a", "product_b", "orders", "support_a", "support_b"))


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
s AS (SELECT product_id, COUNT(*) AS sup FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT p.product_a, p.product_b, p.orders, sa.sup AS support_a, sb.sup AS support_b
FROM p JOIN s sa ON p.product_a = sa.product_id JOIN s sb ON p.product_b = sb.product_id
"""
