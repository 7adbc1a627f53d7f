"""Estimates, samples, basket analysis and request-log analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, baskets, retries
from orderlens.sources.tables import read_table


def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx.approx_distinct_customers_by_month(read_table(spark, root, "shop_orders"))


def approx_order_total_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-total percentiles per status."""
    return approx.approx_order_total_quantiles(read_table(spark, root, "shop_orders"))


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return approx.approx_top_products(read_table(spark, root, "order_items"))


def audit_sample_orders_job(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of orders for manual audit."""
    return approx.sample_orders(read_table(spark, root, "shop_orders"), fraction, seed)


def frequently_bought_together_job(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders."""
    return baskets.frequently_bought_together(read_table(spark, root, "order_items"), min_orders)


def frequent_itemsets_job(spark: SparkSession, root: str, min_support: float = 0.002) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of all orders."""
    return baskets.frequent_itemsets(read_table(spark, root, "order_items"), min_support)


def repeated_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Client retries in the request log."""
    return retries.repeated_requests(read_table(spark, root, "change_requests"))
