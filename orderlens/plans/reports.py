"""Report jobs over the stored tables: analytics, stock and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import analytics
from orderlens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category at current prices, largest first."""
    return analytics.sales_by_category(_t(spark, root, "order_items"), _t(spark, root, "products"))


def top_selling_products_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` product names with the most units sold."""
    return analytics.top_selling_products(_t(spark, root, "order_items"), _t(spark, root, "products"), k)


def pending_orders_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of open orders (Pending or Order Received)."""
    return analytics.pending_orders_count(_t(spark, root, "shop_orders"))


def order_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order's value at current catalogue prices."""
    return analytics.order_totals(_t(spark, root, "order_items"), _t(spark, root, "products"))


def category_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of all revenue."""
    return analytics.category_share(_t(spark, root, "order_items"), _t(spark, root, "products"))


def analytics_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The analytics page document: category revenue and best sellers."""
    return analytics.analytics_summary(_t(spark, root, "order_items"), _t(spark, root, "products"))


def dashboard_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The start page document: low-stock list and open-order count."""
    return analytics.dashboard_summary(_t(spark, root, "products"), _t(spark, root, "shop_orders"))


def dashboard_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Start-page alert rows."""
    return analytics.dashboard_alerts(_t(spark, root, "products"), _t(spark, root, "shop_orders"))


def low_stock_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their reorder level."""
    return analytics.low_stock_items(_t(spark, root, "products"))


def flag_low_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its low-stock flag."""
    return analytics.flag_low_stock(_t(spark, root, "products"))


def inventory_value_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand and its value per category."""
    return analytics.inventory_value_by_category(_t(spark, root, "products"))


def product_rank_in_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by units sold within their category."""
    return analytics.product_rank_in_category(_t(spark, root, "order_items"), _t(spark, root, "products"))


def last_sku_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest product and SKU per category, with the next SKU number."""
    return analytics.last_sku_per_category(_t(spark, root, "products"))


def abc_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Products classed by how much of all revenue they bring, to decide which stock to watch."""
    return analytics.abc_classes(_t(spark, root, "order_items"), _t(spark, root, "products"))
