"""Lookup jobs: catalogue and order searches, and fetches of the records named
in the request log (the ids a batch of changes is about to touch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import lookup
from orderlens.sources.tables import read_table


def search_products_job(spark: SparkSession, root: str, term: str = "wool",
                        category: str = "Jackets") -> DataFrame:
    """Catalogue search by name or SKU fragment and exact category."""
    return lookup.search_products(read_table(spark, root, "products"), term, category)


def search_orders_job(spark: SparkSession, root: str, name: str = "ka", status: str = "Pending") -> DataFrame:
    """Order list filtered by customer-name fragment and exact status."""
    return lookup.search_orders(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"),
                                name, status)


def _ids(spark: SparkSession, root: str, entity: str) -> DataFrame:
    return lookup.requested_ids(read_table(spark, root, "change_requests"), entity)


def get_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Product rows for every product id named in the request log."""
    return lookup.get_products(read_table(spark, root, "products"), _ids(spark, root, "product"))


def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of every order named in the request log."""
    return lookup.order_history(read_table(spark, root, "order_logs"), _ids(spark, root, "order"))


def product_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock movements of every product named in the request log."""
    return lookup.product_history(read_table(spark, root, "product_logs"), _ids(spark, root, "product"))


def order_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """Headers with customer details of the orders named in the request log."""
    return lookup.order_headers(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"),
                                _ids(spark, root, "order"))


def order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines with current name and price of the orders named in the request log."""
    return lookup.order_lines(read_table(spark, root, "order_items"), read_table(spark, root, "products"),
                              _ids(spark, root, "order"))


def order_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Nested order documents of the orders named in the request log."""
    return lookup.order_details(read_table(spark, root, "shop_orders"), read_table(spark, root, "customers"),
                                read_table(spark, root, "order_items"), read_table(spark, root, "products"),
                                _ids(spark, root, "order"))


def missing_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Order and product ids named in the request log that have no stored row."""
    requests = read_table(spark, root, "change_requests").select("seq", "path")
    named = []
    for entity, pattern, table, key in (("order", lookup.ORDER_PATH, "shop_orders", "order_id"),
                                        ("product", lookup.PRODUCT_PATH, "products", "product_id")):
        ids = (requests.select("seq", lookup.path_id(F.col("path"), pattern).alias(key))
               .where(F.col(key).isNotNull()))
        absent = lookup.missing_keys(read_table(spark, root, table), ids, key)
        named.append(absent.groupBy(key).agg(F.count_distinct("seq").alias("requests"))
                     .select(F.lit(entity).alias("entity"), F.col(key).alias("target_id"), "requests"))
    return named[0].unionByName(named[1])


def order_edit_sheet_job(spark: SparkSession, root: str, order_id: int | None = None) -> DataFrame:
    """Edit form of one order; by default the order with the most lines."""
    items = read_table(spark, root, "order_items")
    target = lookup.busiest_order(items) if order_id is None else order_id
    return lookup.order_edit_sheet(read_table(spark, root, "products"), items, target)
