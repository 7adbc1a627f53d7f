"""Page rows: the report columns the inventory, orders and history pages display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import display_time, money_text
from orderlens.operators.analytics import low_stock_flag
from orderlens.operators.lookup import distinct_logs, matching_orders

# Badge class shown for each order status; any other status shows "secondary".
STATUS_CLASSES = {
    "Delivered": "success",
    "Shipped": "info",
    "Pending": "warning",
    "Order Received": "primary",
    "Cancelled": "danger",
}


def inventory_view(products: DataFrame) -> DataFrame:
    """Products with SKU, price and time texts and the low-stock flag."""
    return products.select(
        "product_id", F.coalesce("sku", F.lit("N/A")).alias("sku_text"), "name", "category", "quantity",
        "min_quantity", money_text("price").alias("price_text"),
        display_time("creation_timestamp").alias("created_text"),
        display_time("last_updated_timestamp").alias("updated_text"),
        display_time("last_ordered_timestamp").alias("ordered_text"),
        low_stock_flag().alias("is_low_stock"))


def orders_view(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Unfiltered order list with display id, time texts, total text and status badge."""
    lookup = F.create_map(*[F.lit(x) for kv in STATUS_CLASSES.items() for x in kv])
    return matching_orders(shop_orders, customers).select(
        "order_id", F.concat(F.lit("#"), F.col("order_id").cast("string")).alias("order_text"), "customer",
        display_time("creation_timestamp").alias("created_text"),
        display_time("last_updated_timestamp").alias("updated_text"), "status",
        F.coalesce(F.try_element_at(lookup, F.col("status")), F.lit("secondary")).alias("status_class"),
        money_text("total").alias("total_text"))


def history_view(product_logs: DataFrame) -> DataFrame:
    """Stock movements with a signed change text (+5, -2, or empty) and a display time."""
    q = F.col("quantity_change")
    change = (F.when(q > 0, F.concat(F.lit("+"), q.cast("string")))
              .when(q < 0, q.cast("string")).otherwise(F.lit("")))
    return distinct_logs(product_logs).select(
        "log_id", "product_id", "action", change.alias("change_text"),
        display_time("timestamp", missing=None).alias("time_text"))


_TIME = "'%-d.%-m.%Y, %-H:%M:%S'"

INVENTORY_VIEW_SQL = f"""
SELECT product_id, COALESCE(sku, 'N/A') AS sku_text, name, category, quantity, min_quantity,
       '₪' || CAST(CAST(COALESCE(price, 0) AS DECIMAL(38,2)) AS VARCHAR) AS price_text,
       COALESCE(strftime(creation_timestamp, {_TIME}), 'N/A') AS created_text,
       COALESCE(strftime(last_updated_timestamp, {_TIME}), 'N/A') AS updated_text,
       COALESCE(strftime(last_ordered_timestamp, {_TIME}), 'N/A') AS ordered_text,
       COALESCE(quantity <= min_quantity, false) AS is_low_stock
FROM products
"""

ORDERS_VIEW_SQL = f"""
SELECT o.order_id, '#' || CAST(o.order_id AS VARCHAR) AS order_text, c.name AS customer,
       COALESCE(strftime(o.creation_timestamp, {_TIME}), 'N/A') AS created_text,
       COALESCE(strftime(o.last_updated_timestamp, {_TIME}), 'N/A') AS updated_text,
       o.status,
       CASE o.status WHEN 'Delivered' THEN 'success' WHEN 'Shipped' THEN 'info'
            WHEN 'Pending' THEN 'warning' WHEN 'Order Received' THEN 'primary'
            WHEN 'Cancelled' THEN 'danger' ELSE 'secondary' END AS status_class,
       '₪' || CAST(CAST(COALESCE(o.total, 0) AS DECIMAL(38,2)) AS VARCHAR) AS total_text
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""

HISTORY_VIEW_SQL = f"""
SELECT DISTINCT log_id, product_id, action,
       CASE WHEN quantity_change > 0 THEN '+' || CAST(quantity_change AS VARCHAR)
            WHEN quantity_change < 0 THEN CAST(quantity_change AS VARCHAR) ELSE '' END AS change_text,
       strftime(timestamp, {_TIME}) AS time_text
FROM product_logs
"""
