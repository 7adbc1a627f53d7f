"""Searches and lookups over orders, products and their audit logs.

Single-record lookups of the back office become set lookups: the keys to fetch
come as a DataFrame (for instance every id named in the request log), and the
lookup is a semi join, so a batch of a million keys costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.search import like_contains
from orderlens.schemas import CUSTOMER_FIELDS

ORDER_PATH = r"^/orders/([0-9]+)(/status)?$"
PRODUCT_PATH = r"^/products/([0-9]+)$"


def path_id(path: Column, pattern: str) -> Column:
    """The numeric id captured by ``pattern`` in a request path, else null."""
    text = F.regexp_extract(path, pattern, 1)
    return F.when(text != "", text).try_cast("bigint")


def requested_ids(change_requests: DataFrame, entity: str, key: str | None = None) -> DataFrame:
    """Distinct order or product ids named in request paths, as a one-column DataFrame."""
    pattern = ORDER_PATH if entity == "order" else PRODUCT_PATH
    key = key or ("order_id" if entity == "order" else "product_id")
    return (change_requests.select(path_id(F.col("path"), pattern).alias(key))
            .where(F.col(key).isNotNull()).distinct())


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Audit rows with repeated copies counted once (copies share their log_id)."""
    return logs.dropDuplicates(["log_id"])


def search_products(products: DataFrame, term: str = "", category: str = "") -> DataFrame:
    """Products whose name or SKU contains ``term`` (a LIKE pattern), in ``category``.

    An empty argument is no filter; newest product id first.
    """
    out = products
    if term:
        out = out.where(like_contains("name", term) | like_contains("sku", term))
    if category:
        out = out.where(F.col("category") == F.lit(category))
    return out.orderBy(F.desc("product_id"))


def get_products(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Full product rows for the requested ``product_id`` values; unknown ids give no row."""
    return products.join(ids.select("product_id"), "product_id", "left_semi")


def missing_keys(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Requested keys that have no stored row.

    The stored keys are first cut down to the requested ones, which are few: Spark can send these to the table
    instead of shuffling it.
    """
    found = table.select(key).join(ids.select(key), key, "left_semi")
    return ids.join(found, key, "left_anti")


def order_history(order_logs: DataFrame, ids: DataFrame) -> DataFrame:
    """Audit trail of the requested orders, oldest entry first (ties by log id)."""
    return (distinct_logs(order_logs.join(ids.select("order_id"), "order_id", "left_semi"))
            .select("order_id", "log_id", "action", "timestamp")
            .orderBy("order_id", "timestamp", "log_id"))


def product_history(product_logs: DataFrame, ids: DataFrame) -> DataFrame:
    """Stock movements of the requested products, newest first, deleted products included."""
    return (distinct_logs(product_logs.join(ids.select("product_id"), "product_id", "left_semi"))
            .select("product_id", "log_id", "action", "quantity_change", "timestamp")
            .orderBy(F.asc("product_id"), F.desc("timestamp"), F.desc("log_id")))


def matching_orders(shop_orders: DataFrame, customers: DataFrame, name: str = "", status: str = "") -> DataFrame:
    """Orders with their customer's name, optionally filtered, in no order.

    Orders whose customer row is missing do not appear. The name filter works
    like the catalogue search; the status must match exactly.
    """
    cust = customers.select("customer_id", F.col("name").alias("customer"))
    if name:
        cust = cust.where(like_contains("customer", name))
    orders = shop_orders.where(F.col("status") == F.lit(status)) if status else shop_orders
    return (orders.join(cust, "customer_id")
            .select("order_id", "date", "status", "total", "customer", "creation_timestamp",
                    "last_updated_timestamp"))


def search_orders(shop_orders: DataFrame, customers: DataFrame, name: str = "", status: str = "") -> DataFrame:
    """``matching_orders``, newest order first."""
    return matching_orders(shop_orders, customers, name, status).orderBy(F.desc("order_id"))


def order_headers(shop_orders: DataFrame, customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Order header and the seven customer fields; an order without a customer row is not found."""
    return (shop_orders.join(ids.select("order_id"), "order_id", "left_semi")
            .join(customers, "customer_id")
            .select("order_id", "date", "status", "total", *CUSTOMER_FIELDS))


def order_lines(order_items: DataFrame, products: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines of the requested orders with the product's current name and price."""
    return (order_items.join(ids.select("order_id"), "order_id", "left_semi")
            .join(products.select("product_id", "name", "price"), "product_id")
            .select("order_id", "order_item_id", "product_id", "name", "quantity", "price"))


def order_documents(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One nested row per order header: customer struct and its lines ordered by line id.

    ``lines`` needs order_id, order_item_id, product_id, name, quantity, price.
    Lines are grouped per order (an order holds few lines), then joined to the
    headers; an order without lines gets an empty array, never null.
    """
    grouped = (lines.groupBy("order_id")
               .agg(F.sort_array(F.collect_list(F.struct("order_item_id", "product_id", "name",
                                                         "quantity", "price"))).alias("lines")))
    items = F.transform(F.coalesce(F.col("lines"), F.array()),
                        lambda x: F.struct(x["product_id"].alias("product_id"), x["name"].alias("name"),
                                           x["quantity"].alias("quantity"), x["price"].alias("price")))
    return (headers.join(grouped, "order_id", "left")
            .select("order_id", "date", "status", "total",
                    F.struct(*CUSTOMER_FIELDS).alias("customer"), items.alias("items")))


def order_details(shop_orders, customers, order_items, products, ids) -> DataFrame:
    """Nested documents of the requested orders."""
    return order_documents(order_headers(shop_orders, customers, ids),
                           order_lines(order_items, products, ids))


def busiest_order(order_items: DataFrame) -> int | None:
    """The order id with the most lines (smallest id on ties), or None without lines."""
    per_order = order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").count()
    return per_order.agg(F.min_by("order_id", F.struct(-F.col("count"), F.col("order_id")))).first()[0]


def order_edit_sheet(products: DataFrame, order_items: DataFrame, order_id) -> DataFrame:
    """The edit form of one order: every stored product with this order's quantity beside it.

    Repeated lines of one product collapse to the one with the highest line id,
    and lines of deleted products do not show, as on the form. ``form_total`` is
    the value the form would submit, the same on every row.
    """
    target = order_id if isinstance(order_id, Column) else F.lit(order_id).cast("bigint")
    current = (order_items.where(F.col("order_id") == target)
               .groupBy("product_id")
               .agg(F.max_by("quantity", "order_item_id").alias("order_quantity")))
    sheet = (products.select("product_id", "name", "price")
             .join(current, "product_id", "left"))
    form_total = sheet.agg(F.sum(F.col("order_quantity") * F.col("price")).cast("decimal(38,2)")).scalar()
    return sheet.withColumn("form_total", form_total)


SEARCH_PRODUCTS_SQL = """
SELECT * FROM products
WHERE (translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%wool%'
       OR translate(sku, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%wool%')
  AND category = 'Jackets'
ORDER BY product_id DESC
"""

GET_PRODUCTS_SQL = """
SELECT * FROM products WHERE product_id IN (
  SELECT TRY_CAST(regexp_extract(path, '^/products/([0-9]+)$', 1) AS BIGINT) FROM change_requests)
"""

ORDER_HISTORY_SQL = """
SELECT DISTINCT order_id, log_id, action, timestamp FROM order_logs
WHERE order_id IN (
  SELECT TRY_CAST(regexp_extract(path, '^/orders/([0-9]+)(/status)?$', 1) AS BIGINT) FROM change_requests)
ORDER BY order_id NULLS FIRST, timestamp NULLS FIRST, log_id NULLS FIRST
"""

PRODUCT_HISTORY_SQL = """
SELECT DISTINCT product_id, log_id, action, quantity_change, timestamp FROM product_logs
WHERE product_id IN (
  SELECT TRY_CAST(regexp_extract(path, '^/products/([0-9]+)$', 1) AS BIGINT) FROM change_requests)
ORDER BY product_id NULLS FIRST, timestamp DESC, log_id DESC
"""

SEARCH_ORDERS_SQL = """
SELECT o.order_id, o.date, o.status, o.total, c.name AS customer, o.creation_timestamp, o.last_updated_timestamp
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%ka%'
  AND o.status = 'Pending'
ORDER BY o.order_id DESC
"""

ORDER_HEADERS_SQL = """
SELECT o.order_id, o.date, o.status, o.total, c.name, c.id_number, c.phone, c.email, c.street, c.city, c.postal_code
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_id IN (
  SELECT TRY_CAST(regexp_extract(path, '^/orders/([0-9]+)(/status)?$', 1) AS BIGINT) FROM change_requests)
"""

ORDER_LINES_SQL = """
SELECT oi.order_id, oi.order_item_id, oi.product_id, p.name, oi.quantity, p.price
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
WHERE oi.order_id IN (
  SELECT TRY_CAST(regexp_extract(path, '^/orders/([0-9]+)(/status)?$', 1) AS BIGINT) FROM change_requests)
"""

MISSING_KEYS_SQL = """
WITH r AS (
  SELECT DISTINCT seq,
    TRY_CAST(NULLIF(regexp_extract(path, '^/orders/([0-9]+)(/status)?$', 1), '') AS BIGINT) AS oid,
    TRY_CAST(NULLIF(regexp_extract(path, '^/products/([0-9]+)$', 1), '') AS BIGINT) AS pid
  FROM change_requests)
SELECT 'order' AS entity, oid AS target_id, COUNT(DISTINCT seq) AS requests FROM r
WHERE oid IS NOT NULL AND oid NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY oid
UNION ALL
SELECT 'product', pid, COUNT(DISTINCT seq) FROM r
WHERE pid IS NOT NULL AND pid NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY pid
"""

ORDER_EDIT_SHEET_SQL = """
WITH target AS (
  SELECT order_id FROM order_items WHERE order_id IS NOT NULL
  GROUP BY order_id ORDER BY COUNT(*) DESC, order_id LIMIT 1),
cur AS (
  SELECT product_id, arg_max_null(quantity, order_item_id) AS order_quantity
  FROM order_items WHERE order_id = (SELECT order_id FROM target) GROUP BY product_id),
sheet AS (
  SELECT p.product_id, p.name, p.price, cur.order_quantity
  FROM products p LEFT JOIN cur ON p.product_id = cur.product_id)
SELECT product_id, name, price, order_quantity,
       CAST((SELECT SUM(order_quantity * price) FROM sheet) AS DECIMAL(38,2)) AS form_total
FROM sheet
"""
