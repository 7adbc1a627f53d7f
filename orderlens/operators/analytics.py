"""Sales and stock reports for the analytics and start pages.

Revenue always uses the *current* catalogue price (order lines store no price),
cancelled orders count like any other, and a line whose product was deleted
drops out of every report that needs its product.

Every report that joins order lines to products first sums the lines per
product. The partial (map-side) aggregation absorbs best-selling products, so a
product holding a large share of all lines never lands in one task, and the
join that follows sees one row per product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import running

OPEN_STATUSES = ("Pending", "Order Received")


#: Shares of all revenue that classes A and B end at.
ABC_LIMITS = (Decimal("0.80"), Decimal("0.95"))


def units_per_product(order_items: DataFrame) -> DataFrame:
    """product_id, units (sum of line quantities, null when all are null), lines."""
    return (order_items.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def product_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue per stored product with at least one line."""
    return (units_per_product(order_items)
            .join(products.select("product_id", "name", "category", "price"), "product_id")
            .withColumn("revenue", F.col("units") * F.col("price")))


def sales_by_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """category, total_sales: revenue per exact category value, largest first.

    A null category is its own group; a group whose lines all lack a quantity
    or price has a null total and sorts last.
    """
    return (product_sales(order_items, products)
            .groupBy("category")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_sales"))
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category")))


def top_selling_products(order_items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """name, total_quantity_sold for the ``k`` best-selling names.

    Products that share a name are summed together; ties are broken by name.
    """
    return (product_sales(order_items, products)
            .groupBy("name")
            .agg(F.sum("units").alias("total_quantity_sold"))
            .orderBy(F.desc_nulls_last("total_quantity_sold"), F.asc_nulls_first("name"))
            .limit(k))


def pending_orders_count(shop_orders: DataFrame) -> DataFrame:
    """One row: pending_orders, the number of orders in Pending or Order Received (exact text)."""
    return (shop_orders.where(F.col("status").isin(*OPEN_STATUSES))
            .agg(F.count(F.lit(1)).alias("pending_orders")))


def order_totals(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """order_id, computed_total: value of each order's lines at current prices.

    Only lines of stored products count; the order row itself need not exist.
    """
    return (order_items.where(F.col("order_id").isNotNull())
            .join(products.select("product_id", "price"), "product_id")
            .groupBy("order_id")
            .agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("computed_total")))


def category_share(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its fraction of all revenue (for the pie chart)."""
    from pyspark.sql import Window
    sales = sales_by_category(order_items, products)
    # One row per category: the grand total is a window over that small result.
    grand = F.sum("total_sales").over(Window.partitionBy())
    share = F.when((grand != 0) & F.col("total_sales").isNotNull(),
                   F.col("total_sales").cast("double") / grand.cast("double"))
    return sales.select("category", "total_sales", share.alias("share"))


def analytics_summary(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """One row with the category revenue list and the five best-selling names, in order.

    Both lists are tiny (one entry per category, five names); they are combined
    in a single global aggregation, so the result is one row even when empty.
    """
    cats = sales_by_category(order_items, products).select(
        F.lit(0).alias("part"),
        F.struct(F.col("total_sales").isNull().alias("k1"), (-F.col("total_sales")).alias("k2"),
                 F.col("category").alias("k3"), F.col("category"), F.col("total_sales")).alias("c"),
        F.lit(None).cast("struct<k1:boolean,k2:bigint,k3:string,name:string,total_quantity_sold:bigint>").alias("t"))
    tops = top_selling_products(order_items, products).select(
        F.lit(1).alias("part"),
        F.lit(None).cast(cats.schema["c"].dataType).alias("c"),
        F.struct(F.col("total_quantity_sold").isNull().alias("k1"),
                 (-F.col("total_quantity_sold")).alias("k2"), F.col("name").alias("k3"),
                 F.col("name"), F.col("total_quantity_sold")).alias("t"))
    both = cats.unionByName(tops)
    return both.agg(
        F.transform(F.sort_array(F.collect_list("c")),
                    lambda x: F.struct(x["category"].alias("category"),
                                       x["total_sales"].alias("total_sales"))).alias("sales_by_category"),
        F.transform(F.sort_array(F.collect_list("t")),
                    lambda x: F.struct(x["name"].alias("name"),
                                       x["total_quantity_sold"].alias("total_quantity_sold"))).alias("top_products"))


def low_stock_items(products: DataFrame) -> DataFrame:
    """Products at or below their reorder level; a null in either column excludes the product."""
    return (products.where(F.col("quantity") <= F.col("min_quantity"))
            .select("product_id", "name", "quantity", "min_quantity"))


def low_stock_flag() -> Column:
    """True exactly for low-stock products, false (never null) when a value is missing."""
    return F.coalesce(F.col("quantity") <= F.col("min_quantity"), F.lit(False))


def flag_low_stock(products: DataFrame, only_low: bool = False) -> DataFrame:
    """Every product with ``is_low_stock``; optionally keep only the low ones."""
    out = products.select("product_id", "name", "quantity", "min_quantity",
                          low_stock_flag().alias("is_low_stock"))
    return out.where("is_low_stock") if only_low else out


def dashboard_summary(products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """One row: every low-stock product, ordered by product id, and the open-order count."""
    low = low_stock_items(products).agg(
        F.sort_array(F.collect_list(F.struct("product_id", "name", "quantity", "min_quantity")))
        .alias("low_stock"))
    pending = pending_orders_count(shop_orders).scalar()
    return low.select("low_stock", pending.alias("pending_orders"))


def inventory_value_by_category(products: DataFrame) -> DataFrame:
    """Per exact category: number of products, units in stock and their value at catalogue price.

    Negative and unknown stock add nothing; a product without a price adds no value.
    """
    positive = F.col("quantity") > 0
    return (products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum(F.when(positive, F.col("quantity"))), F.lit(0).cast("bigint")).alias("units"),
                 F.coalesce(F.sum(F.when(positive, F.col("quantity") * F.col("price"))),
                            F.lit(0)).cast("decimal(38,2)").alias("stock_value")))


def dashboard_alerts(products: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Start-page alerts: one per low-stock product (or an all-clear) and one about open orders."""
    low = low_stock_items(products)
    per_product = low.select(
        F.lit("low_stock").alias("kind"), F.lit("warning").alias("severity"), "product_id",
        F.concat(F.lit("Low stock: "), F.col("name"), F.lit(" is at "), F.col("quantity").cast("string"),
                 F.lit(" (minimum is "), F.col("min_quantity").cast("string"), F.lit(").")).alias("message"))
    all_clear = (low.agg(F.count(F.lit(1)).alias("n")).where("n = 0")
                 .select(F.lit("low_stock").alias("kind"), F.lit("success").alias("severity"),
                         F.lit(None).cast("bigint").alias("product_id"),
                         F.lit("All good! No items are currently low on stock.").alias("message")))
    n = F.col("pending_orders")
    pending = pending_orders_count(shop_orders).select(
        F.lit("pending_orders").alias("kind"),
        F.when(n == 0, "success").otherwise("info").alias("severity"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.when(n == 0, "Great job! No orders are pending shipment.")
         .when(n == 1, "1 order is pending shipment.")
         .otherwise(F.concat(n.cast("string"), F.lit(" orders are pending shipment."))).alias("message"))
    return per_product.unionByName(all_clear).unionByName(pending)


def product_rank_in_category(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Stored products with at least one line, ranked by units sold within their category."""
    from orderlens.operators.ordering import rank_within
    sold = (product_sales(order_items, products)
            .select("product_id", "category", F.coalesce("units", F.lit(0).cast("bigint")).alias("units")))
    return rank_within(sold, "category", "units", "product_id", "unit_rank")


SALES_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(oi.quantity * p.price) AS DECIMAL(38,2)) AS total_sales
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
GROUP BY p.category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
"""

TOP_SELLING_PRODUCTS_SQL = """
SELECT p.name, CAST(SUM(oi.quantity) AS BIGINT) AS total_quantity_sold
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
GROUP BY p.name
ORDER BY total_quantity_sold DESC NULLS LAST, name ASC NULLS FIRST
LIMIT 5
"""

PENDING_ORDERS_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS pending_orders FROM shop_orders
WHERE status IN ('Pending', 'Order Received')
"""

ORDER_TOTALS_SQL = """
SELECT oi.order_id, CAST(SUM(oi.quantity * p.price) AS DECIMAL(38,2)) AS computed_total
FROM order_items oi JOIN products p ON oi.product_id = p.product_id
WHERE oi.order_id IS NOT NULL
GROUP BY oi.order_id
"""

CATEGORY_SHARE_SQL = """
WITH s AS (
  SELECT p.category, CAST(SUM(oi.quantity * p.price) AS DECIMAL(38,2)) AS total_sales
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id GROUP BY p.category),
g AS (SELECT SUM(total_sales) AS grand FROM s)
SELECT category, total_sales,
       CASE WHEN grand <> 0 AND total_sales IS NOT NULL
            THEN CAST(total_sales AS DOUBLE) / CAST(grand AS DOUBLE) END AS share
FROM s, g
"""

LOW_STOCK_ITEMS_SQL = """
SELECT product_id, name, quantity, min_quantity FROM products WHERE quantity <= min_quantity
"""

FLAG_LOW_STOCK_SQL = """
SELECT product_id, name, quantity, min_quantity,
       COALESCE(quantity <= min_quantity, false) AS is_low_stock
FROM products
"""

INVENTORY_VALUE_BY_CATEGORY_SQL = """
SELECT category, CAST(COUNT(*) AS BIGINT) AS products,
       CAST(COALESCE(SUM(CASE WHEN quantity > 0 THEN quantity END), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CASE WHEN quantity > 0 THEN quantity * price END), 0) AS DECIMAL(38,2)) AS stock_value
FROM products GROUP BY category
"""

DASHBOARD_ALERTS_SQL = """
WITH low AS (SELECT product_id, name, quantity, min_quantity FROM products WHERE quantity <= min_quantity),
n AS (SELECT COUNT(*) AS n FROM shop_orders WHERE status IN ('Pending', 'Order Received'))
SELECT 'low_stock' AS kind, 'warning' AS severity, product_id,
       'Low stock: ' || name || ' is at ' || CAST(quantity AS VARCHAR) || ' (minimum is '
       || CAST(min_quantity AS VARCHAR) || ').' AS message
FROM low
UNION ALL
SELECT 'low_stock', 'success', NULL, 'All good! No items are currently low on stock.'
WHERE NOT EXISTS (SELECT 1 FROM low)
UNION ALL
SELECT 'pending_orders', CASE WHEN n = 0 THEN 'success' ELSE 'info' END, NULL,
       CASE WHEN n = 0 THEN 'Great job! No orders are pending shipment.'
            WHEN n = 1 THEN '1 order is pending shipment.'
            ELSE CAST(n AS VARCHAR) || ' orders are pending shipment.' END
FROM n
"""

PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH s AS (
  SELECT p.product_id, p.category, CAST(COALESCE(SUM(oi.quantity), 0) AS BIGINT) AS units
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id GROUP BY p.product_id, p.category)
SELECT product_id, category, units,
       CAST(RANK() OVER (PARTITION BY category ORDER BY units DESC) AS INTEGER) AS unit_rank
FROM s
"""


def last_sku_per_category(products: DataFrame) -> DataFrame:
    """The newest product (highest id) of each exact category, its SKU even when null,
    and the number the next SKU of that category starts from."""
    from orderlens.functions.skus import sku_number
    newest = (products.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.max_by(F.struct("product_id", "sku"), "product_id").alias("p")))
    return newest.select("category", F.col("p.product_id").alias("product_id"), F.col("p.sku").alias("sku"),
                         (sku_number(F.col("p.sku")) + 1).alias("next_number"))


LAST_SKU_PER_CATEGORY_SQL = """
SELECT category, MAX(product_id) AS product_id, arg_max_null(sku, product_id) AS sku,
       1 + COALESCE(TRY_CAST(NULLIF(regexp_extract(arg_max_null(sku, product_id), '([0-9]+)$', 1), '') AS BIGINT), 0)
         AS next_number
FROM products WHERE category IS NOT NULL GROUP BY category
"""


def abc_classes(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its revenue and class: A for the best sellers that bring ``ABC_LIMITS[0]`` of all revenue, then B, then C.

    A product's class depends on the revenue ranked ahead of it, so the one that crosses a limit still has the better
    class. Revenue ahead is a running sum over the ranking, worked out on range partitions. Ties go by product id.
    """
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)")
    sold = products.select("product_id", "price").join(units_per_product(order_items), "product_id", "left").select(
        "product_id", money(F.col("units") * F.col("price")).alias("revenue"))
    ranked = running(sold, [F.desc("revenue"), F.asc("product_id")], sums={"ahead": F.col("revenue")})
    total = sold.agg(F.sum(F.when(F.col("revenue") > 0, F.col("revenue")))).first()[0] or Decimal(0)
    limits = [F.lit(limit * total) for limit in ABC_LIMITS]
    return ranked.select("product_id", "revenue", F.when(F.col("revenue") <= 0, "C").when(F.col("ahead") < limits[0], "A")
                         .when(F.col("ahead") < limits[1], "B").otherwise("C").alias("abc_class"))


def cart_totals(commands: DataFrame, products: DataFrame) -> DataFrame:
    """seq, computed_total: value of each order request's items at current catalogue prices.

    What the order form would show as the total of a cart (``commands`` with
    ``items``, such as the output of ``commands.clean_cart``); items of
    unknown products add nothing, and a cart with no priced item is null.
    """
    items = (commands.select("seq", F.explode("items").alias("item"))
             .select("seq", F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity")))
    priced = items.join(products.select("product_id", "price"), "product_id", "left")
    return (commands.select("seq").join(
        priced.groupBy("seq").agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)")
                                  .alias("computed_total")), "seq", "left"))

ABC_CLASSES_SQL = """
WITH sold AS (
  SELECT p.product_id, CAST(COALESCE(SUM(i.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue
  FROM products p LEFT JOIN order_items i ON i.product_id = p.product_id GROUP BY p.product_id),
ranked AS (
  SELECT *, COALESCE(SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead,
         SUM(revenue) FILTER (revenue > 0) OVER () AS total FROM sold)
SELECT product_id, revenue, CASE WHEN revenue <= 0 THEN 'C' WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
