"""Data checks: declared-rule violations, late audit rows, duplicate customers,
and consistency between stored state and the audit logs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import seconds_between
from orderlens.operators.analytics import order_totals
from orderlens.operators.lookup import distinct_logs
from orderlens.operators.ordering import materialize, max_before
from orderlens.schemas import TABLE_KEYS

NOT_NULL = {
    "customers": ("name", "id_number"),
    "products": ("name",),
    "product_logs": ("product_id", "action", "timestamp"),
}
UNIQUE = {"customers": ("id_number",), "products": ("sku",)}
# (child table, column, parent table)
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_logs", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("product_logs", "product_id", "products"),
)
CHECKED_TABLES = ("customers", "products", "shop_orders", "order_items", "order_logs", "product_logs")


def _violation(df: DataFrame, table: str, rule: str, column: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), key.cast("string").alias("key"))


def integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, rule, column_name, key) violation.

    Rules: primary_key (first column null or repeated), not_null, unique (nulls
    never clash, exact comparison) and foreign_key (a non-null value without a
    parent row). Every check is an aggregation or an anti join, so the report
    costs a few shuffles whatever the table sizes.
    """
    parts = []
    for table in CHECKED_TABLES:
        df, key = tables[table], TABLE_KEYS[table]
        parts.append(_violation(df.where(F.col(key).isNull()), table, "primary_key", key, F.col(key)))
        repeated = df.groupBy(key).count().where((F.col("count") > 1) & F.col(key).isNotNull())
        parts.append(_violation(repeated, table, "primary_key", key, F.col(key)))
        for column in NOT_NULL.get(table, ()):
            parts.append(_violation(df.where(F.col(column).isNull()), table, "not_null", column, F.col(key)))
        for column in UNIQUE.get(table, ()):
            clash = (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1))
            parts.append(_violation(clash, table, "unique", column, F.col(column)))
    for child, column, parent in FOREIGN_KEYS:
        parent_key = TABLE_KEYS[parent]
        parents = tables[parent].select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
        orphans = tables[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        parts.append(_violation(orphans, child, "foreign_key", column, F.col(TABLE_KEYS[child])))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def late_log_rows(order_logs: DataFrame, product_logs: DataFrame) -> DataFrame:
    """Audit rows stamped earlier than some row with a smaller log id of the same log."""
    parts = []
    for name, logs in (("order_logs", order_logs), ("product_logs", product_logs)):
        rows = distinct_logs(logs).select("log_id", "timestamp")
        with_prior = max_before(rows, "log_id", "timestamp", "prior_max")
        parts.append(with_prior.where(F.col("timestamp") < F.col("prior_max")).select(
            F.lit(name).alias("table_name"), "log_id", "timestamp", "prior_max",
            seconds_between(F.col("timestamp"), F.col("prior_max")).alias("lateness_seconds")))
    return parts[0].unionByName(parts[1])


def normalise_name(name: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white space runs made one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return re.sub(r"\s+", " ", folded).strip()


@F.pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    return names.map(normalise_name)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers sharing a normalised name with at least one other customer.

    Group sizes and ids come from one aggregation per name; customers are then
    joined back to the names that repeat, so a very common name is split across
    tasks by the adaptive skew-join handling rather than gathered into one.
    """
    named = materialize(customers.select("customer_id", normalised_name("name").alias("norm_name")))
    groups = (named.where(F.col("norm_name").isNotNull()).groupBy("norm_name")
              .agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return named.join(groups, "norm_name").select("customer_id", "group_id", "norm_name", "group_size")


def order_total_mismatch(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose stored total differs from their lines at current prices (nulls compare as values)."""
    computed = order_totals(order_items, products)
    joined = shop_orders.select("order_id", "total").join(computed, "order_id", "left")
    return (joined.where(~F.col("total").eqNullSafe(F.col("computed_total")))
            .select("order_id", "total", "computed_total",
                    (F.col("total") - F.col("computed_total")).cast("decimal(38,2)").alias("difference")))


STATUS_PREFIX = "Status changed to "


def status_rows(order_logs: DataFrame) -> DataFrame:
    """Distinct status-change audit rows with the status they set."""
    return (distinct_logs(order_logs.where(F.col("action").startswith(STATUS_PREFIX)))
            .withColumn("new_status", F.expr(f"substring(action, {len(STATUS_PREFIX) + 1})")))


def latest_status(order_logs: DataFrame) -> DataFrame:
    """order_id, current_status, last_change, changes: the latest status row per order
    (ties broken by the highest log id)."""
    return (status_rows(order_logs).groupBy("order_id")
            .agg(F.max_by(F.struct("new_status", "timestamp"), F.struct("timestamp", "log_id")).alias("last"),
                 F.count(F.lit(1)).alias("changes"))
            .select("order_id", F.col("last.new_status").alias("current_status"),
                    F.col("last.timestamp").alias("last_change"), "changes"))


def status_log_mismatch(shop_orders: DataFrame, order_logs: DataFrame) -> DataFrame:
    """Orders whose stored status differs from the last status change in their audit log.

    An order without status changes has a null logged status; it only counts when it has left 'Order Received'.
    """
    last = latest_status(order_logs).select("order_id", F.col("current_status").alias("logged_status"), "changes")
    new = F.col("changes").isNull() & F.col("status").eqNullSafe("Order Received")
    return (shop_orders.select("order_id", "status").join(last, "order_id", "left")
            .where(~F.col("status").eqNullSafe(F.col("logged_status")) & ~new)
            .select("order_id", "status", "logged_status"))


def stock_reconciliation(products: DataFrame, product_logs: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per stored product: stock on hand, logged movements and units on order lines; null where none are known."""
    logs = (distinct_logs(product_logs).groupBy("product_id")
            .agg(F.sum("quantity_change").alias("logged_change"), F.count(F.lit(1)).alias("log_rows")))
    lines = order_items.groupBy("product_id").agg(F.sum("quantity").alias("sold_units"))
    return (products.select("product_id", "quantity").join(logs, "product_id", "left").join(lines, "product_id", "left")
            .select("product_id", "quantity", "logged_change", F.coalesce("log_rows", F.lit(0)).alias("log_rows"), "sold_units"))


def stock_as_of(products: DataFrame, product_logs: DataFrame, as_of) -> DataFrame:
    """Stock each product with known stock had at ``as_of``: current stock minus later logged movements."""
    later = (distinct_logs(product_logs.where(F.col("timestamp") > F.lit(as_of).cast("timestamp_ntz")))
             .groupBy("product_id").agg(F.sum("quantity_change").alias("change"), F.count(F.lit(1)).alias("moves")))
    return (products.where("quantity is not null").select("product_id", "quantity").join(later, "product_id", "left")
            .select("product_id", (F.col("quantity") - F.coalesce("change", F.lit(0))).alias("quantity_as_of"),
                    F.coalesce("moves", F.lit(0)).alias("later_moves")))


def _orphan_sql(child: str, column: str, parent: str, parent_key: str, child_key: str) -> str:
    return (f"SELECT '{child}', 'foreign_key', '{column}', CAST({child_key} AS VARCHAR) FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)")


def _integrity_sql() -> str:
    parts = []
    for table in CHECKED_TABLES:
        key = TABLE_KEYS[table]
        parts.append(f"SELECT '{table}', 'primary_key', '{key}', CAST({key} AS VARCHAR) FROM {table} "
                     f"WHERE {key} IS NULL")
        parts.append(f"SELECT '{table}', 'primary_key', '{key}', CAST({key} AS VARCHAR) FROM {table} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1")
        for column in NOT_NULL.get(table, ()):
            parts.append(f"SELECT '{table}', 'not_null', '{column}', CAST({key} AS VARCHAR) FROM {table} "
                         f"WHERE {column} IS NULL")
        for column in UNIQUE.get(table, ()):
            parts.append(f"SELECT '{table}', 'unique', '{column}', {column} FROM {table} "
                         f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")
    for child, column, parent in FOREIGN_KEYS:
        parts.append(_orphan_sql(child, column, parent, TABLE_KEYS[parent], TABLE_KEYS[child]))
    return ("SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) +
            "\n) AS v(table_name, rule, column_name, key)")


INTEGRITY_CHECK_SQL = _integrity_sql()

LATE_LOG_ROWS_SQL = """
WITH o AS (SELECT DISTINCT log_id, timestamp FROM order_logs),
p AS (SELECT DISTINCT log_id, timestamp FROM product_logs),
a AS (
  SELECT 'order_logs' AS table_name, log_id, timestamp,
         MAX(timestamp) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM o
  UNION ALL
  SELECT 'product_logs', log_id, timestamp,
         MAX(timestamp) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM p)
SELECT table_name, log_id, timestamp, prior_max,
       CAST(epoch(prior_max) - epoch(timestamp) AS BIGINT) AS lateness_seconds
FROM a WHERE timestamp < prior_max
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH c AS (
  SELECT oi.order_id, CAST(SUM(oi.quantity * p.price) AS DECIMAL(38,2)) AS computed_total
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id
  WHERE oi.order_id IS NOT NULL GROUP BY oi.order_id)
SELECT o.order_id, o.total, c.computed_total, CAST(o.total - c.computed_total AS DECIMAL(38,2)) AS difference
FROM shop_orders o LEFT JOIN c ON o.order_id = c.order_id
WHERE o.total IS DISTINCT FROM c.computed_total
"""

STATUS_LOG_MISMATCH_SQL = """
WITH s AS (
  SELECT DISTINCT log_id, order_id, timestamp, substring(action, 19) AS new_status
  FROM order_logs WHERE starts_with(action, 'Status changed to ')),
l AS (SELECT order_id, arg_max_null(new_status, (COALESCE(timestamp, TIMESTAMP '0001-01-01'), log_id)) AS logged_status
      FROM s GROUP BY order_id)
SELECT o.order_id, o.status, l.logged_status
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.status IS DISTINCT FROM l.logged_status
  AND (l.order_id IS NOT NULL OR o.status IS DISTINCT FROM 'Order Received')
"""

STOCK_AS_OF_SQL = """
WITH later AS (
  SELECT product_id, SUM(quantity_change) AS change, COUNT(*) AS moves
  FROM (SELECT DISTINCT * FROM product_logs) WHERE timestamp > TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY product_id)
SELECT p.product_id, CAST(p.quantity - COALESCE(l.change, 0) AS BIGINT) AS quantity_as_of, COALESCE(l.moves, 0) AS later_moves
FROM products p LEFT JOIN later l ON p.product_id = l.product_id WHERE p.quantity IS NOT NULL
"""

STOCK_RECONCILIATION_SQL = """
WITH l AS (SELECT product_id, CAST(SUM(quantity_change) AS BIGINT) AS logged_change, COUNT(*) AS log_rows
           FROM (SELECT DISTINCT * FROM product_logs) GROUP BY product_id),
o AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS sold_units FROM order_items GROUP BY product_id)
SELECT p.product_id, p.quantity, l.logged_change, COALESCE(l.log_rows, 0) AS log_rows, o.sold_units
FROM products p LEFT JOIN l ON p.product_id = l.product_id LEFT JOIN o ON p.product_id = o.product_id
"""
