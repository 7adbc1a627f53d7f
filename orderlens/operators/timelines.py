"""How stock and the order backlog went over time, read from the audit logs.

Logs are first summed up per product and moment, or per order and day. What
had happened before a moment is then carried along range partitions, so a
product with a large share of all movements is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.analytics import OPEN_STATUSES
from orderlens.operators.effects import ORDER_CREATED, STATUS_CHANGED
from orderlens.operators.generate import SEED_CREATED
from orderlens.operators.lookup import distinct_logs
from orderlens.operators.ordering import running


def stockout_periods(products: DataFrame, product_logs: DataFrame) -> DataFrame:
    """Longest spans in which a product had no stock: product_id, started_at, ended_at, lowest_stock.

    Only the present stock is known, so earlier stock is that minus all later
    movements. A period that began before the first movement has no start, one
    that still goes on has no end. Products without known stock have no periods.
    """
    stocked = products.where("quantity is not null").select("product_id", "quantity")
    moves = (distinct_logs(product_logs).groupBy("product_id", F.col("timestamp").alias("moment"))
             .agg(F.coalesce(F.sum("quantity_change"), F.lit(0)).alias("change")).join(stocked, "product_id"))
    later = running(moves, [F.desc("moment")], "product_id", {"later": F.col("change")})
    stock = later.select("product_id", "moment", (F.col("quantity") - F.col("later")).alias("stock"), "change")
    total = moves.groupBy("product_id").agg(F.sum("change").alias("total"))
    opening = stocked.join(total, "product_id", "left").select(
        "product_id", F.lit(None).cast("timestamp_ntz").alias("moment"), (F.col("quantity") - F.coalesce("total", F.lit(0))).alias("stock"), F.lit(None).cast("bigint").alias("change"))
    out, was_out = F.col("stock") <= 0, F.col("stock") - F.col("change") <= 0
    begins = out & (F.col("moment").isNull() | ~was_out)
    rows = running(opening.unionByName(stock), [F.asc_nulls_first("moment")], "product_id", {"earlier": begins.cast("bigint")})
    return (rows.where(out | was_out).groupBy("product_id", (F.col("earlier") + begins.cast("bigint")).alias("period"))
            .agg(F.max(F.when(begins, F.col("moment"))).alias("started_at"), F.max(F.when(~out, F.col("moment"))).alias("ended_at"),
                 F.min(F.when(out, F.col("stock"))).cast("bigint").alias("lowest_stock"))
            .drop("period"))


def daily_open_orders(order_logs: DataFrame) -> DataFrame:
    """Orders open at the end of each day, and how many opened and closed since the day before.

    The latest status change up to a moment tells an order's status; before the
    first one, a created order is received. Every day from the first to the last
    logged one has a row. An order is looked at only on days on which it changed.
    """
    created = F.col("action").isin(ORDER_CREATED, SEED_CREATED)
    changed = F.col("action").startswith(STATUS_CHANGED)
    logs = (distinct_logs(order_logs.where(F.col("order_id").isNotNull() & F.col("timestamp").isNotNull() & (created | changed)))
            .withColumn("day", F.to_date("timestamp")))
    status = F.struct(F.expr(f"substring(action, {len(STATUS_CHANGED) + 1})").alias("text"))
    days = logs.groupBy("order_id", "day").agg(F.max_by(status, F.when(changed, F.struct("timestamp", "log_id"))).alias("status"),
                                               F.max(created).alias("created"))
    so_far = Window.partitionBy("order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select("order_id", "day", F.last("status", ignorenulls=True).over(so_far)["text"].alias("status"), F.max("created").over(so_far).alias("created"))
    is_open = F.coalesce("status", F.when(F.col("created"), F.lit(OPEN_STATUSES[1]))).isin(*OPEN_STATUSES)
    order = Window.partitionBy("order_id").orderBy("day")
    turns = known.select("day", "order_id", F.coalesce(is_open, F.lit(False)).alias("open")).withColumn("was_open", F.lag("open", 1, False).over(order))
    per_day = turns.groupBy("day").agg(F.count_if(F.expr("open and not was_open")).alias("opened"), F.count_if(F.expr("was_open and not open")).alias("closed"))
    all_days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.expr("sequence(first, last)")).alias("day"))
    filled = all_days.join(per_day, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed")])
    # One row a day is left, so one task adds them up.
    return filled.select("day", F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("day")).alias("open_orders"), "opened", "closed")


STOCKOUT_PERIODS_SQL = """
WITH logs AS (SELECT DISTINCT log_id, product_id, quantity_change, timestamp FROM product_logs),
moments AS (SELECT DISTINCT product_id, timestamp AS moment FROM logs UNION SELECT product_id, NULL FROM products),
stock AS (
  SELECT p.product_id, m.moment, p.quantity - COALESCE(SUM(l.quantity_change), 0) AS stock
  FROM products p JOIN moments m ON p.product_id = m.product_id
  LEFT JOIN logs l ON l.product_id = p.product_id AND (m.moment IS NULL OR l.timestamp > m.moment)
  WHERE p.quantity IS NOT NULL GROUP BY p.product_id, m.moment, p.quantity),
flagged AS (
  SELECT *, stock <= 0 AND COALESCE(LAG(stock) OVER w, 1) > 0 AS begins, LEAD(moment) OVER w AS following
  FROM stock WINDOW w AS (PARTITION BY product_id ORDER BY moment NULLS FIRST)),
numbered AS (SELECT *, SUM(begins::INT) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS period FROM flagged)
SELECT product_id, MIN(moment) FILTER (begins) AS started_at, arg_max_null(following, COALESCE(moment, TIMESTAMP '0001-01-01')) AS ended_at,
       CAST(MIN(stock) AS BIGINT) AS lowest_stock
FROM numbered WHERE stock <= 0 GROUP BY product_id, period
"""

DAILY_OPEN_ORDERS_SQL = """
WITH logs AS (
  SELECT DISTINCT log_id, order_id, action, timestamp FROM order_logs
  WHERE order_id IS NOT NULL AND timestamp IS NOT NULL
    AND (action IN ('Order created', 'Order created (Seed)') OR starts_with(action, 'Status changed to '))),
days AS (SELECT UNNEST(generate_series(MIN(timestamp::DATE), MAX(timestamp::DATE), INTERVAL 1 DAY))::DATE AS day FROM logs),
ends AS (SELECT DISTINCT order_id, timestamp::DATE AS day FROM logs),
states AS (
  SELECT e.order_id, e.day, COALESCE(
    arg_max(substring(l.action, 19), (l.timestamp, l.log_id)) FILTER (starts_with(l.action, 'Status')), 'Order Received') IN ('Pending', 'Order Received') AS open
  FROM ends e JOIN logs l ON l.order_id = e.order_id AND l.timestamp < e.day + INTERVAL 1 DAY GROUP BY ALL),
turns AS (SELECT day, open, COALESCE(LAG(open) OVER (PARTITION BY order_id ORDER BY day), FALSE) AS was_open FROM states)
SELECT d.day, CAST(SUM(COUNT(*) FILTER (open AND NOT was_open) - COUNT(*) FILTER (was_open AND NOT open)) OVER (ORDER BY d.day) AS BIGINT) AS open_orders,
       COUNT(*) FILTER (open AND NOT was_open) AS opened, COUNT(*) FILTER (was_open AND NOT open) AS closed
FROM days d LEFT JOIN turns t ON t.day = d.day GROUP BY d.day
"""
