"""Customer, sales and operations insights derived from orders, lines and logs.

Aggregations are written so that a hot key (a loyal customer with many
orders, a best-selling product) is absorbed by partial aggregation before any
shuffle, and joins then see one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import seconds_between
from orderlens.operators.integrity import status_rows
from orderlens.operators.lookup import distinct_logs
from orderlens.operators.ordering import rank_within

CREATED_ACTIONS = ("Order created", "Order created (Seed)")
DELIVERED_ACTION = "Status changed to Delivered"


def status_change_counts(order_logs: DataFrame) -> DataFrame:
    """Status changes per calendar day and target status."""
    return (status_rows(order_logs)
            .groupBy(F.to_date("timestamp").alias("day"), "new_status")
            .agg(F.count(F.lit(1)).alias("changes")))


def order_fulfilment_times(order_logs: DataFrame) -> DataFrame:
    """Hours from each order's first creation log to its first Delivered log."""
    # Repeated rows do not change a minimum.
    logs = order_logs.where(F.col("order_id").isNotNull() & F.col("action").isin(*CREATED_ACTIONS, DELIVERED_ACTION))
    per_order = (logs.groupBy("order_id")
                 .agg(F.min(F.when(F.col("action").isin(*CREATED_ACTIONS), F.col("timestamp"))).alias("created_at"),
                      F.min(F.when(F.col("action") == DELIVERED_ACTION, F.col("timestamp"))).alias("delivered_at")))
    seconds = seconds_between(F.col("created_at"), F.col("delivered_at"))
    return (per_order.where(F.col("created_at").isNotNull() & F.col("delivered_at").isNotNull())
            .select("order_id", "created_at", "delivered_at", (seconds / 3600.0).alias("hours")))


def orders_per_customer(shop_orders: DataFrame) -> DataFrame:
    """customer_id, orders, spent, first_order_date, last_order_date from stored orders."""
    return (shop_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total").cast("decimal(38,2)").alias("spent"),
                 F.min("date").alias("first_order_date"), F.max("date").alias("last_order_date")))


def customer_order_summary(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per stored customer with orders: count, money spent by stored totals, first and last date."""
    return (orders_per_customer(shop_orders).join(customers.select("customer_id", "name"), "customer_id")
            .select("customer_id", "name", "orders", "spent", "first_order_date", "last_order_date"))


def customer_spend_rank_by_city(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Customers ranked by money spent within their exact city; unknown spend ranks last.

    Ranking spreads a large city over many tasks (``ordering.rank_within``).
    """
    spend = (orders_per_customer(shop_orders).select("customer_id", "spent")
             .join(customers.select("customer_id", "city"), "customer_id"))
    return rank_within(spend.select("customer_id", "city", "spent"), "city", "spent", "customer_id", "spend_rank")


def monthly_sales_by_category(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per month of the order date and product category.

    Lines are first summed per (month, product); the catalogue join then sees
    one row per product and month.
    """
    months = shop_orders.select("order_id", F.trunc("date", "month").cast("date").alias("month"))
    per_product = (order_items.select("order_id", "product_id", "quantity")
                   .join(months, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.sum("quantity").alias("units")))
    return (per_product.join(products.select("product_id", "category", "price"), "product_id")
            .groupBy("month", "category")
            .agg(F.sum("units").alias("units"),
                 F.sum(F.col("units") * F.col("price")).cast("decimal(38,2)").alias("revenue")))


def days_of_stock_cover(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                        as_of: str = "2026-01-01 00:00:00", window_days: int = 28) -> DataFrame:
    """Days each product's stock lasts at its sales rate over the last ``window_days`` days."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(window_days))
    recent = shop_orders.where((F.col("creation_timestamp") >= start) & (F.col("creation_timestamp") < end))
    units = (order_items.join(recent.select("order_id"), "order_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_window")))
    rate = F.col("units_window") / F.lit(float(window_days))
    return (products.select("product_id", "quantity").join(units, "product_id", "left")
            .select("product_id", "quantity",
                    F.coalesce("units_window", F.lit(0)).cast("bigint").alias("units_window"))
            .withColumn("daily_rate", rate.cast("double"))
            .withColumn("cover_days", F.when(F.col("quantity").isNotNull() & (F.col("daily_rate") > 0),
                                             F.col("quantity") / F.col("daily_rate"))))


def months_between_starts(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Customers per first-order month cohort still ordering N calendar months later."""
    active = (shop_orders.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
              .select("customer_id", F.trunc("date", "month").cast("date").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", months_between_starts(F.col("month"), F.col("cohort_month")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size"))


SEGMENTS = (
    # (name, rule over recency/frequency/monetary scores 1-5, 5 best)
    ("Champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("Loyal", "f >= 4"),
    ("Big spenders", "m >= 4"),
    ("New", "r >= 4 AND f <= 2"),
    ("At risk", "r <= 2 AND f >= 3"),
    ("Lost", "r <= 2"),
)


def customer_segments(customers: DataFrame, shop_orders: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and spend scores (1-5, by quintile) and a segment per ordering customer.

    Quintile boundaries come from one approximate-percentile aggregate (twelve
    numbers read back as plan literals), so no step ranks all customers in a
    single task.
    """
    stats = customer_order_summary(customers, shop_orders).withColumn(
        "recency_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")))
    spent = F.coalesce(F.col("spent"), F.lit(0)).cast("double")
    stats = stats.withColumn("spend", spent)
    qs = [0.2, 0.4, 0.6, 0.8]
    bounds = stats.agg(F.percentile_approx("recency_days", qs, 10000).alias("r"),
                       F.percentile_approx("orders", qs, 10000).alias("f"),
                       F.percentile_approx("spend", qs, 10000).alias("m")).first()

    def score(col: str, bound: str, higher_is_better: bool) -> Column:
        b = (bounds[bound] if bounds is not None else None) or []
        above = sum(((F.col(col) > F.lit(v)).cast("int") for v in b if v is not None), F.lit(0))
        return (F.lit(1) + above) if higher_is_better else (F.lit(5) - above)

    scored = stats.select("customer_id", "name", "recency_days", "orders", "spent",
                          score("recency_days", "r", False).alias("r"),
                          score("orders", "f", True).alias("f"),
                          score("spend", "m", True).alias("m"))
    segment = F.lit("Regular")
    for name, rule in reversed(SEGMENTS):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.select("customer_id", "name", "recency_days", "orders", "spent",
                         F.col("r").alias("recency_score"), F.col("f").alias("frequency_score"),
                         F.col("m").alias("monetary_score"), segment.alias("segment"))


def demand_forecast(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame,
                    as_of: str = "2026-01-01", history_weeks: int = 104, horizon_weeks: int = 4,
                    alpha: float = 0.3, trend_weeks: int = 26) -> DataFrame:
    """Weekly units per stored product for the next ``horizon_weeks`` weeks.

    History: units of lines whose order date falls in the ``history_weeks``
    whole weeks before ``as_of`` (weeks start on Monday; weeks without sales
    count as zero). Forecast = exponentially weighted level (weight ``alpha``)
    plus the least-squares weekly trend of the last ``trend_weeks`` weeks, per
    week ahead, never below zero. Each product's sums are closed-form
    aggregates, so the whole forecast is one aggregation over the lines.
    """
    end_week = F.date_trunc("week", F.lit(as_of).cast("timestamp")).cast("date")
    start_week = F.date_sub(end_week, 7 * history_weeks)
    dated = (shop_orders.where((F.col("date") >= start_week) & (F.col("date") < end_week))
             .select("order_id", F.date_trunc("week", F.col("date").cast("timestamp")).cast("date").alias("week")))
    weekly = (order_items.join(dated, "order_id").groupBy("product_id", "week")
              .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    # age 0 = the last full week before as_of
    age = (F.datediff(end_week, F.col("week")) / 7 - 1).cast("int")
    weekly = weekly.withColumn("age", age)
    decay = F.pow(F.lit(1 - alpha), F.col("age"))
    # Level: sum of alpha*(1-alpha)^age*units over weeks, normalised by the weight of all history weeks
    # (weeks without sales add zero to the numerator but still carry weight).
    norm = sum(alpha * (1 - alpha) ** a for a in range(history_weeks))
    n = trend_weeks
    x = (F.lit(n - 1) - F.col("age")).cast("double")  # 0 .. n-1, oldest to newest
    in_trend = F.col("age") < n
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    per_product = weekly.groupBy("product_id").agg(
        (F.sum(F.lit(alpha) * decay * F.col("units")) / F.lit(norm)).alias("level"),
        F.sum(F.when(in_trend, F.col("units")).otherwise(0)).cast("double").alias("sy"),
        F.sum(F.when(in_trend, x * F.col("units")).otherwise(0)).cast("double").alias("sxy"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("weeks_ahead")
    return (products.select("product_id").join(per_product, "product_id", "left")
            .fillna(0.0, subset=["level", "sy", "sxy"])
            .select("product_id", "level", slope.alias("trend"), ahead)
            .select("product_id", F.date_add(end_week, (F.col("weeks_ahead") - 1) * 7).alias("week_start"),
                    "weeks_ahead",
                    F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * F.col("weeks_ahead"))
                    .alias("forecast_units")))


STATUS_CHANGE_COUNTS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, substring(action, 19) AS new_status, COUNT(*) AS changes
FROM (SELECT DISTINCT * FROM order_logs) WHERE starts_with(action, 'Status changed to ')
GROUP BY 1, 2
"""

ORDER_FULFILMENT_TIMES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_logs),
a AS (SELECT order_id,
             MIN(CASE WHEN action IN ('Order created', 'Order created (Seed)') THEN timestamp END) AS created_at,
             MIN(CASE WHEN action = 'Status changed to Delivered' THEN timestamp END) AS delivered_at
      FROM l WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, created_at, delivered_at, CAST(epoch(delivered_at) - epoch(created_at) AS DOUBLE) / 3600.0 AS hours
FROM a WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT c.customer_id, c.name, COUNT(*) AS orders, CAST(SUM(o.total) AS DECIMAL(38,2)) AS spent,
       MIN(o.date) AS first_order_date, MAX(o.date) AS last_order_date
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
"""

CUSTOMER_SPEND_RANK_BY_CITY_SQL = """
WITH s AS (
  SELECT c.customer_id, c.city, CAST(SUM(o.total) AS DECIMAL(38,2)) AS spent
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.city)
SELECT customer_id, city, spent,
       CAST(RANK() OVER (PARTITION BY city ORDER BY spent DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM s
"""

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', o.date) AS DATE) AS month, p.category,
       CAST(SUM(oi.quantity) AS BIGINT) AS units, CAST(SUM(oi.quantity * p.price) AS DECIMAL(38,2)) AS revenue
FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
JOIN products p ON oi.product_id = p.product_id
GROUP BY 1, 2
"""

DAYS_OF_STOCK_COVER_SQL = """
WITH u AS (
  SELECT oi.product_id, SUM(oi.quantity) AS units_window
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  WHERE o.creation_timestamp >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 28 DAY
    AND o.creation_timestamp < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY oi.product_id)
SELECT p.product_id, p.quantity, CAST(COALESCE(u.units_window, 0) AS BIGINT) AS units_window,
       CAST(COALESCE(u.units_window, 0) AS DOUBLE) / 28.0 AS daily_rate,
       CASE WHEN p.quantity IS NOT NULL AND COALESCE(u.units_window, 0) > 0
            THEN CAST(p.quantity AS DOUBLE) / (CAST(COALESCE(u.units_window, 0) AS DOUBLE) / 28.0) END AS cover_days
FROM products p LEFT JOIN u ON p.product_id = u.product_id
"""

COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month
  FROM shop_orders WHERE customer_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       COUNT(*) AS active_customers, s.cohort_size
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON c.cohort_month = s.cohort_month
GROUP BY 1, 2, 4
"""


def reorder_suggestions(products: DataFrame, order_items: DataFrame, shop_orders: DataFrame,
                        as_of: str = "2026-01-01 00:00:00", window_days: int = 28,
                        target_days: int = 28) -> DataFrame:
    """Products to reorder and how many units, so stock covers ``target_days`` above the reorder level.

    target_stock = min_quantity + ceil(daily_rate x target_days), with the
    daily rate of ``days_of_stock_cover``; one row per stored product with
    known stock and reorder level whose suggested_quantity
    (target_stock - quantity) is positive.
    """
    cover = days_of_stock_cover(products, order_items, shop_orders, as_of, window_days)
    target = F.col("min_quantity") + F.ceil(F.col("daily_rate") * target_days).cast("bigint")
    return (cover.select("product_id", "daily_rate")
            .join(products.select("product_id", "name", "quantity", "min_quantity")
                  .where(F.col("quantity").isNotNull() & F.col("min_quantity").isNotNull()), "product_id")
            .withColumn("target_stock", target)
            .withColumn("suggested_quantity", F.col("target_stock") - F.col("quantity"))
            .where(F.col("suggested_quantity") > 0)
            .select("product_id", "name", "quantity", "min_quantity", "daily_rate", "target_stock",
                    "suggested_quantity"))


REORDER_SUGGESTIONS_SQL = """
WITH u AS (
  SELECT oi.product_id, SUM(oi.quantity) AS units_window
  FROM order_items oi JOIN shop_orders o ON oi.order_id = o.order_id
  WHERE o.creation_timestamp >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 28 DAY
    AND o.creation_timestamp < TIMESTAMP '2026-01-01 00:00:00'
  GROUP BY oi.product_id),
r AS (
  SELECT p.product_id, p.name, p.quantity, p.min_quantity,
         CAST(COALESCE(u.units_window, 0) AS DOUBLE) / 28.0 AS daily_rate
  FROM products p LEFT JOIN u ON p.product_id = u.product_id
  WHERE p.quantity IS NOT NULL AND p.min_quantity IS NOT NULL),
t AS (SELECT *, CAST(min_quantity + CEIL(daily_rate * 28) AS BIGINT) AS target_stock FROM r)
SELECT product_id, name, quantity, min_quantity, daily_rate, target_stock,
       CAST(target_stock - quantity AS BIGINT) AS suggested_quantity
FROM t WHERE target_stock - quantity > 0
"""
