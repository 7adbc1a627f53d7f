"""Data-quality and insight jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import insights as I
from orderlens.operators import integrity as G
from orderlens.operators import timelines
from orderlens.session import new_run_dir
from orderlens.sources.tables import read_table


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def integrity_check_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every violation of the declared rules, written as a report table."""
    tables = {n: read_table(spark, root, n) for n in G.CHECKED_TABLES}
    report = G.integrity_check(tables)
    path = out or new_run_dir(spark, "integrity")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def late_log_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows written late in either log."""
    return G.late_log_rows(*_t(spark, root, "order_logs", "product_logs"))


def duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers registered more than once, by normalised name."""
    return G.duplicate_customers(*_t(spark, root, "customers"))


def order_total_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from their lines at current prices."""
    return G.order_total_mismatch(*_t(spark, root, "shop_orders", "order_items", "products"))


def status_log_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status disagrees with their last logged status change."""
    return G.status_log_mismatch(*_t(spark, root, "shop_orders", "order_logs"))


def stock_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand against logged movements and order lines, per product."""
    return G.stock_reconciliation(*_t(spark, root, "products", "product_logs", "order_items"))


def stock_as_of_job(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Stock per product at a past moment, from current stock and later movements."""
    return G.stock_as_of(*_t(spark, root, "products", "product_logs"), as_of)


def status_change_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Status changes per day and target status."""
    return I.status_change_counts(*_t(spark, root, "order_logs"))


def order_fulfilment_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours from order creation to first delivery, from the audit log."""
    return I.order_fulfilment_times(*_t(spark, root, "order_logs"))


def customer_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend and first/last order date per customer."""
    return I.customer_order_summary(*_t(spark, root, "customers", "shop_orders"))


def customer_spend_rank_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by spend within their city."""
    return I.customer_spend_rank_by_city(*_t(spark, root, "customers", "shop_orders"))


def monthly_sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per month and category."""
    return I.monthly_sales_by_category(*_t(spark, root, "order_items", "shop_orders", "products"))


def days_of_stock_cover_job(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                            window_days: int = 28) -> DataFrame:
    """Days of stock left at the recent sales rate."""
    return I.days_of_stock_cover(*_t(spark, root, "products", "order_items", "shop_orders"),
                                 as_of=as_of, window_days=window_days)


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customer cohorts and their repeat ordering."""
    return I.cohort_retention(*_t(spark, root, "shop_orders"))


def customer_segments_job(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    """Recency-frequency-spend segments of ordering customers."""
    return I.customer_segments(*_t(spark, root, "customers", "shop_orders"), as_of=as_of)


def demand_forecast_job(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    """Four-week unit forecast per product from two years of lines."""
    return I.demand_forecast(*_t(spark, root, "order_items", "shop_orders", "products"), as_of=as_of)


def reorder_suggestions_job(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                            window_days: int = 28, target_days: int = 28) -> DataFrame:
    """Products to reorder, with the units that restore four weeks of cover above the reorder level."""
    return I.reorder_suggestions(*_t(spark, root, "products", "order_items", "shop_orders"),
                                 as_of=as_of, window_days=window_days, target_days=target_days)


def stockout_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each product was out of stock."""
    return timelines.stockout_periods(read_table(spark, root, "products"), read_table(spark, root, "product_logs"))


def daily_open_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders open at the end of each day, and those opened and closed on it."""
    return timelines.daily_open_orders(read_table(spark, root, "order_logs"))
