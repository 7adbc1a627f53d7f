"""Sample data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.generate import generate_orders
from orderlens.session import new_run_dir
from orderlens.sources.versions import read_version, save_changes


def generate_orders_job(spark: SparkSession, root: str, n: int = 40, seed: int = 42,
                        as_of: str = "2026-01-01 00:00:00", out: str | None = None) -> DataFrame:
    """Generate ``n`` sample orders for the stored customers and products and write
    what they add and change (orders, lines, stock, both logs) as a new version."""
    out = out or new_run_dir(spark, "generate-orders")
    changes, orders = generate_orders(spark, read_version(spark, root), n, seed, as_of)
    orders.write.mode("errorifexists").parquet(f"{out}/generated_orders")
    save_changes(spark, root, changes, out)
    return spark.read.parquet(f"{out}/generated_orders")
