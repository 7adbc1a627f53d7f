"""Load job: raw extracts in, typed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_run_dir
from orderlens.sources.tables import TABLE_NAMES, load_tables, save_tables, table_path


def load_tables_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the seven extracts with their declared schemas (absent ones as empty tables),
    write them as typed tables to a new folder, and report the stored row counts.

    A column of another type fails the job; values are stored unchanged.
    """
    out = out or new_run_dir(spark, "load")
    save_tables(load_tables(spark, root), out)
    counts = [spark.read.parquet(table_path(out, name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in TABLE_NAMES]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


LOAD_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'order_logs', COUNT(*) FROM order_logs
UNION ALL SELECT 'product_logs', COUNT(*) FROM product_logs
UNION ALL SELECT 'change_requests', COUNT(*) FROM change_requests
"""
