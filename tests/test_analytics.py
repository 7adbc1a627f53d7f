"""Reports of the analytics and start pages against SQL over the same files."""

import pytest

from orderlens.operators import analytics as A
from orderlens.plans import reports as R
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (R.sales_by_category_job, A.SALES_BY_CATEGORY_SQL, True),
    (R.top_selling_products_job, A.TOP_SELLING_PRODUCTS_SQL, True),
    (R.pending_orders_count_job, A.PENDING_ORDERS_COUNT_SQL, True),
    (R.order_totals_job, A.ORDER_TOTALS_SQL, False),
    (R.category_share_job, A.CATEGORY_SHARE_SQL, False),
    (R.low_stock_items_job, A.LOW_STOCK_ITEMS_SQL, False),
    (R.flag_low_stock_job, A.FLAG_LOW_STOCK_SQL, False),
    (R.inventory_value_by_category_job, A.INVENTORY_VALUE_BY_CATEGORY_SQL, False),
    (R.dashboard_alerts_job, A.DASHBOARD_ALERTS_SQL, False),
    (R.product_rank_in_category_job, A.PRODUCT_RANK_IN_CATEGORY_SQL, False),
    (R.last_sku_per_category_job, A.LAST_SKU_PER_CATEGORY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql, ordered):
    from tests.conftest import data_root
    root = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, root).collect(), duckdb_rows(root, sql), ordered=ordered)


def test_summaries_hold_the_flat_reports(spark, sf001):
    summary = R.analytics_summary_job(spark, sf001).collect()
    assert len(summary) == 1
    cats = [tuple(r) for r in summary[0]["sales_by_category"]]
    assert cats == [tuple(r) for r in R.sales_by_category_job(spark, sf001).collect()]
    tops = [tuple(r) for r in summary[0]["top_products"]]
    assert tops == [tuple(r) for r in R.top_selling_products_job(spark, sf001).collect()]
    dash = R.dashboard_summary_job(spark, sf001).collect()[0]
    low = sorted(tuple(r) for r in R.low_stock_items_job(spark, sf001).collect())
    assert [tuple(r) for r in dash["low_stock"]] == low
    assert dash["pending_orders"] == R.pending_orders_count_job(spark, sf001).collect()[0][0]


def test_empty_tables_give_empty_documents(spark, tmp_path):
    summary = R.analytics_summary_job(spark, str(tmp_path)).collect()
    assert summary[0]["sales_by_category"] == [] and summary[0]["top_products"] == []
    dash = R.dashboard_summary_job(spark, str(tmp_path)).collect()[0]
    assert dash["low_stock"] == [] and dash["pending_orders"] == 0
    alerts = sorted(tuple(r) for r in R.dashboard_alerts_job(spark, str(tmp_path)).collect())
    assert alerts == [
        ("low_stock", "success", None, "All good! No items are currently low on stock."),
        ("pending_orders", "success", None, "Great job! No orders are pending shipment."),
    ]


def test_cart_totals(spark):
    from decimal import Decimal
    carts = spark.createDataFrame([(1, [(1, 2), (2, 1)]), (2, [(9, 3)]), (3, [])],
                                  "seq bigint, items array<struct<product_id:bigint,quantity:bigint>>")
    products = spark.createDataFrame([(1, Decimal("10.50")), (2, Decimal("3.00"))],
                                     "product_id bigint, price decimal(12,2)")
    got = {r.seq: r.computed_total for r in A.cart_totals(carts, products).collect()}
    assert got == {1: Decimal("24.00"), 2: None, 3: None}
