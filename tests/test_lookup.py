"""Searches and lookups against SQL over the same files, plus the LIKE edge cases."""

from decimal import Decimal

import pytest

from orderlens.operators import lookup as L
from orderlens.plans import lookups as P
from tests.conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    (P.search_products_job, L.SEARCH_PRODUCTS_SQL, True),
    (P.get_products_job, L.GET_PRODUCTS_SQL, False),
    (P.order_history_job, L.ORDER_HISTORY_SQL, True),
    (P.product_history_job, L.PRODUCT_HISTORY_SQL, True),
    (P.search_orders_job, L.SEARCH_ORDERS_SQL, True),
    (P.order_headers_job, L.ORDER_HEADERS_SQL, False),
    (P.order_lines_job, L.ORDER_LINES_SQL, False),
    (P.missing_keys_job, L.MISSING_KEYS_SQL, False),
    (P.order_edit_sheet_job, L.ORDER_EDIT_SHEET_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_lookup_matches_sql(spark, folder, job, sql, ordered):
    root = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, root).collect(), duckdb_rows(root, sql), ordered=ordered)


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(1, "JCK001", "Blazer", "Jackets"), (2, "JCK002", "Coat", "Jackets"),
            (3, "TIE001", "Blazer", "Ties"), (4, "TIE999", "Bow_Tie", "Ties"),
            (5, "GEN001", "Écru Cap", "Hats"), (6, None, "Swatch", None),
            (7, None, "back\\slash 100%", "Hats")]
    return spark.createDataFrame(rows, "product_id bigint, sku string, name string, category string")


@pytest.mark.parametrize("term,category,expected", [
    ("tie", "", [4, 3]),
    ("_", "", [7, 6, 5, 4, 3, 2, 1]),
    ("écru", "", []),
    ("Écru", "", [5]),
    ("ÉCRU", "", [5]),
    ("jck", "Jackets", [2, 1]),
    ("k\\s", "", [7]),
    ("0%", "", [7, 5, 3, 2, 1]),
    ("b_w", "", [4]),
    ("", "Ties", [4, 3]),
])
def test_search_follows_like_rules(catalogue, term, category, expected):
    got = [r.product_id for r in L.search_products(catalogue, term, category).collect()]
    assert got == expected


def test_order_details_keeps_orders_without_lines(spark):
    orders = spark.createDataFrame(
        [(1, 1, None, "Pending", None), (3, 1, None, "Order Received", None), (4, 9, None, "pending", None)],
        "order_id bigint, customer_id bigint, date date, status string, total decimal(18,2)")
    customers = spark.createDataFrame(
        [(1, "Alex North", "000000001", None, None, None, None, None)],
        "customer_id bigint, name string, id_number string, phone string, email string, street string, "
        "city string, postal_code string")
    items = spark.createDataFrame([(2, 1, 3, 2), (1, 1, 1, 2), (5, 4, 4, 2)],
                                  "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint")
    products = spark.createDataFrame([(1, "Blazer", Decimal("100.00")), (3, "Tie", Decimal("10.00"))],
                                     "product_id bigint, name string, price decimal(12,2)")
    ids = spark.createDataFrame([(1,), (3,), (4,), (77,)], "order_id bigint")
    docs = {r.order_id: r for r in L.order_details(orders, customers, items, products, ids).collect()}
    assert sorted(docs) == [1, 3]
    assert [i.product_id for i in docs[1]["items"]] == [1, 3]
    assert docs[3]["items"] == []
    assert docs[1]["customer"]["name"] == "Alex North"
