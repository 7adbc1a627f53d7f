"""Sample generation invariants, typed loading and the full request replay."""

import datetime as dt

import pytest
from orderlens.plans import generate as G
from orderlens.plans import load as L
from orderlens.sources.tables import SchemaMismatch, read_table
from tests.conftest import assert_same_rows, duckdb_rows


def test_generation_needs_customers_and_products(spark, tmp_path):
    empty = str(tmp_path / "empty")
    assert G.generate_orders_job(spark, empty, n=10, out=str(tmp_path / "o")).count() == 0


def test_load_tables_counts_and_rejects_wrong_types(spark, sf001, tmp_path):
    got = L.load_tables_job(spark, sf001, out=str(tmp_path / "typed")).collect()
    assert_same_rows(got, duckdb_rows(sf001, L.LOAD_TABLES_SQL))
    bad = str(tmp_path / "bad")
    spark.createDataFrame([(1, "x")], "product_id int, name string").write.parquet(f"{bad}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "products")
    missing = read_table(spark, str(tmp_path / "nothing"), "order_logs")
    assert missing.count() == 0 and missing.columns == ["log_id", "order_id", "action", "timestamp"]


def test_generated_catalogue_and_customers(spark):
    from orderlens.operators import generate as GEN
    products = GEN.generate_products(spark, 600, seed=3).collect()
    assert len(products) == 600 and len({p.sku for p in products}) == 600
    for p in products:
        low, high = GEN.CATEGORY_PRICES[p.category]
        assert low <= p.price <= high and 20 <= p.quantity <= 100 and p.min_quantity in (5, 10, 15)
    per_cat = {}
    for p in sorted(products, key=lambda r: r.product_id):
        per_cat.setdefault(p.category, []).append(p.sku)
    assert all(skus[0].endswith("001") and skus[-1].endswith(f"{len(skus):03d}") for skus in per_cat.values())
    customers = GEN.generate_customers(spark, 5000, seed=3).collect()
    ids = [c.id_number for c in customers]
    assert len(set(ids)) == 5000 and all(len(i) == 9 and i.isdigit() for i in ids)
