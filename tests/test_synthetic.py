"""Tests that synthetic tables match their schemas, contain valid values and are deterministic for a given seed."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import run_duckdb_query, collect_sorted
from tillhouse import FolderSource
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.synthetic import SyntheticChain

RULES = {
    "customers": "email = 'customer_' || customer_id || '@example.com' AND signup_date > '2015-07-03'",
    "products": "price BETWEEN 5 AND 505 AND cost BETWEEN round(price * 0.45, 2) AND round(price * 0.7, 2)",
    "stores": "DATE '2025-06-30' - opening_date BETWEEN 0 AND 4999",
    "employees": "salary BETWEEN 3000 AND 10000 AND store_id IN (SELECT store_id FROM stores)",
    "order_items": """
        quantity BETWEEN 1 AND 10 AND product_id IN (SELECT product_id FROM products)
        AND discount_amount BETWEEN 0 AND round(quantity * unit_price * 0.3, 2)
    """,
    "orders": """
        customer_id IN (SELECT customer_id FROM customers) AND order_timestamp BETWEEN '2020-07-02' AND '2025-06-30'
        AND total_order_amount
            = (SELECT sum(quantity * unit_price - discount_amount) FROM order_items WHERE order_id = orders.order_id)
    """,
    "inventory": "stock_level BETWEEN 0 AND 999 AND store_id IN (SELECT store_id FROM stores)",
}


@pytest.fixture(scope="module")
def chain(spark):
    return SyntheticChain(spark, datetime(2025, 6, 30), scale=0.02, seed=42)


@pytest.fixture(scope="module")
def folder(chain, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("synthetic"))
    chain.write(output_dir)
    return output_dir


def test_tables_have_declared_columns_and_scaled_row_counts(spark, folder):
    row_counts = [
        FolderSource(spark, folder).current(table).dropna().count()
        for table in RAW_TABLES
    ]
    assert row_counts == [2000, 10, 2, 200, 6000, 20_000, 10_000]


@pytest.mark.parametrize("table", RULES)
def test_values_satisfy_constraints(folder, table):
    assert run_duckdb_query(
        folder, f"FROM {table} WHERE ({RULES[table]}) IS NOT true"
    ).empty


def test_rows_depend_on_seed_but_not_on_partitioning(spark, chain):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert collect_sorted(chain.employees()) == collect_sorted(
        replace(chain, spark=other_session).employees()
    )
    assert collect_sorted(chain.employees()) != collect_sorted(
        replace(chain, seed=43).employees()
    )
