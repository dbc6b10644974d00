"""Tests for the conformed star schema, line-level sales fact and inactive customer erasure. All PII is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    get_executed_plan,
    raw,
    crash_before_commit,
    collect_sorted,
    write_tables,
)
from tillhouse import FolderSource, Warehouse
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators import joins
from tillhouse.plans import sales_lines
from tillhouse.plans.conform import load_conformed_star
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.snapshot import customer_snapshot
from tillhouse.quality.data_tests import FailedCheckError
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS


def test_conformed_star_standardizes_spelling_and_enforces_referential_integrity(
    spark, warehouse, tmp_path
):
    regions = [" north ", "north", "NORTH", "east", "East", "  ", None, "Éa", "éa"]
    tables = {
        CUSTOMERS: [
            {"customer_id": key, "region": region} for key, region in enumerate(regions)
        ]
        * 2,
        ORDERS: [{"order_id": 1, "customer_id": 77}],
        ORDER_ITEMS: [
            {"order_item_id": key, "order_id": key or None, "product_id": key}
            for key in range(3)
        ],
    }
    report_df = load_conformed_star(
        FolderSource(spark, write_tables(tmp_path, tables)), warehouse
    )
    expected_regions = [
        "north",
        "north",
        "north",
        "East",
        "East",
        None,
        None,
        "Éa",
        "éa",
    ]
    customer_rows = collect_sorted(
        spark.table("conformed.dim_customers"), "customer_id", "region"
    )
    assert customer_rows == [*enumerate(expected_regions), (77, None)]
    assert collect_sorted(
        spark.table("conformed.dim_products"), "product_id", "category"
    ) == [(1, None)]
    quarantined_rows = collect_sorted(
        spark.table("audit.conformed_line_quarantine"), "order_item_id", "reject_reason"
    )
    assert quarantined_rows == [(0, "null_order"), (2, "unknown_order")]
    assert {
        ("dim_customers", 9, 0, 4, 1, 10),
        ("dim_order_items", 0, 2, 0, 0, 1),
    } < set(collect_sorted(report_df))


def test_allocations_are_published_only_if_they_reconcile_to_the_cent(
    spark, warehouse, tmp_path, monkeypatch
):
    order_amounts = {1: "10.00", 2: "-0.05", 3: None, 4: "7.00", 5: "8.00"}
    line_prices = [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 5),
        (5, 3),
        (5, -1),
        (5, None),
        (9, 1),
    ]
    line_defaults = {"quantity": 1, "discount_amount": 0}
    tables = {
        ORDERS: [
            {"order_id": key, "total_order_amount": amount}
            for key, amount in order_amounts.items()
        ],
        ORDER_ITEMS: [
            line_defaults
            | {"order_item_id": key, "order_id": order_id, "unit_price": price}
            for key, (order_id, price) in enumerate(line_prices)
        ],
    }
    source = FolderSource(spark, write_tables(tmp_path, tables))
    fact_rows = collect_sorted(
        sales_lines.build_sales_lines(source, warehouse),
        "order_id",
        "order_item_id",
        "allocated_amount",
    )
    expected_amounts = [
        "3.33",
        "3.34",
        "3.33",
        "-0.03",
        "-0.02",
        None,
        "7",
        "6",
        "2",
        "0",
    ]
    assert [amount for *_, amount in fact_rows] == [
        amount and Decimal(amount) for amount in expected_amounts
    ]
    assert collect_sorted(
        spark.table("audit.fact_sales_lines_rejects"), "order_id"
    ) == [(9,)]

    original_allocate = sales_lines.allocate
    monkeypatch.setattr(
        sales_lines,
        "allocate",
        lambda *inputs: original_allocate(*inputs).where("order_id != 2"),
    )
    with pytest.raises(FailedCheckError, match="25.00, but the orders to 24.95"):
        sales_lines.build_sales_lines(source, warehouse)
    assert spark.table("dwh.fact_sales_lines").count() == len(expected_amounts)


def test_allocation_shuffles_lines_once_and_skew_handling_preserves_results(
    scattered, monkeypatch
):
    orders_df = raw(
        scattered,
        ORDERS,
        *({"order_id": key, "total_order_amount": "10.01"} for key in range(4))
    )
    line_defaults = {"quantity": 1, "discount_amount": 0}
    line_keys = enumerate([0] * 30 + [1, 1, 2] + [9, None] * 6)
    rows = (
        line_defaults
        | {"order_item_id": key, "order_id": order_id, "unit_price": key % 4}
        for key, order_id in line_keys
    )
    inputs = raw(scattered, ORDER_ITEMS, *rows), FACT_SALES.stage(orders_df)
    baseline_df = sales_lines.allocate(*inputs)
    assert get_executed_plan(baseline_df).count("Exchange hashpartitioning") == 2

    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_HOT_ROWS", 5)
    skew_split_df = sales_lines.allocate(*inputs)
    assert "_slice" in get_executed_plan(skew_split_df)
    assert (
        collect_sorted(skew_split_df) == collect_sorted(baseline_df)
        and len(collect_sorted(baseline_df)) == 34
    )


def read_parquet_as_text(warehouse):
    files = Path(urlparse(warehouse.location).path).rglob("part-*.parquet")
    return str([pq.ParquetFile(file).read().to_pylist() for file in files])


@pytest.fixture
def erase(spark, warehouse):
    """Seed three customers (only the first is inactive) and return a function that runs erasure on a warehouse."""
    signups = [
        (1, "Gone", "2022-06-30 23:59:59"),
        (2, "Joined", "2022-07-01"),
        (3, "Bought", None),
    ]
    rows = [
        {
            "customer_id": key,
            "customer_name": name,
            "email": name,
            "signup_date": signup_date,
        }
        for key, name, signup_date in signups
    ]
    customers_df = raw(spark, CUSTOMERS, *rows)
    warehouse.table("dim_customers").replace(customers_df)
    customer_snapshot(warehouse).record(customers_df, datetime(2024, 1, 1))
    customer_snapshot(warehouse).record(
        customers_df.replace("Gone", "Gone again"), datetime(2025, 1, 1)
    )
    customer_snapshot(warehouse).record(
        customers_df.union(customers_df.replace("Gone", "Gone?")), datetime(2025, 2, 1)
    )
    orders_df = raw(
        spark,
        ORDERS,
        {"order_id": 1, "customer_id": 3, "order_timestamp": "2030-01-01"},
    )
    return lambda target_warehouse: erase_inactive_customers(
        target_warehouse, [customers_df], orders_df, date(2022, 7, 1)
    )


def test_erasure_recovers_from_crash_and_purges_pii_written_by_current_run(
    warehouse, erase
):
    with crash_before_commit("snapshots.dim_customer_snapshot"):
        erase(warehouse)
    result = erase(warehouse)
    assert collect_sorted(result.customers) == [(1,)] and result.folders_to_expire == []
    history = collect_sorted(
        customer_snapshot(warehouse).table.read(), "customer_id", "email"
    )
    assert history == [(1, None), (1, None), (2, "Joined"), (3, "Bought")]
    assert "Gone" not in read_parquet_as_text(warehouse)


def test_erasure_reports_files_from_previous_runs_without_deleting_them(
    spark, warehouse, erase
):
    folders = erase(Warehouse(spark, warehouse.location)).folders_to_expire
    assert folders and all(Path(urlparse(folder).path).exists() for folder in folders)
    assert collect_sorted(spark.table("dwh.dim_customers"), "customer_name") == [
        (None,),
        ("Bought",),
        ("Joined",),
    ]
