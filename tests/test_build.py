"""Tests for building, resuming, validating and publishing the warehouse."""

from datetime import date, datetime

import pytest

from tests.support import crash_before_commit, collect_sorted, write_tables
from tillhouse import FolderSource
from tillhouse.defaults import AS_OF
from tillhouse.plans.build import MartSettings, build_warehouse, resume_build
from tillhouse.plans.nightly import run_night
from tillhouse.plans.publish import PublishResult, publish_sales
from tillhouse.quality.data_tests import run_data_tests
from tillhouse.sources.schemas import CUSTOMERS, ORDERS

FEBRUARY = datetime(2025, 2, 1)


@pytest.fixture
def source(spark, tmp_path):
    """Return a source with a sale ingested in January, and a refund and a second customer ingested in March."""
    sale = {
        "order_id": 1,
        "customer_id": 1,
        "order_timestamp": "2025-01-01",
        "total_order_amount": 10,
    }
    refund = sale | {
        "order_id": 2,
        "total_order_amount": -4,
        "ingestion_date": "2025-03-01",
    }
    customers = [{"customer_id": 1}, {"customer_id": 2, "ingestion_date": "2025-03-01"}]
    return FolderSource(
        spark,
        write_tables(
            tmp_path / "source", {ORDERS: [sale, refund], CUSTOMERS: customers}
        ),
    )


def test_resume_preserves_original_business_date_and_cutoff(source, warehouse):
    with crash_before_commit("dwh.customers_segmentation"):
        build_warehouse(
            source.before(FEBRUARY),
            warehouse,
            date(2025, 1, 31),
            only=["customers_segmentation"],
        )
    resume_build(source, warehouse)
    segmentation_df = warehouse.table("customers_segmentation").read()
    assert collect_sorted(segmentation_df, "total_spend", "days_since_last_order") == [
        (10, 30)
    ]


def test_nightly_run_is_idempotent_after_crash_or_success(source, warehouse):
    with crash_before_commit("snapshots.dim_customer_snapshot"):
        run_night(source, warehouse, AS_OF)
    for _ in range(2):
        assert collect_sorted(run_night(source, warehouse, AS_OF)) == [
            (AS_OF, 2, 6, 1, 1, 2, 2)
        ]


def test_data_tests_report_failing_rows(source, warehouse):
    build_warehouse(
        source.before(FEBRUARY), warehouse, AS_OF, only=["fact_sales", "dim_customers"]
    )
    assert run_data_tests(source.before(FEBRUARY), warehouse).passed
    assert run_data_tests(source, warehouse, only=["negative_orders"]).passed

    report = run_data_tests(source, warehouse)
    assert not report.passed
    assert {
        name: collect_sorted(failing_df)
        for name, failing_df in report.offenders.items()
    } == {
        "negative_orders": [],
        "reconcile_sales_total": [(10, 6)],
        "reconcile_customer_count": [(1, 2)],
    }


def test_failed_audit_leaves_published_tables_unchanged(spark, source, warehouse):
    assert publish_sales(source.before(FEBRUARY), warehouse).published
    published_versions = [table.current() for table in warehouse.tables()]
    assert publish_sales(source, warehouse) == PublishResult(2, 0, 1, published=False)
    assert published_versions == [table.current() for table in warehouse.tables()]

    assert publish_sales(source, warehouse, quarantine=True) == PublishResult(
        1, 1, 0, published=True
    )
    assert collect_sorted(spark.table("audit.fact_sales_quarantine"), "order_id") == [
        (2,)
    ]
    assert collect_sorted(spark.table("dwh.monthly_sales"), "total_sales") == [(10,)]


def test_resume_preserves_mart_settings(spark, warehouse, tmp_path):
    orders = [
        {"order_id": key, "customer_id": key, "total_order_amount": 100 - key}
        for key in range(1, 11)
    ]
    source = FolderSource(spark, write_tables(tmp_path / "source", {ORDERS: orders}))
    with crash_before_commit("dwh.customers_segmentation"):
        build_warehouse(
            source,
            warehouse,
            AS_OF,
            ["customers_rfm"],
            MartSettings(buckets=10, high_from=98),
        )
    resume_build(source, warehouse)
    assert collect_sorted(
        spark.table("dwh.customers_rfm"),
        "customer_id",
        "monetary_score",
        "customer_segment",
    ) == [(key, key, "High-Value" if key < 3 else "Low-Value") for key in range(1, 11)]


def test_custom_data_tests_report_status_and_are_read_only(spark, source, warehouse):
    build_warehouse(source.before(FEBRUARY), warehouse, AS_OF, only=["fact_sales"])
    custom_tests = {
        "missed": "WITH old AS (FROM dwh.fact_sales) SELECT order_id FROM orders_raw ANTI JOIN old USING (order_id);",
        "free": "SELECT * FROM Fact_Sales WHERE total_order_amount = 0 -- none",
        "divides_by_zero": "SELECT * FROM fact_sales WHERE order_id / (order_id - 1) > 0",
        "destructive": "DROP VIEW dwh.fact_sales",
    }
    report = run_data_tests(source, warehouse, custom=custom_tests)
    assert collect_sorted(report.results, "test_name", "status", "failing_rows") == [
        ("destructive", "error", None),
        ("divides_by_zero", "error", None),
        ("free", "pass", 0),
        ("missed", "fail", 1),
        ("negative_orders", "pass", 0),
        ("reconcile_customer_count", "error", None),
        ("reconcile_sales_total", "fail", 1),
    ]
    assert (
        collect_sorted(report.offenders["missed"]) == [(2,)]
        and spark.table("dwh.fact_sales").count() == 1
    )
    assert run_data_tests(source, warehouse, ["free"], custom=custom_tests).passed
    assert not run_data_tests(
        source, warehouse, ["destructive"], custom=custom_tests
    ).passed


def test_strict_reconciliation_fails_on_empty_fact_table(source, warehouse):
    build_warehouse(
        source.before(datetime(2020, 1, 1)), warehouse, AS_OF, only=["fact_sales"]
    )
    assert run_data_tests(source, warehouse, ["reconcile_sales_total"]).passed
    assert not run_data_tests(
        source, warehouse, ["reconcile_sales_total"], strict=True
    ).passed
