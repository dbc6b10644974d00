"""End-to-end CLI tests covering typical multi-day workflows."""

from datetime import datetime

import pytest

from tests.support import collect_sorted, write_tables
from tillhouse.catalogue import QUERIES
from tillhouse.cli import main
from tillhouse.sources.schemas import ORDER_CORRECTIONS, ORDER_ITEMS, ORDERS


@pytest.fixture
def run(warehouse):
    def run_cli(*args):
        return main([*map(str, args), "--warehouse", warehouse.location])

    return run_cli


@pytest.fixture
def orders_folder(tmp_path):
    """Write source tables containing a sale resent with a new amount, a refund, and a correction to the refund."""
    sale = {
        "order_id": 1,
        "customer_id": 1,
        "store_id": 1,
        "order_timestamp": "2025-01-01",
        "total_order_amount": 10,
    }
    updated_sale = sale | {"total_order_amount": 12, "ingestion_date": "2025-03-01"}
    tables = {
        ORDERS: [sale, updated_sale, sale | {"order_id": 2, "total_order_amount": -4}],
        ORDER_ITEMS: [
            {"order_item_id": 1, "order_id": 2, "product_id": 7, "quantity": 9}
        ],
        ORDER_CORRECTIONS: [
            {
                "correction_id": 1,
                "order_id": 2,
                "new_amount": 4,
                "requested_at": "2025-03-02",
            }
        ],
    }
    return write_tables(tmp_path / "source", tables)


def test_end_to_end_pipeline_tracks_history_and_reports_data_test_failures(
    run, warehouse, tmp_path, capsys
):
    assert (
        main(
            [
                "generate",
                "--source",
                str(tmp_path / "source"),
                "--scale",
                "0.001",
                "--as-of",
                "2025-06-30",
            ]
        )
        == 0
    )
    run("load", "--source", tmp_path / "source", "--delivery", 1)
    run("nightly", "--as-of", "2025-06-30")
    assert run("resume") == run("test") == 0

    run(
        "update",
        "dim_customers",
        "--where",
        "customer_id = 1",
        "--set",
        "customer_name",
        "'Renamed'",
    )
    run("snapshot", "--at", "2025-07-02")
    capsys.readouterr()
    run("history", 1)
    output = capsys.readouterr().out
    assert 0 < output.index("Customer_1") < output.index("Renamed")

    run(
        "update",
        "fact_sales",
        "--where",
        "order_id = 1",
        "--set",
        "total_order_amount",
        "-50",
    )
    assert run("test", "--only", "negative_orders") == 1
    run("build", "--only", "fact_sales", "--as-of", "2025-06-30")
    assert run("test") == 0

    sql = "SELECT count(*) FROM staging.stg_fact_sales JOIN dwh.fact_sales USING (order_id)"
    run("sql", sql, "--output", tmp_path / "n")
    assert collect_sorted(warehouse.spark.read.parquet(str(tmp_path / "n"))) == [(300,)]


def test_restate_correct_upsert_and_publish_commands(run, warehouse, orders_folder):
    source_args = ("--source", orders_folder)
    run(
        "build",
        *source_args,
        "--loaded-before",
        "2025-02-01",
        "--only",
        "fact_sales",
        "monthly_sales",
    )
    run("restate", *source_args, "--since", "2025-02-01")
    run("correct", *source_args)
    run("upsert", *source_args, "--load", "march")
    assert run("publish", *source_args) == 1
    assert collect_sorted(warehouse.table("monthly_sales").read(), "total_sales") == [
        (18,)
    ]
    assert collect_sorted(
        warehouse.table("fact_sales").read(), "total_order_amount"
    ) == [(4,), (10,)]
    assert collect_sorted(
        warehouse.spark.table("dwh.fact_sales_current"), "total_order_amount"
    ) == [(-4,), (12,)]
    assert run("publish", *source_args, "--quarantine") == 0


def test_stream_and_report_commands_write_warehouse_tables(
    run, warehouse, orders_folder
):
    options = ("--source", orders_folder, "--as-of", "2025-03-01")
    run("stream", "sales_velocity", *options)
    run(
        "report",
        "cohort_retention",
        "store_revenue_forecast",
        "approx_monthly_buyers",
        *options,
    )
    assert collect_sorted(
        warehouse.spark.table("live.sales_velocity_20250301"),
        "product_id",
        "units_sold_90d",
    ) == [(7, 9)]
    assert collect_sorted(
        warehouse.table("cohort_retention", "reports").read(), "revenue"
    ) == [(8,)]
    assert (
        str(
            collect_sorted(
                warehouse.table("store_revenue_forecast", "reports").read(),
                "sales_date",
            )[0][0]
        )
        == "2025-03-02"
    )
    assert warehouse.table("buyer_sketches").exists()


def test_load_files_ingests_new_order_files_incrementally(
    run, warehouse, tmp_path, capsys
):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()
    for order_id in (1, 2):
        # Each synthetic file has a header, a valid record and a malformed record.
        lines = [
            "order_id|customer_id",
            f"{order_id}|||2025-05-01 10:00:00|||||||",
            "cut|short",
        ]
        (landing_dir / f"{order_id}.txt").write_text("\n".join(lines))
        run("load-files", "--files", landing_dir)
    run("compact", "--max-folders", 1)

    orders_table = warehouse.table("orders_raw", "raw_data")
    assert collect_sorted(
        orders_table.read().dropna(subset="ingestion_date"),
        "order_id",
        "order_timestamp",
    ) == [(order_id, datetime(2025, 5, 1, 10)) for order_id in (1, 2)]
    assert collect_sorted(
        warehouse.table("order_file_quarantine", "audit").read(), "file_name"
    ) == [("1.txt",), ("2.txt",)]
    assert capsys.readouterr().out.count(orders_table.location) == 2


def test_list_prints_all_queries_and_query_prints_results(spark, orders_folder, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "negative_orders", "--source", orders_folder])
    assert "-4.00" in capsys.readouterr().out


def test_conform_allocate_track_and_erase_commands(
    run, warehouse, orders_folder, tmp_path, capsys
):
    source_args = ("--source", orders_folder)
    run(
        "build",
        *source_args,
        "--only",
        "customers_segmentation",
        "dim_customers",
        "--high-from",
        15,
    )
    run("conform", *source_args)
    run("allocate", *source_args)
    run(
        "track",
        *source_args,
        "orders_raw",
        "--check",
        "total_order_amount",
        "--name",
        "amounts",
        "--at",
        "2025-04-01",
    )
    assert collect_sorted(
        warehouse.table("customers_segmentation").read(), "customer_segment"
    ) == [("High-Value",)]
    assert collect_sorted(
        warehouse.table("dim_products", "conformed").read(), "product_id"
    ) == [(7,)]
    assert collect_sorted(
        warehouse.table("amounts", "snapshots").read(), "total_order_amount"
    ) == [(-4,), (12,)]

    (tmp_path / "refunds.sql").write_text(
        "SELECT * FROM fact_sales_lines WHERE allocated_amount < 0"
    )
    assert run("test", *source_args, tmp_path / "refunds.sql", "--only", "refunds") == 1
    assert collect_sorted(
        warehouse.table("data_test_results", "audit").read(), "failing_rows"
    ) == [(1,)]
    capsys.readouterr()
    run("erase", *source_args, "--inactive-since", "2026-01-01")
    assert f"{warehouse.location}/dwh/dim_customers/v1-" in capsys.readouterr().out
