"""Tests that streaming queries match their reference SQL regardless of batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    crash_after_commit,
    collect_sorted,
)
from tillhouse import FolderSource
from tillhouse.catalogue import get_reference_sql
from tillhouse.sources.schemas import (
    CUSTOMER_EXTRACTS,
    INVENTORY,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
)
from tillhouse.storage import tables
from tillhouse.streaming import queries
from tillhouse.streaming.customers import keep_customer_segments
from tillhouse.streaming.matching import match_lines_to_headers
from tillhouse.streaming.runner import OutOfOrderError
from tillhouse.streaming.sales import keep_monthly_sales, keep_sales_fact

BATCH_BOUNDARIES = np.array(["2025-01-01", "2025-01-04"], dtype="datetime64[us]")

# Each entry is (query, source tables, whether input must be in ingestion order, output tables in write order).
JOBS = [
    (queries.stream_fact_sales, [ORDERS], False, ["fact_sales"]),
    (
        queries.stream_monthly_sales,
        [ORDERS],
        False,
        ["monthly_sales", "monthly_sales_orders"],
    ),
    (
        queries.stream_store_revenue_windows,
        [ORDERS],
        True,
        ["store_revenue_windows_changes"],
    ),
    (queries.stream_quality_monitor, [ORDERS], False, ["order_quality_changes"]),
    (
        queries.stream_customer_segments,
        [ORDERS],
        False,
        ["customers_segmentation_changes", "customers_segmentation_orders_changes"],
    ),
    (
        queries.stream_customer_snapshot,
        [CUSTOMER_EXTRACTS],
        True,
        ["snapshots.dim_customer_snapshot"],
    ),
    (queries.stream_latest_stock, [INVENTORY], False, ["current_stock_changes"]),
    (
        queries.stream_stockout_alerts,
        [INVENTORY],
        True,
        ["stockout_alerts", "stockout_alerts_readings_changes"],
    ),
    (
        queries.stream_sales_velocity,
        [ORDER_ITEMS],
        False,
        ["sales_velocity_20250630_changes"],
    ),
    (
        queries.stream_order_line_match,
        [ORDER_ITEMS, ORDERS],
        True,
        ["order_line_matches", "order_line_matches_buffer"],
    ),
]

# Maps each job to its quarantine table and the SQL that selects the rows expected in it.
QUARANTINE_TABLES = {
    queries.stream_quality_monitor: (
        "negative_orders",
        "FROM orders_raw WHERE total_order_amount < 0",
    ),
    queries.stream_store_revenue_windows: (
        "untimely_orders",
        "FROM orders_raw WHERE (ingestion_date BETWEEN order_timestamp AND order_timestamp + to_days(3)) IS NOT true",
    ),
}


def split_into_batches(folder, table, in_order):
    """Split a table into three batches, by ingestion time if ``in_order`` and randomly otherwise."""
    rows = pq.read_table(f"{folder}/{table.name}.parquet")
    load_times = rows[
        "extracted_at" if table is CUSTOMER_EXTRACTS else LOADED_AT
    ].to_numpy()
    batch_ids = (
        np.searchsorted(BATCH_BOUNDARIES, load_times, "right")
        if in_order
        else np.random.default_rng(5).integers(3, size=len(rows))
    )
    return [rows.filter(batch_ids == batch_id) for batch_id in range(3)]


def append_source_file(folder, table, rows):
    """Add a Parquet file to a source table, with a later modification time than its existing files."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"{file_index}.parquet")
    os.utime(table_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)


def test_aggregation_recovers_from_crash_between_write_and_checkpoint(
    spark, warehouse, hostile_folder, tmp_path
):
    query = queries.stream_quality_monitor
    for batch_id, rows in enumerate(
        split_into_batches(hostile_folder, ORDERS, in_order=False)
    ):
        append_source_file(tmp_path, ORDERS, rows)
        with (
            crash_after_commit("live.order_quality_changes")
            if batch_id == 1
            else nullcontext()
        ):
            result = query(spark, str(tmp_path), warehouse)
    assert_matches_sql(result, get_reference_sql(query), hostile_folder)


def test_restarted_streams_use_new_as_of_date(spark, warehouse, tmp_path):
    for batch_id, as_of in enumerate([date(2025, 1, 1), date(2025, 6, 30)]):
        ids = dict.fromkeys(["order_id", "order_item_id", "customer_id"], batch_id)
        for table in (ORDERS, ORDER_ITEMS):
            row = ids | {
                "quantity": 10**batch_id,
                "order_timestamp": as_of,
                LOADED_AT: as_of,
            }
            append_source_file(tmp_path, table, create_arrow_table(table.schema, [row]))
        segments = queries.stream_customer_segments(
            spark, str(tmp_path), warehouse, as_of
        )
        velocity = queries.stream_sales_velocity(spark, str(tmp_path), warehouse, as_of)
    assert collect_sorted(segments, "customer_id", "days_since_last_order") == [
        (0, 180),
        (1, 0),
    ]
    assert collect_sorted(segments) == collect_sorted(
        spark.table("live.customers_segmentation")
    )
    assert collect_sorted(velocity, "units_sold_90d") == [(10,)]


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, warehouse, tmp_path
):
    sale = create_arrow_table(
        ORDERS.schema,
        [{"order_id": 1, "total_order_amount": 5, LOADED_AT: "2025-01-01"}],
    )
    mart = warehouse.table("monthly_sales", "live")
    landing_dir = tmp_path / "landing"

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            mart.current().number < version
            and time.monotonic() < deadline
            and not future.done()
        ):
            time.sleep(0.2)

    append_source_file(landing_dir, ORDERS, sale)
    pq.write_table(sale, tmp_path / "later.parquet")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            keep_monthly_sales,
            FolderSource(spark, landing_dir).stream(ORDERS),
            warehouse,
            "1 second",
        )
        wait_for_version(1)
        os.link(
            tmp_path / "later.parquet",
            landing_dir / "orders_raw.parquet" / "later.parquet",
        )
        wait_for_version(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted(future.result(), "total_sales", "total_transactions") == [
        (10, 1)
    ]


def test_order_lines_are_buffered_when_header_stream_lags(
    spark, warehouse, hostile_folder, tmp_path
):
    append_source_file(
        tmp_path,
        ORDER_ITEMS,
        pq.read_table(f"{hostile_folder}/order_items_raw.parquet"),
    )
    for rows in [
        create_arrow_table(ORDERS.schema, []),
        *split_into_batches(hostile_folder, ORDERS, in_order=True),
    ]:
        append_source_file(tmp_path, ORDERS, rows)
    source = FolderSource(spark, tmp_path)
    matches = match_lines_to_headers(
        source.stream(ORDER_ITEMS), source.stream(ORDERS, files_per_batch=1), warehouse
    )
    assert_matches_sql(
        matches.drop("waiting"),
        get_reference_sql(queries.stream_order_line_match),
        hostile_folder,
    )
    buffered = warehouse.table("order_line_matches_buffer", "live").read()
    assert collect_sorted(buffered, LOADED_AT)[0] >= (datetime(2025, 6, 27),)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_store_revenue_windows,
        queries.stream_order_line_match,
        queries.stream_stockout_alerts,
    ],
)
def test_out_of_order_load_raises_error(spark, warehouse, tmp_path, query):
    def run_load(load_date):
        ids = dict.fromkeys(
            [
                "order_id",
                "order_item_id",
                "inventory_event_id",
                "product_id",
                "store_id",
            ],
            1,
        )
        row = (
            ids
            | {"stock_level": 0}
            | dict.fromkeys(["order_timestamp", "inventory_date", LOADED_AT], load_date)
        )
        for table in (ORDERS, ORDER_ITEMS, INVENTORY):
            append_source_file(tmp_path, table, create_arrow_table(table.schema, [row]))
        query(spark, str(tmp_path), warehouse)

    run_load("2025-06-01")
    with pytest.raises(
        (OutOfOrderError, StreamingQueryException), match="watermark|had passed it"
    ):
        run_load("2025-01-01")


def test_auto_compaction_limits_folder_count_without_losing_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_PARTITION", 3)
    for batch_id in range(10):
        append_source_file(
            tmp_path,
            ORDERS,
            create_arrow_table(
                ORDERS.schema, [{"order_id": batch_id % 9, LOADED_AT: "2025-01-01"}]
            ),
        )
    fact_sales = keep_sales_fact(
        FolderSource(spark, tmp_path).stream(ORDERS, files_per_batch=1), warehouse
    )
    assert collect_sorted(fact_sales, "order_id") == [
        (order_id,) for order_id in range(9)
    ]
    assert len(warehouse.table("fact_sales", "live").current().folders) <= 3


def test_order_update_retracts_last_order_date_spend_or_customer(
    spark, warehouse, tmp_path
):
    columns = ("order_id", "customer_id", "order_timestamp", "total_order_amount")
    loads = {
        "2025-06-01": [
            (1, 1, "2025-01-01", None),
            (2, 1, "2025-05-01", 70),
            (3, 2, "2025-02-01", 5),
        ],
        "2025-06-02": [(2, 3, "2025-03-01", 80), (3, None, "2025-02-01", 5)],
    }
    for load_date, rows in loads.items():
        records = [dict(zip(columns, row), ingestion_date=load_date) for row in rows]
        append_source_file(tmp_path, ORDERS, create_arrow_table(ORDERS.schema, records))
    orders = FolderSource(spark, tmp_path).stream(ORDERS, files_per_batch=1)
    assert collect_sorted(
        keep_customer_segments(orders, warehouse, date(2025, 3, 2))
    ) == [
        (1, 1, None, date(2025, 1, 1), 60, "Unknown"),
        (3, 1, 80, date(2025, 3, 1), 1, "Low-Value"),
    ]
