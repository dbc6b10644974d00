"""Tests for raw layer ingestion: schema validation, rejected rows, and idempotency across reruns and crashes."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import raw, crash_before_commit, collect_sorted
from tillhouse import FolderSource
from tillhouse.plans.load import load_order_files, load_raw_layer, rejects_table
from tillhouse.sources.schemas import (
    CUSTOMERS,
    ORDER_EXPORT_LINES,
    STORES,
    SchemaMismatchError,
)

LOAD_TIME = datetime(2025, 7, 1, 3)


def test_load_sets_ingestion_date_and_rejects_only_rows_exceeding_max_length(
    spark, warehouse, tmp_path
):
    valid_row = {"customer_id": 1, "region": "\U0001f33f" * 50}
    too_long_row = {"customer_id": 2, "region": " " * 51}
    customers_df = raw(spark, CUSTOMERS, valid_row, too_long_row)
    customers_df.drop("ingestion_date").write.parquet(
        str(tmp_path / "customers_raw.parquet")
    )
    source = FolderSource(spark, tmp_path)

    for _ in range(2):
        assert collect_sorted(
            load_raw_layer(source, warehouse, LOAD_TIME, 1, [CUSTOMERS])
        ) == [("customers_raw", 1, 1)]
    assert collect_sorted(
        spark.table("raw_data.customers_raw"), "customer_id", "ingestion_date"
    ) == [(1, LOAD_TIME)]
    assert collect_sorted(
        rejects_table(warehouse, CUSTOMERS).read(), "customer_id", "offending_column"
    ) == [(2, "region")]
    assert all(
        spark.catalog.databaseExists(schema)
        for schema in ("raw_data", "staging", "dwh")
    )
    assert collect_sorted(
        load_raw_layer(source, warehouse, LOAD_TIME, 2, [CUSTOMERS])
    ) == [("customers_raw", 2, 2)]


def test_schema_mismatch_in_any_input_aborts_entire_load(spark, warehouse, tmp_path):
    raw(spark, CUSTOMERS, {"customer_id": 1}).write.parquet(
        str(tmp_path / "customers_raw.parquet")
    )
    invalid_stores_df = (
        raw(spark, STORES, {"store_id": 1})
        .drop("city")
        .withColumn("store_id", lit("1"))
    )
    invalid_stores_df.write.parquet(str(tmp_path / "stores_raw.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="store_id is string, not bigint; city is missing"
    ):
        load_raw_layer(
            FolderSource(spark, tmp_path),
            warehouse,
            LOAD_TIME,
            tables=[CUSTOMERS, STORES],
        )
    assert warehouse.tables() == []


def test_relative_source_path_resolves_to_absolute_uri(spark):
    assert FolderSource(spark, "deliveries/").folder == f"file:{Path.cwd()}/deliveries"


def create_export_lines(spark, num_files):
    """Create a DataFrame of synthetic order export lines, with one valid and one malformed line per file."""
    lines = [
        {
            "line_id": 2 * file_index + line_index,
            "file_name": f"orders_{file_index}.txt",
            "line_text": text,
            "received_at": "2025-05-01",
        }
        for file_index in range(num_files)
        for line_index, text in enumerate([f"{file_index}" + "|" * 10, "cut|short"])
    ]
    return raw(spark, ORDER_EXPORT_LINES, *lines)


@pytest.mark.parametrize(
    "stop",
    [
        "audit.order_file_lines",
        "raw_data.orders_raw",
        "audit.order_file_quarantine",
        "audit.order_files_loaded",
    ],
)
def test_order_files_are_loaded_exactly_once_after_crash_at_any_commit(
    spark, warehouse, stop
):
    with crash_before_commit(stop):
        load_order_files(create_export_lines(spark, 1), warehouse)
    for _ in range(2):
        assert load_order_files(create_export_lines(spark, 2), warehouse).count() == 4
    assert collect_sorted(spark.table("raw_data.orders_raw"), "order_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted(spark.table("audit.order_file_quarantine")) == [
        (1, "orders_0.txt", "cut|short", "field_count"),
        (3, "orders_1.txt", "cut|short", "field_count"),
    ]
