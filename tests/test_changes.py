"""Tests for snapshots, upserts, restatements and corrections of stored tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lower

from tests.support import create_df, raw, crash_before_commit, collect_sorted
from tillhouse.models.sales import monthly_sales
from tillhouse.models.staging import FACT_SALES
from tillhouse.plans.incremental import (
    applied_loads,
    current_sales_table,
    restate_months,
    upsert_orders,
)
from tillhouse.plans.snapshot import (
    BackdatedChangeError,
    customer_snapshot,
    snapshot_dimension,
)
from tillhouse.plans.updates import apply_corrections, update_table
from tillhouse.sources.schemas import CUSTOMERS, ORDER_CORRECTIONS, ORDERS, PRODUCTS

MAY, JUNE, JULY = (datetime(2025, month, 1) for month in (5, 6, 7))


def create_customers_in_regions(spark, *customer_regions):
    return raw(
        spark,
        CUSTOMERS,
        *(
            {"customer_id": customer_id, "region": region}
            for customer_id, region in customer_regions
        ),
    )


def read_customer_history(warehouse):
    return collect_sorted(
        customer_snapshot(warehouse).table.read(),
        "customer_id",
        "valid_from",
        "valid_to",
        "region",
    )


def order(order_id, order_date, amount, loaded="2025-01-01"):
    return {
        "order_id": order_id,
        "order_timestamp": order_date,
        "total_order_amount": amount,
        "ingestion_date": loaded,
    }


def test_snapshot_is_idempotent_and_does_not_rewrite_closed_versions(spark, warehouse):
    customer_snapshot(warehouse).record(
        create_customers_in_regions(spark, (1, "North"), (2, "East")), MAY
    )
    for _ in range(2):
        extract_df = create_customers_in_regions(
            spark, (1, None), (2, "West"), (2, "South"), (None, "West")
        )
        customer_snapshot(warehouse).record(extract_df, JUNE)
        assert read_customer_history(warehouse) == [
            (1, MAY, JUNE, "North"),
            (1, JUNE, None, None),
            (2, MAY, None, "East"),
        ]
        assert collect_sorted(
            customer_snapshot(warehouse).rejects.read(),
            "customer_id",
            "region",
            "reject_reason",
        ) == [
            (None, "West", "null_key"),
            (2, "South", "conflicting_rows"),
            (2, "West", "conflicting_rows"),
        ]
    closed_files = set(customer_snapshot(warehouse).table.read(["closed"]).inputFiles())
    customer_snapshot(warehouse).record(
        create_customers_in_regions(spark, (1, "North")), JULY
    )
    assert closed_files < set(
        customer_snapshot(warehouse).table.read(["closed"]).inputFiles()
    )


@pytest.mark.parametrize("run_at", [MAY, JUNE])
def test_snapshot_rejects_change_dated_at_or_before_open_version(
    spark, warehouse, run_at
):
    customer_snapshot(warehouse).record(
        create_customers_in_regions(spark, (1, "North")), JUNE
    )
    with pytest.raises(BackdatedChangeError, match="customer_id 1"):
        customer_snapshot(warehouse).record(
            create_customers_in_regions(spark, (1, "South"), (2, "East")), run_at
        )
    assert read_customer_history(warehouse) == [(1, JUNE, None, "North")]


def test_crashed_snapshot_preserves_history_and_can_be_rerun(spark, warehouse):
    customer_snapshot(warehouse).record(
        create_customers_in_regions(spark, (1, "North")), MAY
    )
    with crash_before_commit("snapshots.dim_customer_snapshot"):
        customer_snapshot(warehouse).record(
            create_customers_in_regions(spark, (1, "South")), JUNE
        )
    assert read_customer_history(warehouse) == [(1, MAY, None, "North")]
    customer_snapshot(warehouse).record(
        create_customers_in_regions(spark, (1, "South")), JUNE
    )
    assert read_customer_history(warehouse) == [
        (1, MAY, JUNE, "North"),
        (1, JUNE, None, "South"),
    ]


@pytest.mark.parametrize("sequence", [("early", "late"), ("late", "early")])
def test_upserts_are_independent_of_load_order_and_recover_from_crash(
    spark, warehouse, sequence
):
    loads = {
        "early": raw(
            spark,
            ORDERS,
            order(1, "2024-01-05", 1),
            order(2, "2024-01-06", 2),
            order(3, "2023-01-01", 3),
        ),
        "late": raw(
            spark,
            ORDERS,
            order(1, None, None, loaded="2025-02-01"),
            order(4, "2023-01-02", 4),
        ),
    }
    table = current_sales_table(warehouse)
    upsert_orders(table, loads[sequence[0]], sequence[0])
    initial_files = set(table.read().inputFiles())
    with crash_before_commit(table.changes.name):
        upsert_orders(table, loads[sequence[1]], sequence[1])
    assert applied_loads(table) == [sequence[0]]

    for load_name in sequence:
        upsert_orders(table, loads[load_name], load_name)
    upsert_orders(table, loads["late"], "late, sent again")
    assert collect_sorted(table.read(), "order_id", "total_order_amount") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert initial_files < set(table.read().inputFiles())
    assert collect_sorted(table.read()) == collect_sorted(
        spark.table("dwh.fact_sales_current")
    )
    assert (
        table.changes.read().count() == 7
    ), "each load writes its own rows and no others"


def test_restatement_matches_full_rebuild_and_preserves_unaffected_months(
    spark, warehouse
):
    existing_df = FACT_SALES.stage(
        raw(spark, ORDERS, order(1, "2024-01-05", 1), order(2, "2024-02-05", 2))
    )
    late_orders_df = raw(
        spark,
        ORDERS,
        order(1, "2024-01-31", 5),
        order(3, "2024-03-01", 3),
        order(4, None, 4),
    )
    late_sales_df = FACT_SALES.stage(late_orders_df)
    mart = warehouse.table("monthly_sales")
    mart.replace(monthly_sales(existing_df))
    # Exclude February's sale from the input so its row can only come from the stored mart.
    restate_months(
        mart, existing_df.where("order_id = 1").union(late_sales_df), late_sales_df
    )
    assert collect_sorted(mart.read()) == collect_sorted(
        monthly_sales(existing_df.union(late_sales_df))
    )


def test_update_changes_only_matching_rows_and_recovers_from_crash(spark, warehouse):
    table = warehouse.table("dim_customers")
    table.replace(create_customers_in_regions(spark, (1, "North"), (2, None)))
    is_north = col("region") == "North"
    assignments = {"customer_name": lower("region"), "region": "Far North"}
    with crash_before_commit(table.name):
        update_table(table, is_north, assignments)
    assert collect_sorted(table.read(), "region") == [(None,), ("North",)]

    for _ in range(2):
        update_table(table, is_north, assignments)
    updated_rows = collect_sorted(
        table.read(), "customer_id", "customer_name", "region"
    )
    assert updated_rows == [(1, "north", "Far North"), (2, None, None)]
    assert table.current().number == 2


def test_corrections_are_applied_once_and_unmatched_rows_are_audited(spark, warehouse):
    fact_table = warehouse.table("fact_sales", partition_by=FACT_SALES.partition_by)
    fact_table.replace(
        FACT_SALES.stage(
            raw(spark, ORDERS, order(1, "2024-01-05", 1), order(2, "2023-01-05", 2))
        )
    )
    corrections_df = raw(
        spark,
        ORDER_CORRECTIONS,
        {
            "correction_id": 2,
            "order_id": 1,
            "new_status": "Voided",
            "new_amount": 7,
            "requested_at": MAY,
        },
        {"correction_id": 1, "order_id": 1, "new_amount": -8, "requested_at": JUNE},
        {"correction_id": 3, "order_id": 9, "new_amount": 1, "requested_at": JUNE},
        {"correction_id": 4, "new_amount": 1, "requested_at": JUNE},
    )
    assert collect_sorted(
        apply_corrections(warehouse, corrections_df), "order_id", "changed"
    ) == [(1, True), (2, False)]
    assert collect_sorted(
        apply_corrections(warehouse, corrections_df), "order_id", "changed"
    ) == [(1, False), (2, False)]
    assert collect_sorted(
        fact_table.read(), "order_id", "order_status", "total_order_amount"
    ) == [(1, "Voided", -8), (2, None, 2)]
    assert collect_sorted(
        spark.table("audit.unmatched_corrections"), "correction_id"
    ) == [(3,), (4,)]
    assert fact_table.unused_folders() == [], "no stored row is rewritten"
    assert spark.read.parquet(f"{fact_table.location}/v2-*").count() == 1
    assert collect_sorted(spark.table("dwh.fact_sales")) == collect_sorted(
        fact_table.read()
    )


def test_amendments_accumulate_commit_atomically_and_merge_on_next_write(
    spark, warehouse
):
    table = warehouse.table("prices", partition_by="sku % 2")
    table.replace(
        create_df(
            spark,
            "sku long, price int, label string",
            [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")],
        )
    )
    with crash_before_commit(table.name):
        table.amend(create_df(spark, "sku long, price int", [(3, 0)]), "sku")
    table.amend(create_df(spark, "sku long, price int", [(1, 11), (2, 21)]), "sku")
    table.amend(
        create_df(
            spark, "sku long, price int, label string", [(1, None, "x"), (2, 22, None)]
        ),
        "sku",
    )
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table(table.name))
        == [(1, 11, "x"), (2, 22, "b"), (3, 30, "c")]
    )
    update_table(table, col("sku") == 2, {"price": 5})
    assert collect_sorted(table.read()) == [(1, 11, "x"), (2, 5, "b"), (3, 30, "c")]
    table.amend(create_df(spark, "sku long, price int", [(3, 33)]), "sku")
    table.compact()
    assert table.current().amendment is None and collect_sorted(
        table.read(), "price"
    ) == [(5,), (11,), (33,)]


def test_snapshot_tracks_history_for_any_dimension(spark, warehouse):
    product = {"product_id": 1, "price": 5, "brand": "Old"}
    loads = [
        product,
        product | {"brand": "New", "ingestion_date": JUNE},
        product | {"price": 6, "ingestion_date": JULY},
    ]
    snapshot_config = {
        "key": "product_id",
        "checked": ["price"],
        "name": "prices",
        "schema": "buying",
    }
    for num_loads, run_at in ((1, MAY), (2, JUNE), (3, JULY), (3, JULY)):
        snapshot_dimension(
            warehouse,
            raw(spark, PRODUCTS, *loads[:num_loads]),
            run_at=run_at,
            **snapshot_config,
        )
    history = collect_sorted(
        spark.table("buying.prices"), "price", "brand", "valid_from", "valid_to"
    )
    assert history == [(5, "Old", MAY, JULY), (6, "Old", JULY, None)]
