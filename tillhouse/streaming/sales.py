"""Sales tables maintained from the raw order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    window,
)

from tillhouse.defaults import AUDIT_SCHEMA, LIVE_SCHEMA
from tillhouse.functions.dates import (
    EPOCH,
    date_of,
    epoch_micros,
    hour_interval,
    quarter_partition_sql,
    to_utc_ntz,
    wall_clock,
)
from tillhouse.functions.money import sum_amount, sum_amount_or_zero
from tillhouse.models.sales import order_month, with_average_basket
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import filter_new_rows
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Batch, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import Sink, append_sink, run_streams, upsert_sink


def keep_sales_fact(
    orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Append each order version to ``live.fact_sales`` exactly once, no matter how late its duplicates arrive.

    A duplicate has the same load time as its original, and the table is partitioned by load time. Each batch is
    therefore deduplicated only against stored rows in its own load time range, and no separate state is needed.
    """
    table = warehouse.table(
        FACT_SALES.name, LIVE_SCHEMA, partition_by=quarter_partition_sql(LOADED_AT)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        versions = FACT_SALES.stage(batch_df.distinct(), keep_load_time=True)
        if table.exists():
            versions = materialize(versions)
            load_range = [
                wall_clock(ts or EPOCH)
                for ts in versions.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
            ]
            existing = table.read(table.partitions_of(versions)).where(
                col(LOADED_AT).between(*load_range)
            )
            versions = filter_new_rows(versions, existing, ["order_id", LOADED_AT])
        table.append(versions, batch=batch)

    run_streams(warehouse, Sink("fact_sales", orders, process_batch), interval=interval)
    return table.read()


def keep_monthly_sales(
    orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Incrementally aggregate orders into ``live.monthly_sales``, updating past months regardless of age.

    Amounts are additive. To count each order once per month, previously seen order IDs are kept in a state table
    partitioned by quarter, and each batch reads only the partitions it touches.
    """
    mart = warehouse.table("monthly_sales", LIVE_SCHEMA)
    order_state = warehouse.table(
        "monthly_sales_orders",
        LIVE_SCHEMA,
        partition_by=quarter_partition_sql("make_date(year, month, 1)"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        per_order = FACT_SALES.stage(batch_df).groupBy(*order_month(), "order_id")
        order_totals = materialize(
            per_order.agg(sum_amount("total_order_amount").alias("total_sales"))
        )
        new_orders = order_totals.drop("total_sales")
        if order_state.exists():
            existing = order_state.read(order_state.partitions_of(order_totals))
            new_orders = materialize(
                filter_new_rows(new_orders, existing, new_orders.columns)
            )
        deltas = union_by_name(
            [order_totals, new_orders.withColumn("total_transactions", lit(1))]
        )
        monthly_totals = (
            union_by_name([deltas, mart.read_or_empty(like=deltas)])
            .groupBy("year", "month")
            .agg(
                sum_amount("total_sales").alias("total_sales"),
                F.sum("total_transactions").alias("total_transactions"),
            )
        )
        write_tables(
            WriteRequest(mart, with_average_basket(monthly_totals), replaces=None),
            WriteRequest(order_state, new_orders),
            batch=batch,
        )

    run_streams(
        warehouse, Sink("monthly_sales", orders, process_batch), interval=interval
    )
    return mart.read()


def keep_store_revenue_windows(
    orders: DataFrame,
    warehouse: Warehouse,
    days: int = 7,
    grace_hours: int = 72,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each store's revenue over sliding windows of ``days`` in ``live.store_revenue_windows``.

    A row is included if it was loaded within ``grace_hours`` after its order time; all others are quarantined in
    ``audit.untimely_orders``. This depends only on the row, not on batch boundaries. As long as loads arrive in
    order, no included row falls behind the watermark, which then only evicts the state of closed windows.
    """
    ordered_at = col("order_timestamp")
    is_on_time = coalesce(
        col(LOADED_AT).between(ordered_at, ordered_at + hour_interval(grace_hours)),
        lit(False),
    )
    # Watermarks require an instant. Treating wall-clock time as UTC aligns windows to midnight in any session time zone.
    windowed_revenue = (
        orders.where(is_on_time)
        .withColumn("instant", timestamp_micros(epoch_micros(ordered_at)))
        .withWatermark("instant", f"{grace_hours} hours")
        .groupBy("store_id", window("instant", f"{days} days", "1 day"))
        .agg(
            count("*").alias("order_rows"),
            sum_amount_or_zero("total_order_amount").alias("revenue"),
        )
        .withColumns(
            {
                "window_start": to_utc_ntz("window.start"),
                "window_end": to_utc_ntz("window.end"),
            }
        )
        .select("store_id", "window_start", "window_end", "order_rows", "revenue")
    )
    table = KeyedTable(
        warehouse, "store_revenue_windows", ["store_id", "window_start"], LIVE_SCHEMA
    )
    run_streams(
        warehouse,
        upsert_sink("store_revenue_windows", windowed_revenue, table),
        append_sink(
            "untimely_orders",
            orders.where(~is_on_time),
            warehouse.table("untimely_orders", AUDIT_SCHEMA),
        ),
        interval=interval,
    )
    return table.read()


def monitor_order_quality(
    orders: DataFrame,
    warehouse: Warehouse,
    late_hours: int = 24,
    interval: str | None = None,
) -> DataFrame:
    """Maintain data quality metrics per load date and source system in ``live.order_quality``.

    Orders with negative amounts are also appended to ``audit.negative_orders``. The state is only one row per date
    and source system, so no watermark is needed and loads may arrive in any order.
    """
    amount = col("total_order_amount")
    ordered_at = col("order_timestamp")
    loaded_at = col(LOADED_AT)
    is_incomplete = (
        isnull("customer_id")
        | isnull("store_id")
        | ordered_at.isNull()
        | amount.isNull()
    )
    metrics = orders.groupBy(
        date_of(LOADED_AT).alias("load_date"), "source_system"
    ).agg(
        count("*").alias("row_count"),
        count_if(amount < 0).alias("negative_rows"),
        count_if(is_incomplete).alias("incomplete_rows"),
        count_if(loaded_at > ordered_at + hour_interval(late_hours)).alias("late_rows"),
        count_if(ordered_at > loaded_at).alias("future_rows"),
        sum_amount_or_zero(amount).alias("total_amount"),
    )
    table = KeyedTable(
        warehouse, "order_quality", ["load_date", "source_system"], LIVE_SCHEMA
    )
    run_streams(
        warehouse,
        upsert_sink("order_quality", metrics, table),
        append_sink(
            "negative_orders",
            orders.where(amount < 0),
            warehouse.table("negative_orders", AUDIT_SCHEMA),
        ),
        interval=interval,
    )
    return table.read()
