"""Streaming jobs for stock levels, stockout alerts and sales velocity, built on inventory readings and order lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.defaults import LIVE_SCHEMA
from tillhouse.models.inventory import (
    READING_ORDER,
    STOCK_KEY,
    filter_complete_readings,
    latest_stock,
    recent_orders,
    sales_velocity,
    with_avg_daily_units,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordered import with_preceding
from tillhouse.operators.versions import last_row_per_key
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Batch, WriteRequest
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import OutOfOrderError, Sink, run_streams, upsert_sink


def keep_latest_stock(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Upsert the latest reading per product and store into ``live.current_stock``, regardless of arrival order."""
    table = KeyedTable(warehouse, "current_stock", STOCK_KEY, LIVE_SCHEMA)
    run_streams(
        warehouse,
        upsert_sink("current_stock", latest_stock(readings), table),
        interval=interval,
    )
    return table.read()


def keep_sales_velocity(
    lines: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate order lines per product and store into ``live.sales_velocity_<yyyymmdd>``.

    Only lines belonging to recent orders in the static ``sales`` DataFrame are counted. The lookback window depends
    on ``as_of``, so each business date has its own table and checkpoint.
    """
    table_name = f"sales_velocity_{as_of:%Y%m%d}"
    table = KeyedTable(warehouse, table_name, STOCK_KEY, LIVE_SCHEMA)
    recent_orders_df = materialize(recent_orders(sales, as_of))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        increment_df = materialize(sales_velocity(batch_df, recent_orders_df))
        combined_df = union_by_name([increment_df, table.stored_for(increment_df)])
        table.upsert(
            with_avg_daily_units(
                combined_df.groupBy(*STOCK_KEY).agg(
                    F.sum("units_sold_90d").alias("units_sold_90d")
                )
            ),
            batch,
        )

    run_streams(warehouse, Sink(table_name, lines, process_batch), interval=interval)
    return table.read()


def raise_stockout_alerts(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Append an alert to ``live.stockout_alerts`` on each stockout ('out') or recovery from one ('restocked').

    Loads must arrive in order; a late load fails the stream. Readings dated after their load time, or before an
    already accepted reading for the same product and store, are skipped, so alerts are never retracted. The last
    accepted reading can therefore be computed as a running maximum, which, unlike a per-key loop, can be parallelized
    across tasks when the data is skewed toward one key.
    """
    alerts_table = warehouse.table("stockout_alerts", LIVE_SCHEMA)
    state_table = KeyedTable(
        warehouse, "stockout_alerts_readings", STOCK_KEY, LIVE_SCHEMA
    )
    recency_cols = ["inventory_date", LOADED_AT, "inventory_event_id"]
    reading_struct = struct(*recency_cols, "stock_level")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df = filter_complete_readings(batch_df).where(
            col("inventory_date") <= col(LOADED_AT)
        )
        incoming_df = valid_df.select(
            *STOCK_KEY, *recency_cols, "stock_level"
        ).distinct()
        high_water_mark = state_table.changes.current().notes.get("reached", "")
        load_bounds = [
            ts.isoformat()
            for ts in valid_df.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
            if ts
        ]
        if (
            load_bounds
            and load_bounds[0] < high_water_mark
            and not state_table.changes.has_taken(batch)
        ):
            raise OutOfOrderError(
                f"the load of {load_bounds[0]} arrived after the alerts had passed it"
            )
        combined_df = union_by_name(
            [
                state_table.stored_for(incoming_df),
                incoming_df.withColumn("arriving", lit(True)),
            ]
        )
        arrival_order = [asc_nulls_first("arriving"), LOADED_AT, *READING_ORDER]
        with_previous_df = with_preceding(
            combined_df,
            "max",
            {"previous": reading_struct},
            by=STOCK_KEY,
            order=arrival_order,
        )

        is_accepted = col("arriving") & (
            isnull("previous") | (reading_struct > col("previous"))
        )
        is_out_of_stock = col("stock_level") <= 0
        was_out_of_stock = coalesce(col("previous.stock_level") <= 0, lit(False))
        alerts_df = with_previous_df.where(
            is_accepted & (is_out_of_stock != was_out_of_stock)
        ).select(
            "inventory_event_id",
            LOADED_AT,
            *STOCK_KEY,
            "inventory_date",
            "stock_level",
            when(is_out_of_stock, "out").otherwise("restocked").alias("alert_type"),
        )
        latest_df = last_row_per_key(
            with_previous_df, STOCK_KEY, recency_cols, ["stock_level"]
        )
        state_table.upsert(
            latest_df,
            batch,
            after=[WriteRequest(alerts_table, alerts_df)],
            notes={"reached": max([high_water_mark, *load_bounds])},
        )

    run_streams(
        warehouse, Sink("stockout_alerts", readings, process_batch), interval=interval
    )
    return alerts_table.read()
