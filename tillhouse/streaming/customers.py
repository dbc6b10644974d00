"""Customer tables maintained from the order and customer extract streams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, isnull, lit, struct, when

from tillhouse.defaults import LIVE_SCHEMA
from tillhouse.functions.money import sum_amount
from tillhouse.models.customers import with_segments
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.versions import newest
from tillhouse.plans.snapshot import customer_snapshot
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Batch
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import Sink, run_streams

# Columns kept as state so that an order can be retracted later.
_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_order_amount",
    LOADED_AT,
)


def keep_customer_history(
    extracts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Merge incoming customer extracts into the snapshot table. Extracts must arrive complete and oldest first."""
    snapshot = customer_snapshot(warehouse)
    run_streams(
        warehouse,
        Sink("customer_snapshot", extracts, snapshot.record_together),
        interval=interval,
    )
    return snapshot.table.read()


def keep_customer_segments(
    orders: DataFrame, warehouse: Warehouse, as_of: date, interval: str | None = None
) -> DataFrame:
    """Keep lifetime spend and value tier in ``live.customers_segmentation``, counting each order's newest version.

    Each customer's row keeps its figures per order day. Withdrawing a resent order is then a subtraction, even if it
    takes away the customer's last date or only amount, and no stored orders are ever counted again.
    """
    order_state = KeyedTable(
        warehouse, "customers_segmentation_orders", ["order_id"], LIVE_SCHEMA
    )
    customers = KeyedTable(
        warehouse,
        "customers_segmentation",
        ["customer_id"],
        LIVE_SCHEMA,
        visible="total_orders > 0",
        recomputed={
            "days_since_last_order": f"CAST(datediff(DATE '{as_of}', last_order_date) AS BIGINT)"
        },
        private=["days"],
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = materialize(_get_order_changes(batch_df, order_state))
        customers.upsert(
            with_segments(_compute_customer_totals(changes, customers), as_of), batch
        )
        order_state.upsert(changes.select(*_ORDER_COLUMNS), batch)

    run_streams(
        warehouse, Sink("customer_segments", orders, process_batch), interval=interval
    )
    return customers.read()


def _get_order_changes(raw_orders: DataFrame, order_state: KeyedTable) -> DataFrame:
    """Return new and updated orders, with any previously stored version in the ``old`` column."""
    incoming = FACT_SALES.stage(
        newest(raw_orders, "order_id", LOADED_AT), keep_load_time=True
    ).select(*_ORDER_COLUMNS)
    existing = order_state.stored_for(incoming).select(
        "order_id", struct(*_ORDER_COLUMNS).alias("old")
    )
    is_newer = isnull("old") | (col(LOADED_AT) > col(f"old.{LOADED_AT}"))
    return incoming.join(existing, "order_id", "left").where(is_newer)


def _compute_customer_totals(changes: DataFrame, customers: KeyedTable) -> DataFrame:
    """Compute daily and lifetime aggregates for each customer affected by ``changes``."""

    def to_deltas(orders: DataFrame, sign: int) -> DataFrame:
        amount = col("total_order_amount")
        metrics = {
            "orders": lit(sign),
            "amounts": when(amount.isNotNull(), sign),
            "spend": sign * amount,
        }
        return (
            orders.dropna(subset="customer_id")
            .withColumns(metrics)
            .select("customer_id", "order_date", *metrics)
        )

    def aggregate_totals(deltas: DataFrame) -> DataFrame:
        daily_totals = deltas.groupBy("customer_id", "order_date").agg(
            F.sum("orders").alias("orders"),
            F.sum("amounts").alias("amounts"),
            sum_amount("spend").alias("spend"),
        )
        has_orders = col("orders") > 0
        return daily_totals.groupBy("customer_id").agg(
            F.sum("orders").alias("total_orders"),
            sum_amount(when(col("amounts") > 0, col("spend"))).alias("total_spend"),
            F.max(when(has_orders, col("order_date"))).alias("last_order_date"),
            collect_list(when(has_orders, struct(*daily_totals.columns[1:]))).alias(
                "days"
            ),
        )

    deltas = union_by_name(
        [to_deltas(changes, 1), to_deltas(changes.select("old.*"), -1)]
    )
    if not customers.changes.exists():
        return aggregate_totals(deltas)
    return aggregate_totals(
        union_by_name(
            [deltas, customers.stored_for(deltas).select("customer_id", inline("days"))]
        )
    )
