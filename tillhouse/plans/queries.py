"""Batch job entry points, each run from a folder of raw tables into a new, empty warehouse.

Every function returns the data it wrote or a summary of it. To reuse a warehouse across runs, call the underlying jobs
directly or use the command line.
"""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.analytics.sales import aggregate_daily_sales
from tillhouse.defaults import AS_OF, RAW_SCHEMA, STAGING_SCHEMA
from tillhouse.functions.dates import month_window_start, midnight, wall_clock
from tillhouse.functions.money import MONEY_TYPE, sum_amount, sum_amount_or_zero
from tillhouse.models.customers import RFM_MEASURES
from tillhouse.models.sales import reprice_orders_from_lines
from tillhouse.models.staging import DIM_CUSTOMERS, DIM_TIME, FACT_SALES
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.build import MartSettings, build_warehouse
from tillhouse.plans.conform import load_conformed_star
from tillhouse.plans.erasure import (
    PERSONAL_COLUMNS,
    erase_inactive_customers,
    with_erased_flag,
)
from tillhouse.plans.incremental import (
    current_sales_table,
    restate_months,
    upsert_orders,
)
from tillhouse.plans.load import load_order_files, load_raw_layer
from tillhouse.plans.nightly import run_night
from tillhouse.plans.publish import publish_sales
from tillhouse.plans.sales_lines import build_sales_lines
from tillhouse.plans.snapshot import customer_snapshot, snapshot_dimension
from tillhouse.plans.updates import apply_corrections
from tillhouse.quality.data_tests import run_data_tests
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import FolderSource, RawLayerSource, filter_by_load_time
from tillhouse.sources.schemas import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    EMPLOYEES,
    LOADED_AT,
    ORDER_CORRECTIONS,
    ORDER_EXPORT_LINES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.storage.warehouse import Warehouse

# Load-time cutoffs: the incremental jobs process raw rows up to these first, then the remainder.
YEAR_START = midnight(AS_OF.replace(month=1, day=1))
MONTH_START = midnight(AS_OF.replace(day=1))
LAST_YEAR_END = YEAR_START.date() - timedelta(days=1)

# Additional SCD Type 2 snapshots, each mapped to its raw table and tracked columns.
DIMENSION_SNAPSHOTS = {
    "dim_product_snapshot": (PRODUCTS, ("category", "price", "cost", "is_active")),
    "dim_employee_snapshot": (EMPLOYEES, ("department", "employment_type", "store_id")),
}
SNAPSHOT_RUNS = (
    datetime(2021, 1, 1),
    datetime(2022, 7, 1),
    datetime(2024, 1, 1),
    datetime(2025, 7, 1),
)

DOUBLED_LIMITS = MartSettings(
    10,
    medium_from=5_000,
    medium_to=19_999,
    high_from=20_000,
    risk_days=14,
    target_days=60,
)


def raw_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven raw tables, rejecting overlong strings, and return loaded and rejected row counts per table."""
    return load_raw_layer(
        FolderSource(spark, source_dir), Warehouse(spark), loaded_at=datetime.now()
    )


def order_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delimited order files and return each line's parsed values or quarantine reason."""
    return load_order_files(
        FolderSource(spark, source_dir).read(ORDER_EXPORT_LINES), Warehouse(spark)
    )


def orders_priced_from_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders that have lines into ``raw_data.orders_priced``, repriced to the net total of those lines."""
    source = FolderSource(spark, source_dir)
    table = Warehouse(spark).table("orders_priced", RAW_SCHEMA)
    table.append(
        reprice_orders_from_lines(source.read(ORDERS), source.read(ORDER_ITEMS))
    )
    return table.read()


def warehouse_build(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build all thirteen tables and return their row counts."""
    return build_warehouse(
        FolderSource(spark, source_dir), Warehouse(spark), as_of
    ).drop("attempt")


def _build_and_read_table(
    spark: SparkSession, source_dir: str, table: str, as_of: date = AS_OF
) -> DataFrame:
    warehouse = Warehouse(spark)
    build_warehouse(FolderSource(spark, source_dir), warehouse, as_of, only=[table])
    return warehouse.table(table).read()


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw customers and write the customer dimension."""
    return _build_and_read_table(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw products and write the product dimension."""
    return _build_and_read_table(spark, source_dir, "dim_products")


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw stores and write the store dimension."""
    return _build_and_read_table(spark, source_dir, "dim_stores")


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw employees and write the employee dimension."""
    return _build_and_read_table(spark, source_dir, "dim_employees")


def dim_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and write the raw order lines. Despite the ``dim_`` prefix, this is the largest table."""
    return _build_and_read_table(spark, source_dir, "dim_order_items")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw orders and write the sales fact, partitioned by quarter."""
    return _build_and_read_table(spark, source_dir, "fact_sales")


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw stock levels and write the inventory fact, partitioned by quarter."""
    return _build_and_read_table(spark, source_dir, "fact_inventory")


def customers_segmentation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the mart of lifetime orders, spend, recency and value tier per customer."""
    return _build_and_read_table(spark, source_dir, "customers_segmentation", as_of)


def customers_rfm(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the mart that scores every customer from 1 (best) to 5 on recency, frequency and spend."""
    return _build_and_read_table(spark, source_dir, "customers_rfm", as_of)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart of revenue, transactions and average order value per month."""
    return _build_and_read_table(spark, source_dir, "monthly_sales")


def top_products_per_cat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart that ranks every sold product within its category by units."""
    return _build_and_read_table(spark, source_dir, "top_products_per_cat")


def inventory_health(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the mart that classifies every product in every store by its days of supply."""
    return _build_and_read_table(spark, source_dir, "inventory_health", as_of)


def dim_time_daily_sales(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the date dimension and return the order count and revenue for each of its dates."""
    return aggregate_daily_sales(
        _build_and_read_table(spark, source_dir, DIM_TIME, as_of),
        FACT_SALES.read(FolderSource(spark, source_dir)),
    )


def data_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact and customer dimension, and return the results of the three data tests."""
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    build_warehouse(
        source, warehouse, AS_OF, only=[FACT_SALES.name, DIM_CUSTOMERS.name]
    )
    return run_data_tests(source, warehouse).results.drop("status", "error")


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    nights: Sequence[date] = (LAST_YEAR_END, AS_OF),
) -> DataFrame:
    """Run the nightly job for each date in ``nights`` against one warehouse, and return a summary per run.

    Earlier runs read only the rows loaded by the end of their date; the final run reads all rows.
    """
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    prior_runs = [
        run_night(source.before(midnight(night + timedelta(days=1))), warehouse, night)
        for night in nights[:-1]
    ]
    return union_by_name([*prior_runs, run_night(source, warehouse, nights[-1])])


def gated_mart_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try to publish all orders, retry with negative orders quarantined, and report visible sales per attempt."""
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    mart = warehouse.table("monthly_sales")
    attempts = []
    for attempt, quarantine in enumerate((False, True), start=1):
        metrics = {
            "attempt": attempt,
            **asdict(publish_sales(source, warehouse, quarantine)),
        }
        published = lit(metrics.pop("published")).alias("published")
        counts = [
            lit(value).cast("long").alias(name) for name, value in metrics.items()
        ]
        visible_df = mart.read_or_empty(
            like=spark.sql(f"SELECT CAST(NULL AS {MONEY_TYPE}) AS total_sales")
        )
        attempts.append(
            visible_df.agg(
                *counts, published, sum_amount("total_sales").alias("visible_sales")
            )
        )
    return union_by_name(attempts)


def staging_view_freshness(
    spark: SparkSession, source_dir: str, built_at: datetime = YEAR_START
) -> DataFrame:
    """Compare a sales fact built at ``built_at`` with its staging view to show how stale it is after later loads."""
    orders = FolderSource(spark, source_dir).read(ORDERS)
    warehouse = Warehouse(spark)
    raw_table = warehouse.table(ORDERS.name, RAW_SCHEMA)
    raw_table.append(filter_by_load_time(orders, None, built_at))
    build_warehouse(
        RawLayerSource(warehouse), warehouse, built_at.date(), only=[FACT_SALES.name]
    )
    raw_table.append(filter_by_load_time(orders, built_at, None))
    return union_by_name(
        spark.table(f"{warehouse.schema(schema)}.{name}").agg(
            lit(name).alias("relation_name"),
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
            sum_amount("total_order_amount").alias("total_sales"),
        )
        for schema, name in (
            (STAGING_SCHEMA, f"stg_{FACT_SALES.name}"),
            (warehouse.default_schema, FACT_SALES.name),
        )
    )


def fact_sales_upsert(
    spark: SparkSession,
    source_dir: str,
    cuts: Sequence[datetime] = (YEAR_START, MONTH_START),
) -> DataFrame:
    """Upsert the raw orders in batches split at the load times in ``cuts``, keeping the latest row per order."""
    orders = FolderSource(spark, source_dir).read(ORDERS)
    table = current_sales_table(Warehouse(spark))
    for start, end in pairwise([None, *cuts, None]):
        upsert_orders(
            table,
            filter_by_load_time(orders, start, end),
            load=f"{start or ''}..{end or ''}",
        )
    return table.read()


def monthly_sales_restatement(
    spark: SparkSession, source_dir: str, built_at: datetime = YEAR_START
) -> DataFrame:
    """Refresh a monthly mart built at ``built_at`` with all later loads, and return the months added or restated."""
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    build_warehouse(
        source.before(built_at), warehouse, built_at.date(), only=["monthly_sales"]
    )
    orders = source.read(ORDERS)
    incremental_sales = FACT_SALES.stage(filter_by_load_time(orders, built_at, None))
    return restate_months(
        warehouse.table("monthly_sales"), FACT_SALES.stage(orders), incremental_sales
    )


def fact_sales_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact, apply the queued status and amount corrections, and flag the rows that changed."""
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    build_warehouse(source, warehouse, AS_OF, only=[FACT_SALES.name])
    corrected_df = apply_corrections(warehouse, source.read(ORDER_CORRECTIONS))
    return corrected_df.select(
        "order_id", "order_timestamp", "order_status", "total_order_amount", "changed"
    )


def dim_customer_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run one snapshot per customer extract, oldest first, and return the stored history."""
    snapshot = customer_snapshot(Warehouse(spark))
    snapshot.record_each(FolderSource(spark, source_dir).read(CUSTOMER_EXTRACTS))
    return snapshot.table.read()


def customer_version_lookup(
    spark: SparkSession, source_dir: str, customer_id: int = 1
) -> DataFrame:
    """Backfill the history table from all extracts in one merge, and return every version of one customer."""
    snapshot = customer_snapshot(Warehouse(spark))
    snapshot.record_together(FolderSource(spark, source_dir).read(CUSTOMER_EXTRACTS))
    return snapshot.versions_of(customer_id)


def dimension_snapshots(
    spark: SparkSession, source_dir: str, runs: Sequence[datetime] = SNAPSHOT_RUNS
) -> DataFrame:
    """Snapshot products and employees at each time in ``runs``, and return each version's validity interval.

    Earlier runs read only the rows loaded by their run time; the final run reads all rows.
    """
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)

    def build_history(name: str) -> DataFrame:
        table, tracked_cols = DIMENSION_SNAPSHOTS[name]
        raw_df = source.read(table)
        for run_at in runs:
            loaded_df = (
                raw_df
                if run_at == runs[-1]
                else raw_df.where(col(LOADED_AT) <= wall_clock(run_at))
            )
            history = snapshot_dimension(
                warehouse,
                loaded_df,
                key=table.key,
                checked=tracked_cols,
                name=name,
                run_at=run_at,
            )
        id_cols = lit(name).alias("snapshot_name"), col(table.key).alias("entity_id")
        return history.select(*id_cols, LOADED_AT, "valid_from", "valid_to")

    return union_by_name(
        run_concurrently(spark, build_history, list(DIMENSION_SNAPSHOTS))
    )


def configured_mart_build(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    settings: MartSettings = DOUBLED_LIMITS,
) -> DataFrame:
    """Build the warehouse with custom buckets, tiers and stock thresholds, and return counts and totals per segment."""
    warehouse = Warehouse(spark)
    build_warehouse(
        FolderSource(spark, source_dir), warehouse, as_of, settings=settings
    )

    def summarize_segments(mart: str, amount_col: str, *label_cols: str) -> DataFrame:
        labels = (
            warehouse.table(mart)
            .read()
            .select(amount_col, *(col(name).cast("string") for name in label_cols))
        )
        groups = labels.unpivot(
            amount_col, list(label_cols), "column_name", "label"
        ).groupBy("column_name", "label")
        return groups.agg(
            count("*").alias("row_count"), sum_amount_or_zero(amount_col).alias("total")
        )

    return union_by_name(
        [
            summarize_segments(
                "customers_segmentation", "total_spend", "customer_segment"
            ),
            summarize_segments("customers_rfm", "total_spend", *RFM_MEASURES, "rfm"),
            summarize_segments("inventory_health", "current_stock", "stock_status"),
        ]
    )


def conformed_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a star schema free of duplicates, inconsistent spellings and orphaned keys, and return cleanup counts."""
    return load_conformed_star(FolderSource(spark, source_dir), Warehouse(spark))


def fact_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the line-level sales fact, allocating each order's amount across its lines to the cent."""
    return build_sales_lines(FolderSource(spark, source_dir), Warehouse(spark))


def customer_data_erasure(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    retention_months: int = 36,
) -> DataFrame:
    """Build the raw, dimension and history customer tables, erase inactive customers' PII, and return all three."""
    source = FolderSource(spark, source_dir)
    warehouse = Warehouse(spark)
    customers = source.read(CUSTOMERS)
    extracts = source.read(CUSTOMER_EXTRACTS)
    raw_table = warehouse.table(CUSTOMERS.name, RAW_SCHEMA)
    snapshot = customer_snapshot(warehouse)
    raw_table.append(customers)
    build_warehouse(
        RawLayerSource(warehouse), warehouse, as_of, only=[DIM_CUSTOMERS.name]
    )
    snapshot.record_together(extracts)

    cutoff = month_window_start(as_of, retention_months)
    erasure = erase_inactive_customers(
        warehouse, [customers, extracts], source.read(ORDERS), cutoff
    )
    tables = raw_table, warehouse.table(DIM_CUSTOMERS.name), snapshot.table
    df = union_by_name(
        table.read().withColumn("table_name", lit(table.name.partition(".")[2]))
        for table in tables
    )
    report_df = df.select(
        "table_name",
        "customer_id",
        *PERSONAL_COLUMNS,
        "region",
        "valid_from",
        "valid_to",
    )
    return with_erased_flag(report_df, erasure.customers)
