"""The nightly pipeline: rebuild, test, snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tillhouse.functions.dates import midnight
from tillhouse.functions.money import sum_amount
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import merge_aggregates
from tillhouse.plans.build import MartSettings, build_warehouse
from tillhouse.plans.snapshot import customer_snapshot, snapshot_customers
from tillhouse.quality.data_tests import run_data_tests
from tillhouse.sources.raw import RawSource
from tillhouse.storage.warehouse import Warehouse


def run_night(
    source: RawSource,
    warehouse: Warehouse,
    as_of: date,
    settings: MartSettings = MartSettings(),
) -> DataFrame:
    """Run the nightly pipeline for business date ``as_of`` and return a one-row summary of the resulting warehouse.

    Data test failures are counted but non-blocking. The snapshot is timestamped at the midnight that ends the day
    rather than the current time, so reruns are idempotent whether or not the previous run finished.
    """
    build_warehouse(source, warehouse, as_of, settings=settings)
    test_report = run_data_tests(source, warehouse)
    snapshot_customers(warehouse, midnight(as_of + timedelta(days=1)))

    sales = warehouse.table(FACT_SALES.name).read()
    history = customer_snapshot(warehouse).table.read()
    summary = merge_aggregates(
        sales.agg(
            count("*").alias("sales_rows"),
            sum_amount("total_order_amount").alias("total_sales"),
        ),
        warehouse.table("customers_rfm")
        .read()
        .agg(count("*").alias("scored_customers")),
        test_report.results.agg(count_if(~col("passed")).alias("failed_tests")),
        history.agg(
            count("*").alias("history_rows"),
            count_if(isnull("valid_to")).alias("open_versions"),
        ),
    )
    return summary.select(lit(as_of).alias("as_of"), "*")
