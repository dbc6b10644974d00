"""Entry points that run each streaming job over all available files in a folder of raw tables.

Given a ``warehouse``, a job resumes from its checkpoint there and processes only new files; otherwise it creates a
new warehouse. Each function returns the contents of the job's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.models.staging import FACT_SALES
from tillhouse.sources.raw import FolderSource
from tillhouse.sources.schemas import CUSTOMER_EXTRACTS, INVENTORY, ORDER_ITEMS, ORDERS
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import customers, matching, sales, stock


def stream_fact_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream orders into the sales fact table, writing each order version exactly once."""
    return sales.keep_sales_fact(
        FolderSource(spark, source_dir).stream(ORDERS), warehouse or Warehouse(spark)
    )


def stream_monthly_sales(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the monthly sales mart, including arbitrarily late orders."""
    return sales.keep_monthly_sales(
        FolderSource(spark, source_dir).stream(ORDERS), warehouse or Warehouse(spark)
    )


def stream_store_revenue_windows(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate store revenue over sliding seven-day windows, quarantining orders more than 72 hours late."""
    orders = FolderSource(spark, source_dir).stream(ORDERS)
    return sales.keep_store_revenue_windows(orders, warehouse or Warehouse(spark))


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count negative, incomplete, late and future-dated orders per load date and source system as they arrive."""
    return sales.monitor_order_quality(
        FolderSource(spark, source_dir).stream(ORDERS), warehouse or Warehouse(spark)
    )


def stream_customer_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain each customer's lifetime spend and value tier, with resent orders replacing earlier versions."""
    orders = FolderSource(spark, source_dir).stream(ORDERS)
    return customers.keep_customer_segments(
        orders, warehouse or Warehouse(spark), as_of
    )


def stream_customer_snapshot(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 customer history as extracts arrive."""
    extracts = FolderSource(spark, source_dir).stream(
        CUSTOMER_EXTRACTS, whole_loads=True
    )
    return customers.keep_customer_history(extracts, warehouse or Warehouse(spark))


def stream_latest_stock(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest stock level per product and store from out-of-order inventory readings."""
    return stock.keep_latest_stock(
        FolderSource(spark, source_dir).stream(INVENTORY), warehouse or Warehouse(spark)
    )


def stream_stockout_alerts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit an alert when a product goes out of stock in a store, and another when it is restocked."""
    readings = FolderSource(spark, source_dir).stream(INVENTORY, whole_loads=True)
    return stock.raise_stockout_alerts(readings, warehouse or Warehouse(spark))


def stream_sales_velocity(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain 90-day sales velocity per product and store as lines arrive for the stored orders."""
    source = FolderSource(spark, source_dir)
    lines = source.stream(ORDER_ITEMS)
    stored_sales = FACT_SALES.read(source)
    return stock.keep_sales_velocity(
        lines, stored_sales, warehouse or Warehouse(spark), as_of
    )


def stream_order_line_match(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join order lines to headers loaded within 48 hours of them, retaining unmatched lines."""
    source = FolderSource(spark, source_dir)
    lines = source.stream(ORDER_ITEMS)
    headers = source.stream(ORDERS)
    return matching.match_lines_to_headers(
        lines, headers, warehouse or Warehouse(spark)
    ).drop("waiting")
