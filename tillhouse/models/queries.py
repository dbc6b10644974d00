"""Staging views and intermediate mart queries, computed from a directory of raw tables without persisting anything."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.models import customers, inventory, sales, staging
from tillhouse.sources.raw import Source, open_source
from tillhouse.sources.schemas import INVENTORY


def stg_dim_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged customers. This is the only staging view that keeps the load time."""
    return staging.DIM_CUSTOMERS.read(open_source(spark, source))


def stg_dim_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged products, including discontinued ones."""
    return staging.DIM_PRODUCTS.read(open_source(spark, source))


def stg_dim_stores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged stores."""
    return staging.DIM_STORES.read(open_source(spark, source))


def stg_dim_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged employees."""
    return staging.DIM_EMPLOYEES.read(open_source(spark, source))


def stg_dim_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged order lines."""
    return staging.DIM_ORDER_ITEMS.read(open_source(spark, source))


def stg_fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged orders, with the order date derived from the timestamp."""
    return staging.FACT_SALES.read(open_source(spark, source))


def stg_fact_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged inventory records, with both date and timestamp columns."""
    return staging.FACT_INVENTORY.read(open_source(spark, source))


def customer_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime orders, spend and last order date per customer."""
    return customers.customer_sales(stg_fact_sales(spark, source))


def product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold and the sum of unit prices per product and category."""
    return sales.product_sales(
        stg_dim_products(spark, source), stg_dim_order_items(spark, source)
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order lines to one net total per order."""
    return sales.order_totals(stg_dim_order_items(spark, source))


def latest_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest inventory record per product and store."""
    return inventory.latest_stock(open_source(spark, source).read(INVENTORY))


def sales_velocity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return total and per-day units sold per product and store, starting 90 days before ``as_of``."""
    recent_orders = inventory.recent_orders(stg_fact_sales(spark, source), as_of)
    return inventory.sales_velocity(stg_dim_order_items(spark, source), recent_orders)


def days_of_supply(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return days of supply per product and store, based on recent sales velocity."""
    velocity = sales_velocity(spark, source, as_of)
    return inventory.days_of_supply(
        latest_stock(spark, source), velocity, stg_dim_products(spark, source)
    )
