"""Inventory health mart: days of supply per product and store, based on recent sales velocity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import date_of
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.rules import STOCK_POLICY, StockPolicy
from tillhouse.operators.frames import replicate_rows
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.operators.versions import last_row_per_key
from tillhouse.sources.schemas import LOADED_AT

# Stock is tracked at the product and store grain.
STOCK_KEY = ["product_id", "store_id"]

# Raw readings are ordered by timestamp, with ties broken by event id.
READING_ORDER = ("inventory_date", "inventory_event_id")


def filter_complete_readings(
    readings: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Drop raw readings with a null product, store, timestamp or stock level, and any after ``end_date`` if given."""
    complete = readings.dropna(subset=[*STOCK_KEY, "inventory_date", "stock_level"])
    return (
        complete
        if end_date is None
        else complete.where(date_of("inventory_date") <= end_date)
    )


def latest_stock(readings: DataFrame) -> DataFrame:
    """Return the latest batch or streaming reading per product and store. Stock levels are absolute and never summed.

    Null timestamps sort as oldest. Ties are broken by highest event id and then latest load time. This requires raw
    readings because the inventory fact table has no load time.
    """
    latest = last_row_per_key(
        readings, STOCK_KEY, [*READING_ORDER, LOADED_AT], ["stock_level"]
    )
    return latest.select(
        *STOCK_KEY,
        "inventory_event_id",
        col("inventory_date").alias("inventory_timestamp"),
        col("stock_level").alias("current_stock"),
    )


def recent_orders(
    sales: DataFrame, as_of: date, policy: StockPolicy = STOCK_POLICY
) -> DataFrame:
    """Count rows per order and store in the sales velocity window, including future-dated orders.

    An order line counts once per row of its order. Weighting by ``order_rows`` achieves this without a many-to-many
    join between duplicate lines and duplicate orders.
    """
    recent_sales = sales.where(col("order_date") >= policy.pace_start(as_of))
    return recent_sales.groupBy("order_id", "store_id").agg(
        count("*").alias("order_rows")
    )


def with_avg_daily_units(
    sales_totals: DataFrame, policy: StockPolicy = STOCK_POLICY
) -> DataFrame:
    """Add ``avg_daily_units``, derived from ``units_sold_90d``."""
    return sales_totals.withColumn(
        "avg_daily_units", policy.daily_units(col("units_sold_90d"))
    )


def sales_velocity(
    order_lines: DataFrame, orders: DataFrame, policy: StockPolicy = STOCK_POLICY
) -> DataFrame:
    """Return total and average daily units sold per product and store for the orders from :func:`recent_orders`."""
    units_sold = F.sum(col("quantity") * col("order_rows")).alias("units_sold_90d")
    recent_lines = skew_join(
        order_lines, orders, "order_id", hot=find_hot_keys(order_lines, "order_id")
    )
    return with_avg_daily_units(
        recent_lines.groupBy(*STOCK_KEY).agg(units_sold), policy
    )


def days_of_supply(
    stock: DataFrame,
    velocity: DataFrame,
    products: DataFrame,
    policy: StockPolicy = STOCK_POLICY,
) -> DataFrame:
    """Return sales velocity and days of supply for each product and store in ``stock``.

    A product with multiple catalogue rows appears once per catalogue row.
    """
    units_sold = zero_if_null("units_sold_90d")
    listing_counts = products.groupBy("product_id", "product_name", "category").agg(
        count("*").alias("listings")
    )
    enriched_stock = skew_join(
        stock.join(velocity, STOCK_KEY, "left"), listing_counts, "product_id", "left"
    )
    return replicate_rows(enriched_stock, col("listings"), "listing").select(
        *STOCK_KEY,
        "product_name",
        "category",
        "current_stock",
        units_sold.alias("units_sold_90d"),
        policy.daily_units(units_sold).alias("avg_daily_units"),
        policy.days_of_supply(col("current_stock"), units_sold).alias("days_of_supply"),
    )


def inventory_health(
    readings: DataFrame,
    order_lines: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    as_of: date,
    policy: StockPolicy = STOCK_POLICY,
) -> DataFrame:
    """Return :func:`days_of_supply` with a ``stock_status`` based on the rounded days of supply."""
    velocity = sales_velocity(order_lines, recent_orders(sales, as_of, policy), policy)
    supply = days_of_supply(latest_stock(readings), velocity, products, policy)
    return supply.withColumn(
        "stock_status", policy.status(col("units_sold_90d"), col("days_of_supply"))
    )
