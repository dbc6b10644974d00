"""Clearance, reorder and transfer planning from current stock and recent sales. All inputs are current rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, last, lead, lit, when

from tillhouse.functions.money import MONEY_TYPE, zero_if_null
from tillhouse.functions.rules import STOCK_POLICY, StockPolicy
from tillhouse.models.inventory import (
    READING_ORDER,
    STOCK_KEY,
    filter_complete_readings,
)
from tillhouse.models.sales import sold_lines
from tillhouse.operators.joins import skew_join
from tillhouse.operators.versions import last_row_per_key


def compute_stock_position(
    readings: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: StockPolicy = STOCK_POLICY,
) -> DataFrame:
    """Compute ``current_stock`` and ``units_sold_90d`` at ``as_of`` per product and store with a reading by then."""
    recent_lines = sold_lines(lines, orders, first=policy.pace_start(as_of), last=as_of)
    return _join_stock_and_sales(
        readings,
        recent_lines.groupBy(*STOCK_KEY).agg(F.sum("quantity").alias("units_sold_90d")),
        as_of,
    )


def find_dead_stock(
    readings: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    policy: StockPolicy = STOCK_POLICY,
) -> DataFrame:
    """Return on-hand stock with zero recent net sales, along with its tied-up capital and last sale date."""
    quantity = col("quantity")
    order_date = col("order_date")
    stock = col("current_stock")
    sales_lines = sold_lines(lines, orders, last=as_of)
    sales = sales_lines.groupBy(*STOCK_KEY).agg(
        F.sum(when(order_date >= policy.pace_start(as_of), quantity)).alias(
            "units_sold_90d"
        ),
        F.max(when(quantity > 0, order_date)).alias("last_sale_date"),
    )
    dead_stock = _join_stock_and_sales(readings, sales, as_of).where(
        (stock > 0) & (col("units_sold_90d") == 0)
    )
    tied_capital = (stock * col("cost")).cast(MONEY_TYPE).alias("tied_capital")
    return skew_join(dead_stock, products, "product_id", "left").select(
        *STOCK_KEY, stock, tied_capital, "last_sale_date"
    )


def reorder_list(
    position: DataFrame, products: DataFrame, policy: StockPolicy = STOCK_POLICY
) -> DataFrame:
    """Compute reorder quantities that restore at-risk stock positions to target, excluding discontinued products."""
    stock = col("current_stock")
    units_sold = col("units_sold_90d")
    at_risk = position.withColumn(
        "days_of_supply", policy.days_of_supply(stock, units_sold)
    ).where((units_sold > 0) & (col("days_of_supply") < policy.risk_days))
    reorder_units = policy.target_stock(units_sold) - stock
    return (
        skew_join(at_risk, products, "product_id", "left")
        .where(coalesce("is_active", lit(True)))
        .select(
            *at_risk.columns,
            reorder_units.alias("reorder_units"),
            (reorder_units * col("cost")).cast(MONEY_TYPE).alias("reorder_cost"),
        )
    )


def plan_stock_transfers(
    position: DataFrame, policy: StockPolicy = STOCK_POLICY
) -> DataFrame:
    """Allocate each product's store surpluses to store shortages, largest first, until either is exhausted.

    Cumulative sums turn the surpluses and the shortages into two sets of contiguous intervals. Each segment between
    consecutive endpoints has at most one source and one destination store, so sorting the endpoints yields the plan
    without a cross join of stores. Each window partition holds at most one row per store.
    """
    balance = greatest("current_stock", lit(0)) - policy.target_stock(
        col("units_sold_90d")
    )
    allocation_window = Window.partitionBy("product_id", "gives").orderBy(
        desc("units"), "store_id"
    )
    endpoints = (
        position.select(
            *STOCK_KEY, (balance > 0).alias("gives"), F.abs(balance).alias("units")
        )
        .where(col("units") > 0)
        .repartition("product_id")
        .withColumn("end", F.sum("units").over(allocation_window))
    )
    # In descending endpoint order, the last source and destination stores seen cover the next segment.
    sweep_window = Window.partitionBy("product_id").orderBy(desc("end"), "gives")
    has_surplus = col("gives")
    store_id = col("store_id")
    transfers = endpoints.select(
        "product_id",
        last(when(has_surplus, store_id), ignorenulls=True)
        .over(sweep_window)
        .alias("from_store_id"),
        last(when(~has_surplus, store_id), ignorenulls=True)
        .over(sweep_window)
        .alias("to_store_id"),
        (col("end") - lead("end", 1, 0).over(sweep_window)).alias("units"),
    )
    return transfers.dropna().where(col("units") > 0)


def _join_stock_and_sales(
    readings: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    latest_readings = last_row_per_key(
        filter_complete_readings(readings, as_of),
        STOCK_KEY,
        READING_ORDER,
        ["stock_level"],
    )
    stock = latest_readings.select(
        *STOCK_KEY, col("stock_level").alias("current_stock")
    )
    return stock.join(sales, STOCK_KEY, "left").withColumn(
        "units_sold_90d", zero_if_null("units_sold_90d")
    )
