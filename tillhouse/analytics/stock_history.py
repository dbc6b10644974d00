"""Stock history reconstructed from irregular inventory readings. All inputs hold the latest version of each row."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import date_of
from tillhouse.functions.money import (
    line_net_amount,
    zero_if_null,
    rounded_ratio,
    safe_divide,
    sum_amount_or_zero,
)
from tillhouse.functions.rules import STOCK_POLICY, StockPolicy
from tillhouse.models.inventory import (
    READING_ORDER,
    STOCK_KEY,
    filter_complete_readings,
)
from tillhouse.models.sales import sold_lines
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import asof_join, with_preceding
from tillhouse.operators.versions import last_row_per_key


def compute_month_end_stock(
    readings: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Return each ``stock_level`` per product and store, with an array of the month ends at which it applied.

    ``month_ends`` must be consecutive. Readings are first deduplicated to the latest per month, with those before the
    period assigned to its first month, so each ``lead`` window partition holds at most one row per month.
    """
    first_month_end = month_ends[0]
    last_month_end = month_ends[-1]
    valid_readings = readings.dropna(subset=STOCK_KEY).where(
        date_of("inventory_date") <= last_month_end
    )
    with_month = valid_readings.withColumn(
        "since", greatest(last_day(date_of("inventory_date")), lit(first_month_end))
    )
    latest_per_month = last_row_per_key(
        with_month, [*STOCK_KEY, "since"], READING_ORDER, ["stock_level"]
    )
    intervals = latest_per_month.withColumn(
        "until", lead("since").over(Window.partitionBy(*STOCK_KEY).orderBy("since"))
    )
    covered_month_ends = F.filter(
        lit(list(month_ends)),
        lambda end: (end >= col("since")) & (isnull("until") | (end < col("until"))),
    )
    return intervals.select(
        *STOCK_KEY, "stock_level", covered_month_ends.alias("month_ends")
    )


def compute_stock_value(
    readings: DataFrame, products: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute units on hand and their value at cost per month end, store and category. Negative levels count as 0."""
    units = greatest("stock_level", lit(0))
    cost = col("cost")
    stock_with_cost = skew_join(
        compute_month_end_stock(filter_complete_readings(readings), month_ends),
        products,
        "product_id",
        "left",
    )
    return (
        stock_with_cost.withColumn("month_end", explode("month_ends"))
        .groupBy("month_end", "store_id", "category")
        .agg(
            count("*").alias("products"),
            F.sum(units).alias("units_on_hand"),
            sum_amount_or_zero(units * cost).alias("stock_value"),
            zero_if_null(F.sum(when(cost.isNull(), units))).alias("uncosted_units"),
        )
    )


def compute_inventory_turnover(
    readings: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    month_ends: Sequence[date],
) -> DataFrame:
    """Compute inventory turnover per store and category over the months ending on ``month_ends``.

    ``turns`` is the cost of goods sold divided by the average month-end stock at cost, and ``return_on_stock`` (GMROI)
    is the gross margin divided by the same average. Sales are included only where stock can be valued: for products
    with a cost, and from the month of the first reading for the product and store. Earlier months contribute neither
    stock nor sales, so both ratios are rates for the whole period regardless of when the readings start.
    """
    cost = col("cost")
    priced_lines = lines.where(line_net_amount().isNotNull())
    monthly_stock = compute_month_end_stock(
        filter_complete_readings(readings), month_ends
    ).withColumn("month_end", explode("month_ends"))
    monthly_sales = (
        sold_lines(
            priced_lines,
            orders,
            first=month_ends[0].replace(day=1),
            last=month_ends[-1],
        )
        .groupBy(*STOCK_KEY, last_day("order_date").alias("month_end"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_net_amount()).alias("net"))
    )
    stock_and_sales = skew_join(
        monthly_stock.join(monthly_sales, [*STOCK_KEY, "month_end"], "left"),
        products.where(cost.isNotNull()),
        "product_id",
    )
    cost_of_sales = sum_amount_or_zero(col("units") * cost)
    margin = sum_amount_or_zero("net") - cost_of_sales
    avg_stock_value = rounded_ratio(
        F.sum(greatest("stock_level", lit(0)) * cost), lit(len(month_ends)), 2
    )
    return stock_and_sales.groupBy("store_id", "category").agg(
        avg_stock_value.alias("avg_stock_value"),
        cost_of_sales.alias("cost_of_sales"),
        margin.alias("gross_margin"),
        safe_divide(cost_of_sales, avg_stock_value).alias("turns"),
        safe_divide(margin, avg_stock_value).alias("return_on_stock"),
    )


def compute_stock_health_history(
    readings: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    month_ends: Sequence[date],
    policy: StockPolicy = STOCK_POLICY,
) -> DataFrame:
    """Count products per month end, store and stock status."""
    month_end_array = lit(list(month_ends))
    affected_month_ends = F.filter(
        month_end_array,
        lambda end: datediff(end, "order_date").between(0, policy.pace_days),
    )
    trailing_sales = (
        sold_lines(
            lines, orders, first=policy.pace_start(month_ends[0]), last=month_ends[-1]
        )
        .withColumn("month_end", explode(affected_month_ends))
        .groupBy(*STOCK_KEY, "month_end")
        .agg(F.sum("quantity").alias("units"))
    )
    units = zero_if_null("units")
    status = policy.status(units, policy.days_of_supply(col("stock_level"), units))
    return (
        compute_month_end_stock(readings, month_ends)
        .withColumn("month_end", explode("month_ends"))
        .join(trailing_sales, [*STOCK_KEY, "month_end"], "left")
        .groupBy("month_end", "store_id", status.alias("stock_status"))
        .agg(count("*").alias("products"))
    )


def stockout_spells(readings: DataFrame, as_of: date) -> DataFrame:
    """Return each run of consecutive out-of-stock readings with its start, end and duration in days.

    Out-of-stock readings are grouped by the next in-stock reading, which also marks the end of the stockout.
    """
    reading = struct(*READING_ORDER)
    timeline = filter_complete_readings(readings, as_of).select(
        *STOCK_KEY, *READING_ORDER, "stock_level"
    )
    restock = {"restock": when(col("stock_level") > 0, reading)}
    with_next_restock = with_preceding(
        timeline,
        "min",
        restock,
        by=STOCK_KEY,
        order=[desc(name) for name in READING_ORDER],
    )
    stockouts = (
        with_next_restock.where(col("stock_level") <= 0)
        .groupBy(*STOCK_KEY, "restock")
        .agg(F.min(reading).alias("start"), count("*").alias("readings"))
    )
    end_date = coalesce(date_of("restock.inventory_date"), lit(as_of))
    return stockouts.select(
        col("start.inventory_event_id").alias("start_event_id"),
        *STOCK_KEY,
        col("start.inventory_date").alias("started_at"),
        col("restock.inventory_date").alias("ended_at"),
        "readings",
        datediff(end_date, date_of("start.inventory_date"))
        .cast("long")
        .alias("days_out"),
    )


def with_stock_at_sale(
    lines: DataFrame, orders: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add each line's store and order time, then as-of join the latest complete reading at or before that time."""
    enriched_lines = skew_join(
        lines,
        orders.select("order_id", "store_id", "order_timestamp"),
        "order_id",
        "left",
    )
    stock_levels = filter_complete_readings(readings).select(
        *STOCK_KEY, *READING_ORDER, "stock_level"
    )
    sale_order = ("order_timestamp", "order_item_id")
    return asof_join(
        enriched_lines.drop("order_id"),
        stock_levels,
        by=STOCK_KEY,
        row_order=sale_order,
        event_order=READING_ORDER,
    )


def stock_at_sale(
    lines: DataFrame, orders: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each order line with the last known stock level, flagging lines whose quantity exceeds it."""
    stock_level = col("stock_level")
    order_lines = lines.select("order_item_id", "order_id", "product_id", "quantity")
    return with_stock_at_sale(order_lines, orders, readings).select(
        "order_item_id",
        *STOCK_KEY,
        "order_timestamp",
        "quantity",
        stock_level,
        col("inventory_date").alias("reading_time"),
        when(
            stock_level.isNotNull(), col("quantity") > greatest(stock_level, lit(0))
        ).alias("oversold"),
    )
