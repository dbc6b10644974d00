"""Sales marts: monthly revenue, product rankings per category, and order totals computed from order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnull,
    month,
    when,
    year,
)

from tillhouse.functions.dates import date_of
from tillhouse.functions.money import (
    MONEY_TYPE,
    line_net_amount,
    rounded_ratio,
    sum_amount,
)
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.operators.ordered import with_rank


def order_month() -> list[Column]:
    """Return ``year`` and ``month`` columns derived from ``order_date``."""
    return [
        year("order_date").cast("long").alias("year"),
        month("order_date").cast("long").alias("month"),
    ]


def with_average_basket(monthly_totals: DataFrame) -> DataFrame:
    """Add ``avg_sales_per_transaction`` to monthly totals."""
    average = rounded_ratio(col("total_sales"), col("total_transactions"), 4)
    return monthly_totals.withColumn("avg_sales_per_transaction", average)


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return revenue, distinct orders and average order value per month. Null dates form their own group."""
    monthly_totals = sales.groupBy(*order_month()).agg(
        sum_amount("total_order_amount").alias("total_sales"),
        count_distinct("order_id").alias("total_transactions"),
    )
    return with_average_basket(monthly_totals)


def product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return units sold per product and category. ``total_amount`` sums only unit prices, so it is not revenue.

    A product is counted once per row in ``products``. Both sides are pre-aggregated and the sums are multiplied by
    that row count, which avoids joining individual order lines.
    """
    line_totals = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("unit_price").alias("prices")
    )
    listing_counts = products.groupBy("product_id", "category").agg(
        count("*").alias("listings")
    )
    return listing_counts.join(line_totals, "product_id").select(
        "product_id",
        "category",
        (col("units") * col("listings")).alias("total_quantity_sold"),
        (col("prices") * col("listings")).cast(MONEY_TYPE).alias("total_amount"),
    )


def top_products_per_cat(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank :func:`product_sales` by units sold within each category, breaking ties by ascending product ID."""
    sort_order = [desc_nulls_last("total_quantity_sold"), "product_id"]
    return with_rank(
        product_sales(products, lines),
        "product_rank",
        by=["category"],
        order=sort_order,
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Return the line count and net total per order. Null net amounts do not contribute to the total."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        sum_amount(line_net_amount()).alias("order_total"),
    )


def reprice_orders_from_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's amount to the total of its lines, or null on overflow. Orders without lines are dropped."""
    amount = col("order_total").try_cast(orders.schema["total_order_amount"].dataType)
    orders_with_totals = skew_join(
        orders, order_totals(lines), "order_id", hot=find_hot_keys(orders, "order_id")
    )
    return orders_with_totals.withColumn("total_order_amount", amount).select(
        *orders.columns
    )


def orphaned_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the current order lines that have no matching order, with a ``reject_reason``."""
    reason = when(isnull("order_id"), "null_order").otherwise("unknown_order")
    return skew_join(lines, orders.select("order_id"), "order_id", "anti").withColumn(
        "reject_reason", reason
    )


def sold_lines(
    lines: DataFrame,
    orders: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Join current order lines to current, dated orders, adding the order's customer, store and ``order_date``.

    ``first`` and ``last`` are inclusive bounds on the order date.
    """
    order_date = col("order_date")
    dated_orders = orders.select(
        "order_id",
        "customer_id",
        "store_id",
        date_of("order_timestamp").alias("order_date"),
    )
    dated_orders = dated_orders.where(
        order_date.isNotNull() if first is None else order_date >= first
    )
    return skew_join(
        lines,
        dated_orders if last is None else dated_orders.where(order_date <= last),
        "order_id",
    )
