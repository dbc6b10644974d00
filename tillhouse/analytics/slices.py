"""Star-schema aggregations of facts by dimension. Dimensions hold only current rows, so joins never duplicate facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, when

from tillhouse.functions.dates import date_of
from tillhouse.functions.money import line_net_amount, safe_divide, sum_amount
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.star import aggregate_by_dimensions, with_dimensions


def aggregate_sales_slice(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate orders and revenue by customer region, store country and calendar quarter."""
    return aggregate_by_dimensions(
        orders.withColumn("date_id", date_of("order_timestamp")),
        {"customer_id": customers, "store_id": stores, "date_id": calendar},
        by=["region", "country", "year", "quarter"],
        measures={
            "order_count": count_distinct("order_id"),
            "revenue": sum_amount("total_order_amount"),
        },
        hot=find_hot_keys(orders, "customer_id"),
    )


def aggregate_product_slice(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Aggregate order lines, units, net revenue and margin by product category, brand, customer region and year.

    Order lines are joined only to their orders, then pre-aggregated per product before the product dimension join.
    """
    dated_orders = orders.withColumn("date_id", date_of("order_timestamp"))
    enriched_orders = with_dimensions(
        dated_orders, {"customer_id": customers, "date_id": calendar}
    )
    per_product = aggregate_by_dimensions(
        lines,
        {"order_id": enriched_orders},
        by=["product_id", "region", "year"],
        measures={
            "lines": count("*"),
            "units": F.sum("quantity"),
            "net": F.sum(line_net_amount()),
            "priced_units": F.sum(when(line_net_amount().isNotNull(), col("quantity"))),
        },
        hot=find_hot_keys(lines, "order_id"),
    )
    return aggregate_by_dimensions(
        per_product,
        {"product_id": products},
        by=["category", "brand", "region", "year"],
        measures={
            "line_count": F.sum("lines"),
            "units": F.sum("units"),
            "net_revenue": sum_amount("net"),
            "margin": sum_amount(col("net") - col("priced_units") * col("cost")),
        },
    )


def aggregate_inventory_slice(
    readings: DataFrame, products: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate total and out-of-stock readings and mean stock by product category, store city and calendar quarter.

    Readings are pre-aggregated per product, store and quarter, which only requires the fixed-size calendar dimension.
    """
    stock_level = col("stock_level")
    per_product_store = aggregate_by_dimensions(
        readings.withColumn("date_id", date_of("inventory_date")),
        {"date_id": broadcast(calendar)},
        by=["product_id", "store_id", "year", "quarter"],
        measures={
            "all": count("*"),
            "empty": count_if(stock_level <= 0),
            "known": count(stock_level),
            "units": F.sum(stock_level),
        },
    )
    return aggregate_by_dimensions(
        per_product_store,
        {"product_id": products, "store_id": stores},
        by=["category", "city", "year", "quarter"],
        measures={
            "readings": F.sum("all"),
            "empty_readings": F.sum("empty"),
            "avg_stock_level": safe_divide(F.sum("units"), F.sum("known")),
        },
    )
