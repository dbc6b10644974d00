"""The sales fact at order-line grain, where revenue by product reconciles with revenue by order to the cent.

An order's amount often differs from the sum of its lines because of fees or rounding. Allocating it across the lines
gives product reports and finance reports the same total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.defaults import AUDIT_SCHEMA
from tillhouse.functions.money import (
    MONEY_TYPE,
    to_cents,
    line_net_amount,
    zero_if_null,
    prorate,
)
from tillhouse.models.sales import orphaned_lines
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import is_hot_key, skew_join
from tillhouse.operators.ordered import with_preceding
from tillhouse.quality.data_tests import FailedCheckError, reconcile_sales_total
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

_COLUMNS = "order_id order_item_id order_date customer_id store_id product_id quantity net_amount allocated_amount"


def allocate(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each line of a known order with its ``allocated_amount``, plus one row per order without lines.

    Lines are weighted by absolute net amount, or equally if all weights are zero. Rounding the running total instead
    of each share makes the shares sum exactly to the order amount. Both inputs hold current rows and should be
    materialized.
    """
    weighted_df = lines.withColumns(
        {
            "net_amount": line_net_amount().cast(MONEY_TYPE),
            "weight": zero_if_null(to_cents(F.abs(line_net_amount()))),
        }
    )
    order_lines = weighted_df.select(
        "order_id", "order_item_id", "product_id", "quantity", "net_amount", "weight"
    )
    order_lines = order_lines.dropna(subset="order_id")
    orders = sales.drop("source_system")
    is_skewed = is_hot_key(order_lines, "order_id")
    cumulative_dfs = [
        _with_allocation_weights(
            order_lines.where(~is_skewed), orders.where(~is_skewed)
        ),
        _with_allocation_weights_skewed(
            order_lines.where(is_skewed), orders.where(is_skewed)
        ),
    ]

    amount = col("total_order_amount")
    has_weight = col("order_weight") > 0
    start_weight = when(has_weight, col("weight_before")).otherwise(col("lines_before"))
    end_weight = start_weight + when(has_weight, col("weight")).otherwise(1)
    total_weight = when(has_weight, col("order_weight")).otherwise(col("order_lines"))
    share = prorate(amount, end_weight, total_weight) - prorate(
        amount, start_weight, total_weight
    )
    return (
        union_by_name(cumulative_dfs)
        .withColumn("allocated_amount", share.cast(MONEY_TYPE))
        .select(_COLUMNS.split())
    )


def _with_allocation_weights(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join orders to lines and add the total and preceding weights and line counts per order, in one shuffle."""
    order_window = Window.partitionBy("order_id").orderBy("order_item_id")
    full_window, preceding_window = (
        order_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, -1)
    )
    return orders.join(lines, "order_id", "left").withColumns(
        {
            "order_weight": F.sum("weight").over(full_window),
            "order_lines": count("*").over(full_window),
            "weight_before": zero_if_null(F.sum("weight").over(preceding_window)),
            "lines_before": count("*").over(preceding_window),
        }
    )


def _with_allocation_weights_skewed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_with_allocation_weights` for orders with too many lines for one task."""
    totals = lines.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), count("*").alias("order_lines")
    )
    preceding_exprs = {"weight_before": col("weight"), "lines_before": lit(1)}
    cumulative_df = with_preceding(
        lines, "sum", preceding_exprs, by=["order_id"], order=["order_item_id"]
    )
    return skew_join(cumulative_df, orders.join(totals, "order_id"), "order_id")


@scratch_scope()
def build_sales_lines(source: RawSource, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return ``fact_sales_lines``. Fail without publishing if the staged total differs from the orders'.

    Orphaned lines overwrite ``audit.fact_sales_lines_rejects``.
    """
    current_dfs = [
        source.current(ORDER_ITEMS),
        FACT_SALES.stage(source.current(ORDERS)),
    ]
    lines, sales = run_concurrently(warehouse.spark, materialize, current_dfs)
    fact = warehouse.table("fact_sales_lines", partition_by=FACT_SALES.partition_by)
    staged_version = fact.stage(allocate(lines, sales))
    staged_df = fact.read(version=staged_version).select(
        col("allocated_amount").alias("total_order_amount")
    )
    if totals := reconcile_sales_total(staged_df, sales, strict=True).offenders.first():
        raise FailedCheckError(
            f"{fact.name} adds up to {totals.fact_amount}, but the orders to {totals.raw_amount}"
        )
    # Orphaned order ids are usually few. Materializing them lets Spark see their size and avoid shuffling the lines.
    reject_reasons = materialize(
        orphaned_lines(lines.select("order_id").distinct(), sales)
    )
    rejects = skew_join(lines, reject_reasons, "order_id", null_safe=True)
    warehouse.table("fact_sales_lines_rejects", AUDIT_SCHEMA).replace(rejects)
    fact.publish(staged_version)
    return fact.read()
