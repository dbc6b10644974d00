"""Reports on the SCD Type 2 customer history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    last,
    row_number,
    when,
    year,
)

from tillhouse.functions.money import zero_if_null, sum_amount_or_zero
from tillhouse.models.customers import CUSTOMER_HISTORY
from tillhouse.operators.history import EXTRACTED_AT
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.ordered import with_preceding


def customer_as_of_order(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order row to the customer's name, email and region as of the order timestamp."""
    order_facts = orders.select(
        "order_id", "customer_id", "order_timestamp", "total_order_amount"
    )
    versions = history.select(
        "customer_id", *CUSTOMER_HISTORY.tracked, "valid_from", "valid_to"
    )
    hot_keys = find_hot_keys(order_facts, "customer_id")
    return CUSTOMER_HISTORY.in_force(
        order_facts, versions, at="order_timestamp", hot=hot_keys
    ).drop("valid_to")


def region_revenue_then_and_now(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate yearly revenue from current orders by the customer's region at order time and current region."""
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Undated orders and orders that predate the history match the first version, so one join resolves both regions.
    versions = history.select(
        "customer_id",
        "region",
        "valid_from",
        "valid_to",
        last("region").over(unbounded_window).alias("region_now"),
        (row_number().over(window) == 1).alias("is_first"),
    )
    order_facts = orders.select("customer_id", "order_timestamp", "total_order_amount")
    joined = CUSTOMER_HISTORY.in_force(
        order_facts, versions, at="order_timestamp", or_earlier=col("is_first")
    )
    region_at_order = when(col("valid_from") <= col("order_timestamp"), col("region"))
    return joined.groupBy(
        year("order_timestamp").cast("long").alias("year"),
        region_at_order.alias("region_then"),
        "region_now",
    ).agg(
        count("*").alias("order_count"),
        sum_amount_or_zero("total_order_amount").alias("revenue"),
    )


def summarize_extract_runs(extracts: DataFrame) -> DataFrame:
    """Count rows read and rejected, and new, changed, unchanged and missing customers, for each extract."""
    validated = CUSTOMER_HISTORY.screen(extracts).withColumnRenamed(
        EXTRACTED_AT, "valid_from"
    )
    outcome = col("outcome")
    runs = (
        validated.withColumn(
            "outcome",
            when(isnull("reject_reason"), CUSTOMER_HISTORY.outcome(["reject_reason"])),
        )
        .groupBy(col("valid_from").alias(EXTRACTED_AT))
        .agg(
            F.sum("copies").alias("rows_read"),
            zero_if_null(F.sum(when(outcome.isNull(), col("copies")))).alias(
                "rejected_rows"
            ),
            *(
                count_if(outcome == status).alias(f"{status}_customers")
                for status in ("new", "changed", "unchanged")
            ),
        )
    )
    running_totals = with_preceding(
        runs, "sum", {"known": col("new_customers")}, order=[EXTRACTED_AT]
    )
    missing_count = col("known") - col("changed_customers") - col("unchanged_customers")
    return running_totals.select(
        *runs.columns, missing_count.alias("missing_customers")
    )
