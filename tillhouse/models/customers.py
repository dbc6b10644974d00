"""Customer marts: lifetime value tiers and recency-frequency-monetary (RFM) scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from tillhouse.functions.dates import days_until
from tillhouse.functions.money import sum_amount
from tillhouse.functions.rules import VALUE_TIERS, ValueTiers
from tillhouse.operators.history import HistorySpec
from tillhouse.operators.scoring import Measure, with_scores

CUSTOMER_HISTORY = HistorySpec(
    key="customer_id", tracked=("customer_name", "email", "region")
)

RFM_MEASURES = {
    "recency_score": Measure("days_since_last_order", "asc"),
    "frequency_score": Measure("total_orders", "desc"),
    "monetary_score": Measure("total_spend", "desc"),
}


def customer_sales(sales: DataFrame) -> DataFrame:
    """Aggregate order count, spend and last order date per customer, including a null ``customer_id``.

    All rows are included regardless of status, so a duplicated order counts as one order but adds its amount twice.
    """
    return sales.groupBy("customer_id").agg(
        count_distinct("order_id").alias("total_orders"),
        sum_amount("total_order_amount").alias("total_spend"),
        F.max("order_date").alias("last_order_date"),
    )


def with_segments(
    totals: DataFrame, as_of: date, tiers: ValueTiers = VALUE_TIERS
) -> DataFrame:
    """Add the days since the last order and the value tier to the output of :func:`customer_sales`."""
    return totals.withColumns(
        {
            "days_since_last_order": days_until(as_of, "last_order_date"),
            "customer_segment": tiers.segment(col("total_spend")),
        }
    )


def customers_segmentation(
    sales: DataFrame, as_of: date, tiers: ValueTiers = VALUE_TIERS
) -> DataFrame:
    """Return lifetime orders, spend, recency and value tier for every customer in ``sales``."""
    return with_segments(customer_sales(sales), as_of, tiers)


def customers_rfm(
    segmentation: DataFrame, num_buckets: int = 5, best_high: bool = False
) -> DataFrame:
    """Add three equal-frequency scores and ``rfm``, their mean rounded down, to the stored segmentation mart.

    The best customers score 1, or ``num_buckets`` if ``best_high`` is set.
    """
    scored = with_scores(
        segmentation, "customer_id", RFM_MEASURES, num_buckets, best_high
    )
    return scored.withColumn(
        "rfm", expr(f"({' + '.join(RFM_MEASURES)}) div {len(RFM_MEASURES)}")
    )
