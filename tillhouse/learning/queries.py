"""Machine learning queries that run on a directory of raw tables or any other raw source.

The default cutoffs hold out the last six months, month or four weeks, so predictions can be backtested against
actuals. Pass tomorrow's date as the cutoff to forecast future periods instead.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF
from tillhouse.functions.dates import add_months
from tillhouse.learning import customers, demand
from tillhouse.learning.lost_sales import estimate_lost_sales
from tillhouse.learning.offers import recommend_products
from tillhouse.learning.stockouts import predict_stockouts
from tillhouse.models.staging import FACT_SALES
from tillhouse.sources.raw import Source, read_current_rows
from tillhouse.sources.schemas import INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS

HALF_YEAR_AGO = add_months(AS_OF + timedelta(days=1), -6)
MONTH_AGO = add_months(AS_OF + timedelta(days=1), -1)
FOUR_MONDAYS_AGO = AS_OF - timedelta(weeks=4, days=AS_OF.weekday())


def _read_current_sales(spark: SparkSession, source: Source) -> DataFrame:
    return FACT_SALES.stage(*read_current_rows(spark, source, ORDERS))


def churn_prediction(
    spark: SparkSession, source: Source, cutoff: date = HALF_YEAR_AGO
) -> DataFrame:
    """Predict churn probability (no orders within six months of the cutoff) for customers active in the prior year."""
    return customers.predict_churn(_read_current_sales(spark, source), cutoff)


def customer_value_forecast(
    spark: SparkSession, source: Source, cutoff: date = HALF_YEAR_AGO
) -> DataFrame:
    """Forecast spend in the six months after the cutoff for each customer active in the prior year."""
    return customers.forecast_spend(_read_current_sales(spark, source), cutoff)


def rfm_clusters(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend, without fixed thresholds."""
    return customers.cluster_customers(_read_current_sales(spark, source), as_of)


def product_demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = FOUR_MONDAYS_AGO
) -> DataFrame:
    """Forecast each product's weekly units for the four weeks starting at the cutoff."""
    return demand.forecast_demand(
        *read_current_rows(spark, source, ORDER_ITEMS, ORDERS), cutoff
    )


def store_revenue_forecast(
    spark: SparkSession, source: Source, cutoff: date = MONTH_AGO
) -> DataFrame:
    """Forecast each store's daily revenue for the month starting at the cutoff."""
    end_date = add_months(cutoff, 1) - timedelta(days=1)
    return demand.forecast_store_revenue(
        _read_current_sales(spark, source), cutoff, end_date
    )


def discount_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the discount elasticity of order line quantity for each category."""
    return demand.discount_elasticity(
        *read_current_rows(spark, source, ORDER_ITEMS, PRODUCTS)
    )


def stockout_prediction(
    spark: SparkSession, source: Source, cutoff: date = MONTH_AGO
) -> DataFrame:
    """Predict the probability of a recorded stockout per store and product in the month starting at the cutoff."""
    return predict_stockouts(*read_current_rows(spark, source, INVENTORY), cutoff)


def product_recommendations(
    spark: SparkSession, source: Source, cutoff: date = HALF_YEAR_AGO
) -> DataFrame:
    """Recommend ten products that each customer had not purchased before the cutoff."""
    return recommend_products(
        *read_current_rows(spark, source, ORDER_ITEMS, ORDERS), cutoff
    )


def stockout_lost_sales(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the units and revenue each store lost to stockouts, adjusted for seasonality and substitution."""
    return estimate_lost_sales(
        *read_current_rows(spark, source, INVENTORY, ORDER_ITEMS, ORDERS, PRODUCTS),
        as_of
    )
