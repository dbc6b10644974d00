"""Sales metrics by period and store. Window functions run after aggregation, on at most one row per store and day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    get,
    grouping_id,
    sort_array,
    weekday,
    when,
    year,
)

from tillhouse.defaults import TRADING_DAYS
from tillhouse.functions.dates import (
    explode_date_range,
    day_window_start,
    month_window_start,
)
from tillhouse.functions.money import (
    MONEY_TYPE,
    zero_if_null,
    safe_divide,
    sum_amount_or_zero,
)
from tillhouse.models.sales import order_month
from tillhouse.operators.cube import cube_distinct
from tillhouse.operators.frames import repartition_for_fanout, union_by_name
from tillhouse.storage.scratch import materialize


def aggregate_daily_sales(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate distinct orders and revenue per calendar day, filling days without sales with 0."""
    daily_sales = sales.groupBy(col("order_date").alias("date_id")).agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("total_order_amount").alias("revenue"),
    )
    return _fill_missing_sales(calendar.join(daily_sales, "date_id", "left"))


def aggregate_daily_store_sales(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate orders and revenue for every ``sales_date`` in the inclusive range, per store with sales in it."""
    daily_sales = materialize(
        sales.where(
            col("store_id").isNotNull()
            & col("order_date").between(start_date, end_date)
        )
        .groupBy("store_id", col("order_date").alias("sales_date"))
        .agg(
            count("*").alias("order_count"),
            F.sum("total_order_amount").alias("revenue"),
        )
    )
    stores = daily_sales.select("store_id").distinct()
    date_spine = repartition_for_fanout(stores, "store_id").select(
        "store_id", explode_date_range(start_date, end_date).alias("sales_date")
    )
    return _fill_missing_sales(
        date_spine.join(daily_sales, ["store_id", "sales_date"], "left")
    )


def compute_rolling_store_sales(
    sales: DataFrame,
    as_of: date,
    days: int = TRADING_DAYS,
    window_sizes: Sequence[int] = (7, 28),
) -> DataFrame:
    """Aggregate current sales rows by store and day, with a rolling ``revenue_<n>d`` for each of ``window_sizes``."""
    store_window = Window.partitionBy("store_id").orderBy("sales_date")
    rolling_cols = {
        f"revenue_{size}d": F.sum("revenue").over(store_window.rowsBetween(1 - size, 0))
        for size in window_sizes
    }
    return aggregate_daily_store_sales(
        sales, day_window_start(as_of, days), as_of
    ).withColumns(rolling_cols)


def detect_sales_anomalies(
    sales: DataFrame, as_of: date, days: int = TRADING_DAYS, weeks: int = 8
) -> DataFrame:
    """Return store days with revenue over twice or under half the same-weekday median of the preceding ``weeks``."""
    start_date = day_window_start(as_of, days)
    weekday_window = (
        Window.partitionBy("store_id", weekday("sales_date"))
        .orderBy("sales_date")
        .rowsBetween(-weeks, -1)
    )
    revenue = col("revenue")
    baseline = col("baseline")
    median = (get("usual", (weeks - 1) // 2) + get("usual", weeks // 2)) / 2
    direction = when(revenue > baseline * 2, "high").when(revenue * 2 < baseline, "low")
    return (
        aggregate_daily_store_sales(sales, start_date - timedelta(weeks=weeks), as_of)
        .withColumn("usual", sort_array(collect_list("revenue").over(weekday_window)))
        .select(
            "store_id",
            "sales_date",
            "revenue",
            median.cast("decimal(38,3)").alias("baseline"),
        )
        .withColumn("direction", direction)
        .where(
            (col("sales_date") >= start_date)
            & (baseline > 0)
            & col("direction").isNotNull()
        )
    )


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per store, with month-over-month and year-over-year growth and a year-to-date total."""
    monthly_sales = (
        sales.dropna(subset="order_date")
        .groupBy("store_id", *order_month())
        .agg(sum_amount_or_zero("total_order_amount").alias("revenue"))
    )
    store_window = Window.partitionBy("store_id").orderBy(
        col("year") * 12 + col("month")
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            store_window.rangeBetween(-months_back, -months_back)
        )
        return when(
            prior_revenue > 0,
            safe_divide(col("revenue") - prior_revenue, prior_revenue),
        )

    ytd_revenue = F.sum("revenue").over(
        Window.partitionBy("store_id", "year").orderBy("month")
    )
    return monthly_sales.withColumns(
        {
            "month_growth": compute_growth(1),
            "year_growth": compute_growth(12),
            "ytd_revenue": ytd_revenue,
        }
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of exact order counts, buyer counts and revenue over year, store, status and payment method."""
    dimensions = ["year", "store_id", "order_status", "payment_method"]
    sales_with_year = sales.withColumn("year", year("order_date").cast("long"))
    revenue_cube = (
        sales_with_year.groupBy(*dimensions)
        .agg(F.sum("total_order_amount").alias("revenue"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("long").alias("grouping_level"),
            F.sum("revenue").alias("revenue"),
        )
    )
    count_cols = {"order_count": "order_id", "customer_count": "customer_id"}
    count_cubes = [
        cube_distinct(sales_with_year, dimensions, column, name)
        for name, column in count_cols.items()
    ]
    return (
        union_by_name([revenue_cube, *count_cubes])
        .groupBy("grouping_level", *dimensions)
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in count_cols),
            sum_amount_or_zero("revenue").alias("revenue"),
        )
    )


def compute_staff_productivity(
    stores: DataFrame, employees: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Compute each store's revenue per employee for the twelve months to ``as_of``. All inputs are current rows.

    Employees and sales are aggregated before joining by store, as join fan-out would otherwise inflate revenue.
    """
    staff_totals = employees.groupBy("store_id").agg(
        count("*").alias("headcount"), F.sum("salary").alias("payroll")
    )
    sales_totals = (
        sales.where(col("order_date").between(month_window_start(as_of, 12), as_of))
        .groupBy("store_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("total_order_amount").alias("revenue"),
        )
    )
    joined = (
        stores.select("store_id", "store_name")
        .join(staff_totals, "store_id", "left")
        .join(sales_totals, "store_id", "left")
    )
    return _fill_missing_sales(joined).withColumns(
        {
            "headcount": zero_if_null("headcount"),
            "payroll": zero_if_null("payroll").cast(MONEY_TYPE),
            "revenue_per_employee": safe_divide(col("revenue"), col("headcount")),
        }
    )


def _fill_missing_sales(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "order_count": zero_if_null("order_count"),
            "revenue": zero_if_null("revenue").cast(MONEY_TYPE),
        }
    )
