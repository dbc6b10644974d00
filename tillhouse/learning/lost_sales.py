"""Estimation of sales lost to stockouts.

1. *Seasonality.* A category's chain-wide monthly units serve as its demand index.
2. *Expected sales.* A store-product pair's in-stock sales, relative to that index, give its expected sales during
   stockouts. Units sold during a recorded stockout, which happens because readings lag deliveries, are subtracted.
3. *Significance.* Sales are noisy, so positive and negative deviations are netted chain-wide per category. A
   shortfall counts only if it is statistically significant, and is then allocated to the stores.
4. *Substitution.* Above-normal sales of in-stock products in months with large stockouts indicate substitution. A
   regression over all stores and months estimates, per category, the share of the shortfall that it recovered.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    dayofmonth,
    desc,
    explode,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    sequence,
    sqrt,
    transform,
    trunc,
    try_divide,
    when,
)

from tillhouse.analytics.stock_history import stockout_spells, with_stock_at_sale
from tillhouse.functions.dates import date_of, to_month_index, month_start_of
from tillhouse.functions.money import line_net_amount, zero_if_null, safe_divide
from tillhouse.models.inventory import STOCK_KEY, filter_complete_readings
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

_SEASONALITY_KEYS = ["category", "month"]

# Grouping keys for the store-category grain, and the metrics summed for each group.
_STORE_CATEGORY_KEYS = ["store_id", "category"]
_METRIC_COLUMNS = (
    "units",
    "sold_anyway",
    "spells",
    "days_out",
    "expected",
    "variance",
    "worth",
)

# A category's shortfall is significant when it exceeds this many standard errors.
_SIGNIFICANCE_THRESHOLD = 2.5

# Expected units at which a store's shortfall rate gets the same weight as the chain-wide prior.
_STORE_PRIOR_WEIGHT = 20


def estimate_lost_sales(
    readings: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
) -> DataFrame:
    """Estimate lost sales, returning one row per store with a stockout on or before ``as_of``.

    ``expected_units`` and ``sold_anyway_units`` are the expected and actual sales during ``days_out``. The store's
    share of the chain-wide shortfall is split into ``substituted_units`` and ``lost_units``. ``lost_revenue`` values
    the lost units at the products' average selling prices in that store.
    """
    readings = materialize(filter_complete_readings(readings, as_of))
    sales = materialize(_split_sales_by_stock_status(lines, orders, readings, as_of))
    grouped_sales = _with_category(sales, products).groupBy(
        "store_id", *_SEASONALITY_KEYS
    )
    monthly_sales = materialize(
        grouped_sales.agg(*_sum_columns("units", "sold_anyway"))
    )
    first_readings = materialize(
        _with_category(_get_first_reading_dates(readings), products)
    )
    seasonal_demand = materialize(
        _compute_seasonal_demand(union_by_name([monthly_sales, first_readings]), as_of)
    )

    monthly_stockouts = _split_stockouts_by_month(
        stockout_spells(readings, as_of), as_of
    )
    stockouts = _with_seasonal_demand(
        _with_category(monthly_stockouts, products), seasonal_demand
    )
    stockouts = materialize(
        stockouts.withColumn("demand_out", col("days_out") * col("daily_demand"))
    )
    observation_starts = _with_seasonal_demand(first_readings, seasonal_demand)

    expected = col("demand_out") * col("demand_share")
    expected_sales = stockouts.join(
        _estimate_baseline_demand(sales, stockouts, observation_starts), STOCK_KEY
    ).withColumns(
        {
            "expected": expected,
            "variance": expected * col("dispersion"),
            "worth": expected * col("price"),
        }
    )
    monthly_metrics = (
        union_by_name([monthly_sales, expected_sales])
        .groupBy("store_id", *_SEASONALITY_KEYS)
        .agg(*_sum_columns(*_METRIC_COLUMNS))
    )
    return _aggregate_by_store(
        _with_shortfall(
            _aggregate_by_store_category(
                _with_seasonal_demand(monthly_metrics, seasonal_demand)
            )
        )
    )


def _split_sales_by_stock_status(
    lines: DataFrame, orders: DataFrame, readings: DataFrame, as_of: date
) -> DataFrame:
    """Return each sale with its stock key and month, splitting units by stock status at the preceding reading.

    The output is clustered by stock key, so it compresses well and benefits from map-side aggregation.
    """
    quantity = col("quantity")
    stock_level = col("stock_level")
    priced_lines = lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        quantity,
        line_net_amount().alias("net"),
    )
    return (
        with_stock_at_sale(priced_lines.where(quantity > 0), orders, readings)
        .dropna(subset=STOCK_KEY)
        .where(date_of("order_timestamp") <= as_of)
        .select(
            *STOCK_KEY,
            month_start_of("order_timestamp").alias("month"),
            quantity.alias("units"),
            F.pow(quantity, 2).alias("squared_units"),
            when(stock_level > 0, quantity).alias("units_in_stock"),
            when(stock_level <= 0, quantity).alias("sold_anyway"),
            when(isnotnull("net"), quantity).alias("priced_units"),
            col("net").alias("revenue"),
        )
    )


def _compute_seasonal_demand(monthly_sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each category's chain-wide monthly and daily demand, plus reverse cumulative sums by month."""
    demand = col("demand")
    remaining_months_window = Window.partitionBy("category").orderBy(desc("month"))
    monthly_demand = monthly_sales.groupBy(*_SEASONALITY_KEYS).agg(
        zero_if_null(F.sum("units")).cast("double").alias("demand")
    )
    return monthly_demand.withColumns(
        {
            "daily_demand": demand / dayofmonth(least(last_day("month"), lit(as_of))),
            "demand_from_here": F.sum(demand).over(remaining_months_window),
            "squares_from_here": F.sum(demand**2).over(remaining_months_window),
        }
    )


def _split_stockouts_by_month(stockouts: DataFrame, as_of: date) -> DataFrame:
    """Split each stockout period at month boundaries. ``spells`` is 1 for its first month and 0 otherwise."""
    start = date_of("started_at")
    month = col("month")
    end = coalesce(date_of("ended_at"), lit(as_of + timedelta(days=1)))
    return stockouts.withColumn(
        "month", _explode_month_range(start, least(end, lit(as_of)))
    ).select(
        *STOCK_KEY,
        month,
        (month <= start).cast("int").alias("spells"),
        datediff(least(end, add_months(month, 1)), greatest(start, month)).alias(
            "days_out"
        ),
    )


def _get_first_reading_dates(readings: DataFrame) -> DataFrame:
    """Return the date (``since``) and ``month`` of the first reading for each store-product pair."""
    first_dates = readings.groupBy(*STOCK_KEY).agg(
        F.min(date_of("inventory_date")).alias("since")
    )
    return first_dates.withColumn("month", month_start_of("since"))


def _estimate_baseline_demand(
    sales: DataFrame, stockouts: DataFrame, observation_starts: DataFrame
) -> DataFrame:
    """Estimate each store-product pair's share of category demand while in stock, and its average ``price``.

    ``dispersion`` is the shortfall variance per expected unit, assuming purchases arrive at random. It increases
    with purchase size, and when a long stockout is extrapolated from a short in-stock period.
    """
    observed_demand = col("demand_from_here") - (dayofmonth("since") - 1) * col(
        "daily_demand"
    )
    demand_in_stock = F.sum("demand_watched") - zero_if_null(F.sum("demand_out"))
    weighted_purchase_size = safe_divide(F.sum("squared_units"), F.sum("units"))
    return (
        union_by_name(
            [
                sales,
                stockouts,
                observation_starts.withColumn("demand_watched", observed_demand),
            ]
        )
        .groupBy(*STOCK_KEY)
        .agg(
            when(demand_in_stock >= 1, F.sum("units_in_stock") / demand_in_stock).alias(
                "demand_share"
            ),
            (
                weighted_purchase_size
                * safe_divide(F.sum("demand_watched"), demand_in_stock)
            ).alias("dispersion"),
            safe_divide(F.sum("revenue"), F.sum("priced_units")).alias("price"),
        )
    )


def _aggregate_by_store_category(monthly_metrics: DataFrame) -> DataFrame:
    """Compute store-category totals and the sums needed to regress in-stock sales on expected stockout sales."""
    expected = col("expected")
    in_stock_units = col("units") - col("sold_anyway")
    other_store_units = col("demand") - col("units")
    # A store-category has no row for months without sales or stockouts, when all demand came from other stores.
    sum_of_squares = F.max("squares_from_here") - F.sum(
        col("demand") ** 2 - other_store_units**2
    )

    def residual_cross_product(x: Column, y: Column) -> Column:
        """Return the sum of products of two series' residuals after regressing each on other stores' sales."""
        return F.sum(x * y) - try_divide(
            F.sum(x * other_store_units) * F.sum(y * other_store_units), sum_of_squares
        )

    return monthly_metrics.groupBy(*_STORE_CATEGORY_KEYS).agg(
        *_sum_columns(*_METRIC_COLUMNS),
        residual_cross_product(expected, in_stock_units).alias("response"),
        residual_cross_product(expected, expected).alias("spread"),
    )


def _with_shortfall(store_categories: DataFrame) -> DataFrame:
    """Add each store's allocation of the category ``shortfall`` and the ``lost_share`` left after substitution."""

    def category_total(column: Column | str) -> Column:
        return F.sum(column).over(Window.partitionBy("category"))

    zero = lit(0.0)
    expected = col("expected")
    rate = col("rate")
    gap = expected - col("sold_anyway")
    smoothed_gap = greatest(
        expected
        * (gap + _STORE_PRIOR_WEIGHT * rate)
        / (expected + _STORE_PRIOR_WEIGHT),
        zero,
    )
    significant_gap = when(
        category_total(gap)
        > _SIGNIFICANCE_THRESHOLD * sqrt(category_total("variance")),
        category_total(gap),
    )
    # Without substitution the slope is -1: in-stock sales fall by one for each unit expected during a stockout.
    substitution_rate = try_divide(
        1 + try_divide(category_total("response"), category_total("spread")), rate
    )
    return store_categories.withColumn(
        "rate", try_divide(category_total(gap), category_total(expected))
    ).withColumns(
        {
            "shortfall": zero_if_null(
                significant_gap * try_divide(smoothed_gap, category_total(smoothed_gap))
            ),
            "lost_share": 1 - least(greatest(substitution_rate, zero), lit(1.0)),
        }
    )


def _aggregate_by_store(store_categories: DataFrame) -> DataFrame:
    shortfall = col("shortfall")
    lost_units = shortfall * col("lost_share")
    store_totals = store_categories.groupBy("store_id").agg(
        *_sum_columns("spells", "days_out"),
        F.round(F.sum("expected"), 2).alias("expected_units"),
        F.sum("sold_anyway").alias("sold_anyway_units"),
        F.round(F.sum(shortfall - lost_units), 2).alias("substituted_units"),
        F.round(F.sum(lost_units), 2).alias("lost_units"),
        F.round(
            zero_if_null(F.sum(lost_units * try_divide("worth", "expected"))), 2
        ).alias("lost_revenue"),
    )
    return store_totals.where(col("spells") > 0)


def _with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    return skew_join(
        df, products.select("product_id", "category"), "product_id", "left"
    )


def _with_seasonal_demand(df: DataFrame, seasonal_demand: DataFrame) -> DataFrame:
    return skew_join(df, seasonal_demand, _SEASONALITY_KEYS, "left", null_safe=True)


def _explode_month_range(start: Column, end: Column) -> Column:
    month_offsets = sequence(lit(0), to_month_index(end) - to_month_index(start))
    return explode(
        transform(
            month_offsets, lambda offset: add_months(trunc(start, "month"), offset)
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [zero_if_null(F.sum(name)).alias(name) for name in names]
