"""Product demand forecasting, store revenue forecasting and discount elasticity estimation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    var_pop,
    weekday,
    when,
)

from tillhouse.functions.dates import explode_date_range
from tillhouse.functions.money import (
    line_net_amount,
    zero_if_null,
    safe_divide,
    sum_amount_or_zero,
)
from tillhouse.learning.linear import fit_linear, recency_weight
from tillhouse.models.sales import sold_lines
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

# Window sizes, in weeks, for the moving averages of product demand.
_LOOKBACK_WEEKS = (1, 4, 13, 52)

# Order count at which a store's weekday pattern gets the same weight as the chain-wide prior.
_WEEKDAY_PRIOR_WEIGHT = 1000
_WEEKDAY_HALF_LIFE_DAYS = 365

# Minimum variance of the log price ratio. Below it, a category's discounts vary too little to estimate elasticity.
_MIN_DISCOUNT_VARIANCE = 1e-6


def forecast_demand(
    lines: DataFrame,
    orders: DataFrame,
    cutoff: date,
    horizon_weeks: int = 4,
    half_life_weeks: int = 13,
) -> DataFrame:
    """Forecast weekly units for ``horizon_weeks`` from the cutoff, for every product sold before it.

    A single regression over the whole catalogue learns the weights of short- and long-term moving averages and the
    decay of last week's signal, so slow-moving products benefit from the pooled data. Every past period since a
    product's first sale is a training example, weighted by recency.
    """
    week = floor(datediff("order_date", lit(cutoff)) / 7).alias("week")
    valid_lines = lines.where((col("quantity") > 0) & col("product_id").isNotNull())
    sales = sold_lines(
        valid_lines, orders, last=cutoff + timedelta(weeks=horizon_weeks, days=-1)
    )
    weekly_sales = sales.groupBy("product_id", week).agg(
        F.sum("quantity").alias("units")
    )

    # Each week is a label for one forecast origin and a feature input for the origins in the following year. A
    # product's first week maps to all later origins, so periods without sales also become training examples.
    first_origin = col("week") - pmod("week", lit(horizon_weeks))
    is_first_week = col("week") == F.min("week").over(Window.partitionBy("product_id"))
    last_origin = when(is_first_week, 0).otherwise(
        least(col("week") + max(_LOOKBACK_WEEKS), lit(0))
    )
    sales_with_origins = weekly_sales.withColumn(
        "origins", sequence(first_origin, last_origin, lit(horizon_weeks))
    )

    offset = col("week") - col("origin")
    units = col("units")
    moving_averages = {}
    for lookback in _LOOKBACK_WEEKS:
        in_window = offset.between(-lookback, -1)
        moving_averages[f"level_{lookback}"] = log1p(
            zero_if_null(F.sum(when(in_window, units))) / lookback
        )
        moving_averages[f"regularity_{lookback}"] = count_if(in_window) / lookback
    future_units = array(
        *(
            zero_if_null(F.sum(when(offset == step, units)))
            for step in range(horizon_weeks)
        )
    )
    features_df = materialize(
        sales_with_origins.withColumn("origin", explode("origins"))
        .groupBy("product_id", "origin")
        .agg(
            *(expr.alias(name) for name, expr in moving_averages.items()),
            future_units.alias("coming"),
            F.min(offset).alias("start"),
        )
        .where(col("start") < 0)
    ).select("*", posexplode("coming").alias("ahead", "actual_units"))

    features = {name: col(name) for name in moving_averages}
    features["fading_surprise"] = (col("level_1") - col("level_13")) / (
        col("ahead") + 1
    )
    weight = recency_weight(-col("origin"), half_life_weeks)
    log_units = fit_linear(
        features_df.where(col("origin") < 0),
        features,
        log1p("actual_units"),
        "gaussian",
        weight,
    )
    return features_df.where(col("origin") == 0).select(
        "product_id",
        date_add(lit(cutoff), col("ahead") * 7).alias("week_start"),
        "actual_units",
        greatest(expm1(log_units), lit(0.0)).alias("forecast_units"),
    )


def forecast_store_revenue(
    sales: DataFrame, cutoff: date, end_date: date, half_life_days: int = 56
) -> DataFrame:
    """Forecast daily revenue from the cutoff to ``end_date`` for every store with an order before the cutoff.

    The forecast is a per-store linear trend, fitted by exponentially weighted least squares on all earlier days,
    multiplied by a weekday factor. The weights form a geometric series with closed-form moments, so days without
    sales count as zeros without needing rows, and the fit takes only two sums per store.
    """
    daily_sales = materialize(
        sales.where(isnotnull("store_id") & (col("order_date") <= end_date))
        .groupBy("store_id", col("order_date").alias("sales_date"))
        .agg(
            count("*").alias("order_count"),
            sum_amount_or_zero("total_order_amount").alias("revenue"),
        )
    )
    age = datediff(lit(cutoff), "sales_date")
    history = daily_sales.where(age > 0).withColumn("age", age)

    decay = 0.5 ** (1 / half_life_days)
    mean_age = 1 / (1 - decay)
    age_variance = decay / (1 - decay) ** 2
    weighted_revenue = (1 - decay) * F.pow(decay, age - 1) * col("revenue")
    trends = history.groupBy("store_id").agg(
        F.sum(weighted_revenue).alias("level"),
        (F.sum(weighted_revenue * (age - mean_age)) / age_variance).alias("slope"),
    )
    forecast = greatest(col("level") + col("slope") * (age - mean_age), lit(0.0)) * col(
        "factor"
    )
    return (
        union_by_name(
            [
                trends.select(
                    "store_id", explode_date_range(cutoff, end_date).alias("sales_date")
                ),
                daily_sales.where(age <= 0),
            ]
        )
        .groupBy("store_id", "sales_date", weekday("sales_date").alias("weekday"))
        .agg(sum_amount_or_zero("revenue").alias("actual_revenue"))
        .join(trends, "store_id")
        .join(_estimate_weekday_factors(history), ["store_id", "weekday"])
        .select(
            "store_id",
            "sales_date",
            "actual_revenue",
            forecast.alias("forecast_revenue"),
        )
    )


def _estimate_weekday_factors(history: DataFrame) -> DataFrame:
    """Estimate weekday order volume relative to each store's daily average, shrunk toward the chain-wide pattern."""
    weighted_orders = col("order_count") * recency_weight(
        col("age"), _WEEKDAY_HALF_LIFE_DAYS
    )
    daily_orders = history.select(
        "store_id",
        weekday("sales_date").alias("weekday"),
        weighted_orders.alias("orders"),
    )
    weekday_spine = (
        history.select("store_id")
        .distinct()
        .withColumn("weekday", explode(lit(list(range(7)))))
    )
    counts = (
        union_by_name([daily_orders, weekday_spine])
        .groupBy("store_id", "weekday")
        .agg(zero_if_null(F.sum("orders")).alias("orders"))
    )
    store_window = Window.partitionBy("store_id")
    with_chain_totals = counts.withColumn(
        "chain_orders", F.sum("orders").over(Window.partitionBy("weekday")) + 1
    )
    prior = (
        _WEEKDAY_PRIOR_WEIGHT
        * col("chain_orders")
        / F.sum("chain_orders").over(store_window)
    )
    factor = (
        7
        * (col("orders") + prior)
        / (F.sum("orders").over(store_window) + _WEEKDAY_PRIOR_WEIGHT)
    )
    return with_chain_totals.select("store_id", "weekday", factor.alias("factor"))


def discount_elasticity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log quantity on the log net-to-gross price ratio for each category."""
    quantity = col("quantity")
    price = col("unit_price")
    valid_lines = lines.where(
        (quantity > 0)
        & (price > 0)
        & (col("discount_amount") >= 0)
        & (line_net_amount() > 0)
    )
    price_ratio = safe_divide(line_net_amount(), quantity * price)
    observations = valid_lines.select(
        "product_id", log(price_ratio).alias("x"), log(quantity).alias("y")
    )
    has_enough_variance = var_pop("x") >= _MIN_DISCOUNT_VARIANCE
    return (
        skew_join(observations, products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            when(has_enough_variance, regr_slope("y", "x")).alias("elasticity"),
            when(has_enough_variance, regr_intercept("y", "x")).alias("intercept"),
        )
    )
