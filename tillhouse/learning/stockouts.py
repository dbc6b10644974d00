"""Next-month stockout prediction per store and product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    max_by,
    months_between,
    struct,
    when,
)

from tillhouse.functions.dates import add_months, date_of
from tillhouse.learning.linear import fit_linear
from tillhouse.models.inventory import (
    READING_ORDER,
    STOCK_KEY,
    filter_complete_readings,
)
from tillhouse.storage.scratch import materialize


def predict_stockouts(
    readings: DataFrame, cutoff: date, training_months: int = 3
) -> DataFrame:
    """Predict each store-product pair's probability of an out-of-stock reading in the month starting at the cutoff.

    Fits a logistic regression on the preceding ``training_months``. A stockout is only observed when a reading is
    taken, so the features include reading frequency and a time trend for chain-wide growth in that frequency.
    """
    reading_date = date_of("inventory_date")
    origin = col("origin")
    stock_level = greatest("stock_level", lit(0))
    is_historical = reading_date < origin
    age_days = datediff(origin, reading_date)
    features_df = materialize(
        filter_complete_readings(readings)
        .withColumn(
            "origin",
            explode(
                lit([add_months(cutoff, -lag) for lag in range(training_months + 1)])
            ),
        )
        .groupBy(*STOCK_KEY, "origin")
        .agg(
            F.min(when(is_historical, age_days)).alias("days_unread"),
            count_if(is_historical).alias("readings"),
            count_if(is_historical & (age_days <= 90)).alias("recent_readings"),
            count_if(is_historical & (stock_level == 0)).alias("empty_readings"),
            avg(when(is_historical, stock_level)).alias("mean_level"),
            max_by(stock_level, when(is_historical, struct(*READING_ORDER))).alias(
                "last_level"
            ),
            bool_or(
                ~is_historical
                & (reading_date < F.add_months(origin, 1))
                & (stock_level == 0)
            ).alias("ran_out"),
        )
        .where(col("readings") > 0)
    )
    numeric_cols = (
        "days_unread",
        "readings",
        "recent_readings",
        "empty_readings",
        "mean_level",
        "last_level",
    )
    features = {name: log1p(name) for name in numeric_cols}
    features |= {
        "is_empty": col("last_level") == 0,
        "trend": months_between(origin, lit(cutoff)),
    }
    probability = fit_linear(
        features_df.where(origin < cutoff), features, col("ran_out"), "binomial"
    )
    return features_df.where(origin == cutoff).select(
        *STOCK_KEY, "ran_out", probability.alias("stockout_probability")
    )
