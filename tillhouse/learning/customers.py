"""Customer churn prediction, spend forecasting and RFM clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    array_prepend,
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    stddev_pop,
    struct,
    when,
)

from tillhouse.functions.dates import days_until, to_month_index
from tillhouse.functions.money import MONEY_TYPE, zero_if_null, sum_amount
from tillhouse.learning.linear import fit_linear, recency_weight
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

# Half-life of the exponential decay applied to training example weights.
_HALF_LIFE_MONTHS = 6


def build_customer_features(
    sales: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Build features for each active customer at each forecast ``origin``, with labels for the next ``months`` months.

    Origins are spaced ``months`` apart going back from the cutoff, with a ``weight`` that decays with age.
    A customer is active if they ordered in the year before the origin. Orders are pre-aggregated by month, so each
    window partition holds at most one row per month.
    """
    order_date = col("order_date")
    month = col("month")
    month_diff = to_month_index(order_date) - to_month_index(lit(cutoff))
    month_offset = month_diff - (order_date < add_months(lit(cutoff), month_diff)).cast(
        "int"
    )
    valid_sales = (
        sales.dropna(subset=["customer_id", "order_date"])
        .withColumn("month", month_offset)
        .where(month < months)
    )
    monthly_metrics = struct(
        count("*").alias("orders"),
        F.sum("total_order_amount").alias("spend"),
        F.min(order_date).alias("first_day"),
        F.max(order_date).alias("last_day"),
    )
    next_12_months = sequence(month + 1, month + 12)
    origins = F.filter(
        next_12_months, lambda offset: (offset <= 0) & (offset % months == 0)
    )
    timeline = (
        valid_sales.groupBy("customer_id", "month")
        .agg(monthly_metrics.alias("sold"))
        .withColumn("step", explode(array_prepend(origins, month)))
        .repartition("customer_id")
        .groupBy("customer_id", "step")
        .agg(
            F.max(when(month == col("step"), col("sold"))).alias("sold"),
            F.min(month).alias("active_in"),
        )
    )

    def month_window(start: int, end: int = -1) -> WindowSpec:
        return (
            Window.partitionBy("customer_id").orderBy("step").rangeBetween(start, end)
        )

    origin = add_months(lit(cutoff), "step")
    history_window = month_window(Window.unboundedPreceding)
    label_window = month_window(0, months - 1)
    customer_features = timeline.select(
        "customer_id",
        origin.alias("origin"),
        (col("active_in") < col("step")).alias("is_origin"),
        recency_weight(-col("step"), _HALF_LIFE_MONTHS).alias("weight"),
        datediff(origin, F.max("sold.last_day").over(history_window)).alias(
            "days_away"
        ),
        datediff(origin, F.min("sold.first_day").over(history_window)).alias(
            "days_known"
        ),
        F.sum("sold.orders").over(history_window).alias("orders"),
        F.sum("sold.orders").over(month_window(-12)).alias("orders_in_year"),
        zero_if_null(F.sum("sold.orders").over(month_window(-3))).alias(
            "orders_in_quarter"
        ),
        zero_if_null(F.sum("sold.spend").over(history_window))
        .cast(MONEY_TYPE)
        .alias("spend"),
        zero_if_null(F.sum("sold.orders").over(label_window)).alias("next_orders"),
        zero_if_null(F.sum("sold.spend").over(label_window))
        .cast(MONEY_TYPE)
        .alias("next_spend"),
    )
    return materialize(customer_features.where("is_origin").drop("is_origin"))


def predict_churn(sales: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Predict each active customer's probability of no orders in the next ``months`` months by logistic regression."""
    customer_features = build_customer_features(sales, cutoff, months)
    churned = col("next_orders") == 0
    probability = fit_linear(
        customer_features.where(col("origin") < cutoff),
        _behaviour_features(),
        churned,
        "binomial",
        col("weight"),
    )
    scoring_data = customer_features.where(col("origin") == cutoff)
    return scoring_data.select(
        "customer_id", churned.alias("churned"), probability.alias("churn_probability")
    )


def forecast_spend(sales: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Forecast each active customer's spend over the ``months`` months from the cutoff.

    A least-squares model predicts future spend divided by the past year's order count. This normalisation puts the
    walk-in account, which is thousands of times larger than any other, on the same scale as other customers.
    """
    customer_features = build_customer_features(sales, cutoff, months)
    yearly_orders = col("orders_in_year")
    zero = lit(0)
    features = {
        **_behaviour_features(),
        "order_value": log1p(greatest("spend", zero) / col("orders")),
    }
    label = greatest("next_spend", zero) / yearly_orders
    training_data = customer_features.where(col("origin") < cutoff)
    spend_per_order = fit_linear(
        training_data, features, label, "gaussian", weight=yearly_orders * col("weight")
    )
    return customer_features.where(col("origin") == cutoff).select(
        "customer_id",
        col("next_spend").alias("actual_spend"),
        (greatest(spend_per_order, zero) * yearly_orders).alias("predicted_spend"),
    )


def cluster_customers(
    sales: DataFrame, as_of: date, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's recency, frequency and spend, with a k-means ``cluster`` fit on their standardised logs.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is kept. Clusters are
    numbered by descending spend, so that labels are roughly comparable between runs.
    """
    customers = materialize(
        sales.dropna(subset=["customer_id", "total_order_amount"])
        .where(col("order_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            days_until(as_of, F.max("order_date")).alias("days_since_last_order"),
            count("*").alias("total_orders"),
            sum_amount("total_order_amount").alias("total_spend"),
        )
    )
    log_features = {
        f"scaled_{name}": log1p(greatest(name, lit(0)))
        for name in customers.columns[1:]
    }
    stats = customers.agg(
        *(
            struct(avg(feature), stddev_pop(feature))
            for feature in log_features.values()
        )
    ).first()
    scaled_features = {
        name: (log_features[name] - mean) / stddev
        for name, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    }
    if not scaled_features:
        return customers.withColumn("cluster", lit(0).cast("long"))

    training_data = VectorAssembler(
        inputCols=list(scaled_features), outputCol="features"
    ).transform(customers.withColumns(scaled_features))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        sales.sparkSession, lambda estimator: estimator.fit(training_data), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster][-1]
    )
    label = array_position(lit(clusters_by_spend), col("cluster")) - 1
    return best_model.transform(training_data).select(
        *customers.columns, label.alias("cluster")
    )


def _behaviour_features() -> dict[str, Column]:
    avg_order_interval = (col("days_known") + 30) / col("orders")
    return {
        "recency": log("days_away"),
        "tenure": log("days_known"),
        "frequency": log("orders"),
        "yearly_frequency": log("orders_in_year"),
        "quarterly_frequency": log1p("orders_in_quarter"),
        "gaps_missed": log1p(col("days_away") / avg_order_interval),
    }
