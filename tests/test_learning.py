"""Tests that ML queries return the expected rows, avoid data leakage and beat naive baselines on held-out data."""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    get_sample_data_dir,
    get_executed_plan,
    run_duckdb_query,
    create_df,
    collect_sorted,
)
from tillhouse.learning import queries
from tillhouse.learning.offers import recommend_products
from tillhouse.operators import frames
from tillhouse.storage.scratch import materialize

PURCHASES_SQL = """
    SELECT customer_id, product_id, quantity, order_timestamp FROM order_items JOIN orders USING (order_id)
    WHERE quantity > 0 AND product_id IS NOT NULL AND order_timestamp IS NOT NULL
"""
CUSTOMERS_2024_SQL = """
    FROM (SELECT *, order_timestamp::DATE BETWEEN '2025-01-01' AND '2025-06-30' AS ahead FROM orders)
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING bool_or(year(order_timestamp) = 2024)
"""


class ForecastCase(NamedTuple):
    """A query, its exclusive training cutoff, its prediction's upper bound, and reference SQL for its other columns."""

    query: Callable
    cutoff: str
    highest: float
    facts: str


FORECAST_CASES = [
    ForecastCase(
        queries.churn_prediction,
        "2025-01-01",
        1.0,
        f"SELECT customer_id, NOT bool_or(ahead) AS churned {CUSTOMERS_2024_SQL}",
    ),
    ForecastCase(
        queries.customer_value_forecast,
        "2025-01-01",
        1e300,
        f"SELECT customer_id, coalesce(sum(total_order_amount) FILTER (ahead), 0) AS actual_spend {CUSTOMERS_2024_SQL}",
    ),
    ForecastCase(
        queries.product_demand_forecast,
        "2025-06-02",
        1e300,
        f"""
        SELECT product_id, week_start,
            coalesce(sum(quantity) FILTER (date_trunc('week', order_timestamp) = week_start), 0) AS actual_units
        FROM (SELECT *, DATE '2025-06-02' + unnest([0, 7, 14, 21]) AS week_start FROM ({PURCHASES_SQL}))
        GROUP BY ALL HAVING min(order_timestamp) < '2025-06-02'
        """,
    ),
    ForecastCase(
        queries.store_revenue_forecast,
        "2025-06-01",
        1e300,
        """
        SELECT store_id, sales_date,
            coalesce(sum(total_order_amount) FILTER (order_timestamp::DATE = sales_date), 0) AS actual_revenue
        FROM (SELECT *, DATE '2025-06-01' + unnest(range(30))::INT AS sales_date FROM orders)
        WHERE store_id IS NOT NULL GROUP BY ALL HAVING min(order_timestamp) < '2025-06-01'
        """,
    ),
    ForecastCase(
        queries.stockout_prediction,
        "2025-06-01",
        1.0,
        """
        SELECT product_id, store_id,
            bool_or(stock_level <= 0 AND date_trunc('month', inventory_date) = '2025-06-01') AS ran_out
        FROM inventory WHERE COLUMNS(['product_id', 'store_id', 'inventory_date', 'stock_level']) IS NOT NULL
        GROUP BY ALL HAVING min(inventory_date) < '2025-06-01'
        """,
    ),
]
parametrize_forecasts = pytest.mark.parametrize(
    "forecast", FORECAST_CASES, ids=lambda forecast: forecast.query.__name__
)


@pytest.fixture(scope="module")
def answer(spark):
    """Return a cached query runner so each model is trained only once per data directory."""
    return cache(lambda query, data_dir: materialize(query(spark, data_dir)))


@pytest.fixture
def sample():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(params=["sample", "hostile_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def copy_tables_before_cutoff(source_dir: str, cutoff: str, target_dir: Path) -> str:
    """Copy the source tables, excluding orders and inventory events dated on or after the cutoff."""
    future_orders_sql = (
        f"SELECT order_id FROM orders WHERE order_timestamp >= '{cutoff}'"
    )
    future_inventory_sql = (
        f"SELECT inventory_event_id FROM inventory WHERE inventory_date >= '{cutoff}'"
    )
    table_filters = {
        "orders_raw": f"order_id NOT IN ({future_orders_sql})",
        "order_items_raw": "true",
        "inventory_raw": f"inventory_event_id NOT IN ({future_inventory_sql})",
    }
    with connect_duckdb(source_dir) as connection:
        for table, condition in table_filters.items():
            connection.sql(
                f"COPY (FROM {table} WHERE {condition}) TO '{target_dir / table}.parquet'"
            )
    return str(target_dir)


def roc_auc(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@parametrize_forecasts
def test_forecast_returns_expected_rows_with_predictions_in_range(
    answer, folder, forecast
):
    result_df = answer(forecast.query, folder)
    prediction_col = col(result_df.columns[-1])
    assert_matches_sql(result_df.drop(prediction_col), forecast.facts, folder)
    assert result_df.where(
        prediction_col.isNull() | ~prediction_col.between(0, forecast.highest)
    ).isEmpty()


@parametrize_forecasts
def test_forecast_ignores_data_after_cutoff(answer, sample, tmp_path, forecast):
    def collect_predictions(data_dir):
        result_df = answer(forecast.query, data_dir)
        return [
            row[-1] for row in collect_sorted(result_df.drop(result_df.columns[-2]))
        ]

    pre_cutoff_dir = copy_tables_before_cutoff(sample, forecast.cutoff, tmp_path)
    assert collect_predictions(pre_cutoff_dir) == pytest.approx(
        collect_predictions(sample), rel=1e-9
    )


def test_churn_prediction_meets_auc_and_calibration_thresholds(answer, sample):
    result_pdf = answer(queries.churn_prediction, sample).toPandas()
    assert roc_auc(result_pdf.churned, result_pdf.churn_probability) >= 0.72
    assert result_pdf.churn_probability.mean() == pytest.approx(
        result_pdf.churned.mean(), abs=0.1
    )


def test_spend_forecast_meets_rank_correlation_and_bias_thresholds(answer, sample):
    result_pdf = (
        answer(queries.customer_value_forecast, sample).toPandas().astype(float)
    )
    assert result_pdf.actual_spend.rank().corr(result_pdf.predicted_spend.rank()) >= 0.4
    assert result_pdf.predicted_spend.sum() == pytest.approx(
        result_pdf.actual_spend.sum(), rel=0.25
    )


def test_stockout_prediction_meets_auc_and_calibration_thresholds(answer, sample):
    result_pdf = answer(queries.stockout_prediction, sample).toPandas()
    assert roc_auc(result_pdf.ran_out, result_pdf.stockout_probability) >= 0.59
    assert result_pdf.stockout_probability.mean() == pytest.approx(
        result_pdf.ran_out.mean(), abs=0.07
    )


def test_demand_forecast_beats_naive_baseline(answer, sample):
    sql = f"""
        SELECT actual_units, forecast_units, coalesce(units, 0) AS repeated FROM result LEFT JOIN (
            SELECT product_id, sum(quantity) AS units FROM ({PURCHASES_SQL})
            WHERE date_trunc('week', order_timestamp) = '2025-05-26' GROUP BY ALL
        ) USING (product_id)
    """
    log_units = np.log1p(
        run_duckdb_query(
            sample, sql, answer(queries.product_demand_forecast, sample)
        ).astype(float)
    )
    msle = (log_units.sub(log_units.actual_units, axis=0) ** 2).mean()
    assert msle.forecast_units / msle.repeated <= 0.8


def test_revenue_forecast_beats_seasonal_naive_baseline(answer, sample):
    sql = """
        SELECT actual_revenue, forecast_revenue, coalesce(revenue, 0) AS repeated FROM result LEFT JOIN (
            SELECT store_id AS store, weekday(order_timestamp) AS day, sum(total_order_amount) AS revenue FROM orders
            WHERE order_timestamp::DATE BETWEEN '2025-05-25' AND '2025-05-31' GROUP BY ALL
        ) ON store = store_id AND day = weekday(sales_date)
    """
    result_pdf = run_duckdb_query(
        sample, sql, answer(queries.store_revenue_forecast, sample)
    ).astype(float)
    sse = (result_pdf.sub(result_pdf.actual_revenue, axis=0) ** 2).sum()
    assert sse.forecast_revenue / sse.repeated <= 1


def test_rfm_clusters_cover_all_customers_and_group_identical_features(answer, folder):
    result_df = answer(queries.rfm_clusters, folder)
    sql = """
        SELECT customer_id, DATE '2025-06-30' - max(order_timestamp)::DATE AS days_since_last_order,
            count(*) AS total_orders, sum(total_order_amount) AS total_spend
        FROM orders WHERE customer_id IS NOT NULL AND total_order_amount IS NOT NULL AND order_timestamp < '2025-07-01'
        GROUP BY ALL
    """
    assert_matches_sql(result_df.drop("cluster"), sql, folder)
    result_pdf = result_df.toPandas()
    assert result_pdf.cluster.between(0, 4).all()
    assert (result_pdf.groupby(result_df.columns[1:4]).cluster.nunique() == 1).all()


def test_rfm_clusters_converge_with_low_inertia(answer, sample):
    result_pdf = (
        answer(queries.rfm_clusters, sample)
        .toPandas()
        .set_index(["customer_id", "cluster"])
    )
    log_features = np.log1p(result_pdf.astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby("cluster").mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = result_pdf.index.get_level_values("cluster")
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_spend.is_monotonic_decreasing
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum() / scaled_features.size
        <= 0.35
    )


def test_recommends_ten_distinct_unpurchased_products_per_buyer_when_available(
    answer, folder
):
    sql = f"""
        WITH owned AS (
            SELECT DISTINCT customer_id, product_id FROM ({PURCHASES_SQL})
            WHERE customer_id IS NOT NULL AND order_timestamp < '2025-01-01'
        ), valid AS (
            SELECT customer_id, count(DISTINCT product_id) AS products
            FROM result SEMI JOIN owned USING (product_id) ANTI JOIN owned again USING (customer_id, product_id)
            GROUP BY ALL
        )
        SELECT due, coalesce(COLUMNS(['offers', 'ranks', 'last_rank', 'products']), 0) FROM (
            SELECT customer_id, least(10, (SELECT count(DISTINCT product_id) FROM owned) - count(*)) AS due
            FROM owned GROUP BY ALL
        ) FULL JOIN (
            SELECT customer_id, count(*) AS offers, count(DISTINCT offer_rank) AS ranks, max(offer_rank) AS last_rank
            FROM result GROUP BY ALL
        ) USING (customer_id) LEFT JOIN valid USING (customer_id)
    """
    counts_pdf = run_duckdb_query(
        folder, sql, answer(queries.product_recommendations, folder)
    ).astype(float)
    assert counts_pdf.eq(counts_pdf.due, axis=0).all(axis=None)


def test_recommendation_hit_rate_beats_popularity_baseline(answer, sample):
    sql = f"""
        WITH first_buys AS (
            SELECT customer_id, product_id, min(order_timestamp) < '2025-01-01' AS earlier FROM ({PURCHASES_SQL})
            WHERE customer_id IS NOT NULL GROUP BY ALL
        ), owned AS (FROM first_buys WHERE earlier), tried AS (FROM first_buys WHERE NOT earlier),
        places AS (
            SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
            FROM owned GROUP BY product_id
        ), popular_hits AS (
            FROM tried JOIN places USING (product_id) SEMI JOIN owned USING (customer_id)
            WHERE place - 10 <= (
                SELECT count(*) FROM owned JOIN places better USING (product_id)
                WHERE owned.customer_id = tried.customer_id AND better.place < places.place
            )
        )
        SELECT count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM popular_hits) AS ratio
        FROM tried JOIN result USING (customer_id, product_id)
    """
    assert (
        run_duckdb_query(
            sample, sql, answer(queries.product_recommendations, sample)
        ).ratio[0]
        >= 1
    )


def test_recommendations_ignore_purchases_after_cutoff(answer, sample, tmp_path):
    pre_cutoff_dir = copy_tables_before_cutoff(sample, "2025-01-01", tmp_path)
    query = queries.product_recommendations
    assert collect_sorted(answer(query, pre_cutoff_dir)) == collect_sorted(
        answer(query, sample)
    )


def test_recommendation_scoring_scales_partition_count_with_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_ROWS_PER_TASK", 10, raising=False)
    order_items_df = create_df(
        spark,
        "order_id long, product_id long, quantity int",
        [(key, key % 3, 1) for key in range(30)],
    )
    order_rows = [(key, key, 1, "2024-01-01") for key in range(30)]
    orders_df = create_df(
        spark,
        "order_id long, customer_id long, store_id long, order_timestamp timestamp_ntz",
        order_rows,
    )
    offers_df = recommend_products(
        order_items_df, orders_df, queries.HALF_YEAR_AGO, offers=2
    )
    expected = [
        (key, *offer)
        for key in range(30)
        for offer in enumerate(sorted({0, 1, 2} - {key % 3}), start=1)
    ]
    assert collect_sorted(offers_df) == expected
    assert re.search(
        r"hashpartitioning\(customer_id.*, 18\)", get_executed_plan(offers_df)
    )
