"""Tests that approximate queries stay within their error bounds relative to the exact results."""

import re
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, date_sub, lit

from tests.support import (
    get_sample_data_dir,
    get_executed_plan,
    run_duckdb_query,
    collect_sorted,
)
from tillhouse.analytics import queries, sketches
from tillhouse.defaults import AS_OF


@pytest.fixture(params=["sample", "hostile", "empty"])
def folder(request, hostile_folder, empty_folder):
    return {
        "sample": get_sample_data_dir("sf0.1"),
        "hostile": hostile_folder,
        "empty": empty_folder,
    }[request.param]


@pytest.fixture(scope="module")
def crowd(spark):
    """High-cardinality sales that force estimation: 100 days, each with 3000 new and 1000 prior-day customers."""
    day = (col("id") / 4000).cast("int")
    return spark.range(400_000).select(
        (col("id") - 1000 * day).alias("customer_id"),
        (day % 2).cast("long").alias("store_id"),
        date_sub(lit(AS_OF), 99 - day).alias("order_date"),
    )


def assert_close(estimate, exact, scale, usual, worst):
    error = (estimate - exact).abs().astype(float) - 2
    assert (error <= worst * scale.astype(float)).all()
    assert (error > usual * scale.astype(float)).sum() <= 0.01 * len(error)


def test_approx_monthly_buyers_and_totals_within_tolerance(spark, folder):
    sql = """
        FROM result FULL JOIN (
            SELECT store_id AS store, date_trunc('month', order_timestamp)::DATE AS month,
                count(*) AS exact_rows, count(DISTINCT customer_id) AS buyers
            FROM orders_raw WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND order_timestamp IS NOT NULL
            GROUP BY CUBE (store, month)
        ) ON store_id IS NOT DISTINCT FROM store AND sales_month IS NOT DISTINCT FROM month
    """
    comparison = run_duckdb_query(
        folder, sql, queries.approx_monthly_buyers(spark, folder)
    )
    assert list(comparison.order_rows) == list(comparison.exact_rows)
    assert_close(
        comparison.approx_buyers,
        comparison.buyers,
        comparison.buyers,
        usual=0.05,
        worst=0.15,
    )


def test_approx_active_customers_within_tolerance_for_each_day(spark, folder):
    sql = """
        SELECT result.*, count(customer_id) AS exact_rows, count(DISTINCT customer_id) AS customers
        FROM result LEFT JOIN (
            SELECT customer_id, order_timestamp::DATE + unnest(range(91))::INT AS activity_date FROM orders_raw
        ) USING (activity_date)
        GROUP BY ALL ORDER BY activity_date DESC
    """
    comparison = run_duckdb_query(
        folder, sql, queries.approx_active_customers(spark, folder)
    )
    assert list(comparison.activity_date.dt.date) == [
        AS_OF - timedelta(days=offset) for offset in range(1825)
    ]
    assert list(comparison.order_rows) == list(comparison.exact_rows)
    assert_close(
        comparison.approx_customers,
        comparison.customers,
        comparison.customers,
        usual=0.05,
        worst=0.15,
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        FROM result FULL JOIN (
            SELECT store_id AS store, year(order_timestamp) AS order_year,
                list(total_order_amount::DOUBLE ORDER BY total_order_amount) AS amounts
            FROM orders_raw WHERE total_order_amount IS NOT NULL GROUP BY ALL
        ) ON store_id IS NOT DISTINCT FROM store AND year IS NOT DISTINCT FROM order_year
    """
    for group in run_duckdb_query(
        folder, sql, queries.approx_order_value_quantiles(spark, folder)
    ).itertuples():
        amounts = np.array(group.amounts)
        assert (group.order_rows, group.min_amount, group.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in (
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.002 * len(amounts) + 1
            )


def test_approx_rfm_scores_match_percentile_ranks(spark, folder):
    sql = """
        FROM result FULL JOIN (
            SELECT customer_id, count(DISTINCT order_id) AS orders, sum(total_order_amount) AS spend,
                DATE '2025-06-30' - max(order_timestamp)::DATE AS days
            FROM orders_raw
            WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL AND total_order_amount IS NOT NULL
            GROUP BY ALL
        ) USING (customer_id)
    """
    comparison = run_duckdb_query(
        folder, sql, queries.approx_customers_rfm(spark, folder)
    )
    for score, measure, exact, lower_is_better in (
        (
            comparison.recency_score,
            comparison.days_since_last_order,
            comparison.days,
            True,
        ),
        (comparison.frequency_score, comparison.total_orders, comparison.orders, False),
        (comparison.monetary_score, comparison.total_spend, comparison.spend, False),
    ):
        assert list(measure) == list(exact)
        rank, count = measure.rank(method="min", ascending=lower_is_better) - 1, max(
            len(comparison), 1
        )
        min_score, max_score = (
            1 + np.floor(5 * ((rank + sign) / count + sign * 0.01)) for sign in (-1, 1)
        )
        assert score.between(min_score.clip(1, 5), max_score.clip(1, 5)).all()
        assert (score.groupby(rank).nunique() == 1).all()
        assert score.groupby(rank).first().is_monotonic_increasing


def test_heavy_hitters_include_all_frequent_products_and_exclude_rare_ones(
    spark, folder
):
    sql = """
        FROM result FULL JOIN (
            SELECT *, sum(lines) OVER (PARTITION BY load_month) AS all_lines FROM (
                SELECT date_trunc('month', ingestion_date)::DATE AS load_month, product_id, count(*) AS lines
                FROM order_items_raw WHERE product_id IS NOT NULL GROUP BY ALL
            )
        ) USING (load_month, product_id)
    """
    comparison = run_duckdb_query(
        folder, sql, queries.approx_heavy_products(spark, folder)
    )
    included = comparison[comparison.approx_lines.notna()]
    excluded = comparison[comparison.approx_lines.isna()]
    assert (excluded.lines < 0.002 * excluded.all_lines).all()
    assert list(included.month_lines) == list(included.all_lines)
    assert (included.lines >= 0.001 * included.all_lines).all()
    assert (
        (included.approx_lines - included.lines).abs() <= 0.001 * included.all_lines
    ).all()


def test_approx_customer_overlap_within_tolerance_for_each_store_pair(spark, folder):
    sql = """
        WITH clientele AS (
            SELECT store_id, list(DISTINCT customer_id) AS ids FROM orders_raw
            WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
        )
        FROM result FULL JOIN (
            SELECT a.store_id AS store_a, b.store_id AS store_b, len(list_intersect(a.ids, b.ids)) AS shared,
                len(a.ids) + len(b.ids) - len(list_intersect(a.ids, b.ids)) AS either
            FROM clientele a JOIN clientele b ON a.store_id < b.store_id
        ) USING (store_a, store_b)
    """
    comparison = run_duckdb_query(
        folder, sql, queries.approx_store_customer_overlap(spark, folder)
    )
    assert_close(
        comparison.approx_either,
        comparison.either,
        comparison.either,
        usual=0.03,
        worst=0.1,
    )
    assert_close(
        comparison.approx_shared,
        comparison.shared,
        comparison.either,
        usual=0.03,
        worst=0.1,
    )
    assert comparison.approx_shared.between(0, comparison.approx_either).all()


def test_quantiles_stay_accurate_after_merging_many_partial_sketches(spark):
    amounts = spark.range(1, 1_000_001, 1, 50).select(
        (col("id") / 100).cast("decimal(12,2)")
    )
    sales = amounts.toDF("total_order_amount").withColumns(
        {"store_id": lit(1), "order_date": lit(AS_OF)}
    )
    (quantiles,) = collect_sorted(
        sketches.estimate_order_value_quantiles(sales), "p50", "p90", "p99"
    )
    assert [float(estimate) for estimate in quantiles] == pytest.approx(
        [5000, 9000, 9900], abs=20
    )


def test_estimates_stay_accurate_at_high_cardinality(crowd):
    totals = sketches.rollup_buyer_sketches(sketches.buyer_sketches(crowd)).where(
        "store_id IS NULL AND sales_month IS NULL"
    )
    assert collect_sorted(totals, "order_rows", "approx_buyers") == [
        (400_000, pytest.approx(301_000, rel=0.03))
    ]
    assert collect_sorted(sketches.estimate_store_overlap(crowd)) == [
        (0, 1, pytest.approx(301_000, abs=9000), pytest.approx(99_000, abs=9000))
    ]
    active_counts = collect_sorted(
        sketches.estimate_active_customers(crowd, AS_OF, days=20, window_days=6),
        "order_rows",
        "approx_customers",
    )
    assert active_counts == [(28_000, pytest.approx(22_000, rel=0.03))] * 20


def test_store_overlap_covers_all_pairs_without_broadcasting_sketches(spark):
    sales = spark.range(40 * 50).selectExpr(
        "id div 50 AS store_id", "id div 50 + id % 50 AS customer_id"
    )
    overlap = sketches.estimate_store_overlap(sales)
    assert collect_sorted(overlap) == [
        (a, b, 50 + b - a, 50 - b + a) for a, b in combinations(range(40), 2)
    ]
    assert not re.search(r"Broadcast\w+Join .*Inner", get_executed_plan(overlap))
