"""Tests for the query plan properties needed to scale to large, skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import (
    get_sample_data_dir,
    get_executed_plan,
    create_df,
    collect_sorted,
    write_tables,
)
from tillhouse import FolderSource
from tillhouse.analytics.queries import store_monthly_bestsellers
from tillhouse.models.queries import sales_velocity
from tillhouse.operators import joins, versions
from tillhouse.operators.frames import replicate_rows
from tillhouse.operators.joins import find_hot_keys, build_range_filter, skew_join
from tillhouse.sources.periods import read_lines_and_orders_between
from tillhouse.sources.schemas import LOADED_AT, ORDER_ITEMS, ORDERS
from tillhouse.storage.scratch import materialize


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session with auto-broadcast disabled and AQE skew thresholds lowered to kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return strained.range(0, 150_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    strained, skewed, how
):
    dimension_df = strained.range(6000).groupBy((col("id") % 3000).alias("key")).count()
    assert "skew=true" in get_executed_plan(
        skew_join(skewed, dimension_df, "key", how).groupBy("key").max()
    )


def test_duplicates_in_single_partition_are_collapsed_and_spread_across_tasks(strained):
    key = when(col("id") < 1_000_000, 7).otherwise(col("id"))
    duplicates_df = strained.range(0, 1_200_000, 1, 1).select(key.alias("key"))
    hot_keys = find_hot_keys(duplicates_df, "key")
    joined_df = skew_join(
        duplicates_df, strained.range(10).toDF("key"), "key", "left", hot=hot_keys
    )
    rows_per_task = (
        joined_df.withColumn("task", spark_partition_id())
        .where("key = 7")
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in rows_per_task.collect()]
    assert hot_keys == {7: pytest.approx(100, rel=0.2)}
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [{1: 3, 2: 1, None: 2}, {3: 4}, {None: 2}])
def test_salted_join_matches_unsalted_join(scattered, how, hot, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 2)
    left = create_df(scattered, "key long", [(key,) for key in (1, 2, 3, 4, None)] * 9)
    right = create_df(
        scattered, "key long, label string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert collect_sorted(
        skew_join(left, right, "key", how, hot=hot)
    ) == collect_sorted(left.join(right, "key", how))


def test_replicate_rows_spreads_large_counts_across_tasks(scattered):
    replicated_df = replicate_rows(
        create_df(scattered, "times long", [(None,), (2,), (45_001,)]),
        col("times"),
        "copy",
    )
    grouped = replicated_df.withColumn("task", spark_partition_id()).groupBy("times")
    summary = grouped.agg(
        count("*"), count_distinct("copy"), F.max("copy"), count_distinct("task") > 1
    )
    assert collect_sorted(summary) == [
        (None, 1, 1, 1, False),
        (2, 2, 2, 2, False),
        (45_001, 45_001, 45_001, 45_001, True),
    ]


def test_skewed_partition_is_written_by_multiple_tasks(skewed, warehouse):
    table = warehouse.table("skewed", partition_by="key = 0")
    table.replace(skewed)
    assert len(table.read(["true"]).inputFiles()) >= 4


def test_current_deduplicates_before_shuffle_and_prunes_columns(spark):
    plan = get_executed_plan(
        FolderSource(spark, get_sample_data_dir("sf0.001"))
        .current(ORDERS)
        .select("store_id")
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert (
        "ReadSchema: struct<order_id:bigint,store_id:bigint,ingestion_date:timestamp_ntz>"
        in plan
    )


def test_sales_velocity_pushes_down_order_date_filter(spark):
    plan = get_executed_plan(sales_velocity(spark, get_sample_data_dir("sf0.001")))
    assert "GreaterThanOrEqual(order_timestamp,2025-04-01T00:00)" in plan


def test_bestsellers_apply_top_three_limit_before_shuffle(spark):
    plan = get_executed_plan(
        store_monthly_bestsellers(spark, get_sample_data_dir("sf0.001"))
    )
    assert "row_number(), 3, Partial" in plan


def test_range_filter_excludes_largest_key_gaps(spark):
    keys_df = create_df(
        spark,
        "id long",
        [(key,) for key in (None, -5, 40_000, *range(99_000, 100_000, 7))],
    )
    filtered_df = spark.range(-10, 100_010).where(build_range_filter(keys_df, "id"))
    assert (
        collect_sorted(keys_df.join(filtered_df, "id", "anti")) == [(None,)]
        and filtered_df.count() < 1_000
    )


def test_period_read_pushes_down_filters_and_respects_redeliveries(
    spark, tmp_path, monkeypatch
):
    inside = "2025-05-01"
    outside = "2020-01-01"
    load_1 = "2025-05-02"
    load_2 = "2025-06-02"
    # Redeliveries move order 2 out of the period and order 3 into it, and line 11 out of order 1 and line 12 into it.
    orders = [
        (1, inside, load_1),
        (2, inside, load_1),
        (2, outside, load_2),
        (3, None, load_1),
        (3, inside, load_2),
    ]
    lines = [
        (10, 1, load_1),
        (10, 1, load_1),
        (11, 1, load_1),
        (11, 9, load_2),
        (12, 9, load_1),
        (12, 1, load_2),
    ]
    lines += [(13, 2, load_1), (14, 3, load_1), (15, 1, load_1), (15, 3, load_2)]
    tables = {
        ORDERS: [
            dict(zip(("order_id", "order_timestamp", LOADED_AT), row)) for row in orders
        ],
        ORDER_ITEMS: [
            dict(zip(("order_item_id", "order_id", LOADED_AT), row)) for row in lines
        ],
    }
    plans = []
    monkeypatch.setattr(
        versions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    source = FolderSource(session, write_tables(tmp_path, tables))
    actual_lines, actual_orders = read_lines_and_orders_between(
        source, date(2025, 4, 1), date(2025, 6, 30)
    )
    assert collect_sorted(actual_orders, "order_id") == [(1,), (3,)]
    assert collect_sorted(actual_lines, "order_item_id", "order_id") == [
        (10, 1),
        (12, 1),
        (14, 3),
        (15, 3),
    ]
    assert (
        "GreaterThanOrEqual(order_timestamp,2025-04-01T00:00), LessThan(order_timestamp,2025-07-01"
        in plans[0]
    )
    assert "GreaterThanOrEqual(order_id,3)" in plans[1]
