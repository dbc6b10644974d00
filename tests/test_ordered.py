"""Tests that sliced ranks, running aggregates, as-of joins and scores match their single-partition equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    ntile,
    row_number,
)

from tests.support import create_df, collect_sorted
from tillhouse.operators import joins, ordered
from tillhouse.operators.ordered import (
    SLICE,
    asof_join,
    sliced,
    with_preceding,
    with_rank,
)
from tillhouse.operators.scoring import Measure, with_scores


@pytest.fixture(scope="module")
def rows(scattered):
    rng = random.Random(1)
    teams = ["hot"] * 6 + ["a", "z", None, None]
    points = [None, -2, 0, 1, 1, 5]
    data = [(row_id, rng.choice(teams), rng.choice(points)) for row_id in range(200)]
    return create_df(scattered, "id long, team string, points long", data)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_rank_matches_row_number(rows, by):
    order = [desc_nulls_last("points"), "id"]
    expected = rows.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert collect_sorted(
        with_rank(rows, "place", by=by, order=order)
    ) == collect_sorted(expected)


@pytest.mark.parametrize("kind", ["sum", "max", "min"])
def test_running_aggregates_match_window_functions(rows, kind):
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = col("points") * (col("id") * 37 % 101)
    expected = rows.withColumn("before", getattr(F, kind)(value).over(window))
    actual = with_preceding(rows, kind, {"before": value}, by=["team"], order=["id"])
    assert collect_sorted(actual) == collect_sorted(
        expected.fillna(0, "before") if kind == "sum" else expected
    )


def test_hot_key_is_split_across_slices(rows):
    assert (
        sliced(rows, ["team", "id"])
        .where("team = 'hot'")
        .select(SLICE)
        .distinct()
        .count()
        >= 3
    )


def test_asof_join_matches_brute_force_search(scattered):
    rng = random.Random(2)

    def generate_rows(num_rows):
        shelves = [1, 1, 1, 2, None]
        timestamps = [None, *range(12)]
        return [
            (row_id, rng.choice(shelves), rng.choice(timestamps))
            for row_id in range(num_rows)
        ]

    sales = generate_rows(150)
    counts = generate_rows(12)
    expected = []
    for sale, shelf, sold_at in sales:
        candidates = [
            (ts, count)
            for count, key, ts in counts
            if None not in (shelf, sold_at, ts) and key == shelf
        ]
        latest = max(
            (event for event in candidates if event[0] <= sold_at), default=(None, None)
        )
        expected.append((sale, shelf, sold_at, *latest))
    actual = asof_join(
        create_df(scattered, "sale long, shelf long, sold_at long", sales),
        create_df(scattered, "count long, shelf long, counted_at long", counts),
        by=["shelf"],
        row_order=("sold_at", "sale"),
        event_order=("counted_at", "count"),
    )
    assert collect_sorted(actual) == expected


@pytest.mark.parametrize(
    ("count", "buckets"),
    [(0, 5), (1, 5), (3, 5), (7, 5), (10, 5), (9, 1), (103, 10), (1000, 256)],
)
def test_scores_match_ntile(scattered, count, buckets):
    rng = random.Random(count)
    data = [
        (row_id or None, rng.choice([None, None, "-1.50", "2.00", "2.01"]))
        for row_id in range(count)
    ]
    df = create_df(scattered, "id long, spend decimal(38,2)", data)
    expected = df.withColumns(
        {
            "up": ntile(buckets).over(
                Window.orderBy(asc_nulls_last("spend"), asc_nulls_last("id"))
            ),
            "down": ntile(buckets).over(
                Window.orderBy(desc_nulls_last("spend"), asc_nulls_last("id"))
            ),
        }
    )
    actual = with_scores(
        df,
        "id",
        {"up": Measure("spend", "asc"), "down": Measure("spend", "desc")},
        buckets,
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_best_high_scores_descend_from_bucket_count(spark):
    df = create_df(spark, "id long, spend long", [(1, 30), (2, 20), (3, 10)])
    scored_df = with_scores(df, "id", {"score": Measure("spend")}, best_high=True)
    assert collect_sorted(scored_df, "id", "score") == [(1, 5), (2, 4), (3, 3)]


def test_asof_join_slices_only_hot_keys(scattered, monkeypatch):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_HOT_ROWS", 50)
    sliced_keys = []
    monkeypatch.setattr(
        ordered,
        "sliced",
        lambda df, order: sliced_keys.extend(collect_sorted(df, "shelf"))
        or sliced(df, order),
    )
    sales = [(key, key % 3 if key < 30 else 0, key) for key in range(100)]
    counts = [(shelf + ts, shelf, ts) for shelf in range(3) for ts in (0, 20)]
    actual = asof_join(
        create_df(scattered, "sale int, shelf long, sold_at long", sales),
        create_df(scattered, "count long, shelf long, counted_at int", counts),
        by=["shelf"],
        row_order=("sold_at", "sale"),
        event_order=("counted_at", "count"),
    )
    assert collect_sorted(actual) == [
        (key, shelf, ts, 20 * (ts >= 20), shelf + 20 * (ts >= 20))
        for key, shelf, ts in sales
    ]
    assert [dtype for _, dtype in actual.dtypes] == [
        "int",
        "bigint",
        "bigint",
        "int",
        "bigint",
    ]
    assert set(sliced_keys) == {(0,)}
