"""Tests comparing itemset counts, connected components and PageRank to brute force across wide-basket thresholds."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import (
    get_sample_data_dir,
    get_executed_plan,
    run_duckdb_query,
    create_df,
    collect_sorted,
)
from tillhouse.analytics.queries import product_copurchase_rank
from tillhouse.operators import centrality
from tillhouse.operators.baskets import Baskets, frequent_sets
from tillhouse.operators.centrality import BasketGraph, pagerank
from tillhouse.operators.components import connected_components

_rng = random.Random(3)
BASKETS = [
    sorted({0, *_rng.sample(range(14), _rng.choice([0, 1, 2, 3, 6, 9]))})
    for _ in range(40)
]
BASKETS += [list(range(20, 27))] * 4 + [list(range(10, 30)), [40], [41, 42]]


def create_basket_items_df(spark, baskets):
    """Create a DataFrame of (basket, item) rows, duplicating the first item of each basket."""
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in [items[0], *items]
    ]
    return create_df(spark, "basket long, item long", rows)


def assert_matches_pagerank(actual_rows, baskets):
    items = sorted({item for basket in baskets if len(basket) > 1 for item in basket})
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        for src, dst in combinations(basket, 2):
            weights[items.index(src), items.index(dst)] += 1
    weights += weights.T
    weighted_degrees = weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * weights / weighted_degrees,
        np.full(len(items), 0.15 / len(items)),
    )
    assert [row[:3] for row in actual_rows] == list(
        zip(items, (weights > 0).sum(axis=0), weighted_degrees, strict=True)
    )
    assert [row[3] for row in actual_rows] == pytest.approx(expected_scores, rel=1e-8)


@pytest.mark.parametrize("narrow_limit", [1, 4, 100])
def test_frequent_itemsets_match_brute_force(spark, narrow_limit):
    support_counts = Counter(
        itemset
        for basket in BASKETS
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    actual_rows = frequent_sets(
        Baskets.of(create_basket_items_df(spark, BASKETS), narrow_limit),
        4,
        4,
        narrow_limit,
    ).collect()
    assert sorted((tuple(itemset), count) for itemset, count in actual_rows) == sorted(
        (itemset, count) for itemset, count in support_counts.items() if count >= 4
    )


@pytest.mark.parametrize("narrow_limit", [1, 4])
def test_pagerank_matches_closed_form_solution(spark, narrow_limit):
    graph = BasketGraph(
        Baskets.of(create_basket_items_df(spark, BASKETS), narrow_limit)
    )
    assert_matches_pagerank(collect_sorted(pagerank(graph)), BASKETS)


def test_values_propagate_over_split_adjacency_lists_without_shuffling_edges(
    scattered, monkeypatch
):
    monkeypatch.setattr(centrality, "_LINKS_PER_LIST", 4)
    graph = BasketGraph(Baskets.of(create_basket_items_df(scattered, BASKETS)))
    expected = Counter()
    for basket in BASKETS:
        expected += {
            item: sum(neighbour + 1 for neighbour in basket if neighbour != item)
            for item in basket
        }
    with graph.links_in_place():
        inflows_df = graph.inflows(
            scattered.range(50).selectExpr("id AS item", "id + 1 AS value")
        )
        plan_above_scan, cache_scan, _ = get_executed_plan(inflows_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and not re.search("Exchange|Sort", plan_above_scan)
        assert collect_sorted(inflows_df.groupBy("item").sum("inflow")) == sorted(
            expected.items()
        )


def test_copurchase_rank_matches_pagerank_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    purchases_pdf = run_duckdb_query(
        data_dir,
        "SELECT DISTINCT order_id, product_id FROM order_items WHERE quantity > 0",
    ).dropna()
    assert_matches_pagerank(
        collect_sorted(product_copurchase_rank(spark, data_dir)),
        purchases_pdf.groupby("order_id").product_id.agg(list),
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    basket_size = 200_000
    large_baskets_df = spark.range(2 * basket_size).select(
        (col("id") % 2 - 2).alias("basket"), expr("id div 2").alias("item")
    )
    baskets = Baskets.of(
        large_baskets_df.unionByName(
            create_basket_items_df(spark, [[1, 2]] * 3 + [[3, 4]] * 2 + [[1, -1]])
        )
    )
    assert baskets.count() == 8
    assert collect_sorted(
        baskets.with_supports(baskets.frequent_pairs(min_baskets=5))
    ) == [(1, 2, 5, 6, 5)]
    degrees_df = BasketGraph(baskets).degrees()
    assert collect_sorted(degrees_df.groupBy("neighbours").count()) == [
        (1, 1),
        (basket_size - 1, basket_size - 1),
        (basket_size, 1),
    ]


def test_counts_are_exact_for_baskets_spanning_multiple_blocks(spark):
    rng = random.Random(6)
    item_lists = [
        sorted(rng.sample(range(1500), size)) for size in (20, 200, 300, 400, 600, 800)
    ]
    pair_counts = Counter(
        pair for basket in item_lists for pair in combinations(basket, 2)
    )
    baskets = Baskets.of(create_basket_items_df(spark, item_lists))
    assert collect_sorted(baskets.frequent_pairs(3)) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    expected_degrees = Counter(item for pair in pair_counts for item in pair)
    assert (
        dict(collect_sorted(BasketGraph(baskets).degrees(), "item", "neighbours"))
        == expected_degrees
    )


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
        (600, 600),
        (400, 500),
    ]
    nodes_df = create_df(
        spark,
        "node long",
        [(node,) for node in [*range(300), *range(400, 450), 500, 600, 700]],
    )
    components_df = connected_components(
        nodes_df, create_df(spark, "a long, b long", edges)
    )
    summary_df = components_df.groupBy("component", "component_size").agg(
        F.count("*"), F.max("node")
    )
    assert collect_sorted(summary_df) == [
        (0, 300, 300, 299),
        (400, 51, 51, 500),
        (600, 1, 1, 600),
        (700, 1, 1, 700),
    ]
