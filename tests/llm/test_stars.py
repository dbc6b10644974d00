"""Tests for large-star/small-star connected components and tiling against pure-Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import reference_connected_components
from tillhouse.llm.stars import find_local_roots, star_components
from tillhouse.llm.tiles import replicate_to_tiles


def test_components_match_reference_on_chain_hub_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-40, 0), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(500, 999)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    expected = {
        node: root
        for node, root in reference_connected_components(
            range(-40, 1000), edges
        ).items()
        if node != root
    }
    assert (
        dict(star_components(spark.createDataFrame(edges, "a long, b long")).collect())
        == expected
    )


@pytest.mark.parametrize("seed", range(10))
def test_local_roots_match_reference(seed):
    edges = np.random.default_rng(seed).integers(80, size=(10 * seed, 2))
    assert dict(
        enumerate(find_local_roots(80, *edges.T))
    ) == reference_connected_components(range(80), edges.tolist())


def test_each_row_column_pair_appears_in_exactly_one_tile(spark):
    tiles = defaultdict(list)
    for row in replicate_to_tiles(
        spark.range(40), "id", col("id") < 15, lit(3), lit(4)
    ).collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.as_row and b.as_column
    )
    assert pair_counts == Counter((a, b) for a in range(15) for b in range(40))
    assert max(map(len, tiles.values())) < 25
