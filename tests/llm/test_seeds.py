"""Tests for matching seeds to earlier occurrences in one sort and chaining across partition and batch boundaries."""

import random

import pytest

from tests.support import get_executed_plan, create_df, collect_sorted
from tillhouse.llm.passages import PassageSearchConfig, _chain_matches
from tillhouse.llm.seeds import match_earlier_occurrences


@pytest.fixture(scope="module")
def chopped(spark):
    """Return a session with partition coalescing disabled and very small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


def test_first_and_previous_occurrences_match_brute_force_without_window(chopped):
    rng = random.Random(0)
    rows = [
        (rng.randrange(-5, 30), position, rng.choice([7, 7, rng.randrange(-40, 40)]))
        for position in range(400)
    ]
    expected = []
    for doc_id, position, seed in rows:
        if earlier := [
            (other_id, other_pos)
            for other_id, other_pos, other_seed in rows
            if other_seed == seed and other_id < doc_id
        ]:
            sources = {
                min(earlier),
                max(earlier, key=lambda source: (source[0], -source[1])),
            }
            expected += [(doc_id, position, *source) for source in sources]
    matches_df = match_earlier_occurrences(
        create_df(chopped, "doc_id long, position int, seed long", rows)
    )
    assert collect_sorted(matches_df) == sorted(expected)
    assert "Window" not in get_executed_plan(matches_df)


def test_matches_are_chained_across_batches(chopped):
    rows = [(2, 1, x, x + 5) for x in (*range(10, 20), 12, 25)] + [
        (2, 1, 30, 37),
        (2, 1, 900, 3),
        (3, 1, 150, 0),
    ]
    matches_df = create_df(
        chopped,
        "doc_id long, source_doc_id long, position int, source_position int",
        rows,
    )
    expected = [
        (2, 0, 134, 1, 0, 141, [10, 19, 25, 30], [15, 24, 30, 37]),
        (2, 800, 1004, 1, 0, 107, [100], [3]),
        (3, 50, 254, 1, 0, 104, [100], [0]),
    ]
    assert (
        collect_sorted(
            _chain_matches(matches_df, PassageSearchConfig(), least_matches=1)
        )
        == expected
    )
    assert (
        collect_sorted(
            _chain_matches(matches_df, PassageSearchConfig(), least_matches=7)
        )
        == expected[:2]
    )
