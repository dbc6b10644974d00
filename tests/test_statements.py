"""Tests that each exact query matches its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_sample_data_dir
from tillhouse.catalogue import QUERIES, get_reference_sql

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# This query must run in isolation: it reads views by catalog name, and concurrent queries would redefine them.
CATALOG_DEPENDENT_QUERY = "staging_view_freshness"


@pytest.fixture(scope="module")
def comparisons(request, spark, scattered, hostile_folder, empty_folder):
    """Return a future per selected comparison. They run concurrently because they mostly wait on small Spark jobs."""
    datasets = {
        "sample": (spark, get_sample_data_dir("sf0.001")),
        "hostile": (scattered, hostile_folder),
        "empty": (spark, empty_folder),
    }

    def compare(name, tables):
        session, folder = datasets[tables]
        assert_matches_sql(
            QUERIES[name](session, folder), get_reference_sql(QUERIES[name]), folder
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures = {}
    for isolated, max_workers in ((False, 4), (True, 1)):
        with ThreadPoolExecutor(max_workers) as pool:
            for case in selected_cases:
                if (case["name"] == CATALOG_DEPENDENT_QUERY) == isolated:
                    futures[case["name"], case["tables"]] = pool.submit(compare, **case)
    return futures


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
