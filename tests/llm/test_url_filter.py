"""Tests for URL filtering by host and path rules, with a fallback to boosted trees trained on lexical features."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import with_conflicting_columns, generate_words
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tillhouse.llm.urls import extract_host, extract_path

PAGES_SCHEMA = "page_id long, url string, blocked boolean"
RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]


@pytest.fixture(scope="module")
def untaught(spark):
    return fit_url_model(
        spark.createDataFrame([(1, None, True), (2, "http://a/", None)], PAGES_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark, untaught):
    cases = {
        "https://A.Example.NET/en/x?q=/de/#y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/a://net/": (
            "example.com",
            "/de/a://net/",
            "example.com/de/",
            "block",
        ),
        "http://É.planet:80/a\nb": ("É.planet:80", "/a\nb", None, "allow"),
        "http://net/" + "a1" * 100_000: ("net", "/" + "a1" * 100_000, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        (page_id or None, url, None)
        for page_id, url in enumerate(cases)
        for _ in range(2)
    ]
    result_df = classify_urls(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        untaught,
        RULES,
    )
    assert [row[1:5] for row in result_df.orderBy("page_id").collect()] == [
        cases[url] for _, url, _ in rows
    ]


def test_empty_input_returns_no_rows(spark, untaught):
    assert (
        classify_urls(spark.createDataFrame([], PAGES_SCHEMA), untaught).collect() == []
    )


def test_extracts_lexical_features(spark):
    url = lit("http://a-1.a-1./x/%20y?p=1&q=2#z")
    row = (
        spark.range(1)
        .withColumns(lexical_features(url, extract_host(url), extract_path(url)))
        .first()
    )
    assert (
        row.host_depth,
        row.path_depth,
        row.host_hyphens,
        row.parameters,
        row.escapes,
    ) == (2, 2, 2, 2, 1)
    assert (row.url_length, row.host_digit_ratio, row.host_entropy) == (32, 0.25, 2.0)


def test_boosted_trees_learn_nonlinear_decision_boundary(spark):
    features = np.random.default_rng(0).random((3_000, 2))
    labels = (np.abs(features[:, 0] - features[:, 1]) < 0.25).astype(float)
    model = BoostedTrees.fit(
        features[:2_500], labels[:2_500], ["x", "y"], trees=40, depth=4
    )
    scores = (
        spark.createDataFrame(features[2_500:].tolist(), ["x", "y"])
        .select(model.probability())
        .collect()
    )
    assert ((np.ravel(scores) >= 0.5) == labels[2_500:]).mean() > 0.94


def test_classifies_unseen_hosts_by_lexical_features(scattered):
    rng = random.Random(0)

    def make_page(page_id):
        name, section, title = generate_words(page_id, 3)
        urls = [
            f"https://{name}{section}.example/{section}/{rng.randrange(2000, 2025)}/{title}",
            f"https://www.{name}{title}.test/{title}?page={rng.randrange(9)}",
            f"http://{name}{rng.getrandbits(40):x}.example/{title}",
            f"https://{name}{title}.test/{section}?a=1&b={rng.getrandbits(60):x}&c=3&d=4",
            f"https://{name}{section}.invalid/{section}/{rng.randrange(2000, 2025)}/{title}",
        ]
        return page_id, urls[page_id % 5], page_id % 5 > 1

    pages_df = scattered.createDataFrame(map(make_page, range(2_000)), PAGES_SCHEMA)
    model = fit_url_model(pages_df.where("page_id < 1500"), max_examples=1_000)
    predictions = classify_urls(pages_df.where("page_id >= 1500"), model).collect()
    assert (
        np.mean(
            [(row.verdict == "block") == (row.page_id % 5 > 1) for row in predictions]
        )
        > 0.98
    )
