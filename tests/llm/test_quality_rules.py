"""Tests for text statistics against a pure-Python reference, and for outlier detection on synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.outliers import RobustScatter, chi_square_quantile
from tillhouse.llm.quality_rules import BASE_COLUMNS, drop_low_quality, evaluate_quality


def reference_quality_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.999, 6),
    ]
    assert actual == pytest.approx([3.841, 1.386, 22.458], abs=0.001)


def test_base_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    text_at_threshold = f"{prose(1, 9)} {prose(2, 42)} {prose(1, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 19),
        prose(0, 20),
        text_at_threshold,
        f"{prose(1, 9)} {prose(2, 41)} {prose(1, 9)}",
    ]
    texts += [
        "a\n \n \na\na \r\na\n<#|>",
        "x " * 100_000,
        prose(3, 200_000),
        "x " * 8,
        "x " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "ab\n"], [9, 9, 1], k=rng.randrange(90)))
        for _ in range(60)
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    ).orderBy("doc_id")
    rows = result_df.select(*BASE_COLUMNS, "base_failed", "kept").collect()
    assert [row[:-1] for row in rows] == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert all(row.kept is False for row in rows if row.base_failed)


def test_detects_outliers_at_25_percent_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = [[1, 0.95], [0.95, 1]]
    # The outliers are within the normal range on each axis and only violate the correlation.
    points = np.vstack(
        [
            rng.multivariate_normal([5, 5], covariance, 1_500),
            rng.normal([6.5, 3.5], 0.3, (500, 2)),
        ]
    )
    rows = [(point_id, "g", *point) for point_id, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(rows, ["id", "g", "x", "y"])
    estimator = RobustScatter({"x": 0.01, "y": 0.01}, "g")
    estimates_df = estimator.fit(points_df, support=0.6)
    fit = estimates_df.first()
    assert [fit.mean_0, fit.mean_1] == pytest.approx([5, 5], abs=0.15)
    assert fit.cov_1_0 / (fit.cov_0_0 * fit.cov_1_1) ** 0.5 == pytest.approx(
        0.95, abs=0.02
    )
    distances = np.ravel(
        estimator.with_distance(points_df, estimates_df)
        .orderBy("id")
        .select("squared_distance")
        .collect()
    )
    centred = points - [fit.mean_0, fit.mean_1]
    inverse_cov = np.linalg.inv(
        np.array([[fit.cov_0_0, fit.cov_1_0], [fit.cov_1_0, fit.cov_1_1]])
        + 1e-4 * np.eye(2)
    )
    assert distances == pytest.approx((centred @ inverse_cov * centred).sum(axis=1))
    assert (distances[1_500:] > 14).all() and (distances[:1_500] > 14).mean() < 0.005


def test_detects_outliers_per_source(scattered):
    web_rows = [
        (doc_id, prose(doc_id, 60 + 40 * doc_id), "en", "web", 0)
        for doc_id in range(20)
    ]
    uppercase_rows = [
        (doc_id, prose(doc_id, 90).upper(), None, None, 0) for doc_id in range(20, 40)
    ]
    singleton_row = (41, "# " * 3 + prose(0, 30), "x", "y", 0)
    small_source_rows = [
        (doc_id, prose(doc_id, 90), "fr", f"blog {doc_id}", 0)
        for doc_id in range(60, 70)
    ]
    valid_rows = [
        *web_rows,
        *uppercase_rows,
        *small_source_rows,
        web_rows[0],
        (None, prose(50, 80), "en", "web", None),
        singleton_row,
    ]
    low_quality_rows = [
        (50, prose(1, 90).upper(), "en", "web", 0),
        (None, " | ".join(generate_words(2, 90)), "en", "web", 0),
    ]
    low_quality_rows += [
        (1, "too short", "en", "web", 0),
        (52, None, "en", "web", 0),
        (53, prose(3, 90).upper(), "fr", "z", 0),
    ]
    docs_df = with_conflicting_columns(
        scattered.createDataFrame(valid_rows + low_quality_rows, DOCUMENTS_SCHEMA)
    )
    result_df = drop_low_quality(docs_df)
    assert result_df.columns == docs_df.columns
    assert Counter(row[:5] for row in result_df.collect()) == Counter(valid_rows)


def test_rejects_document_on_duplicate_lines_alone(spark):
    def make_page(seed, n_boilerplate_lines):
        # Synthetic data: five short lines recur, ordered to avoid repeated 8-grams and back-to-back repeats.
        boilerplate = [prose(1_000 + index, 2) for index in range(5)]
        line_order = "012343403431421230131301423034124320104042142021204013430323"
        return "\n".join(
            [
                prose(seed, 600),
                *(
                    boilerplate[int(index)]
                    for index in line_order[:n_boilerplate_lines]
                ),
            ]
        )

    rows = [
        *((doc_id, make_page(doc_id, 5)) for doc_id in range(30)),
        (30, make_page(30, 7)),
        (31, make_page(31, 60)),
    ]
    rejected_df = evaluate_quality(create_documents_df(spark, rows)).where("NOT kept")
    assert rejected_df.select(
        "doc_id", "n_dup_lines", "n_repeat_words", "base_failed"
    ).collect() == [(31, 55, 0, False)]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []


def test_matches_sample_corpus_labels_without_python_udfs(spark):
    data_dir = get_sample_data_dir("sf0.1")
    quality_df = queries.document_quality(spark, data_dir)
    labelled_df = quality_df.where("NOT base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.999 and keep_rates[0] < 0.01
    assert "Python" not in quality_df._jdf.queryExecution().toString()
