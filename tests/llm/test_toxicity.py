"""Tests for toxicity scoring on held-out texts. The insults and group names are invented words."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.factorization import FactorizationMachine
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    term_scales = rng.random(9)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(3, 9))
    model = FactorizationMachine(term_scales, np.array([-1.0]), weights, factors)
    terms = [0, 2, 3, 8]
    interaction_sum = sum(
        term_scales[a] * term_scales[b] * factors[:, a] @ factors[:, b]
        for a, b in combinations(terms, 2)
    )
    logits = np.array([-1 + weights[terms] @ term_scales[terms] + interaction_sum, -1])
    assert model.probabilities(
        Ragged.of_lengths(np.array(terms), [4, 0])
    ) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_interactions_that_linear_model_misses(spark):
    rng = random.Random(0)
    # Each slur is toxic with only one group, so no single word predicts the label.
    index_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(2_400)]
    slurs = ["grubx", "snarx"]
    groups = ["Quellish", "Yorvans"]
    texts = [
        f"{slurs[a]} {prose(doc_id, 15)} {groups[b]}"
        for doc_id, (a, b) in enumerate(index_pairs)
    ]
    is_toxic = np.array([a == b for a, b in index_pairs])
    docs_df = create_documents_df(spark, enumerate(texts))
    labels_df = spark.createDataFrame(
        enumerate(is_toxic[:2_000].astype(int).tolist()), LABELS_SCHEMA
    )

    def evaluate_accuracy(**fit_kwargs):
        scores = fit_toxicity(docs_df, labels_df, **fit_kwargs).score(
            pa.array(texts[2_000:])
        )
        return ((scores >= 0.5) == is_toxic[2_000:]).mean()

    assert evaluate_accuracy() > 0.97 and evaluate_accuracy(rank=0) < 0.65


def test_scores_edge_case_rows_and_long_texts_without_truncation(scattered):
    train_rows = [
        (doc_id, prose(doc_id, 40) + " grubx" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (None, 1),
        (1, None),
        (0, 0),
        (9_999, 1),
    ]
    model = fit_toxicity(
        create_documents_df(scattered, train_rows * 2),
        scattered.createDataFrame(label_rows, LABELS_SCHEMA),
        max_examples=300,
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, prose(1, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            scattered, [*clean_rows, (30, prose(1, 100_000) + " “GRUBX”!")]
        )
    )
    scores = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scores] == [0] * len(clean_rows) + [1] and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and [row[:2] for row in filtered_df.collect()] == clean_rows
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "anything")]), model)
        .first()
        .predicted
        == 0
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_sample_data_dir("sf0.001")
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = docs_df.toArrow()["text"].combine_chunks()
    original_scores, flipped_scores = (
        queries.train_toxicity_model(spark, docs_df, labels_dir).score(texts)
        for labels_dir in (data_dir, str(tmp_path))
    )
    assert np.array_equal(original_scores, flipped_scores)


def test_held_out_accuracy_on_sample_corpus(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    # About 1 in 12 texts labelled toxic had their insults overwritten by noise, which caps recall for any model.
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.005
