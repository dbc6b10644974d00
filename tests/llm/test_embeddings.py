"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import reference_connected_components, with_conflicting_columns
from tillhouse.llm import embeddings
from tillhouse.llm.embeddings import estimate_link_recall, find_near_duplicate_vectors
from tillhouse.llm.quantization import ProductQuantizer

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_quantizer_prunes_most_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3_000, 64))).astype(np.float32)
    neighbors = l2_normalize(
        vectors + rng.normal(scale=0.05, size=vectors.shape)
    ).astype(np.float32)
    quantizer = ProductQuantizer.fit(vectors[:1_500], lists=30)
    is_candidate = quantizer.may_reach(
        quantizer.encode(vectors, quantizer.nearest_lists(vectors, 1)[:, 0]),
        neighbors,
        0.93,
    )
    is_match = vectors @ neighbors.T >= 0.93
    assert (
        is_match.sum() > 1_000
        and is_candidate[is_match].all()
        and is_candidate.mean() < 0.001
    )


@pytest.mark.parametrize("count", [1, 7, 40, 144])
def test_nearest_lists_match_brute_force(count):
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(700, 16))).astype(
        np.float32
    )
    quantizer = ProductQuantizer.fit(vectors, lists=144)
    distances = np.linalg.norm(
        vectors[:, None] - quantizer.centres(np.arange(144)), axis=2
    )
    actual = np.take_along_axis(
        distances, quantizer.nearest_lists(vectors, count), axis=1
    )
    assert np.allclose(actual, np.sort(distances)[:, :count], atol=1e-5)


def test_recall_stays_high_with_more_lists_than_training_rows():
    rng = np.random.default_rng(3)
    sample, vectors, noise = (
        l2_normalize(rng.normal(size=(4_000, 64))).astype(np.float32) for _ in range(3)
    )
    neighbors = 0.93 * vectors + (1 - 0.93**2) ** 0.5 * l2_normalize(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )
    quantizer = ProductQuantizer.fit(sample, lists=10_000)
    num_probes = quantizer.sufficient_probes(sample, 0.93, recall=0.999)
    vector_lists, neighbor_lists = (
        quantizer.nearest_lists(side, num_probes) for side in (vectors, neighbors)
    )
    is_candidate = (vector_lists == neighbor_lists[:, :1]).any(axis=1) | (
        neighbor_lists == vector_lists[:, :1]
    ).any(axis=1)
    assert is_candidate.mean() > 0.99 and num_probes < 200


def test_links_near_threshold_pairs_and_dense_cluster_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_BLOCK_VECTORS", 120)
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(900, 64)))
    cluster = originals[0] + rng.normal(scale=0.02, size=(400, 64))
    vectors = np.vstack(
        [
            originals,
            3 * (originals + rng.normal(scale=0.05, size=originals.shape)),
            cluster,
            cluster[:50],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(vectors_df, 0.93, sample_size=1_000)
    rows = sorted(result_df.collect())
    degrees = np.array([row.n_links for row in rows])
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all() and degrees[
        1:1_800
    ].sum() >= 0.99 * expected_degrees[1:1_800].sum() > 700
    assert all(components[row.vec_id] == components[row.component_id] for row in rows)
    assert np.mean([row.component_id == components[row.vec_id] for row in rows]) > 0.995
    assert estimate_link_recall(
        vectors_df, result_df, 0.93, queries=len(rows)
    ) == pytest.approx(degrees.sum() / expected_degrees.sum())
    assert degrees.sum() >= 0.99 * expected_degrees.sum()


def test_invalid_vectors_have_no_links(scattered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [-1.0, -2.0], 1),
    ]
    expected_unlinked = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (32, [1e300, 2e300], 1),
    ]
    rows += [
        (None, [1.0, 2.0], 1),
        (40, [1.0, 2.0] + [0.0] * 500, 1),
        (41, [1.0, 2.1] + [0.0] * 500, 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(scattered.createDataFrame(rows, VECTORS_SCHEMA)), 0.93
    )
    expected_linked = [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert sorted(result_df.collect()) == expected_unlinked + expected_linked


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], VECTORS_SCHEMA), 0.93
        ).collect()
        == []
    )
