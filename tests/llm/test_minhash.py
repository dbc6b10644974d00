"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison of shingle sets."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    generate_words,
)
from tillhouse.llm import lookups, minhash
from tillhouse.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, shingle_size, threshold_pct):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, size in overlaps
        if size
        and 100 * size >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - size)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\x00 \n\x0b ", max_size=40), min_size=1, max_size=6))
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts):
    hashed = MinHash(shingle_words=3).shingles(pa.array(texts))
    for index, text in enumerate(texts):
        assert len(hashed.row(index)) == len(shingle_set(text, 3))
        overlap = shingle_set(texts[0], 3) & shingle_set(text, 3)
        assert len(np.intersect1d(hashed.row(0), hashed.row(index))) == len(overlap)


def test_signature_match_rate_approximates_jaccard_similarity():
    texts = [
        " ".join(replace_random_words(generate_words(seed, 300), seed, num_edits))
        for seed in range(100)
        for num_edits in (0, 7)
    ]
    shingles = [shingle_set(text, 5) for text in texts]
    similarity = np.mean(
        [len(a & b) / len(a | b) for a, b in zip(shingles[::2], shingles[1::2])]
    )
    signatures = MinHash().minima(MinHash().shingles(pa.array(texts)))
    buckets = MinHash().buckets(signatures)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.01
    )
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        similarity**6, abs=0.02
    )


def test_near_threshold_cluster_matches_brute_force_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 50_000)
    variants = [
        replace_random_words(generate_words(0, 120), seed, seed % 7)
        for seed in range(120)
    ]
    # Each of these is similar to one variant, but usually not to the original, which is their buckets' representative.
    variants += [
        replace_random_words(variant, 1_000 + seed, 3)
        for seed, variant in enumerate(variants[:60])
    ]
    rows = [
        (index * 37 % 181, " ".join(variant)) for index, variant in enumerate(variants)
    ]
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 100
    assert (
        sorted(
            find_near_duplicates(
                create_documents_df(spark, rows), MinHash(3, 85)
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_pair_at_exact_threshold(scattered, monkeypatch):
    monkeypatch.setattr(lookups, "_BROADCAST_ROWS", 0)
    long_doc_words = generate_words(5, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é b",
        prose(1, 24),
        prose(1, 20),
        prose(2, 24),
        prose(2, 19),
    ]
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_doc_words),
                " ".join(replace_random_words(long_doc_words, 1, 500)),
            ],
            start=-3,
        )
    )
    docs = with_conflicting_columns(
        create_documents_df(scattered, [*rows, *rows[:5], (None, "one"), (None, "one")])
    )
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert sorted(find_near_duplicates(docs).collect()) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    doc_ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert doc_ids == [
        None,
        None,
        *(doc_id for doc_id, *_, is_kept in expected if is_kept),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
