"""Tests that token counts match encoding each text with the ``tokenizers`` library."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import encoders, queries
from tillhouse.llm.encoders import Vocabulary
from tillhouse.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)

TOKENIZER_PATH = queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "same",
    "same",
    prose(0, 50_000),
    *(prose(seed, seed % 17) for seed in range(60)),
]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def lengths():
    return sorted(map(len, reference_token_ids(TOKENIZER_PATH, TEXTS)))


@pytest.fixture(scope="module")
def profile(scattered):
    docs_df = with_conflicting_columns(
        create_documents_df(scattered, [(None, text) for text in TEXTS])
    )
    return length_profile(length_histogram(docs_df, Vocabulary(TOKENIZER_PATH)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 2_000)
    path = queries.get_tokenizer_path(name)
    for texts in (TEXTS, [""], TEXTS[20:], TEXTS[:9]):
        ids = Vocabulary(path).encode(
            pa.array(["skipped", *(text or "" for text in texts)])[1:]
        )
        assert [
            ids.row(index).tolist() for index in range(len(texts))
        ] == reference_token_ids(path, texts)


def test_length_profile_has_correct_suffix_sums(profile, lengths):
    rows = profile.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        longer = [length for length in lengths if length > row.n_tokens]
        assert (row.docs_longer, row.tokens_longer) == (len(longer), sum(longer))
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == pytest.approx(1 - len(longer) / len(lengths))
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))


def test_quantiles_are_exact(profile, lengths):
    deciles = range(11)
    expected = {
        decile / 10: lengths[max(0, math.ceil(decile * len(lengths) / 10) - 1)]
        for decile in deciles
    }
    assert dict(length_quantiles(profile, list(expected)).collect()) == expected


def test_truncated_totals_support_arbitrary_context_limits(profile, lengths):
    limits = [0, 1, 20, 21, 4096, 10**7]
    assert list(map(tuple, truncated_totals(profile, limits).collect())) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]


def test_length_statistics_handle_empty_input(spark):
    profile_df = length_profile(
        length_histogram(create_documents_df(spark, []), Vocabulary(TOKENIZER_PATH))
    )
    assert profile_df.collect() == []
    assert length_quantiles(profile_df, [0.5]).collect() == [(0.5, None)]
    assert truncated_totals(profile_df, [8]).collect() == [(8, 0, 0)]


def test_sample_corpus_totals_match_reference(spark):
    texts = [
        row.text
        for row in queries.read_table(
            spark, get_sample_data_dir("sf0.001"), "documents"
        ).collect()
    ]
    row = queries.token_length_profile(spark, get_sample_data_dir("sf0.001")).first()
    assert (row.total_docs, row.total_tokens) == (
        len(texts),
        sum(map(len, reference_token_ids(TOKENIZER_PATH, texts))),
    )
