"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import bpe, queries
from tillhouse.llm.arrays import Ragged

RANKS_PATH = queries.get_tokenizer_path(queries.BYTE_RANKS)


def create_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(vocabulary, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    return [token_ids.row(index).tolist() for index in range(len(texts))]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_ranks(Path(RANKS_PATH).read_bytes())


@pytest.fixture(scope="module")
def library(vocabulary):
    return create_tiktoken_encoder(vocabulary.ranks)


def test_encodes_and_decodes_edge_case_rows(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, prose(1, 200_000)),
        (51, "twice"),
        (51, "twice"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, rows)), RANKS_PATH
    )
    result = bpe.decode(encoded_df, RANKS_PATH).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(result, rows):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(
            text or ""
        )
        assert row.decoded == (text or "").encode()


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), RANKS_PATH), RANKS_PATH
        ).collect()
        == []
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x52F) | st.sampled_from(" '\nse漢🙂")),
        max_size=5,
    )
)
def test_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    assert encode_to_lists(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(30))
def test_matches_tiktoken_when_merge_enables_lower_rank_merge(seed):
    rng = random.Random(seed)
    tokens = rng.sample(
        [
            bytes(letters)
            for size in (2, 3, 4, 5)
            for letters in product(b"ab", repeat=size)
        ],
        35,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("ab ", [9, 6, 1], k=60)) for _ in range(40)]
    assert encode_to_lists(bpe.ByteBpe(ranks), texts) == create_tiktoken_encoder(
        ranks
    ).encode_ordinary_batch(texts)


def test_long_words_and_whitespace_runs_round_trip(vocabulary):
    texts = ["a" * 500_000, " " * 500_000 + "x", "the" * 100_000]
    assert vocabulary.decode(
        vocabulary.encode(pa.array(texts))
    ).to_binary().to_pylist() == list(map(str.encode, texts))


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(ValueError, match="id 60000"):
        vocabulary.decode(Ragged.of_lengths(np.array([5, 60_000], "<u4"), [2]))


def test_sample_corpus_digests_match_reference(spark, library):
    data_dir = get_sample_data_dir("sf0.001")
    expected = set()
    for row in queries.read_table(spark, data_dir, "documents").collect():
        token_ids = np.array(library.encode_ordinary(row.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (token_ids.tobytes(), row.text.encode())
        ]
        expected.add((row.doc_id, len(token_ids), *digests))
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, data_dir).collect())) == expected
    )
