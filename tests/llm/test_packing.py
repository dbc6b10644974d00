"""Tests that packing keeps every token exactly once, minimizes padding, and leaves no gaps between chunks."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import TOKENIZER_PATH, reference_token_ids
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.encoders import Vocabulary
from tillhouse.llm.packing import (
    assemble_sequences,
    generate_packing_patterns,
    build_manifest,
    pack_sequences,
    tokenize_and_chunk,
)


def sequence_sizes(chunks, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, size = accumulate((row.length for row in sequence_chunks), initial=0)
        assert offsets == [row.offset for row in sequence_chunks] and size <= capacity
    return [
        sum(row.length for row in sequence_chunks)
        for sequence_chunks in sequences.values()
    ]


@pytest.mark.parametrize("seed", range(25))
def test_each_packing_pattern_minimizes_padding(seed):
    rng = random.Random(seed)
    length_counts = Counter(rng.choices(rng.sample(range(1, 41), 6), k=11))
    for pattern, repeats in generate_packing_patterns(dict(length_counts), 40):
        longest, *others = sorted(length_counts.elements(), reverse=True)
        subset_sums = {
            longest + sum(subset)
            for size in range(len(others) + 1)
            for subset in combinations(others, size)
        }
        assert sum(pattern.elements()) == max(
            total for total in subset_sums if total <= 40
        )
        length_counts.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert not any(length_counts.values())


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(1)
    assert (
        len(
            list(
                generate_packing_patterns(
                    {length: rng.randrange(1, 10**12) for length in range(1, 513)}, 512
                )
            )
        )
        < 3 * 512
    )


def test_batched_words_encode_to_reference_token_ids():
    texts = [
        prose(1, 900),
        "^ x^ ^^ 2^8 ^'s",
        prose(2, 900),
        *filter(None, EDGE_CASE_TEXTS),
        "",
    ]
    token_ids = Vocabulary(TOKENIZER_PATH).encode(pa.array(texts))
    assert token_ids.to_lists().to_pylist() == list(
        reference_token_ids(TOKENIZER_PATH, texts)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(scattered):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 5_000),
        *(prose(seed, seed) for seed in range(40)),
    ]
    docs = with_conflicting_columns(create_documents_df(scattered, enumerate(texts)))
    packed_df = pack_sequences(
        with_conflicting_columns(
            tokenize_and_chunk(docs, Vocabulary(TOKENIZER_PATH), 2, capacity=64)
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, capacity=64).collect()
    }
    chunks = packed_df.orderBy("start").collect()
    sequence_sizes(chunks, 64)
    restored = [[] for _ in texts]
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            token_ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
            and chunk.offset in sequence.offsets
        )
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += token_ids[chunk.offset : chunk.offset + chunk.length]
    assert restored == [
        [*token_ids, 2] for token_ids in reference_token_ids(TOKENIZER_PATH, texts)
    ]


def test_packs_duplicate_rows_and_null_ids(scattered):
    docs = create_documents_df(scattered, [(1, "a b c")] * 50 + [(None, "a b c")] * 50)
    chunks = pack_sequences(
        tokenize_and_chunk(docs, Vocabulary(TOKENIZER_PATH), 2, capacity=16),
        capacity=16,
    ).collect()
    assert sequence_sizes(chunks, 16) == [16] * 25


def test_splits_chunks_just_over_half_capacity_instead_of_padding(scattered):
    # Each text encodes to eight tokens plus the EOS token.
    rows = [(1, "a b c d e f g h")] * 20 + [
        (1, "h g f e d c b a"),
        *[(None, "i j k l m n o p")] * 12,
    ]
    docs = with_conflicting_columns(create_documents_df(scattered, rows))
    vocabulary = Vocabulary(TOKENIZER_PATH)
    chunks_df = tokenize_and_chunk(docs, vocabulary, 2, capacity=16)
    assert (
        sequence_sizes(
            pack_sequences(chunks_df, capacity=16, max_padding=1).collect(), 16
        )
        == [9] * 33
    )

    packed = (
        pack_sequences(chunks_df, capacity=16)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sequence_sizes(packed, 16) == [16] * 18 + [9]
    restored = (
        np.frombuffer(b"".join(chunk.ids for chunk in packed), "<u4")
        .reshape(-1, 9)
        .tolist()
    )
    assert sorted(restored) == sorted(
        [*token_ids, 2]
        for token_ids in reference_token_ids(TOKENIZER_PATH, [text for _, text in rows])
    )
    assert all(
        chunk.start == (16 * chunk.sequence_id + chunk.offset) % 9 for chunk in packed
    )
    manifest = (
        build_manifest(docs, vocabulary, 2, capacity=16)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert manifest == [
        (*chunk[:3], zlib.crc32(chunk.ids), 9, chunk.sequence_id, chunk.offset)
        for chunk in packed
    ]


def test_splits_only_patterns_that_exceed_max_padding(spark):
    rows = [
        (doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate([100, 99, 70, 30, 60, 60, 60])
    ]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, "doc_id long, start long, length long, ids binary"),
        capacity=100,
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    assert sequence_sizes(chunks, 100) == [100, 99, 100, 100, 80]
    assert [
        (chunk.doc_id, chunk.start, chunk.length) for chunk in chunks if chunk.start
    ] == [(5, 40, 20)]


def test_empty_input_returns_empty_manifest(spark):
    assert queries.packing_manifest(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_sequences(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, start long, length long"
            ),
            capacity=8,
        )


def test_sample_corpus_padding_is_under_one_percent(spark):
    docs = queries.read_table(
        spark, get_sample_data_dir("sf0.01"), "documents"
    ).collect()
    tokens_by_doc = {
        doc.doc_id: [*token_ids, 2]
        for doc, token_ids in zip(
            docs, reference_token_ids(TOKENIZER_PATH, [doc.text for doc in docs])
        )
    }
    chunks = queries.packed_documents(spark, get_sample_data_dir("sf0.01")).collect()
    sizes = sequence_sizes(chunks, 4096)
    assert (
        sum(sizes) == sum(map(len, tokens_by_doc.values())) > 0.99 * 4096 * len(sizes)
    )
    for chunk in chunks:
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )
