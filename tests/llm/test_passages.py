"""Tests for finding repeated passages with exact boundaries and removing them from later documents only."""

import random
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.llm.chaining import DiagonalRun, align_chain, find_best_chains
from tillhouse.llm.passages import remove_passages, find_repeated_passages


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_brute_force(seed):
    rng = random.Random(seed)
    runs = sorted(
        DiagonalRun(rng.randrange(400), rng.randrange(400), [0, rng.randrange(20)])
        for _ in range(40)
    )

    def gap_penalty(prev, run):
        return 0.1 * (run.x - prev.x + run.y - prev.y - 2 * prev.span)

    best_scores = []
    for run in runs:
        candidates = [
            score - gap_penalty(prev, run)
            for prev, score in zip(runs, best_scores)
            if min(run.x - prev.x, run.y - prev.y) > prev.span
        ]
        best_scores.append(run.span + 8 + max([0, *candidates]))
    chains = list(find_best_chains(runs, seed_words=8, gap_cost=0.1, max_gap=1_000))
    assert sorted(run for chain in chains for run in chain) == runs
    assert sum(run.span + 8 for run in chains[0]) - sum(
        map(gap_penalty, chains[0], chains[0][1:])
    ) == pytest.approx(max(best_scores))


def test_align_chain_returns_minimum_edit_distance():
    source = list(range(120))
    edited = [*source[:20], -1, *source[21:50], -2, -3, *source[50:80], *source[83:]]
    doc_words = [*range(200, 210), *edited, 300, 301]
    source_doc_words = [400, *source, *range(500, 520)]
    expected = (10, 10 + len(edited), 1, 121, edit_distance(edited, source))
    assert align_chain(
        doc_words, source_doc_words, [(40, 31)], identity=0.8, max_edit_run=6
    ) == [expected]


def test_finds_and_removes_passages_among_edge_case_rows(scattered):
    exact = generate_words(1, 50)
    fuzzy = generate_words(2, 200)
    short = generate_words(3, 49)
    shadowed = generate_words(4, 52)
    huge = generate_words(5, 60_000)
    edited = [
        *fuzzy[:45],
        "changed",
        *fuzzy[46:100],
        "two",
        "more",
        *fuzzy[100:150],
        *fuzzy[151:],
    ]
    words_by_doc = {
        # Documents 1 and 2 cover every seed of the shadowed passage, but neither has 50 consecutive words of it.
        1: [*shadowed[:49], "x"],
        2: ["y", *shadowed[3:]],
        10: [
            "a",
            *exact,
            "b",
            *generate_words(10, 30),
            *short,
            *generate_words(11, 150),
            *fuzzy,
        ],
        11: ["c", "d", *exact, "e", *generate_words(12, 150), *exact],
        12: [*generate_words(13, 7), *edited, "f"],
        13: ["g", *short, "h"],
        14: ["i", *shadowed, "j"],
        15: ["k", "l", *shadowed],
        16: huge,
        17: huge,
        18: ["loop"] * 300,
        19: ["m", *["loop"] * 300],
    }
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()),
        *enumerate(EDGE_CASE_TEXTS * 2, start=100),
    ]
    rows += [rows[2], (11, "another text"), (None, " ".join(exact))]
    docs_df = with_conflicting_columns(create_documents_df(scattered, rows))
    passages_df = find_repeated_passages(docs_df)
    assert sorted(passages_df.drop("text_hash").collect()) == [
        (11, 2, 52, 10, 1, 51, 0),
        (11, 203, 253, 10, 1, 51, 0),
        (12, 7, 208, 10, 281, 481, 4),
        (15, 2, 54, 14, 1, 53, 0),
        (17, 0, 60_000, 16, 0, 60_000, 0),
        (19, 1, 301, 18, 0, 300, 0),
    ]
    cleaned_texts = {
        11: "c d\ne " + " ".join(generate_words(12, 150)),
        12: " ".join(generate_words(13, 7)) + "\nf",
        15: "k l",
        19: "m",
    }
    expected = [
        (doc_id, text if text == "another text" else cleaned_texts.get(doc_id, text))
        for doc_id, text in rows
        if doc_id != 17
    ]
    result_df = remove_passages(docs_df, passages_df)
    assert result_df.dtypes == docs_df.dtypes
    actual = [
        tuple(row) for row in result_df.select("doc_id", "text", "n_chars").collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, text, len(text or "")) for doc_id, text in expected), key=str
    )


def test_finds_short_passages_with_up_to_20_percent_edits(spark):
    rows, expected = [], []
    for case_id, (length, edit_percent, evenly_spaced, _) in enumerate(
        product((50, 60, 100), (5, 10, 15, 20), (True, False), range(5))
    ):
        original, n_edits = (
            generate_words(case_id, length),
            length * edit_percent // 100,
        )
        spaced_positions = [2 + i * length // n_edits for i in range(n_edits)]
        edit_positions = (
            spaced_positions
            if evenly_spaced
            else random.Random(case_id).sample(range(2, length - 2), n_edits)
        )
        edited = [
            "changed" if position in edit_positions else word
            for position, word in enumerate(original)
        ]
        rows += [
            (2 * case_id, " ".join(["a", *original, "b"])),
            (2 * case_id + 1, " ".join(["c", *edited, "d"])),
        ]
        expected.append((2 * case_id + 1, 2 * case_id))
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    assert sorted({(row.doc_id, row.source_doc_id) for row in passages}) == expected
    assert all(
        max(50, 5 * row.n_edits) <= row.end_word - row.start_word for row in passages
    )


def test_matches_edited_copies_despite_earlier_and_intervening_fragments(spark):
    words_by_doc = {}
    for base_id, fragment_offsets in ((0, [1]), (100, [1, 3, 5, 11, 13])):
        passage = generate_words(base_id, 52)
        for offset in fragment_offsets:
            words_by_doc |= {
                base_id + offset: passage[:49],
                base_id + offset + 1: passage[3:],
            }
        words_by_doc |= {
            base_id + 10: passage,
            base_id + 20: [*passage[:25], "changed", *passage[26:]],
        }
    rows = [
        (doc_id, " ".join([f"own{doc_id}", *words, f"end{doc_id}"]))
        for doc_id, words in words_by_doc.items()
    ]
    passages_df = find_repeated_passages(create_documents_df(spark, rows)).drop(
        "text_hash"
    )
    assert sorted(passages_df.collect()) == [
        (20, 1, 53, 10, 1, 53, 1),
        (120, 1, 53, 110, 1, 53, 1),
    ]


def test_removes_entire_periodic_passage_when_source_is_shorter(spark):
    rows, expected = [], []
    for case_id, (period, source_length, copy_length, phase) in enumerate(
        [(1, 50, 999, 0), (7, 69, 148, 3), (10, 60, 75, 0)]
    ):
        periodic_words = generate_words(case_id, period) * 1_000
        source_row = (
            2 * case_id,
            " ".join(["a", *periodic_words[:source_length], "b"]),
        )
        rows += [
            source_row,
            (
                2 * case_id + 1,
                " ".join(["c", *periodic_words[phase : phase + copy_length], "d"]),
            ),
        ]
        expected += [source_row, (2 * case_id + 1, "c\nd")]
    docs_df = create_documents_df(spark, rows)
    assert (
        sorted(
            remove_passages(docs_df, find_repeated_passages(docs_df))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_passage_shared_by_all_documents_yields_one_row_per_later_document(spark):
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *[f"own{doc_id}"] * (doc_id % 9),
                    *generate_words(0, 60),
                    f"end{doc_id}",
                ]
            ),
        )
        for doc_id in range(600)
    ]
    passages_df = find_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "start_word", "end_word", "source_doc_id"
    )
    assert sorted(passages_df.collect()) == [
        (doc_id, doc_id % 9, doc_id % 9 + 60, 0) for doc_id in range(1, 600)
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert remove_passages(docs_df, find_repeated_passages(docs_df)).collect() == []


def test_deduplicated_sample_documents_share_no_50_word_window(spark):
    docs = queries.read_table(
        spark, get_sample_data_dir("sf0.01"), "documents"
    ).collect()
    words_by_doc = {doc.doc_id: doc.text.encode().split() for doc in docs}
    remaining_words = {doc_id: list(words) for doc_id, words in words_by_doc.items()}
    for passage in queries.repeated_passages(
        spark, get_sample_data_dir("sf0.01")
    ).collect():
        passage_words = words_by_doc[passage.doc_id][
            passage.start_word : passage.end_word
        ]
        source_words = words_by_doc[passage.source_doc_id][
            passage.source_start_word : passage.source_end_word
        ]
        assert (
            passage.source_doc_id < passage.doc_id
            and len(passage_words) >= 50
            and passage.n_edits <= 0.2 * len(passage_words)
        )
        assert (
            passage_words == source_words
            or len(passage_words) > 300
            or edit_distance(passage_words, source_words) <= passage.n_edits
        )
        remaining_words[passage.doc_id][passage.start_word : passage.end_word] = [
            None
        ] * len(passage_words)
    first_doc_by_hash = {}
    for doc_id, words in remaining_words.items():
        for window in zip(*(words[start:] for start in range(50))):
            assert (
                None in window
                or first_doc_by_hash.setdefault(hash(window), doc_id) == doc_id
            )
