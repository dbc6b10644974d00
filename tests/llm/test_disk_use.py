"""Tests that passage removal and packing shuffle and store little intermediate data. All texts are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import xxhash64

from tests.llm.support import create_documents_df, prose
from tillhouse.llm import packing, passages
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.chaining import align_chain, may_align
from tillhouse.llm.lookups import build_bloom_filter
from tillhouse.operators import ordered
from tillhouse.storage.scratch import materialize


def test_multi_pass_search_skips_common_line_and_finds_obscured_duplicate(
    spark, monkeypatch
):
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {prose(999, 14)} {prose(doc_id + 200, 40)}")
        for doc_id in range(100)
    ]
    passage = prose(500, 52).split()
    variants = [
        passage[:49],
        passage[3:],
        passage,
        [*passage[:25], "changed", *passage[26:]],
    ]
    rows += [
        (doc_id, " ".join([f"own{doc_id}", *words, f"end{doc_id}"]))
        for doc_id, words in enumerate(variants, start=100)
    ]
    candidate_counts = []
    original_aligned = passages._aligned
    monkeypatch.setattr(
        passages,
        "_aligned",
        lambda *args: candidate_counts.append(args[0].count())
        or original_aligned(*args),
    )
    monkeypatch.setattr(passages, "_LEAST_PASS_BYTES", 1)
    result_df = passages.find_repeated_passages(create_documents_df(spark, rows)).drop(
        "text_hash"
    )
    assert result_df.collect() == [(103, 1, 53, 102, 1, 53, 1)]
    assert sum(candidate_counts) < 20


def test_alignment_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    targets = [[]]
    sources = [[]]
    has_passage = [False]
    for _ in range(500):
        source = rng.choices(range(256), k=rng.randint(45, 70))
        target = list(source)
        for _ in range(rng.randint(6, 16)):
            position = rng.randrange(4, len(target))
            target[position : position + rng.randint(0, 1)] = rng.choices(
                range(256), k=rng.randint(0, 2)
            )
        targets.append(target)
        sources.append(source)
        has_passage.append(
            any(
                span.x_end - span.x >= 50
                for span in align_chain(target, source, [(0, 0)], 0.8, 6, 50)
            )
        )
    arrays = (
        Ragged.of_lengths(np.array(sum(side, []), np.uint8), list(map(len, side)))
        for side in (targets, sources)
    )
    is_candidate = may_align(*arrays, identity=0.8, min_words=50)
    assert (
        sum(has_passage) > 100
        and is_candidate[has_passage].all()
        and not is_candidate.all()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(50_000).select("id", xxhash64("id").alias("seed"))
    might_contain = build_bloom_filter(hashes_df.where("id < 1000"), "seed")(
        hashes_df.toArrow()["seed"].to_numpy()
    )
    assert might_contain[:1000].all() and might_contain[1000:].mean() < 0.03


def test_token_ids_are_materialized_once_and_never_sorted(spark, monkeypatch):
    materialized_schemas = []
    for module in (packing, ordered):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_schemas.append(df.schema) or materialize(df),
        )
    chunks_df = spark.range(6).selectExpr(
        "id % 3 AS doc_id", "0L AS start", "1L AS length", "binary('abcd') AS ids"
    )
    positions = (
        packing.pack_sequences(chunks_df, capacity=2)
        .select("sequence_id", "offset")
        .collect()
    )
    assert sorted(positions) == [divmod(position, 2) for position in range(6)]
    assert (
        sum("ids:binary" in schema.simpleString() for schema in materialized_schemas)
        == 1
    )
