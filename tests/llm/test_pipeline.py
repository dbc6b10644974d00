"""End-to-end tests that every corpus pipeline stage is applied and clean documents are packed intact."""

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.llm.test_token_counts import TOKENIZER_PATH, reference_token_ids
from tillhouse.llm.bpe import TOKEN_ID
from tillhouse.llm.queries import END_OF_DOCUMENT_ID


def write_test_corpus(spark, data_dir, doc_rows, label_rows):
    with_conflicting_columns(create_documents_df(spark, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_removes_toxic_low_quality_and_duplicate_content(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(100)} | {
        100: prose(100, 30_000),
        None: prose(101, 150),
    }
    # "grubx" is an invented insult.
    toxic = {doc_id: f"{prose(doc_id, 150)} grubx" for doc_id in range(200, 230)}
    low_quality = {
        300: None,
        301: "",
        302: " | ".join(generate_words(302, 150)),
        303: "again " * 150,
    }
    duplicates = {
        400: clean[1],
        401: " ".join(replace_random_words(generate_words(2, 150), 0, 1)),
    }
    partial_duplicates = {500: f"{prose(500, 90)} {prose(3, 60)}"}
    doc_rows = [
        *(clean | toxic | low_quality | duplicates | partial_duplicates).items(),
        (5, clean[5]),
    ]
    label_rows = [
        (doc_id, int(doc_id in toxic)) for doc_id in (*range(80), *range(200, 225))
    ]

    chunks_df = corpus_pipeline.run(
        spark, write_test_corpus(spark, tmp_path, doc_rows, label_rows)
    )
    expected = clean | {500: prose(500, 90)}
    lengths = [
        len(ids) + 1 for ids in reference_token_ids(TOKENIZER_PATH, expected.values())
    ]
    assert dict(chunks_df.groupBy("doc_id").sum("length").collect()) == dict(
        zip(expected, lengths)
    )
    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in chunks_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, TOKEN_ID).tolist()
    assert list(tokens_by_doc.values()) == [
        [*ids, END_OF_DOCUMENT_ID]
        for ids in reference_token_ids(TOKENIZER_PATH, expected.values())
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
