"""Queries that run each text operator with production settings on a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from tillhouse.llm import (
    bpe,
    embeddings,
    extraction,
    minhash,
    packing,
    passages,
    quality_rules,
    token_counts,
    toxicity,
)
from tillhouse.llm.encoders import Vocabulary

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_length_profile(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, and report what a context limit of each length would retain."""
    vocabulary = Vocabulary(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    histogram = token_counts.length_histogram(
        read_table(spark, corpus, "documents"), vocabulary
    )
    return token_counts.length_profile(histogram)


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests for auditing both directions."""
    ranks_path = get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_table(spark, corpus, "documents"), ranks_path), ranks_path
    ).select(
        "doc_id",
        (length("ids") / bpe.TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of every page."""
    return extraction.extract_main_text(read_table(spark, corpus, "pages"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return packing.build_manifest(
        docs,
        Vocabulary(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)),
        END_OF_DOCUMENT_ID,
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the columns of :func:`packing_manifest` plus the token ``ids`` of each chunk."""
    vocabulary = Vocabulary(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    chunks = packing.pack_sequences(
        packing.tokenize_and_chunk(docs, vocabulary, END_OF_DOCUMENT_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, corpus, "documents"), tokenizer_dir)


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster documents that share 85 percent of their three-word shingles, and mark one per cluster as kept."""
    config = minhash.MinHash(shingle_words=3, percent=85)
    return minhash.find_near_duplicates(read_table(spark, corpus, "documents"), config)


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, corpus, "documents")).drop(
        "text_hash"
    )


def near_duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster same-label vectors with a cosine similarity of at least 0.93, and mark one per cluster as kept."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, corpus, "embeddings"), min_cosine=0.93
    )


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and its group's outlier check."""
    return quality_rules.evaluate_quality(read_table(spark, corpus, "documents")).drop(
        "row_hash"
    )


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20 percent holdout set used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, corpus: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the corpus labels, excluding the holdout set."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, corpus, "labels").where(~held_out())
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for toxicity, and flag whether its label was held out from training."""
    docs = read_table(spark, corpus, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, corpus))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
