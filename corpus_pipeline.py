"""Pipeline that turns raw documents into packed training sequences.

Filters run before deduplication, so a document that fails a filter is never chosen to represent its duplicate group.
Document-level near-deduplication runs before passage removal, which would otherwise make near-duplicates look
different. Packing runs last because it needs the final text.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.minhash import MinHash, drop_near_duplicates
from tillhouse.llm.passages import remove_passages, find_repeated_passages
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.queries import packed_pieces, read_table, train_toxicity_model
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.session import start_session
from tillhouse.storage.scratch import materialize_with_cleanup, release, shuffles_freed


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it classifies as toxic."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (80% Jaccard similarity, 5-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but their first document, and drop documents left empty."""
    return remove_passages(docs, find_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 4,096-token sequences, returning one row per document chunk with its token ``ids``."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus folder, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with shuffles_freed(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize_with_cleanup(
                stage, spark, docs, sf_dir
            )
            release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
