"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once. The histogram has at most about ``sqrt(2 * total_tokens)`` rows and is enough to compute
totals, quantiles and context-limit truncation without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm.encoders import ENCODE_BYTES, Vocabulary
from tillhouse.llm.tasks import map_batches
from tillhouse.llm.texts import clean_text
from tillhouse.operators.ordered import with_preceding
from tillhouse.storage.scratch import materialize


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count documents (``n_docs``) by the token length (``n_tokens``) of their full ``text``.

    Duplicate rows are counted, and a null or empty text has length 0. Empty input returns no rows.
    """

    def count_tokens(batch: pa.RecordBatch):
        return [vocabulary.encode(batch["text"]).lengths]

    lengths = map_batches(
        docs.select(clean_text()),
        count_tokens,
        "n_tokens long",
        sized_by="text",
        most_bytes=ENCODE_BYTES,
    )
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram, treating each length as a context limit.

    ``docs_longer`` and ``tokens_longer`` count the documents that exceed the limit and all their tokens.
    ``truncated_tokens`` is what remains of ``total_tokens`` after truncation; up to the next length in the table, it
    grows by ``docs_longer`` per token added to the limit. ``quantile`` is the fraction of ``total_docs`` that fit.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    histogram = materialize(histogram.select(length, n_docs))
    sum_exprs = {"docs_longer": n_docs, "tokens_longer": length * n_docs}
    totals = histogram.agg(*map(F.sum, sum_exprs.values())).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    return with_preceding(
        histogram, "sum", sum_exprs, order=[length.desc()]
    ).withColumns(
        {
            "quantile": (total_docs - col("docs_longer")) / total_docs,
            "truncated_tokens": total_tokens
            - col("tokens_longer")
            + length * col("docs_longer"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` covering each requested ``share`` of documents, or null for an empty corpus."""
    cumulative_docs = col("total_docs") - col("docs_longer")

    def compute_quantile(probability: float) -> Column:
        reaches_quantile = cumulative_docs >= lit(Decimal(str(probability))) * col(
            "total_docs"
        )
        return struct(
            lit(float(probability)).alias("share"),
            F.min(when(reaches_quantile, col("n_tokens"))).alias("n_tokens"),
        )

    return profile.agg(
        array(*map(compute_quantile, probabilities)).alias("answers")
    ).select(inline("answers"))


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated`` and the remaining token count (``truncated_tokens``) for each ``context_limit``."""

    def compute_totals(limit: int) -> Column:
        exceeds_limit = col("n_tokens") > limit
        docs_longer = F.max(when(exceeds_limit, col("docs_longer") + col("n_docs")))
        tokens_longer = F.max(
            when(exceeds_limit, col("tokens_longer") + col("n_tokens") * col("n_docs"))
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            zeroifnull(docs_longer).alias("docs_truncated"),
            (
                zeroifnull(F.max("total_tokens"))
                - zeroifnull(tokens_longer - limit * docs_longer)
            ).alias("truncated_tokens"),
        )

    return profile.agg(array(*map(compute_totals, limits)).alias("answers")).select(
        inline("answers")
    )
