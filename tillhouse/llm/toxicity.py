"""Toxicity scores from a factorization machine over hashed terms.

Pairwise factors capture interactions that linear weights cannot, such as an insult and a group's name being harmless
separately but toxic together. Spark hashes and counts the terms of the labelled texts and performs feature selection.
The model is fitted on a bounded sample and then scores each full text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    least,
    length,
    lit,
    log,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import Ragged, WordSpans
from tillhouse.llm.factorization import FactorizationMachine
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.tasks import (
    map_batches,
    release_memory,
    iter_releasing_memory,
    slice_by_bytes,
    ship_package,
)
from tillhouse.llm.texts import clean_text
from tillhouse.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.5

_TERM_BYTES = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII spaces, punctuation, symbols and emoji.
_MULTIBYTE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{1F000}-\x{1FAFF}]"
# Word prefixes are also terms, so the model generalizes to other forms of a word.
_STEM_BYTES = (3, 4, 5)
# Minimum likelihood-ratio statistic for a term to be informative (p = 0.001).
_MIN_INFORMATIVE_SCORE = 10.8
# Absolute log odds ratio at which a term reaches full strength. Strength decays quickly below it.
_FULL_STRENGTH_THRESHOLD = 4.0
# Minimum term strength when common terms are included, and the fraction of the baseline loss they must beat.
_COMMON_STRENGTH, _COMMON_LOSS_SHARE = 0.5, 0.8
_SKETCH_TERMS, _SKETCH_FROM_TERMS = 6, 200


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms and a factorization machine over their indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(
            _lookup_term_indices(hash_terms(texts), self.terms)
        )


def hash_terms(texts: pa.Array) -> Ragged:
    """Return the distinct 32-bit hashes of each text's lowercased words and their prefixes."""
    words = WordSpans(
        pc.utf8_lower(pc.replace_substring_regex(texts, _MULTIBYTE_SEPARATORS, " ")),
        _TERM_BYTES,
    )
    hashes_by_kind = [
        words.hashes(size).values.astype(np.uint32) + kind
        for kind, size in enumerate((None, *_STEM_BYTES))
    ]
    return Ragged(
        np.column_stack(hashes_by_kind).ravel(), words.offsets * len(hashes_by_kind)
    ).distinct()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_informative_terms: int = 2_000,
    max_common_terms: int = 300,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``max_examples`` hash-sampled documents and their ``toxic`` labels.

    Selects up to ``max_informative_terms`` terms correlated with the label and ``max_common_terms`` frequent terms
    that may matter only in interactions. Null labels and ids are ignored, texts are deduplicated, and conflicting
    labels for an id resolve to toxic. With no training examples, every text scores below the threshold.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )

    def hash_texts(batch: pa.RecordBatch):
        return hash_terms(batch["text"]).to_binary(), batch["toxic"]

    with scratch_scope():
        sampled_labels = broadcast(
            bounded_sample(materialize(doc_labels), "doc_id", max_examples)
        )
        texts = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select(clean_text(), "toxic")
        )
        hashed = map_batches(
            texts, hash_texts, "terms binary, toxic int", sized_by="text"
        )
        examples = materialize(_drop_near_duplicates(hashed))
        terms, strength = _select_terms(
            examples, max_informative_terms, max_common_terms
        )

        def index_terms(batch: pa.RecordBatch):
            return (
                _lookup_term_indices(
                    Ragged.of_binary(batch["terms"], np.uint32), terms
                ).to_binary(),
                *batch.columns[1:],
            )

        keyed_examples = examples.withColumn("lot", xxhash64("terms"))
        sample = map_batches(
            keyed_examples,
            index_terms,
            "terms binary, toxic int, lot long",
            sized_by="terms",
        ).toArrow()
    sample = sample.sort_by("lot")
    machine = _fit_factorization_machine(
        Ragged.of_binary(sample["terms"], np.int32),
        sample["toxic"].to_numpy(),
        strength,
        rank,
    )
    del sample
    release_memory()
    return ToxicityModel(terms, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and a 0/1 ``predicted`` label per row, based only on its full ``text``.

    A null or empty text scores the same as one with no known terms. Duplicate rows and null ids are scored normally.
    """
    scores = docs.select("doc_id", _score(docs, model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows of ``docs`` that are predicted to be toxic."""
    return docs.where(_score(docs, model) < THRESHOLD)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            yield pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *(
                            model.score(texts[row_slice])
                            for row_slice in slice_by_bytes(texts)
                        ),
                    ]
                )
            )

    ship_package(docs.sparkSession)
    return toxicity(clean_text())


def _lookup_term_indices(hashes: Ragged, terms: np.ndarray) -> Ragged:
    """Map hashes to their indices in ``terms``, dropping out-of-vocabulary hashes."""
    indices = pc.index_in(hashes.values, pa.array(terms)).fill_null(-1).to_numpy()
    return Ragged(indices, hashes.offsets).where(indices >= 0)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate near-identical examples with the same label, which would make their rare words look informative.

    Texts with many terms are compared by their smallest hashes (a bottom-k sketch), and short texts by all hashes.
    """
    hash_bytes = np.dtype(np.uint32).itemsize
    smallest_hashes = substring("terms", 1, hash_bytes * _SKETCH_TERMS)
    sketch = when(
        length("terms") >= hash_bytes * _SKETCH_FROM_TERMS, smallest_hashes
    ).otherwise(col("terms"))
    return (
        examples.groupBy("toxic", sketch)
        .agg(F.min("terms").alias("terms"))
        .select("terms", "toxic")
    )


def _select_terms(
    examples: DataFrame, max_informative: int, max_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most informative and most common terms, and each term's predictive strength in [0, 1]."""

    def count_terms(batch: pa.RecordBatch):
        hashes = Ragged.of_binary(batch["terms"], np.uint32)
        terms, term_indices, counts = np.unique(
            hashes.values, return_inverse=True, return_counts=True
        )
        return (
            terms,
            counts,
            np.bincount(
                term_indices,
                np.repeat(batch["toxic"].to_numpy(), hashes.lengths),
                len(terms),
            ),
        )

    total_docs, total_toxic = examples.agg(
        F.count("*"), zeroifnull(F.sum("toxic"))
    ).first()
    partial_counts = map_batches(
        examples, count_terms, "term long, docs long, toxic double", sized_by="terms"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts.where("docs > 1"))

    n_docs, n_toxic = col("docs"), col("toxic")
    split_log_likelihood = _log_likelihood(n_toxic, n_docs) + _log_likelihood(
        total_toxic - n_toxic, total_docs - n_docs
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(total_toxic), lit(total_docs))
    )
    base_rate = (total_toxic + 0.5) / (total_docs + 1)
    log_odds = log((n_toxic + base_rate) / base_rate) - log(
        (n_docs - n_toxic + 1 - base_rate) / (1 - base_rate)
    )
    strength = when(
        g_statistic >= _MIN_INFORMATIVE_SCORE,
        least((log_odds / _FULL_STRENGTH_THRESHOLD) ** 4, lit(1.0)),
    )
    most_informative = (
        counts.where(g_statistic >= _MIN_INFORMATIVE_SCORE)
        .orderBy(-g_statistic * strength, "term")
        .limit(max_informative)
    )
    most_common = counts.orderBy(-n_docs, "term").limit(max_common)
    strength_by_term = dict(
        sorted(
            most_informative.union(most_common)
            .select("term", zeroifnull(strength))
            .collect()
        )
    )
    return np.array(list(strength_by_term), np.uint32), np.array(
        list(strength_by_term.values()), float
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        zeroifnull(count * log(try_divide(count, trials)))
        for count in (successes, trials - successes)
    )


def _fit_factorization_machine(
    examples: Ragged, labels: np.ndarray, strength: np.ndarray, rank: int
) -> FactorizationMachine:
    """Fit the factorization machine on all examples.

    Common terms mostly add noise, so they are included only if they clearly reduce the loss on a 20% validation split.
    """
    indices = np.arange(len(labels))
    train_indices = indices[indices % 5 != 4]
    validation_indices = indices[indices % 5 == 4]

    def compute_validation_loss(candidate_strength: np.ndarray) -> float:
        machine = FactorizationMachine.fit(
            examples.take(train_indices),
            labels[train_indices],
            candidate_strength,
            rank=rank,
        )
        return (
            1
            + (
                (
                    machine.probabilities(examples.take(validation_indices))
                    - labels[validation_indices]
                )
                ** 2
            ).sum()
        )

    strength_with_common = np.maximum(strength, _COMMON_STRENGTH)
    use_common = compute_validation_loss(
        strength_with_common
    ) < _COMMON_LOSS_SHARE * compute_validation_loss(strength)
    return FactorizationMachine.fit(
        examples, labels, strength_with_common if use_common else strength, rank=rank
    )
