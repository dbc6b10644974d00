"""Quality rules using only DataFrame functions: two fixed thresholds, plus outlier detection per language and source.

Typical values differ between a forum and a law report, and between German and English. Text statistics are therefore
compared with robust location and scatter estimates for the same language and source, rather than with fixed ranges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.lookups import filter_by_keys
from tillhouse.llm.outliers import RobustScatter, chi_square_quantile
from tillhouse.llm.texts import WORD_PATTERN, clean_text
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, materialize_and_release

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Each feature has an expression that makes it roughly normal, and a minimum spread. Most clean texts have no symbols
# or repeats, so without that floor a single occurrence would give an infinite distance. Among such texts, more than
# two thirds duplicate lines is enough to make an outlier, and fewer suffice if the text also has repeats.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.045),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "non_letters": ("sqrt(1 - n_letters / word_chars)", 0.08),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
    "stutters": ("sqrt(n_stutters / n_words)", 0.09),
}


def text_statistics(text: Column) -> Column:
    """Compute a struct of counts for a non-null text.

    Words are runs of characters other than ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts the lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any 8-gram that occurs more than once, and ``n_stutters`` the words that equal the
    previous word.
    """

    def length_without(pattern: str) -> Column:
        return length(regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(text) - length_without("[#*$%&|<>]+"),
            "n_capitals": length(text) - length_without(r"\p{Lu}+"),
            "n_letters": length(text) - length_without(r"[\p{L}\p{M}]+"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _let(_window_hashes(words), _count_repeated_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_quality(
    docs: DataFrame, *, false_positive_rate: float = 1e-4, min_group_size: int = 8
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept``, ``distance`` and ``row_hash`` for every row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or if more than 30
    percent of its words are in repeats. All other texts are used to fit the estimate for their ``lang`` and ``source``,
    with null treated as a regular value. A text is an outlier if its distance exceeds the threshold that a fraction
    ``false_positive_rate`` of a normally distributed group would reach. Sources with fewer than ``min_group_size``
    texts are pooled by language, and a pooled group that is still too small has no outliers. Long texts are not
    penalised. Duplicate rows and rows with null ids are evaluated like any other.
    """
    group_keys = to_json(struct("lang")).alias("language"), to_json(
        struct("lang", "source")
    ).alias("origin")
    # A generator evaluates the struct once, whereas selecting its fields would evaluate it once per field.
    counts = inline(array(_let(clean_text(), text_statistics)))
    doc_stats = materialize(
        docs.select("doc_id", _row_hash().alias("row_hash"), *group_keys, counts)
    )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    group_sizes = doc_stats.where(~base_failed).groupBy("origin").count()
    stratum = when(col("count") >= min_group_size, col("origin")).otherwise(
        col("language")
    )
    stratified = skew_join(
        doc_stats, materialize(group_sizes), "origin", "left"
    ).withColumn("stratum", stratum)
    doc_stats = materialize_and_release(
        doc_stats, stratified.drop("language", "origin", "count")
    )

    features = {
        name: when(~base_failed, expr(expression))
        for name, (expression, _) in _FEATURES.items()
    }
    doc_features = doc_stats.withColumns({"base_failed": base_failed, **features})
    estimator = RobustScatter(
        {name: min_spread for name, (_, min_spread) in _FEATURES.items()}, "stratum"
    )
    estimates = estimator.fit(
        doc_features.where(~base_failed).select("stratum", *features)
    )

    threshold = chi_square_quantile(1 - false_positive_rate, len(features))
    is_inlier = (col("size") < min_group_size) | (col("squared_distance") <= threshold)
    result_columns = [
        (~base_failed & is_inlier).alias("kept"),
        sqrt("squared_distance").alias("distance"),
    ]
    return estimator.with_distance(doc_features, estimates).select(
        "doc_id", *BASE_COLUMNS, "base_failed", *result_columns, "row_hash"
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality` with the given settings."""
    id_hash = xxhash64("doc_id").alias("id_hash")
    rejected_keys = materialize(
        evaluate_quality(docs, **settings)
        .where(~col("kept"))
        .select(id_hash, "row_hash")
    )
    keyed_docs = docs.select(
        id_hash, _row_hash().alias("row_hash"), struct("*").alias("row")
    )
    return filter_by_keys(keyed_docs, rejected_keys, "anti").select("row.*")


def _row_hash() -> Column:
    """Hash the row's content to distinguish rows with duplicate or null ids."""
    return xxhash64(to_json(struct("lang", "source")), "text")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if a lambda uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Compute a 64-bit hash of each window of ``width`` words (a power of two) by combining its halves' hashes."""
    if width == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = greatest(size(half_hashes) - width // 2, lit(0))
        first = F.slice(half_hashes, 1, n_windows)
        second = F.slice(half_hashes, 1 + width // 2, n_windows)
        return zip_with(first, second, lambda left, right: xxhash64(left, right))

    return _let(_window_hashes(words, width // 2), combine_halves)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        _let(
            _let(sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
