"""Allow or block pages based only on their URL, using built-in DataFrame functions.

Manually maintained rules take precedence. All other URLs are classified by boosted trees using lexical features and
the block rate of labelled URLs with the same host suffix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.urls import extract_host, extract_path, extract_query
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize, release

# Number of trailing DNS labels in each kind of host suffix.
_SUFFIX_LABELS = {"top_level": 1, "domain": 2}
# Rarer suffixes get no statistics, because a rate over so few URLs would leak their training labels to the trees.
_MIN_SUFFIX_URLS = 10


class UrlRule(NamedTuple):
    """A verdict for a lowercase ``host`` and its subdomains, applied to all paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the labelled URL count (``urls``) and block ``rate`` for each host ``suffix``."""

    trees: BoostedTrees
    suffixes: DataFrame


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return numeric lexical features for a non-null URL."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def compute_match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": compute_match_ratio(url, "[0-9]"),
        "host_digit_ratio": compute_match_ratio(host, "[0-9]"),
        "host_vowel_ratio": compute_match_ratio(host, "[aeiou]"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(extract_query(url), "[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def fit_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 50_000,
    num_trees: int = 40,
    depth: int = 4,
) -> UrlModel:
    """Fit a model on ``url`` and ``blocked``, using all rows for suffix statistics and up to ``max_examples`` for trees.

    Rows with nulls are ignored, URLs are deduplicated, and conflicting labels resolve to blocked. With no training
    examples, the model allows everything.
    """
    valid_labels = labelled.select(
        "url", col("blocked").cast("boolean").cast("int")
    ).dropna()
    examples = materialize(
        valid_labels.groupBy("url").agg(F.max("blocked").alias("blocked"))
    )
    host_suffixes = array_distinct(
        array(*(_suffix(num_labels) for num_labels in _SUFFIX_LABELS.values()))
    )
    by_suffix = (
        _with_parts(examples)
        .select(explode(host_suffixes).alias("suffix"), "blocked")
        .groupBy("suffix")
    )
    all_stats = by_suffix.agg(count("*").alias("urls"), avg("blocked").alias("rate"))
    suffix_stats = materialize(all_stats.where(col("urls") >= _MIN_SUFFIX_URLS))

    sampled_urls = _with_parts(bounded_sample(examples, "url", max_examples))
    train_df = _with_features(sampled_urls, suffix_stats).drop("url", "host", "path")
    feature_names = [name for name in train_df.columns if name != "blocked"]
    matrix = np.array(
        sorted(train_df.select("blocked", *feature_names).collect()), float
    ).reshape(-1, 1 + len(feature_names))
    release(examples)
    return UrlModel(
        BoostedTrees.fit(
            matrix[:, 1:], matrix[:, 0], feature_names, trees=num_trees, depth=depth
        ),
        suffix_stats,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict`` and the model ``score`` per row.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the page
    is blocked when its score is at least ``threshold``. A URL that is null or lacks ``://`` has an empty host and path
    and is scored normally, as are very long URLs, duplicate rows and rows with a null id.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
    features = _with_features(
        _with_parts(pages.select("page_id", "url")), model.suffixes
    )
    scored = features.select(
        "page_id", host, path, model.trees.probability().alias("score")
    )
    verdict = coalesce(
        best_match["verdict"],
        when(col("score") >= threshold, "block").otherwise("allow"),
    )
    return scored.select(
        "page_id",
        host,
        path,
        best_match["rule"].alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def _with_parts(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    return df.withColumns(
        {"url": url, "host": extract_host(url), "path": extract_path(url)}
    )


def _with_features(df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    for name, num_labels in _SUFFIX_LABELS.items():
        renamed_stats = suffix_stats.withColumnsRenamed(
            {"urls": f"{name}_urls", "rate": f"{name}_rate"}
        )
        df = skew_join(
            df.withColumn("suffix", _suffix(num_labels)),
            renamed_stats,
            "suffix",
            "left",
        ).drop("suffix")
        df = df.fillna({f"{name}_urls": 0, f"{name}_rate": -1.0})
    return df.withColumns(lexical_features(col("url"), col("host"), col("path")))


def _suffix(num_labels: int) -> Column:
    return substring_index(regexp_replace("host", ":[0-9]*$", ""), ".", -num_labels)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )
