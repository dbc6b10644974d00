"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.frames import ColumnNames, as_list

# Maps each hot key value to the number of salt buckets for its rows.
HotKeys = Mapping[object, int]

# Approximate row count at which a key is considered hot, and the sample fraction used to estimate it.
_HOT_ROWS = 20_000
_SAMPLE_FRACTION = 0.001

_ROWS_PER_SALT = 10_000
_MAX_SALTS = 10_000

_RANGE_CELLS = 4_096
_MAX_RANGES = 16


def find_hot_keys(table: DataFrame, key: str, max_keys: int = 100) -> HotKeys:
    """Sample ``table`` to find the hot values of ``key``, including null, and a salt count for each.

    Hot keys affect how a join is executed, never its result.
    """
    counts = table.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    top_keys = (
        counts.where(col("count") >= _HOT_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(max_keys)
    )
    return {
        value: min(math.ceil(count / _SAMPLE_FRACTION / _ROWS_PER_SALT), _MAX_SALTS)
        for value, count in top_keys
    }


def is_hot_key(table: DataFrame, keys: ColumnNames, max_keys: int = 1_000) -> Column:
    """Return a non-null predicate matching the keys that :func:`find_hot_keys` finds in a materialized ``table``."""
    key_hash = xxhash64(lit(0), *as_list(keys))
    hot_hashes = find_hot_keys(table.select(key_hash.alias("group")), "group", max_keys)
    return key_hash.isin(list(hot_hashes)) if hot_hashes else lit(False)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on identically named keys, where ``left`` may be heavily skewed.

    Adaptive query execution (AQE) broadcasts a side that is small enough, and otherwise splits skewed partitions
    across tasks. It does not split when a side is already partitioned by the join key, as a deduplicated dimension
    is, or when a downstream aggregate would reuse the join's partitioning. Adding the key's hash to the join condition
    leaves the result unchanged and forces a dedicated shuffle, so the split is always allowed.

    AQE also detects skew by compressed size, which underestimates partitions of duplicate rows. If ``left`` may contain
    duplicates, pass :func:`find_hot_keys` for its first key as ``hot`` to collapse and salt those rows.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be split")
    keys = as_list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} has different types on the two sides")

    def join_with_key_hash(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        right_aliases = {name: f"_right_{name}" for name in join_keys}
        key_pairs = [(col(name), col(alias)) for name, alias in right_aliases.items()]
        conditions = [
            lhs.eqNullSafe(rhs) if null_safe else lhs == rhs for lhs, rhs in key_pairs
        ]
        conditions.append(F.hash(*join_keys) == F.hash(*right_aliases.values()))
        if where is not None:
            conditions.append(where)
        return left_df.join(
            right_df.withColumnsRenamed(right_aliases), conditions, how
        ).drop(*right_aliases.values())

    if not hot:
        return join_with_key_hash(left, right, keys)
    first_key = col(keys[0])
    is_hot = first_key.isin([value for value in hot if value is not None])
    is_hot = (
        first_key.isNull() | is_hot if None in hot else first_key.isNotNull() & is_hot
    )
    num_salts = coalesce(
        *(when(first_key.eqNullSafe(value), count) for value, count in hot.items()),
        lit(1),
    )
    replicated_right = right.where(is_hot).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined_runs = join_with_key_hash(
        _salt_duplicate_runs(left.where(is_hot), num_salts),
        replicated_right,
        [*keys, "_salt"],
    )
    # An explicit partition count stops AQE from coalescing these few rows before they are exploded.
    repartitioned = joined_runs.repartition(
        min(sum(hot.values()), _MAX_SALTS), first_key, "_salt"
    )
    expanded = repartitioned.withColumn("_run", explode(sequence(lit(1), "_run"))).drop(
        "_run", "_salt"
    )
    return join_with_key_hash(left.where(~is_hot), right, keys).union(expanded)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering all values of an integer column in ``df``, so scans can skip pages.

    The ranges are split at the widest gaps, so an outlier such as an old key does not widen them to the whole table.
    ``df`` is read twice and should be materialized.
    """
    value = col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return lit(False)
    bucket = call_function(
        "div", value, lit((max_value - min_value) // _RANGE_CELLS + 1)
    )
    bucket_bounds = (
        df.where(value.isNotNull()).groupBy(bucket).agg(F.min(value), F.max(value))
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds.collect())
    gaps = sorted(
        ((before[1], after[0]) for before, after in pairwise(ranges)),
        key=lambda gap: gap[0] - gap[1],
    )
    endpoints = sorted(
        [
            min_value,
            max_value,
            *(endpoint for gap in gaps[: _MAX_RANGES - 1] for endpoint in gap),
        ]
    )
    return reduce(or_, map(value.between, endpoints[::2], endpoints[1::2]))


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: ColumnNames
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``, using null-safe comparison.

    An anti-join can only broadcast its right side. Filtering ``existing`` to the incoming keys first lets a small
    batch be checked against a large table without shuffling the table.
    """
    keys = as_list(key)
    existing_keys = skew_join(
        existing.select(*keys), incoming.select(*keys), keys, "semi", null_safe=True
    )
    return skew_join(incoming, existing_keys, keys, "anti", null_safe=True)


def _salt_duplicate_runs(df: DataFrame, num_salts: Column) -> DataFrame:
    """Collapse duplicates with map-side aggregation into one row per run, with its length (``_run``) and ``_salt``.

    The salt is a hash of the row's values and the run's start offset, so it is deterministic across file layouts
    and task retries.
    """
    num_copies = col("_copies")
    run_start = col("_run_start")
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.withColumn(
        "_run_start", explode(sequence(lit(0), num_copies - 1, lit(_ROWS_PER_SALT)))
    ).select(
        *df.columns,
        least(num_copies - run_start, lit(_ROWS_PER_SALT)).alias("_run"),
        pmod(F.hash(*df.columns, run_start), num_salts).alias("_salt"),
    )
