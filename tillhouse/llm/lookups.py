"""Helpers for joining documents with lookup tables while avoiding a shuffle of the document text where possible."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, shiftright

from tillhouse.operators.joins import skew_join

_BROADCAST_ROWS = 2_000_000
_MAX_BLOOM_FILTER_CELLS = 1 << 21


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a 'semi' or 'anti' join on the numeric ``keys``, which should already be materialized.

    The keys are broadcast up to a row count threshold. Above it, a shuffle join gives the same result.
    """
    return skew_join(
        df,
        broadcast(keys) if keys.count() <= _BROADCAST_ROWS else keys,
        keys.columns,
        how,
    )


def build_bloom_filter(df: DataFrame, name: str) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Bloom filter predicate for use in tasks, over the 64-bit hash column ``name`` of a materialized ``df``.

    The bitset has a bounded size and gives a few false positives but no false negatives. It reduces the data that an
    exact join has to shuffle, but does not replace the join.
    """
    bitset = np.zeros(
        min(1 << df.count().bit_length(), _MAX_BLOOM_FILTER_CELLS), np.int64
    )
    cell_index = shiftright(name, 6).bitwiseAND(len(bitset) - 1).alias("cell")
    cells = (
        df.groupBy(cell_index)
        .agg(expr(f"bit_or(shiftleft(1L, int({name} & 63)))").alias("bits"))
        .toArrow()
    )
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return (
        lambda hashes: (bitset[(hashes >> 6) & (len(bitset) - 1)] >> (hashes & 63)) & 1
        == 1
    )
