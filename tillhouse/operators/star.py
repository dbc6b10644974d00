"""Join a fact table to its dimensions and aggregate by their attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.operators.joins import HotKeys, skew_join


def with_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], hot: HotKeys | None = None
) -> DataFrame:
    """Left-join ``fact`` to each dimension in ``dimensions``, a mapping of join key to dimension table.

    Dimensions must have one row per key. A join key may be a column added by an earlier dimension. Columns that the
    fact already has, such as ``source_system``, keep the fact's value. List the largest dimension first: its join is
    salted for the ``hot`` keys.
    """
    for index, (join_key, dimension) in enumerate(dimensions.items()):
        attributes = [name for name in dimension.columns if name not in fact.columns]
        fact = skew_join(
            fact,
            dimension.select(join_key, *attributes),
            join_key,
            "left",
            hot=None if index else hot,
        )
    return fact


def aggregate_by_dimensions(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    measures: Mapping[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``measures`` grouped by the ``by`` attributes. Each fact row is counted exactly once."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return with_dimensions(fact, dimensions, hot).groupBy(*by).agg(*aggregates)
