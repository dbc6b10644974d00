"""Exact item co-occurrence counts for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so only *narrow* baskets are fully expanded, which bounds the
pairs per input row. *Wide* baskets keep one row per item and use prefix filtering: with a minimum support of n, each
item skips its n - 1 largest wide baskets. Every frequent pair is still generated at least once, while a few very
large baskets generate no pairs. Skipped occurrences are recovered by probing at most n - 1 baskets per candidate pair.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import repartition_for_fanout, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

# Maximum number of items in a fully expanded basket. This only selects the counting strategy; no basket is excluded.
MAX_NARROW_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, split by size for co-occurrence counting.

    ``narrow`` has one row per ``basket``, with its sorted ``items``. ``wide`` has one row per ``basket`` and ``item``,
    with the basket's ``size``, and is None if no basket is wide. ``scope`` lists extra grouping columns that split
    the baskets into independent groups, all processed in the same pass.
    """

    narrow: DataFrame
    wide: DataFrame | None = None
    scope: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        basket_items: DataFrame,
        narrow_limit: int | None = MAX_NARROW_BASKET_SIZE,
        scope: tuple[str, ...] = (),
    ) -> Self:
        """Build baskets from (``basket``, ``item``) rows, which may contain duplicates.

        A ``narrow_limit`` of None skips the size check and assumes that no basket is wide.
        """
        basket_keys, wide = [*scope, "basket"], None
        if narrow_limit is not None:
            basket_items = materialize(basket_items)
            # Prefilter by row count, which is cheaper than a distinct count and rules out nearly every basket.
            wide_candidates = materialize(
                skew_join(
                    basket_items,
                    _find_oversized_baskets(narrow_limit, basket_items, basket_keys),
                    basket_keys,
                    "semi",
                ).distinct()
            )
            wide_sizes = _find_oversized_baskets(
                narrow_limit, wide_candidates, basket_keys
            )
            if not wide_sizes.isEmpty():
                wide = materialize(skew_join(wide_candidates, wide_sizes, basket_keys))
                basket_items = skew_join(basket_items, wide_sizes, basket_keys, "anti")
        narrow = basket_items.groupBy(*basket_keys).agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(materialize(narrow), wide, scope)

    def count(self) -> int:
        """Return the total number of baskets."""
        wide_count = (
            0
            if self.wide is None
            else self.wide.select(*self.scope, "basket").distinct().count()
        )
        return self.narrow.count() + wide_count

    def supports(self) -> DataFrame:
        """Return each ``item`` with its ``support``, the number of baskets that contain it."""
        basket_items = self.narrow.select(*self.scope, explode("items").alias("item"))
        if self.wide is not None:
            basket_items = union_by_name([basket_items, self.wide])
        return basket_items.groupBy(*self.scope, "item").agg(
            F.count("*").alias("support")
        )

    def with_supports(self, pairs: DataFrame) -> DataFrame:
        """Add ``support_a`` and ``support_b`` to pairs of items."""
        return self._with_both(pairs, self.supports(), "support")

    def narrow_pair_counts(self) -> DataFrame:
        """Return item pairs (``a`` < ``b``) with the number of narrow ``baskets`` that contain both items."""
        return self._counted(self._narrow_pairs())

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return item pairs (``a`` < ``b``) whose co-occurrence count, ``baskets``, is at least ``min_baskets``."""
        counts = self._counted(self._listed_pairs(min_baskets))
        if self.wide is not None:
            candidates = materialize(counts)
            partial_counts = union_by_name(
                [
                    candidates,
                    self._counted(self._skipped_pairs(candidates, min_baskets)),
                ]
            )
            counts = partial_counts.groupBy(*self.scope, "a", "b").agg(
                F.sum("baskets").alias("baskets")
            )
        return counts.where(col("baskets") >= min_baskets)

    def holders(self, pairs: DataFrame, min_baskets: int) -> DataFrame:
        """Expand the result of :meth:`frequent_pairs` to one row per pair and ``basket`` that contains it."""
        occurrences = self._listed_pairs(min_baskets)
        if self.wide is not None:
            occurrences = union_by_name(
                [occurrences, self._skipped_pairs(pairs, min_baskets)]
            )
        return skew_join(occurrences, pairs, [*self.scope, "a", "b"])

    def _narrow_pairs(self) -> DataFrame:
        exploded = self.narrow.select("*", posexplode("items").alias("position", "a"))
        following_items = F.slice("items", col("position") + 2, F.size("items"))
        return exploded.select(
            *self.scope, "basket", "a", explode(following_items).alias("b")
        )

    def _skipped(self, min_baskets: int) -> DataFrame:
        """Return each item's rows for its ``min_baskets`` - 1 largest wide baskets, with the sort key ``turn``."""
        # Spark also applies the rank limit before the shuffle, so a very common item does not skew the window.
        rank = row_number().over(
            Window.partitionBy(*self.scope, "item").orderBy("turn")
        )
        with_sort_key = self.wide.withColumn("turn", struct(-col("size"), "basket"))
        return with_sort_key.withColumn("place", rank).where(col("place") < min_baskets)

    def _listed_pairs(self, min_baskets: int) -> DataFrame:
        """Generate candidate pairs (``a`` < ``b``), once per shared ``basket`` that neither item skips."""
        if self.wide is None:
            return self._narrow_pairs()
        basket_keys = [*self.scope, "basket"]
        remaining = self.wide.join(
            self._skipped(min_baskets), [*basket_keys, "item"], "anti"
        )
        left, right = (remaining.withColumnRenamed("item", side) for side in "ab")
        wide_pairs = join_in_blocks(left, right, basket_keys).where(col("a") < col("b"))
        return union_by_name([self._narrow_pairs(), wide_pairs.drop("size")])

    def _skipped_pairs(self, pairs: DataFrame, min_baskets: int) -> DataFrame:
        """Return the given pairs once per shared ``basket`` that at least one of the two items skips.

        All items skip baskets in the same order, so the item with the later cutoff has skipped every such basket.
        """
        item_keys = [*self.scope, "item"]
        skipped = self._skipped(min_baskets)
        cutoffs = skipped.groupBy(*item_keys).agg(F.max("turn").alias("reach"))
        earlier_item, later_item = _order_pair_by("reach")
        pair_cutoffs = self._with_both(
            pairs.select(*self.scope, "a", "b"), cutoffs, "reach"
        )
        probes = skew_join(
            pair_cutoffs.withColumn("item", later_item),
            skipped.select(*item_keys, "basket"),
            item_keys,
        )
        matches = skew_join(
            probes.withColumn("item", earlier_item),
            self.wide,
            [*item_keys, "basket"],
            "semi",
        )
        return matches.select(*self.scope, "basket", "a", "b")

    def _counted(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*self.scope, "a", "b").agg(F.count("*").alias("baskets"))

    def _with_both(
        self, pairs: DataFrame, item_metrics: DataFrame, column: str
    ) -> DataFrame:
        for side in "ab":
            renamed = item_metrics.withColumnsRenamed(
                {"item": side, column: f"{column}_{side}"}
            )
            pairs = skew_join(pairs, renamed, [*self.scope, side])
        return pairs


def frequent_sets(
    baskets: Baskets,
    min_baskets: int,
    max_size: int,
    narrow_limit: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` sorted ``items`` whose support, ``baskets``, is at least ``min_baskets``.

    Uses level-wise pattern growth. Each frequent pair extends the prefix with its less frequent item; the frequent
    pairs in that prefix's conditional database give the itemsets of the next size. Choosing the less frequent item
    prevents a popular item from producing a conditional database that spans the whole catalogue.
    """
    levels = []
    for size in range(2, max_size + 1):
        prefix, is_last = baskets.scope, size == max_size
        pairs = baskets.frequent_pairs(min_baskets)
        if not is_last:
            pairs = materialize(baskets.with_supports(pairs))
        levels.append(
            pairs.select(sort_array(array(*prefix, "a", "b")).alias("items"), "baskets")
        )
        if is_last:
            break
        prefix_col, (less_frequent, more_frequent) = f"prefix_{size}", _order_pair_by(
            "support"
        )
        conditional_items = baskets.holders(pairs, min_baskets).select(
            *prefix,
            less_frequent.alias(prefix_col),
            "basket",
            more_frequent.alias("item"),
        )
        # Baskets only shrink between levels, so the size check can be skipped once none is wide.
        baskets = Baskets.of(
            conditional_items,
            None if baskets.wide is None else narrow_limit,
            (*prefix, prefix_col),
        )
    return union_by_name(levels)


def join_in_blocks(
    left: DataFrame, right: DataFrame, basket_keys: list[str]
) -> DataFrame:
    """Join rows of the same wide basket. Both sides must include the basket's ``size``.

    The right side of each basket is hashed into small blocks and the left side is replicated to every block, so
    parallelism scales with the size of the basket.
    """
    num_blocks = ceil(col("size") / MAX_NARROW_BASKET_SIZE)
    replicated_left = left.withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    blocked_right = right.withColumn(
        "_block", pmod(xxhash64(*right.columns), num_blocks)
    ).drop("size")
    return (
        repartition_for_fanout(replicated_left, *basket_keys, "_block")
        .join(blocked_right, [*basket_keys, "_block"])
        .drop("_block")
    )


def _find_oversized_baskets(
    limit: int, basket_items: DataFrame, basket_keys: list[str]
) -> DataFrame:
    """Return the baskets whose row count, ``size``, exceeds ``limit``."""
    return (
        basket_items.groupBy(*basket_keys)
        .agg(F.count("*").alias("size"))
        .where(col("size") > limit)
    )


def _order_pair_by(metric: str) -> tuple[Column, Column]:
    """Return the two items of a pair in ascending order of ``<metric>_a`` and ``<metric>_b``."""
    a = col("a")
    b = col("b")
    in_order = col(f"{metric}_a") <= col(f"{metric}_b")
    return when(in_order, a).otherwise(b), when(in_order, b).otherwise(a)
