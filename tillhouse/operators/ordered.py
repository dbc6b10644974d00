"""Ranks and running aggregates over groups of any size.

A window function sorts each group in a single task, which fails for a whole table or a hot key. Here the rows are
first range-partitioned into similarly sized partitions. Windows then run within each partition, and for a group that
spans partitions the result is combined with its aggregate from the preceding ones.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import is_hot_key
from tillhouse.storage.scratch import materialize

SLICE = "_slice"

Order = Sequence[Column | str]

# For each kind of running aggregate: the aggregate function, and how to combine two partial results.
_AGGREGATES = {
    "sum": (
        F.sum,
        lambda local, preceding: zero_if_null(local) + zero_if_null(preceding),
    ),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def sliced(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``df`` and add the shuffle partition id, which is non-decreasing along ``order``.

    Range boundaries are resampled on every evaluation, so the result is materialized to keep the ids stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
    )


class SortedRows:
    """A globally sorted, materialized DataFrame that supports fetching a few rows by position."""

    def __init__(self, df: DataFrame, order: Order):
        # Generated ids are consecutive within a partition, so per-partition counts map a position to its id.
        id_columns = {
            SLICE: spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
        self._rows = materialize(df.orderBy(*order).withColumns(id_columns))
        partition_stats = sorted(
            self._rows.groupBy(SLICE).agg(F.min("_serial"), count("*")).collect()
        )
        self._first_serials = [first_serial for _, first_serial, _ in partition_stats]
        self._starts = [0, *accumulate(size for _, _, size in partition_stats)]
        self.count = self._starts[-1]

    def at(self, positions: Sequence[int]) -> list[Row]:
        """Return the rows at the given zero-based positions, in ascending order of position."""
        selected = self._rows.where(
            col("_serial").isin([self._serial(position) for position in positions])
        )
        return sorted(selected.collect(), key=lambda row: row["_serial"])

    def _serial(self, position: int) -> int:
        partition_index = bisect_right(self._starts, position) - 1
        return (
            self._first_serials[partition_index]
            + position
            - self._starts[partition_index]
        )


def with_preceding(
    df: DataFrame,
    kind: Literal["sum", "max", "min"],
    values: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    order: Order,
) -> DataFrame:
    """Add a column for each of ``values``: its sum, max or min over the preceding rows of the same ``by`` group.

    With no preceding value, sum is 0 and max and min are null. Null keys form their own group. Rows that tie on
    ``order`` land in the same partition, so it should end with a tiebreaker column.
    """
    aggregate, combine = _AGGREGATES[kind]
    # Without ``by``, a constant column makes the whole table one group.
    partitioned = sliced(df.withColumn("_all", lit(0)), [*by, *order])
    group_key = struct(*(by or ["_all"]))

    partial_aggregates = partitioned.groupBy(
        group_key.alias("_group"), col(SLICE).alias("_into")
    ).agg(*(aggregate(value).alias(name) for name, value in values.items()))
    preceding_partitions = _before(Window.partitionBy("_group").orderBy("_into"))
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    carryover = partial_aggregates.select(
        "_group",
        "_into",
        count("*").over(preceding_partitions).alias("_earlier_slices"),
        *(
            aggregate(name).over(preceding_partitions).alias(f"_carried_{name}")
            for name in values
        ),
    ).where(col("_earlier_slices") > 0)

    preceding_rows = _before(Window.partitionBy(*by, SLICE).orderBy(*order))
    return (
        partitioned.withColumns(
            {
                name: aggregate(value).over(preceding_rows)
                for name, value in values.items()
            }
        )
        .join(
            broadcast(carryover),
            (col(SLICE) == col("_into")) & (group_key == col("_group")),
            "left",
        )
        .select(
            *df.columns,
            *(
                combine(col(name), col(f"_carried_{name}")).alias(name)
                for name in values
            ),
        )
    )


def with_rank(
    df: DataFrame, name: str, *, by: Sequence[str] = (), order: Order
) -> DataFrame:
    """Add column ``name`` with each row's one-based position in its ``by`` group, equivalent to ``row_number``."""
    return with_preceding(df, "sum", {name: lit(1)}, by=by, order=order).withColumn(
        name, col(name) + 1
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
) -> DataFrame:
    """Left-join each row to the latest event in its group at or before the row's time.

    ``row_order`` and ``event_order`` each name a time column and an id column; ties on event time go to the highest
    id. Null keys and times never match. Both sides are unioned into one timeline rather than joined pairwise, so the
    cost stays proportional to the input however many rows and events a group has. Only hot keys are
    range-partitioned; all others are shuffled once.
    """
    value_columns = [name for name in events.columns if name not in (*by, *event_order)]

    def to_timeline(
        side: DataFrame, order: tuple[str, str], side_rank: int
    ) -> DataFrame:
        other_columns = (
            name for name in side.columns if name in by or name not in order
        )
        time_col, id_col = map(col, order)
        return side.select(
            *other_columns,
            time_col.alias("_time"),
            lit(side_rank).alias("_turn"),
            id_col.alias("_id"),
        )

    def restore_columns(side: DataFrame, order: tuple[str, str]) -> dict[str, Column]:
        aliases = zip(order, ("_time", "_id"), strict=True)
        return {
            name: col(alias).cast(side.schema[name].dataType).alias(name)
            for name, alias in aliases
        }

    valid_events = events.dropna(subset=[*by, event_order[0]])
    timeline = materialize(
        union_by_name(
            [to_timeline(valid_events, event_order, 0), to_timeline(df, row_order, 1)]
        )
    )
    event = when(
        col("_turn") == 0,
        struct(*restore_columns(events, event_order).values(), *value_columns),
    )
    is_hot = is_hot_key(timeline, by)
    order = ["_time", "_turn", "_id"]
    latest_event = F.max(event).over(_before(Window.partitionBy(*by).orderBy(*order)))
    hot_filled = with_preceding(
        timeline.where(is_hot), "max", {"_latest": event}, by=by, order=order
    )
    filled = (
        timeline.where(~is_hot).withColumn("_latest", latest_event).union(hot_filled)
    )
    return (
        filled.where(col("_turn") == 1)
        .withColumns(restore_columns(df, row_order))
        .select(*df.columns, "_latest.*")
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
