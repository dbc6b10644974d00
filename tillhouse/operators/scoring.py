"""Quantile scores over a whole table, equivalent to ``ntile`` without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from tillhouse.operators.ordered import SortedRows


@dataclass(frozen=True)
class Measure:
    """A numeric or date column to score by, and the sort direction that puts its best values first."""

    column: str
    order: Literal["asc", "desc"] = "desc"

    def __post_init__(self):
        if self.order not in ("asc", "desc"):
            raise ValueError(f"order must be 'asc' or 'desc', not {self.order!r}")


def with_scores(
    df: DataFrame,
    key: str,
    scores: Mapping[str, Measure],
    num_buckets: int = 5,
    best_high: bool = False,
) -> DataFrame:
    """Add one column per entry of ``scores``: the row's bucket when the table is sorted by that measure.

    Bucket sizes differ by at most one, larger buckets first. Ties are broken by the unique ``key`` ascending, and
    nulls sort last. The first bucket scores 1, or ``num_buckets`` with ``best_high``.

    Only the bucket boundary rows are collected; every row is scored by comparing against them, which avoids a join.
    ``df`` is read more than once, so pass a materialized table.
    """
    if num_buckets < 1:
        raise ValueError("buckets must be at least 1")
    boundaries = _find_bucket_boundaries(df, key, list(scores.values()), num_buckets)
    score_columns = {}
    for index, (name, measure) in enumerate(scores.items()):
        boundary_conditions = [
            _sorts_at_or_after(
                measure, boundary[f"value_{index}"], key, boundary["key"]
            )
            for boundary in boundaries
            if boundary["measure"] == index
        ]
        bucket_index = _count_leading_true(
            boundary_conditions, 0, len(boundary_conditions)
        ).cast("long")
        score_columns[name] = (
            num_buckets - bucket_index if best_high else 1 + bucket_index
        )
    return df.withColumns(score_columns)


def _count_leading_true(conditions: Sequence[Column], low: int, high: int) -> Column:
    """Count the true conditions by binary search between ``low`` and ``high``. True conditions must come first."""
    if low == high:
        return lit(low)
    middle = (low + high) // 2
    upper = _count_leading_true(conditions, middle + 1, high)
    lower = _count_leading_true(conditions, low, middle)
    return when(conditions[middle], upper).otherwise(lower)


def _find_bucket_boundaries(
    df: DataFrame, key: str, measures: Sequence[Measure], num_buckets: int
) -> list[Row]:
    """Return the first row of each bucket after the first, in order per measure, using one distributed sort."""
    sort_columns = [col("measure")]
    value_columns = []
    for index, measure in enumerate(measures):
        name = f"value_{index}"
        value_columns.append(
            when(col("measure") == index, col(measure.column)).alias(name)
        )
        sort_columns.append(
            asc_nulls_last(name) if measure.order == "asc" else desc_nulls_last(name)
        )
    sort_columns.append(asc_nulls_last("key"))

    exploded = df.withColumn("measure", explode(lit(list(range(len(measures))))))
    sorted_rows = SortedRows(
        exploded.select("measure", *value_columns, col(key).alias("key")), sort_columns
    )
    row_count = sorted_rows.count // len(measures)
    offsets = _bucket_offsets(row_count, num_buckets)
    return sorted_rows.at(
        [
            index * row_count + offset
            for index in range(len(measures))
            for offset in offsets
        ]
    )


def _bucket_offsets(row_count: int, num_buckets: int) -> list[int]:
    """Return the starting row offset of each non-empty bucket after the first."""
    base_size, remainder = divmod(row_count, num_buckets)
    return [
        bucket * base_size + min(bucket, remainder)
        for bucket in range(1, min(num_buckets, row_count))
    ]


def _sorts_at_or_after(
    measure: Measure, value: object, key: str, key_value: object
) -> Column:
    """Return whether a row sorts at or after the row with the given value and key. The result is never null."""

    def sorts_after(column: Column, bound: object, order: str) -> Column:
        if bound is None:
            return lit(False)
        return column.isNull() | (
            column > lit(bound) if order == "asc" else column < lit(bound)
        )

    measure_col = col(measure.column)
    key_col = col(key)
    key_at_or_after = key_col.eqNullSafe(lit(key_value)) | sorts_after(
        key_col, key_value, "asc"
    )
    return sorts_after(measure_col, value, measure.order) | (
        measure_col.eqNullSafe(lit(value)) & key_at_or_after
    )
