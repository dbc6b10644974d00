"""Exact distinct counts for every cell of a cube."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, lit, when

from tillhouse.operators.frames import repartition_by_workload


def cube_distinct(
    rows: DataFrame, dimensions: Sequence[str], column: str, name: str
) -> DataFrame:
    """Rows whose ``name`` adds up, per ``grouping_level`` and cell, to the distinct non-null values of ``column``.

    ``grouping_level`` is what ``grouping_id`` gives. ``cube().agg(count_distinct(...))`` would shuffle every row once
    per level. Here the cells of each value are brought together once. A value with a single cell, as most orders
    are, is simply counted there and the counts rolled up; the others are spread over the levels and deduplicated
    where they already lie, with no further shuffle. A hot value has at most one row per cell.

    ``rows`` is counted first, so that a task gets no more values than it can hold at every level.
    """
    cells = rows.dropna(subset=column).select(column, *dimensions).distinct()
    cells = repartition_by_workload(cells, rows.count() * 2 ** len(dimensions), column)
    counted = cells.withColumn("_cells", count("*").over(Window.partitionBy(column)))
    cell = ["grouping_level", *dimensions]

    single = (
        counted.where(col("_cells") == 1)
        .groupBy(*dimensions)
        .agg(count("*").alias(name))
    )
    several = (
        _expand_grouping_levels(counted.where(col("_cells") > 1), dimensions)
        .select(column, *cell)
        .distinct()
    )
    return _expand_grouping_levels(single, dimensions).unionByName(
        several.groupBy(*cell).agg(count("*").alias(name))
    )


def _expand_grouping_levels(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each row once per level, with the dimensions left out set to null. Unlike ``cube``, it keeps the partitioning."""
    levels = explode(lit(list(range(2 ** len(dimensions)))).cast("array<long>"))
    kept = {
        dimension: when(col("grouping_level").bitwiseAND(1 << bit) == 0, col(dimension))
        for bit, dimension in enumerate(reversed(dimensions))
    }
    return rows.withColumn("grouping_level", levels).withColumns(kept)
