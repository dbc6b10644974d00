"""DataFrame helpers for unions, repartitioning and row replication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

ColumnNames = str | Sequence[str]

# Maximum number of copies that one row is exploded into within a single task.
_COPIES_PER_ROW = 10_000

# A hash table or sort of this many narrow rows takes about 100 MB.
_ROWS_PER_TASK = 1_000_000


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Merge single-row aggregates with different columns into one row without a join."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def explode_both_directions(start: str, end: str) -> Column:
    """Explode an undirected edge (``a``, ``b``) into two (``start``, ``end``) rows, one per direction."""
    directions = [
        struct(col(src).alias(start), col(dst).alias(end)) for src, dst in ("ab", "ba")
    ]
    return inline(array(*directions))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame before a fan-out, as adaptive execution would coalesce it into one task.

    Uses the session's shuffle partition count, because an autoscaling cluster may currently have few cores.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_workload(
    df: DataFrame, estimated_rows: int, *keys: str, per_task: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``estimated_rows`` rows, and at least one per core.

    Adaptive execution sizes partitions by compressed bytes, a poor estimate for narrow rows or rows about to fan out.
    """
    num_partitions = -(-estimated_rows // (per_task or _ROWS_PER_TASK))
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def replicate_rows(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Replicate each row ``count`` times (at least once), numbering the copies from 1 in column ``name``.

    Large counts are split across multiple tasks.
    """
    num_copies = greatest(count, lit(1))
    start = col("_start")
    chunks = df.withColumn(
        "_start", explode(sequence(lit(1), num_copies, lit(_COPIES_PER_ROW)))
    ).hint("rebalance")
    copy_numbers = sequence(start, least(num_copies, start + (_COPIES_PER_ROW - 1)))
    return chunks.withColumn(name, explode(copy_numbers)).drop("_start")
