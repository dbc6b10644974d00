"""Deduplicate to one row per key. Each task deduplicates its own rows first, which reduces the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from tillhouse.functions.dates import wall_clock
from tillhouse.operators.frames import ColumnNames, as_list
from tillhouse.storage.scratch import materialize


def newest(df: DataFrame, key: ColumnNames, version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Rows that tie on it must be exact duplicates.

    Spark turns the filter on the row number into a per-group limit on both sides of the shuffle. When most keys
    have a single row, that is about twice as fast as an aggregate.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(desc(version))
    )
    return df.withColumn("_age", row_number).where(col("_age") == 1).drop("_age")


def filter_latest_versions(
    candidates: DataFrame, table: DataFrame, key: str, loaded_at: str
) -> DataFrame:
    """Deduplicate ``candidates``, a subset of ``table``, and keep the rows that are the latest for their key in it.

    This is equivalent to filtering the result of :func:`newest`, but allows predicate pushdown. The search for newer
    versions reads only two columns of the table, within the candidates' key range and after their earliest load time.
    """
    candidates = materialize(newest(candidates, key, loaded_at))
    min_key, max_key, min_loaded_at = candidates.agg(
        F.min(key), F.max(key), F.min(loaded_at)
    ).first()
    if min_loaded_at is None:
        return candidates
    later_rows = table.where(
        col(key).between(min_key, max_key)
        & (col(loaded_at) > wall_clock(min_loaded_at))
    )
    latest = later_rows.groupBy(col(key).alias("_key")).agg(
        F.max(loaded_at).alias("_latest")
    )
    return candidates.join(
        latest, (col(key) == col("_key")) & (col(loaded_at) < col("_latest")), "anti"
    )


def last_row_per_key(
    df: DataFrame, key: ColumnNames, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the key, ``order`` and ``values`` columns of each key's last row, sorted by ``order`` with nulls first.

    This uses an aggregate, so it also works on streaming DataFrames.
    """
    keys = as_list(key)
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order, *values)).alias("last"))
        .select(*keys, "last.*")
    )
