"""Compare the two sides of an arbitrarily large group in bounded-size tiles, without materializing pairs."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.tasks import map_groups

_MIN_BLOCK_FRACTION = 1 / 8
_TARGET_BLOCK_COUNT = 16


def compute_block_count(size: Column, max_block_size: int) -> Column:
    """Return the number of blocks for a side with ``size`` members, at most about ``max_block_size`` per block.

    Small blocks increase parallelism, but each member is replicated once per block of the other side.
    Blocks therefore start small and grow to the limit once there are enough tiles.
    """
    preferred_count = least(
        ceil(size / (max_block_size * _MIN_BLOCK_FRACTION)), lit(_TARGET_BLOCK_COUNT)
    )
    return greatest(ceil(size / max_block_size), preferred_count)


def replicate_to_tiles(
    members: DataFrame,
    key: str,
    is_row: Column,
    num_row_blocks: Column,
    num_col_blocks: Column,
) -> DataFrame:
    """Replicate each member to every ``tile`` it belongs to, flagged ``as_row``, ``as_column`` or both.

    Every member is on the column side, and those matching ``is_row`` are also on the row side. Each side is
    hash-partitioned into blocks by ``key``, so every row-column pair in a group falls in exactly one tile.
    """
    row_block = col("_row_block")
    col_block = col("_column_block")
    as_row = when(is_row, pmod(xxhash64(key), num_row_blocks)).eqNullSafe(row_block)
    own_col_block = pmod(xxhash64(key), num_col_blocks)
    target_col_blocks = when(as_row, sequence(lit(0), num_col_blocks - 1)).otherwise(
        array(own_col_block)
    )
    return (
        members.withColumn("_row_block", explode(sequence(lit(0), num_row_blocks - 1)))
        .withColumn("_column_block", explode(target_col_blocks))
        .withColumns(
            {
                "tile": row_block * num_col_blocks + col_block,
                "as_row": as_row,
                "as_column": own_col_block == col_block,
            }
        )
        .drop("_row_block", "_column_block")
    )


def map_tiles(
    tiles: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile to produce the columns of ``schema``.

    A group's tiles are assigned to partitions round-robin, starting from the hash of its keys.
    """
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = tiles.withColumn(
        "_task",
        pmod(F.hash(*group_keys) + col("tile").cast("long"), lit(num_partitions)).cast(
            "int"
        ),
    )
    return map_groups(
        assigned.repartitionById(num_partitions, "_task"),
        ["_task", *group_keys, "tile"],
        func,
        schema,
    )
