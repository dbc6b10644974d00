"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.storage.files import TemporaryFolder
from tillhouse.storage.scratch import get_scratch_root

SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_supplied, _supplying = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers, once per SparkContext.

    Skipped when running from an archive, which ``--py-files`` has already distributed.
    """
    with _supplying:
        if spark.sparkContext in _supplied or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = TemporaryFolder(spark, get_scratch_root(spark))
        spark.sparkContext.addPyFile(
            folder.write(f"{_PACKAGE_DIR.name}-workers.zip", buffer.getvalue())
        )
        _supplied.add(spark.sparkContext)


def slice_by_bytes(values: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each covering at most ``most_bytes``.

    An oversized value is not split and gets its own slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + most_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory held by the Arrow memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, then release unused memory. Workers outlive their tasks and would retain it while idle."""
    for batch in batches:
        yield batch
        release_memory()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    *,
    sized_by: str | None = None,
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` to produce the columns of ``schema``.

    If ``sized_by`` is set, batches are first split by the byte size of that column.
    """
    arrow_schema = _prepare_arrow_map(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            slices = (
                slice_by_bytes(batch[sized_by], most_bytes)
                if sized_by
                else [slice(None)]
            )
            for row_slice in (
                iter_releasing_memory(slices) if most_bytes > SLICE_BYTES else slices
            ):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df`` to produce the columns of ``schema``. The caller must bound group size."""
    arrow_schema = _prepare_arrow_map(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def map_batched_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but pass many small, complete groups per call. ``key`` must be numeric and non-null."""
    arrow_schema = _prepare_arrow_map(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            yield pa.record_batch(list(func(groups)), schema=arrow_schema)
        release_memory()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def rows_to_columns(rows: Iterable[Sequence], num_columns: int) -> list[list]:
    """Transpose ``rows`` into ``num_columns`` columns."""
    return [list(column) for column in zip(*rows)] or [[]] * num_columns


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _prepare_arrow_map(df: DataFrame, schema: str) -> pa.Schema:
    ship_package(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
