"""Readers for raw tables stored in a Parquet directory or in a warehouse's raw layer.

Loads are append-only. A later load may resend an ID, and a load may contain duplicates, but rows with the same ID
and ``ingestion_date`` are identical.
"""

import copy
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from contextvars import copy_context
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.defaults import RAW_SCHEMA
from tillhouse.functions.dates import wall_clock
from tillhouse.operators.versions import newest
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import LOADED_AT, InputTable
from tillhouse.storage.catalog import get_name_lock, parquet_relation
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

_BYTES_PER_BATCH = 64 << 30


class RawSource(ABC):
    """Base class for reading a set of raw tables."""

    loaded_before: datetime | None = None
    _stored_current: dict[tuple[InputTable, datetime | None], DataFrame] | None = None

    @abstractmethod
    def _scan(self, table: InputTable) -> DataFrame:
        """Read all rows of a table using its declared schema."""

    @abstractmethod
    def _relation(self, table: InputTable) -> str:
        """Return a SQL relation equivalent to :meth:`_scan`, for use in a FROM clause."""

    def before(self, cutoff: datetime | None) -> Self:
        """Return a copy of this source limited to rows loaded before ``cutoff``. None removes the limit."""
        filtered_source = copy.copy(self)
        filtered_source.loaded_before = cutoff
        return filtered_source

    def for_many_reports(self) -> Self:
        """Return a copy of this source that materializes each table's :meth:`current` rows on first use.

        Deduplication is the largest shuffle in most reports, so multiple reports should share its result. The
        cached rows belong to the scratch scope of this call, so they outlive the scope of the first report to use them.
        """
        cached_source = copy.copy(self)
        cached_source._stored_current, cached_source._context = {}, copy_context()
        return cached_source

    def read(self, table: InputTable) -> DataFrame:
        """Read all rows, including duplicates and superseded versions."""
        return filter_by_load_time(self._scan(table), None, self.loaded_before)

    def current(self, table: InputTable) -> DataFrame:
        """Return the table deduplicated to the latest row per ID."""
        if self._stored_current is None:
            return self._newest(table)
        if (table, self.loaded_before) not in self._stored_current:
            self._stored_current[table, self.loaded_before] = self._context.copy().run(
                materialize, self._newest(table)
            )
        return self._stored_current[table, self.loaded_before]

    def select_sql(self, table: InputTable, columns: str) -> str:
        """Build a SELECT over the rows of :meth:`read`, for views that must also reflect later loads."""
        query = f"SELECT {columns} FROM {self._relation(table)}"
        if self.loaded_before is None:
            return query
        return f"{query} WHERE {LOADED_AT} < TIMESTAMP_NTZ '{self.loaded_before.isoformat()}'"

    def name_held(self, table: InputTable) -> AbstractContextManager:
        """Return a context manager that stops other threads from redefining the name used in :meth:`select_sql`."""
        return nullcontext()

    def _newest(self, table: InputTable) -> DataFrame:
        return newest(self.read(table), table.key, LOADED_AT)


class FolderSource(RawSource):
    """A source directory that stores each table as a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        # Views outlive this session and its working directory, so they need a fully qualified path.
        self.folder = Folder(spark, str(folder)).location

    def delivery(self, table: InputTable) -> DataFrame:
        """Read rows for ingestion into the raw layer, allowing ``ingestion_date`` to be missing."""
        return self._scan(table, optional=(LOADED_AT,))

    def stream(
        self,
        table: InputTable,
        files_per_batch: int | None = None,
        whole_loads: bool = False,
    ) -> DataFrame:
        """Read the table as a stream that processes files in arrival order.

        Micro-batches are limited to ``files_per_batch`` files if set, and by size otherwise. ``whole_loads`` removes
        the size limit and reads all pending files at once, since that limit could split a load across batches.
        """
        self._check(table)
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif not whole_loads:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # File streams require a directory unless the path is a glob pattern, so use one that matches only this table.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")

    def _location(self, table: InputTable) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _check(self, table: InputTable, optional: tuple[str, ...] = ()) -> None:
        table.check(self.spark.read.parquet(self._location(table)).schema, optional)

    def _scan(self, table: InputTable, optional: tuple[str, ...] = ()) -> DataFrame:
        self._check(table, optional)
        return self.spark.read.schema(table.schema).parquet(self._location(table))

    def _relation(self, table: InputTable) -> str:
        self._check(table)
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        return f"(SELECT {', '.join(cast_exprs)} FROM {parquet_relation(self._location(table))})"


class RawLayerSource(RawSource):
    """A source backed by the typed tables that the load jobs maintain in a warehouse's raw schema."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def name_held(self, table: InputTable) -> AbstractContextManager:
        """Return the lock for the table's catalog name, which is shared by all warehouses in a session."""
        return get_name_lock(self.warehouse.table(table.name, RAW_SCHEMA).name)

    def _scan(self, table: InputTable) -> DataFrame:
        return self.warehouse.table(table.name, RAW_SCHEMA).read()

    def _relation(self, table: InputTable) -> str:
        warehouse_table = self.warehouse.table(table.name, RAW_SCHEMA)
        warehouse_table.register()
        return warehouse_table.name


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows loaded from ``start`` (inclusive) to ``end`` (exclusive). None leaves that side unbounded."""
    if start is not None:
        df = df.where(col(LOADED_AT) >= wall_clock(start))
    return df if end is None else df.where(col(LOADED_AT) < wall_clock(end))


Source = str | RawSource


def open_source(spark: SparkSession, source: Source) -> RawSource:
    """Wrap a path in a :class:`FolderSource`, or return an existing source unchanged."""
    return source if isinstance(source, RawSource) else FolderSource(spark, source)


def read_current_rows(
    spark: SparkSession, source: Source, *tables: InputTable
) -> list[DataFrame]:
    """Read the :meth:`RawSource.current` rows of several tables concurrently."""
    return run_concurrently(spark, open_source(spark, source).current, tables)
