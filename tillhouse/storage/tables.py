"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated or overwritten while it is being read. Each write therefore goes to a new folder and
then commits a small version record listing the folders that make up the table. A partial write is never committed,
so readers never see it. Writes never delete files, so a DataFrame remains a snapshot of the version it was read from.
A table supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import HotKeys, skew_join
from tillhouse.session import run_concurrently
from tillhouse.storage.catalog import parquet_relation, publish_view
from tillhouse.storage.files import Folder, UniqueFolder

VERSIONS_FOLDER = "_versions"
_PARTITION_COLUMN = "part"

# Partitions with more folders than this are compacted between batches.
_FOLDERS_PER_PARTITION = 24


class MissingTableError(LookupError):
    """Raised when a table is read before its first write."""


class Batch(NamedTuple):
    """A writer name and sequential batch ID, used to make table writes idempotent."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. Version 0 is the table before its first write.

    ``amendment`` describes the pending updates from :meth:`Table.amend`: their ``folder``, join ``key`` and updated
    ``columns``, and the ``hot`` key values.
    """

    number: int = 0
    columns: str = ""
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    amendment: dict | None = None


def _parse_partition(folder: str) -> str:
    return folder.partition(f"/{_PARTITION_COLUMN}=")[2]


def _matches_partitions(folder: str, partitions: Collection[str] | None) -> bool:
    """Return whether ``partitions`` contains the folder's partition value or name. None matches every folder."""
    return (
        partitions is None
        or _parse_partition(folder) in partitions
        or folder in partitions
    )


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("v").partition("-")[0])


class Table:
    """A versioned Parquet table, registered in the catalog as ``name``.

    ``partition_by`` is a low-cardinality SQL expression, such as a month. It is saved in the version metadata, so
    only the first write needs it. Partitions can be read and overwritten individually. ``rebalance`` shuffles rows
    by partition before writing, which is not worthwhile if writes only touch one or two partitions. ``written``
    is the warehouse's registry of the folders its tables have created since it was opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_by: str | None = None,
        rebalance: bool = True,
        written: dict[str, UniqueFolder] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self._partition_by = partition_by
        self._rebalance = rebalance
        self._versions = Folder(spark, f"{location}/{VERSIONS_FOLDER}")
        self._written = {} if written is None else written

    def current(self) -> Version:
        """Return the latest committed version."""
        return Version(**(self._versions.latest_record() or {}))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.current().number > 0

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``. An unpartitioned table uses the empty string."""
        partition = expr(
            self._partition_by or self.current().partition_by or "''"
        ).cast("string")
        return {row[0] for row in df.select(partition).distinct().collect()}

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the current or a given version, scanning only the requested partitions."""
        version = version or self.current()
        if not version.number:
            raise MissingTableError(
                f"{self.name} has not been written under {self.location}"
            )
        folders = [
            name for name in version.folders if _matches_partitions(name, partitions)
        ]
        if not folders:
            return self.spark.sql(_build_empty_query(version.columns))
        df = self.spark.read.schema(version.columns).parquet(
            *(f"{self.location}/{name}" for name in folders)
        )
        return self._amended(df, version)

    def read_since(self, base_version: Version) -> DataFrame:
        """Return the current rows, with a ``changed`` flag for those modified by amendments since ``base_version``."""
        version = self.current()
        if version.folders != base_version.folders:
            raise ValueError(
                f"{self.name} has been rewritten since version {base_version.number}"
            )
        df = self.read(version=base_version)
        amended_df = self._amended(df.withColumn("_before", struct("*")), version)
        return amended_df.select(
            *df.columns, (struct(*df.columns) != col("_before")).alias("changed")
        )

    def read_or_empty(
        self, like: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the schema of ``like``."""
        return (
            self.read(partitions)
            if self.exists()
            else self.spark.sql(_build_empty_query(_build_schema_ddl(like)))
        )

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed, as when it is replayed after a writer restart."""
        if batch is None:
            return False
        last_id = self.current().batches.get(batch.writer, -1)
        if batch.number < last_id:
            raise ValueError(
                f"{self.name} holds batch {last_id} of {batch.writer}, which now offers {batch.number}"
            )
        return batch.number == last_id

    def append(
        self, df: DataFrame, *, batch: Batch | None = None, notes: dict | None = None
    ) -> None:
        """Append rows to the table."""
        self.replace(df, partitions=(), batch=batch, notes=notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        batch: Batch | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically drop the given partitions (all by default) and append ``df``.

        ``notes`` is JSON metadata saved in the same commit, so a job's recorded progress is always consistent with
        the data.
        """
        write_tables(WriteRequest(self, df, partitions, notes), batch=batch)

    def amend(self, updates: DataFrame, key: str, hot: HotKeys | None = None) -> None:
        """Update columns by key using merge-on-read. ``updates`` has one row per key; nulls leave values unchanged.

        Updating keys scattered across a large table would rewrite every partition, so the updates are stored
        separately and joined at read time until the next write or compaction merges them in. Pass any skewed key
        values as ``hot``.
        """
        base = self.current()
        if base.amendment:
            if base.amendment["key"] != key:
                raise ValueError(
                    f"compact {self.name} before amending it by another key"
                )
            prior_updates = self._amendments(base).withColumn("_turn", lit(1))
            all_updates = prior_updates.unionByName(
                updates.withColumn("_turn", lit(2)), allowMissingColumns=True
            )
            updates = all_updates.groupBy(key).agg(
                *map(_latest_non_null, all_updates.drop(key, "_turn").columns)
            )
        columns = updates.drop(key).columns
        schema = StructType.fromDDL(base.columns)
        typed_updates = updates.select(
            *(col(name).cast(schema[name].dataType) for name in (key, *columns))
        )
        (folder,) = self._write(typed_updates, base.number + 1, None)
        amendment = {
            "folder": folder,
            "key": key,
            "columns": columns,
            "hot": list((hot or {}).items()),
        }
        self.publish(replace(base, number=base.number + 1, amendment=amendment))

    def stage(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        batch: Batch | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Write the files for a :meth:`replace` without committing them, so they can be validated first."""
        base = self.current()
        columns = _build_schema_ddl(df)
        partition_by = self._partition_by or base.partition_by
        retained = [
            name for name in base.folders if not _matches_partitions(name, partitions)
        ]
        if retained and (columns, partition_by) != (base.columns, base.partition_by):
            raise ValueError(
                f"rows of ({columns}) do not fit the columns or partitions of {self.name}"
            )
        if retained and base.amendment:
            df = df.union(self.read(retained, base))
            retained = []
        added = self._write(df, base.number + 1, partition_by)
        batches = base.batches | ({batch.writer: batch.number} if batch else {})
        return Version(
            base.number + 1,
            columns,
            partition_by,
            retained + added,
            batches,
            base.notes | (notes or {}),
        )

    def publish(self, staged_version: Version) -> None:
        """Commit a staged version, making it visible to readers."""
        self._versions.add_record(asdict(staged_version))
        self.register()

    def register(self) -> None:
        """Point the table's catalog view at the current version."""
        publish_view(self.spark, self.name, self.select_sql())

    def select_sql(self) -> str:
        """Build a SELECT statement that reads the current version."""
        version = self.current()
        if not version.folders:
            return _build_empty_query(version.columns)
        base = parquet_relation(_build_glob(self.location, version.folders))
        if not (amendment := version.amendment):
            return f"SELECT * FROM {base}"
        exprs = (
            (
                f"coalesce(amended.{name}, stored.{name}) AS {name}"
                if name in amendment["columns"]
                else f"stored.{name}"
            )
            for name in StructType.fromDDL(version.columns).names
        )
        updates = parquet_relation(f"{self.location}/{amendment['folder']}")
        return f"SELECT {', '.join(exprs)} FROM {base} stored LEFT JOIN {updates} amended USING ({amendment['key']})"

    def compact(
        self,
        max_folders: int = 1,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge the smallest folders of each partition that exceeds ``max_folders``, and apply pending amendments.

        A folder is skipped while it is more than twice the combined size of all smaller ones, so a row is rewritten
        only a logarithmic number of times. ``deduplicate`` may drop superseded rows from the merged data.
        """
        version = self.current()
        folder = Folder(self.spark, self.location)
        to_merge = []
        for _, group in groupby(
            sorted(version.folders, key=_parse_partition), _parse_partition
        ):
            if len(names := list(group)) > max_folders:
                sizes, names = zip(*sorted((folder.size(name), name) for name in names))
                eligible_indices = [
                    i
                    for i, total in enumerate(accumulate(sizes))
                    if sizes[i] <= 2 * (total - sizes[i])
                ]
                to_merge += names[
                    : max([len(names) - max_folders, *eligible_indices]) + 1
                ]
        if to_merge or version.amendment:
            df = self.read(to_merge)
            self.replace(deduplicate(df) if deduplicate else df, to_merge)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or aborted writes, for the file system's retention policy to expire.

        Excludes in-progress writes that may still be committed as the next version.
        """
        version = self.current()
        folder = Folder(self.spark, self.location)
        partitions = folder.find(f"v*/{_PARTITION_COLUMN}=*")
        unpartitioned = set(folder.find("v*")) - {
            name.partition("/")[0] for name in partitions
        }
        orphans = unpartitioned.union(partitions).difference(
            version.folders, [(version.amendment or {}).get("folder")]
        )
        return [
            f"{self.location}/{name}"
            for name in sorted(orphans)
            if _parse_version(name) <= version.number
        ]

    def remove_own_unused_folders(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by the current run and return the rest."""
        remaining = []
        for location in self.unused_folders():
            name, _, partition = location.removeprefix(f"{self.location}/").partition(
                "/"
            )
            if name in self._written:
                self._written[name].remove(partition)
            else:
                remaining.append(location)
        return remaining

    def _amendments(self, version: Version) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{version.amendment['folder']}")

    def _amended(self, df: DataFrame, version: Version) -> DataFrame:
        if not (amendment := version.amendment):
            return df
        key = amendment["key"]
        columns = amendment["columns"]
        updates = self._amendments(version).select(key, struct(*columns).alias("_new"))
        joined = skew_join(df, updates, key, "left", hot=dict(amendment["hot"]))
        return joined.withColumns(
            {name: coalesce(f"_new.{name}", name) for name in columns}
        ).select(*df.columns)

    def _write(self, df: DataFrame, number: int, partition_by: str | None) -> list[str]:
        folder = UniqueFolder(self.spark, self.location, f"v{number}")
        name, output_path = folder.name, folder.location
        self._written[name] = folder
        if partition_by is None:
            df.write.parquet(output_path)
            return [name]
        output_df = df.withColumn(_PARTITION_COLUMN, expr(partition_by))
        if self._rebalance:
            # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        return Folder(self.spark, self.location).find(f"{name}/{_PARTITION_COLUMN}=*")


class WriteRequest(NamedTuple):
    """Rows to write to a table, the partitions to overwrite (None for all), and metadata to commit with them."""

    table: Table
    rows: DataFrame
    replaces: Collection[str] | None = ()
    notes: dict | None = None


def write_tables(*writes: WriteRequest, batch: Batch | None = None) -> None:
    """Stage writes to several tables concurrently, then commit them in the given order.

    The write is skipped for tables that have already committed ``batch``. Micro-batch writes accumulate small
    folders, so partitions that exceed the folder limit are compacted afterwards.
    """

    def stage_write(write: WriteRequest) -> Version | None:
        if write.table.has_taken(batch):
            return None
        return write.table.stage(
            write.rows, write.replaces, batch=batch, notes=write.notes
        )

    for write, staged_version in zip(
        writes,
        run_concurrently(writes[0].table.spark, stage_write, writes),
        strict=True,
    ):
        if staged_version is None:
            write.table.register()
        else:
            write.table.publish(staged_version)
    if batch:
        for write in writes:
            write.table.compact(_FOLDERS_PER_PARTITION)


def _latest_non_null(name: str) -> Column:
    return max_by(name, when(isnotnull(name), col("_turn"))).alias(name)


def _build_schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in df.schema
    )


def _build_empty_query(columns: str) -> str:
    return f"SELECT blank.* FROM (SELECT CAST(NULL AS STRUCT<{columns}>) AS blank) WHERE false"


def _build_glob(location: str, folders: Sequence[str]) -> str:
    return (
        f"{location}/{folders[0]}"
        if len(folders) == 1
        else f"{location}/{{{','.join(folders)}}}"
    )
