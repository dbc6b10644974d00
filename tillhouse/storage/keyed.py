"""Merge-on-read tables with one row per key, optimized for small upserts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from tillhouse.operators.joins import build_range_filter, skew_join
from tillhouse.operators.versions import newest
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Batch, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse

_CHANGE_NUMBER_COLUMN = "change_number"


class KeyedTable:
    """A table backed by a changelog, ``<name>_changes``, and a view of the latest row per key, ``<name>``.

    Keys such as customer IDs are spread evenly across any partitioning, so overwriting the affected partitions would
    rewrite the whole table. The cost of an append depends only on the batch size. Once there are more than
    ``compact_every`` directories, the small ones are compacted to one row per key. Null is a valid key.

    Keys whose latest row fails the SQL predicate ``visible`` are hidden, which implements soft deletes.
    ``recomputed`` maps columns that can go stale between upserts to SQL expressions evaluated on every read.
    Columns in ``private`` are only exposed to the writer.

    If a ``version`` column is given, the highest version takes precedence, so rows may arrive out of order.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        schema: str | None = None,
        visible: str = "true",
        recomputed: Mapping[str, str] | None = None,
        private: Sequence[str] = (),
        version: str = _CHANGE_NUMBER_COLUMN,
        compact_every: int = 20,
    ):
        self._warehouse = warehouse
        self._name = name
        self._key = list(key)
        self._schema = schema
        self._visible = visible
        self._recomputed = recomputed or {}
        self._private = private
        self._version = version
        self._compact_every = compact_every
        self._published = False
        self.changes = warehouse.table(f"{name}_changes", schema)

    def read(self) -> DataFrame:
        """Return the current row for each visible key."""
        version = self.changes.current()
        df = self.changes.read(version=version)
        if version.number > 1:
            df = self._folded(df)
        return df.where(self._visible).selectExpr(
            *self._shown(df.drop(_CHANGE_NUMBER_COLUMN).columns)
        )

    def stored_for(self, updates_df: DataFrame) -> DataFrame:
        """Return the current rows that upserting ``updates_df`` would replace. The first key column must be numeric.

        Files are sorted by key, so only the Parquet pages near the requested keys are read. Materializing those keys
        first gives the planner their size, so a small batch does not shuffle the table.
        """
        if not self.changes.exists():
            return self.changes.read_or_empty(like=updates_df)
        keys_df = materialize(updates_df.select(*self._key).distinct())
        candidates_df = self.changes.read().where(
            build_range_filter(keys_df, self._key[0]) | isnull(self._key[0])
        )
        return self._folded(
            skew_join(candidates_df, keys_df, self._key, "semi", null_safe=True)
        ).drop(_CHANGE_NUMBER_COLUMN)

    def upsert(
        self,
        updates_df: DataFrame,
        batch: Batch | None = None,
        after: Sequence[WriteRequest] = (),
        notes: dict | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must have at most one row per key. The writes in ``after`` commit first."""
        changes_df = updates_df.withColumn(
            _CHANGE_NUMBER_COLUMN, lit(self.changes.current().number + 1)
        )
        write_tables(
            *after,
            WriteRequest(
                self.changes, changes_df.sortWithinPartitions(*self._key), notes=notes
            ),
            batch=batch,
        )
        if not self._published:
            self._publish(updates_df.columns)
        self.changes.compact(self._compact_every, self._folded)

    def register(self) -> None:
        """Register the table's view and its changelog in the catalog."""
        self.changes.register()
        self._publish(self.changes.read().drop(_CHANGE_NUMBER_COLUMN).columns)

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        return newest(changes_df, self._key, self._version)

    def _publish(self, columns: Sequence[str]) -> None:
        select_exprs = [
            name if name in self._key else f"max_by({name}, {self._version}) AS {name}"
            for name in columns
        ]
        latest_rows_sql = f"SELECT {', '.join(select_exprs)} FROM {self.changes.name} GROUP BY {', '.join(self._key)}"
        query = f"SELECT {', '.join(self._shown(columns))} FROM ({latest_rows_sql}) WHERE {self._visible}"
        self._warehouse.publish_view(self._name, query, self._schema)
        self._published = True

    def _shown(self, columns: Sequence[str]) -> list[str]:
        return [
            f"{self._recomputed.get(name, name)} AS {name}"
            for name in columns
            if name not in self._private
        ]
