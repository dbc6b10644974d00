"""SCD Type 2 history for customers or any other dimension. These are the only tables that can't be rebuilt from raw."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.defaults import AUDIT_SCHEMA, SNAPSHOT_SCHEMA
from tillhouse.functions.dates import EPOCH, wall_clock
from tillhouse.models.customers import CUSTOMER_HISTORY
from tillhouse.models.staging import DIM_CUSTOMERS
from tillhouse.operators.history import EXTRACTED_AT, HistorySpec
from tillhouse.operators.versions import newest
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Batch, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse

_OPEN = "open"


class BackdatedChangeError(ValueError):
    """Raised when an extract would change an entity at or before the start of its open version."""


class Snapshot:
    """An SCD Type 2 history ``table``, plus a ``rejects`` table of invalid extract rows and their ``reject_reason``.

    A new key opens a version, and a change in a tracked column closes one and opens the next. Keys that are missing
    from an extract or have conflicting rows keep their open version. Each run overwrites the open versions; closed
    versions are append-only. Repeating the latest run is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        spec: HistorySpec,
        schema: str = SNAPSHOT_SCHEMA,
    ):
        state_expr = f"CASE WHEN valid_to IS NULL THEN '{_OPEN}' ELSE 'closed' END"
        run_expr = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{EPOCH.isoformat()}', {EXTRACTED_AT})"
        self.table = warehouse.table(
            name, schema, partition_by=state_expr, rebalance=False
        )
        self.rejects = warehouse.table(
            f"{name.strip()}_rejects",
            AUDIT_SCHEMA,
            partition_by=run_expr,
            rebalance=False,
        )
        self._rule = spec

    def versions_of(self, key: object) -> DataFrame:
        """Return every stored version of one entity."""
        return self.table.read().where(col(self._rule.key) == key)

    @scratch_scope()
    def record(self, df: DataFrame, run_at: datetime) -> None:
        """Record the state of all entities as of ``run_at``."""
        extract = df.withColumn(EXTRACTED_AT, wall_clock(run_at))
        validated_df = materialize(self._rule.screen(extract))
        write_tables(
            self._rejection(extract, validated_df, [run_at]),
            self._merger(validated_df, [run_at]),
        )

    @scratch_scope()
    def record_each(self, extracts: DataFrame) -> None:
        """Record each full extract in its own run, oldest first. All extracts are validated in a single pass."""
        validated_df = materialize(
            self._rule.screen(extracts).sortWithinPartitions(EXTRACTED_AT)
        )
        run_times = _run_times(validated_df)
        reject_writes = [self._rejection(extracts, validated_df, run_times)]
        for batch_times in [[run_at] for run_at in run_times] or [[]]:
            extract = validated_df.where(
                col(EXTRACTED_AT).isin(*map(wall_clock, batch_times))
            )
            write_tables(*reject_writes, self._merger(extract, batch_times))
            reject_writes = []

    @scratch_scope()
    def record_together(self, extracts: DataFrame, batch: Batch | None = None) -> None:
        """Record any number of full extracts in one merge, with the same result as one run per extract."""
        if self.table.has_taken(batch):
            self.table.register()
            return
        validated_df = materialize(self._rule.screen(extracts))
        run_times = _run_times(validated_df)
        write_tables(
            self._rejection(extracts, validated_df, run_times),
            self._merger(validated_df, run_times),
            batch=batch,
        )

    def _rejection(
        self, extracts: DataFrame, validated_df: DataFrame, run_times: list[datetime]
    ) -> WriteRequest:
        partitions = {
            str((run_at - EPOCH) // timedelta(microseconds=1)) for run_at in run_times
        }
        return WriteRequest(
            self.rejects,
            self._rule.rejected(extracts, validated_df),
            replaces=partitions,
        )

    def _merger(
        self, validated_df: DataFrame, run_times: list[datetime]
    ) -> WriteRequest:
        timestamps = [run_at.isoformat() for run_at in run_times]
        latest_run = self.table.current().notes.get("latest_run", "")
        candidates = self._rule.accepted(validated_df)
        open_versions = self.table.read_or_empty(candidates, [_OPEN]).drop("valid_to")
        if any(timestamp <= latest_run for timestamp in timestamps):
            candidates = self._later_than(open_versions, candidates)
        versions = self._rule.versions(open_versions.unionByName(candidates))
        return WriteRequest(
            self.table,
            versions,
            replaces=[_OPEN],
            notes={"latest_run": max([latest_run, *timestamps])},
        )

    def _later_than(self, open_versions: DataFrame, candidates: DataFrame) -> DataFrame:
        """Drop candidates dated at or before the start of their open version; raise if their tracked values differ."""
        key = self._rule.key
        tracked = struct(*self._rule.tracked)
        existing_df = open_versions.select(
            key, col("valid_from").alias("_opened"), tracked.alias("_stored")
        )
        joined_df = candidates.join(existing_df, key, "left")
        is_backdated = coalesce(col("valid_from") <= col("_opened"), lit(False))
        if conflict := joined_df.where(
            is_backdated & (tracked != col("_stored"))
        ).first():
            raise BackdatedChangeError(
                f"{key} {conflict[key]} changes at {conflict.valid_from}, but has a version from {conflict['_opened']}"
            )
        return joined_df.where(~is_backdated).select(*candidates.columns)


def customer_snapshot(warehouse: Warehouse) -> Snapshot:
    """``snapshots.dim_customer_snapshot``, which follows names, emails and regions."""
    return Snapshot(warehouse, "dim_customer_snapshot", CUSTOMER_HISTORY)


def snapshot_customers(warehouse: Warehouse, run_at: datetime) -> None:
    """Snapshot the latest row per customer from the stored customer dimension."""
    customers = newest(
        warehouse.table(DIM_CUSTOMERS.name).read(), CUSTOMER_HISTORY.key, LOADED_AT
    )
    customer_snapshot(warehouse).record(customers, run_at)


def snapshot_dimension(
    warehouse: Warehouse,
    source: DataFrame,
    *,
    key: str,
    checked: Sequence[str],
    name: str,
    run_at: datetime,
    schema: str = SNAPSHOT_SCHEMA,
) -> DataFrame:
    """Snapshot a dimension into the history table ``schema.name`` and return the full history.

    If ``source`` has load times, only the latest row per key is used. A change in a ``checked`` column opens a version.
    """
    snapshot = Snapshot(warehouse, name, HistorySpec(key, tuple(checked)), schema)
    snapshot.record(
        newest(source, key, LOADED_AT) if LOADED_AT in source.columns else source,
        run_at,
    )
    return snapshot.table.read()


def _run_times(extracts: DataFrame) -> list[datetime]:
    return sorted(row[0] for row in extracts.select(EXTRACTED_AT).distinct().collect())
