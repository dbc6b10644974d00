"""The full rebuild: eight staging views, eight star-schema tables and five marts."""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.defaults import STAGING_SCHEMA
from tillhouse.functions.dates import quarter_partitions_from
from tillhouse.functions.rules import STOCK_POLICY, VALUE_TIERS, StockPolicy, ValueTiers
from tillhouse.models import customers, inventory, sales
from tillhouse.models.staging import (
    DIM_ORDER_ITEMS,
    DIM_PRODUCTS,
    DIM_TIME,
    FACT_SALES,
    STAR_TABLES,
    StarTable,
    calendar_sql,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.schemas import INVENTORY
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import Warehouse

_JOB = "build"
_STAR_TABLES_BY_NAME = {table.name: table for table in STAR_TABLES}

STAR_SCHEMA = (*_STAR_TABLES_BY_NAME, DIM_TIME)

# Stages run sequentially. Within a stage, dependency chains run concurrently, each building its tables in order.
_STAGES = (
    [(name,) for name in STAR_SCHEMA],
    [
        ("customers_segmentation", "customers_rfm"),
        ("monthly_sales",),
        ("top_products_per_cat",),
        ("inventory_health",),
    ],
)
ALL_TABLES = tuple(name for stage in _STAGES for chain in stage for name in chain)


@dataclass(frozen=True)
class MartSettings:
    """The bucket count for all three customer scores, the value tier thresholds and the days-of-supply thresholds."""

    buckets: int = 5
    medium_from: int = VALUE_TIERS.medium_from
    medium_to: int = VALUE_TIERS.medium_to
    high_from: int = VALUE_TIERS.high_from
    risk_days: int = STOCK_POLICY.risk_days
    target_days: int = STOCK_POLICY.target_days

    @property
    def tiers(self) -> ValueTiers:
        """The value tiers with these thresholds."""
        return ValueTiers(self.medium_from, self.medium_to, self.high_from)

    @property
    def policy(self) -> StockPolicy:
        """The stock policy with these thresholds."""
        return StockPolicy(risk_days=self.risk_days, target_days=self.target_days)


@dataclass(frozen=True)
class _BuildRequest:
    """Build parameters, persisted before the build starts so that a resumed build can reuse them."""

    number: int
    build_id: str
    attempt: int
    as_of: str
    loaded_before: str | None
    tables: list[str]
    settings: dict[str, int] = field(default_factory=dict)


def build_warehouse(
    source: RawSource,
    warehouse: Warehouse,
    as_of: date,
    only: Collection[str] = ALL_TABLES,
    settings: MartSettings = MartSettings(),
) -> DataFrame:
    """Replace all tables, or the named ones, in the warehouse's default schema, and publish their staging views.

    Marts read the star tables written by this build, and the staged raw rows for any others. Selecting
    ``customers_rfm`` also builds ``customers_segmentation``. Returns each table's ``attempt`` and ``row_count``, as
    read back from storage.
    """
    if unknown := set(only) - set(ALL_TABLES):
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
    selected_tables = (
        {*only, "customers_segmentation"} if "customers_rfm" in only else set(only)
    )
    last_record = warehouse.job_folder(_JOB).latest_record()
    attempt = _BuildRequest(
        number=last_record["number"] + 1 if last_record else 1,
        build_id=uuid4().hex,
        attempt=1,
        as_of=as_of.isoformat(),
        loaded_before=source.loaded_before and source.loaded_before.isoformat(),
        tables=[name for name in ALL_TABLES if name in selected_tables],
        settings=asdict(settings),
    )
    return _Build(source, warehouse, attempt).run()


def resume_build(source: RawSource, warehouse: Warehouse) -> DataFrame:
    """Resume the latest build with its original ``as_of``, load cutoff and settings, skipping completed tables."""
    record = warehouse.job_folder(_JOB).latest_record()
    if record is None:
        raise LookupError(f"no build has been started under {warehouse.location}")
    previous = _BuildRequest(**record)
    source = source.before(
        previous.loaded_before and datetime.fromisoformat(previous.loaded_before)
    )
    return _Build(
        source,
        warehouse,
        replace(previous, number=previous.number + 1, attempt=previous.attempt + 1),
    ).run()


class _Build:
    """A single build attempt. Each table records the build id in the same commit that publishes its data."""

    def __init__(self, source: RawSource, warehouse: Warehouse, attempt: _BuildRequest):
        self._source = source
        self._warehouse = warehouse
        self._attempt = attempt
        self._as_of = date.fromisoformat(attempt.as_of)
        self._settings = MartSettings(**attempt.settings)

    def run(self) -> DataFrame:
        self._warehouse.job_folder(_JOB).add_record(asdict(self._attempt))
        spark = self._warehouse.spark
        chain_reports = [
            reports
            for stage in _STAGES
            for reports in run_concurrently(spark, self._store_chain, stage)
        ]
        return union_by_name(report for reports in chain_reports for report in reports)

    def _store_chain(self, names: Sequence[str]) -> list[DataFrame]:
        return [self._store(name) for name in names if name in self._attempt.tables]

    @scratch_scope()
    def _store(self, name: str) -> DataFrame:
        """Write a table unless an earlier attempt of this build already did, and return its report row."""
        table = self._warehouse.table(
            name,
            partition_by=(
                _STAR_TABLES_BY_NAME[name].partition_by
                if name in _STAR_TABLES_BY_NAME
                else None
            ),
        )
        metadata = table.current().notes
        if metadata.get("build_id") == self._attempt.build_id:
            table.register()
        else:
            metadata = {
                "build_id": self._attempt.build_id,
                "attempt": self._attempt.attempt,
            }
            table.replace(self._rows(name), notes=metadata)
        attempt_col = lit(metadata["attempt"]).cast("long").alias("attempt")
        return table.read().agg(
            lit(name).alias("table_name"), attempt_col, count("*").alias("row_count")
        )

    def _rows(self, name: str) -> DataFrame:
        settings = self._settings
        match name:
            case "customers_segmentation":
                return customers.customers_segmentation(
                    self._star(FACT_SALES), self._as_of, settings.tiers
                )
            case "customers_rfm":
                return customers.customers_rfm(
                    self._warehouse.table("customers_segmentation").read(),
                    settings.buckets,
                )
            case "monthly_sales":
                return sales.monthly_sales(self._star(FACT_SALES))
            case "top_products_per_cat":
                return sales.top_products_per_cat(
                    self._star(DIM_PRODUCTS), self._star(DIM_ORDER_ITEMS)
                )
            case "inventory_health":
                recent_sales = self._star(
                    FACT_SALES,
                    quarter_partitions_from(settings.policy.pace_start(self._as_of)),
                )
                inputs = [
                    self._star(DIM_ORDER_ITEMS),
                    recent_sales,
                    self._star(DIM_PRODUCTS),
                ]
                return inventory.inventory_health(
                    self._source.read(INVENTORY), *inputs, self._as_of, settings.policy
                )
            case _ if name == DIM_TIME:
                return self._warehouse.publish_view(
                    f"stg_{name}", calendar_sql(self._as_of), STAGING_SCHEMA
                )
            case _:
                with self._source.name_held(_STAR_TABLES_BY_NAME[name].raw):
                    query = _STAR_TABLES_BY_NAME[name].view_sql(self._source)
                    return self._warehouse.publish_view(
                        f"stg_{name}", query, STAGING_SCHEMA
                    )

    def _star(
        self, table: StarTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if table.name in self._attempt.tables:
            return self._warehouse.table(table.name).read(partitions)
        return table.read(self._source)
