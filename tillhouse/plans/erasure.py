"""Enforce a retention period by erasing inactive customers' names and emails while keeping their ids and sales."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.defaults import AUDIT_SCHEMA, CONFORMED_SCHEMA, RAW_SCHEMA
from tillhouse.functions.dates import wall_clock
from tillhouse.models.staging import DIM_CUSTOMERS
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.plans.load import rejects_table
from tillhouse.plans.snapshot import customer_snapshot
from tillhouse.plans.updates import apply_update
from tillhouse.sources.schemas import CUSTOMERS
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse

PERSONAL_COLUMNS = ("customer_name", "email")


@dataclass(frozen=True)
class ErasureResult:
    """The ids of all ``customers`` erased so far, and the folders from earlier runs that may still contain their PII.

    No table references ``folders_to_expire`` any more. The erasure is complete once those folders are deleted.
    """

    customers: DataFrame
    folders_to_expire: list[str]


def customer_tables(warehouse: Warehouse) -> list[Table]:
    """Return the existing tables that jobs write names and emails to, including reject tables."""
    snapshot = customer_snapshot(warehouse)
    raw_tables = [
        warehouse.table(CUSTOMERS.name, RAW_SCHEMA),
        rejects_table(warehouse, CUSTOMERS),
    ]
    dimensions = [
        warehouse.table(DIM_CUSTOMERS.name, schema)
        for schema in (None, CONFORMED_SCHEMA)
    ]
    return [
        table
        for table in (*raw_tables, *dimensions, snapshot.table, snapshot.rejects)
        if table.exists()
    ]


def with_erased_flag(df: DataFrame, erased_customers: DataFrame) -> DataFrame:
    """Add a boolean ``erased`` column marking the rows that belong to ``erased_customers``."""
    flags = erased_customers.select("customer_id", lit(True).alias("erased"))
    return skew_join(
        df, flags, "customer_id", "left", hot=find_hot_keys(df, "customer_id")
    ).fillna({"erased": False})


@scratch_scope()
def erase_inactive_customers(
    warehouse: Warehouse, accounts: Iterable[DataFrame], orders: DataFrame, cutoff: date
) -> ErasureResult:
    """Null out the name and email of every stored customer with no sign-up or order on or after ``cutoff``.

    All rows of ``accounts`` and ``orders`` count as activity, including superseded ones. No rows are deleted and no
    versions are merged. The ids are appended to ``audit.erased_customers`` first, so an interrupted run is safe to
    retry. Superseded files are deleted only if this same run wrote them; the others are reported.
    """
    if not (tables := customer_tables(warehouse)):
        raise LookupError(f"no customer table is stored under {warehouse.location}")
    cutoff_time = wall_clock(cutoff)
    activity = [df.where(col("signup_date") >= cutoff_time) for df in accounts]
    activity.append(orders.where(col("order_timestamp") >= cutoff_time))
    active_ids = union_by_name(df.select("customer_id") for df in activity).distinct()
    stored_ids = (
        union_by_name(table.read().select("customer_id") for table in tables)
        .dropna()
        .distinct()
    )
    inactive_ids = materialize(stored_ids.join(active_ids, "customer_id", "anti"))

    audit_table = warehouse.table("erased_customers", AUDIT_SCHEMA)
    audit_table.append(
        inactive_ids.join(
            audit_table.read_or_empty(like=inactive_ids), "customer_id", "anti"
        )
    )

    def build_erasure_write(table: Table) -> WriteRequest:
        df = apply_update(
            with_erased_flag(table.read(), inactive_ids),
            col("erased"),
            dict.fromkeys(PERSONAL_COLUMNS),
        )
        return WriteRequest(table, df.drop("erased"), replaces=None)

    write_tables(*map(build_erasure_write, tables))
    return ErasureResult(
        audit_table.read(),
        [folder for table in tables for folder in table.remove_own_unused_folders()],
    )
