"""In-place updates to warehouse tables. The raw layer is never modified."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when

from tillhouse.defaults import AUDIT_SCHEMA
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

# Maps each correctable sales column to the correction column that holds its new value.
CORRECTABLE = {"order_status": "new_status", "total_order_amount": "new_amount"}


def apply_update(
    df: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Apply ``UPDATE ... SET ... WHERE`` as a projection. Values are literals or expressions over the original row."""
    if unknown_cols := set(assignments) - set(df.columns):
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown_cols))}")
    new_values = {
        name: lit(value).cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )


def update_table(
    table: Table, condition: Column, assignments: Mapping[str, object]
) -> None:
    """Run :func:`apply_update` on a stored table, rewriting only the partitions with a matching row."""
    if affected_partitions := table.partitions_of(table.read().where(condition)):
        table.replace(
            apply_update(table.read(affected_partitions), condition, assignments),
            affected_partitions,
        )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return one row per order with the latest non-null value requested for each column."""
    sort_key = struct("requested_at", "correction_id")
    latest_values = [
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in CORRECTABLE.values()
    ]
    return corrections.groupBy("order_id").agg(*latest_values)


@scratch_scope()
def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply queued corrections to the sales fact table, and read it back with a ``changed`` flag.

    Matching scans three columns of the fact once, and one row is written per changed order. Corrections that match no
    order overwrite ``audit.unmatched_corrections``. Reapplying the same corrections is idempotent.
    """
    fact = warehouse.table(FACT_SALES.name)
    base_version = fact.current()
    sales = fact.read(version=base_version).select("order_id", *CORRECTABLE)
    hot_keys = find_hot_keys(sales, "order_id")
    corrected_values = struct(
        *(
            coalesce(new_col, column).alias(column)
            for column, new_col in CORRECTABLE.items()
        )
    )
    matched_df = materialize(
        skew_join(
            sales,
            materialize(latest_corrections(corrections)),
            "order_id",
            hot=hot_keys,
        )
        .groupBy(
            "order_id",
            *(col(new_col).alias(column) for column, new_col in CORRECTABLE.items()),
        )
        .agg(bool_or(corrected_values != struct(*CORRECTABLE)).alias("changes"))
    )
    warehouse.table("unmatched_corrections", AUDIT_SCHEMA).replace(
        skew_join(corrections, matched_df, "order_id", "anti")
    )
    changes = matched_df.where("changes").drop("changes")
    if not changes.isEmpty():
        fact.amend(changes, "order_id", hot_keys)
    return fact.read_since(base_version)
