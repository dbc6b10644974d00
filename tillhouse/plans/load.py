"""Load deliveries and order files into the typed tables of the raw layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from tillhouse.defaults import AUDIT_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA
from tillhouse.functions.dates import wall_clock
from tillhouse.operators.frames import merge_aggregates, union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.session import run_concurrently
from tillhouse.sources.order_files import parse_order_lines
from tillhouse.sources.raw import FolderSource
from tillhouse.sources.schemas import LOADED_AT, ORDERS, RAW_TABLES, InputTable
from tillhouse.storage.tables import Batch, Table, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse

_DELIVERIES = "deliveries"
_ORDER_FILES = "order_files"


def rejects_table(warehouse: Warehouse, table: InputTable) -> Table:
    """Return the audit table of rows that exceeded a raw table's column widths, with their ``offending_column``."""
    return warehouse.table(f"{table.name}_rejects", AUDIT_SCHEMA)


def load_rows(
    warehouse: Warehouse,
    table: InputTable,
    df: DataFrame,
    loaded_at: datetime,
    batch: Batch | None = None,
) -> None:
    """Append rows to a raw table, rejecting those with a string longer than its column's declared width.

    Missing load times default to ``loaded_at``. All else loads unchanged, including nulls, duplicates and unknown ids.
    """
    table.check(df.schema, optional=(LOADED_AT,))
    source_loaded_at = col(LOADED_AT) if LOADED_AT in df.columns else lit(None)
    timestamped = df.withColumn(
        LOADED_AT, coalesce(source_loaded_at, wall_clock(loaded_at))
    )
    typed = timestamped.select(
        *(col(column.name).cast(column.dataType) for column in table.schema)
    )
    offending_col = coalesce(
        *(
            when(length(column) > width, column)
            for column, width in table.widths.items()
        )
    )
    rejected = typed.where(offending_col.isNotNull()).withColumn(
        "offending_column", offending_col
    )
    write_tables(
        WriteRequest(rejects_table(warehouse, table), rejected),
        WriteRequest(
            warehouse.table(table.name, RAW_SCHEMA), typed.where(offending_col.isNull())
        ),
        batch=batch,
    )


def load_raw_layer(
    source: FolderSource,
    warehouse: Warehouse,
    loaded_at: datetime,
    delivery_number: int = 1,
    tables: Sequence[InputTable] = RAW_TABLES,
) -> DataFrame:
    """Load a delivery of raw tables, and return each table's total loaded and rejected row counts.

    Nothing is written unless every input has its declared columns. Deliveries are numbered in ascending order;
    rerunning the last number resumes an interrupted load without writing duplicates.
    """
    inputs = dict(
        zip(
            tables,
            run_concurrently(warehouse.spark, source.delivery, tables),
            strict=True,
        )
    )
    for schema in (RAW_SCHEMA, STAGING_SCHEMA, warehouse.default_schema):
        warehouse.schema(schema)

    def load_table(table: InputTable) -> DataFrame:
        load_rows(
            warehouse,
            table,
            inputs[table],
            loaded_at,
            Batch(_DELIVERIES, delivery_number),
        )
        counts = merge_aggregates(
            warehouse.table(table.name, RAW_SCHEMA)
            .read()
            .agg(count("*").alias("loaded_rows")),
            rejects_table(warehouse, table)
            .read()
            .agg(count("*").alias("rejected_rows")),
        )
        return counts.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(run_concurrently(warehouse.spark, load_table, tables))


def load_order_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load new order files, and return every line parsed so far with its ``reject_reason``, if any.

    Lines from new files are parsed once into ``audit.order_file_lines``, the source of truth for the load. The raw
    order table, the quarantine and the list of loaded files are then each written from it exactly once, so the next
    run completes one that was interrupted at any point in between.
    """
    journal = warehouse.table(
        "order_file_lines", AUDIT_SCHEMA, partition_by="load_number", rebalance=False
    )
    loaded_files = warehouse.table("order_files_loaded", AUDIT_SCHEMA)

    def apply_load(load_number: int) -> None:
        parsed = journal.read([str(load_number)])
        is_valid = col("reject_reason").isNull()
        rejected = parsed.where(~is_valid).select(
            "line_id", "file_name", "line_text", "reject_reason"
        )
        write_tables(
            WriteRequest(
                warehouse.table(ORDERS.name, RAW_SCHEMA),
                parsed.where(is_valid).select(*ORDERS.columns),
            ),
            WriteRequest(
                warehouse.table("order_file_quarantine", AUDIT_SCHEMA), rejected
            ),
            WriteRequest(
                loaded_files, parsed.select("file_name", "load_number").distinct()
            ),
            batch=Batch(_ORDER_FILES, load_number),
        )

    last_load_number = journal.current().batches.get(_ORDER_FILES, 0)
    if last_load_number:
        apply_load(last_load_number)
        lines = skew_join(lines, loaded_files.read(), "file_name", "anti")
    parsed = parse_order_lines(lines).withColumn(
        "load_number", lit(last_load_number + 1)
    )
    if not last_load_number or not parsed.isEmpty():
        journal.append(parsed, batch=Batch(_ORDER_FILES, last_load_number + 1))
        apply_load(last_load_number + 1)
    return journal.read().select("line_id", *ORDERS.columns, "reject_reason")
