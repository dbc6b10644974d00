"""Incremental updates to the sales tables, with a cost that scales with the load rather than the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull

from tillhouse.functions.dates import in_quarter_partitions, quarter_partition_sql
from tillhouse.functions.money import zero_if_null
from tillhouse.models.sales import monthly_sales, order_month
from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.joins import skew_join
from tillhouse.operators.versions import newest
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse

_MONTH_KEY = ["year", "month"]


def current_sales_table(warehouse: Warehouse) -> KeyedTable:
    """``fact_sales_current``: the newest row of every order."""
    return KeyedTable(warehouse, "fact_sales_current", ["order_id"], version=LOADED_AT)


def applied_loads(table: KeyedTable) -> list[str]:
    """Return the names of the loads that :func:`upsert_orders` has merged into ``table``."""
    return table.changes.current().notes.get("loads", [])


def upsert_orders(table: KeyedTable, raw_orders: DataFrame, load: str) -> None:
    """Upsert a named load of raw orders: new orders are inserted and newer versions replace the entire row.

    Versions are resolved by load time, so the upsert writes only the incoming rows and does not read existing ones.
    Loads may arrive out of order, and a load that has already been applied is skipped.
    """
    applied = applied_loads(table)
    if load in applied:
        table.register()
    else:
        updates = FACT_SALES.stage(
            newest(raw_orders, "order_id", LOADED_AT), keep_load_time=True
        )
        table.upsert(updates, notes={"loads": [*applied, load]})


def restate_months(mart: Table, sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Recompute the months of the monthly mart affected by ``new_sales``, and report the totals before and after.

    ``sales`` holds all rows, including ``new_sales``. Distinct order counts are not additive, so affected months are
    recomputed in full; the date filter prunes the files of other quarters.
    """
    before = mart.read()
    affected_months = materialize(
        new_sales.groupBy(*order_month()).agg(count("*").alias("arrived_rows"))
    )
    quarters = (
        affected_months.selectExpr(quarter_partition_sql("make_date(year, month, 1)"))
        .distinct()
        .collect()
    )
    quarter_sales = sales.where(
        in_quarter_partitions("order_date", [quarter for (quarter,) in quarters])
    )
    affected_sales = skew_join(
        quarter_sales.select("*", *order_month()),
        affected_months,
        _MONTH_KEY,
        "semi",
        null_safe=True,
    )
    mart.replace(
        skew_join(
            before, affected_months, _MONTH_KEY, "anti", null_safe=True
        ).unionByName(monthly_sales(affected_sales))
    )

    report = affected_months
    for suffix, mart_df in (("before", before), ("after", mart.read())):
        totals = mart_df.select(*_MONTH_KEY, "total_sales", "total_transactions")
        renamed = totals.toDF(*_MONTH_KEY, f"sales_{suffix}", f"transactions_{suffix}")
        report = skew_join(report, renamed, _MONTH_KEY, "left", null_safe=True)
    return report.select(
        *_MONTH_KEY,
        isnull("transactions_before").alias("is_new"),
        "arrived_rows",
        "sales_before",
        zero_if_null("transactions_before").alias("transactions_before"),
        "sales_after",
        "transactions_after",
    )
