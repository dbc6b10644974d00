"""Staging layer: selects and casts columns without cleaning. Duplicate rows, resent IDs and nulls all pass through.

Each star-schema table materializes the view ``stg_<table>``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import CALENDAR_DAYS
from tillhouse.functions.dates import quarter_partition_sql
from tillhouse.sources import schemas
from tillhouse.sources.raw import RawSource
from tillhouse.sources.schemas import LOADED_AT, InputTable

DIM_TIME = "dim_time"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class StarTable:
    """A dimension or fact table definition: its raw source table, SQL column expressions and partitioning."""

    name: str
    raw: InputTable
    columns: tuple[str, ...]
    partition_by: str | None = None

    def stage(self, raw_df: DataFrame, keep_load_time: bool = False) -> DataFrame:
        """Project raw batch or streaming rows to this table's schema, optionally appending ``ingestion_date``."""
        return raw_df.selectExpr(
            *self.columns, *([LOADED_AT] if keep_load_time else [])
        )

    def read(self, source: RawSource) -> DataFrame:
        """Read the raw table and return its staged rows."""
        return self.stage(source.read(self.raw))

    def view_sql(self, source: RawSource) -> str:
        """Return the SQL definition of the staging view."""
        return source.select_sql(self.raw, ", ".join(self.columns))


def _star_table_without_load_time(name: str, raw_table: InputTable) -> StarTable:
    return StarTable(
        name,
        raw_table,
        tuple(column for column in raw_table.columns if column != LOADED_AT),
    )


DIM_CUSTOMERS = StarTable(
    "dim_customers", schemas.CUSTOMERS, tuple(schemas.CUSTOMERS.columns)
)
DIM_PRODUCTS = _star_table_without_load_time("dim_products", schemas.PRODUCTS)
DIM_STORES = _star_table_without_load_time("dim_stores", schemas.STORES)
DIM_EMPLOYEES = _star_table_without_load_time("dim_employees", schemas.EMPLOYEES)
DIM_ORDER_ITEMS = _star_table_without_load_time("dim_order_items", schemas.ORDER_ITEMS)
FACT_SALES = StarTable(
    "fact_sales",
    schemas.ORDERS,
    (
        "order_id",
        "customer_id",
        "CAST(order_timestamp AS DATE) AS order_date",
        "order_timestamp",
        "order_status",
        "payment_method",
        "shipping_city",
        "store_id",
        "shipping_country",
        "total_order_amount",
        "source_system",
    ),
    partition_by=quarter_partition_sql("order_date"),
)
FACT_INVENTORY = StarTable(
    "fact_inventory",
    schemas.INVENTORY,
    (
        "inventory_event_id",
        "product_id",
        "store_id",
        "CAST(inventory_date AS DATE) AS inventory_date",
        "inventory_date AS inventory_timestamp",
        "stock_level",
        "inventory_movement",
        "source_system",
    ),
    partition_by=quarter_partition_sql("inventory_date"),
)
STAR_TABLES = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_STORES,
    DIM_EMPLOYEES,
    DIM_ORDER_ITEMS,
    FACT_SALES,
    FACT_INVENTORY,
)


def calendar_sql(as_of: date, days: int = CALENDAR_DAYS) -> str:
    """Return the SQL definition of the calendar view: one row per day for ``days`` days, ending on ``as_of``."""
    date_parts = ", ".join(
        f"CAST({part}(date_id) AS BIGINT) AS {part}"
        for part in ("year", "quarter", "month", "day")
    )
    day_names = ", ".join(f"'{name}'" for name in WEEKDAYS)
    dates_sql = f"SELECT date_sub(DATE '{as_of.isoformat()}', CAST(id AS INT)) AS date_id FROM range(0, {days:d}, 1, 1)"
    return f"SELECT date_id, {date_parts}, elt(weekday(date_id) + 1, {day_names}) AS day_of_week FROM ({dates_sql})"


def calendar(spark: SparkSession, as_of: date, days: int = CALENDAR_DAYS) -> DataFrame:
    """Build the calendar dimension."""
    return spark.sql(calendar_sql(as_of, days))
