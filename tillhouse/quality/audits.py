"""Raw layer audits: load statistics, referential integrity checks and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    length,
    lit,
    struct,
    trim,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillhouse.functions.dates import epoch_micros, month_start_of
from tillhouse.functions.money import (
    MONEY_TYPE,
    line_net_amount,
    zero_if_null,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.versions import newest
from tillhouse.sources.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    INVENTORY,
    LOADED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
)
from tillhouse.storage.scratch import materialize

# (child, parent) table pairs. The foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, STORES),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (INVENTORY, PRODUCTS),
    (INVENTORY, STORES),
    (EMPLOYEES, STORES),
)


def row_counts(df: DataFrame, key: str) -> DataFrame:
    """Return a single row counting a raw table's distinct ids, exact duplicates and superseded versions.

    Rows with the same id and load time are duplicates, so only those two columns are read.
    """
    key_counts = df.groupBy(key).agg(
        count("*").alias("rows"),
        count_distinct(LOADED_AT).alias("versions"),
        F.max(LOADED_AT).alias("last"),
    )
    return key_counts.agg(
        zero_if_null(F.sum("rows")).alias("row_count"),
        count("*").alias("distinct_ids"),
        zero_if_null(F.sum(col("rows") - col("versions"))).alias("repeated_rows"),
        zero_if_null(F.sum(col("versions") - 1)).alias("superseded_rows"),
        F.max("last").alias("last_ingestion"),
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return a single row counting the child rows whose ``key`` is null or missing from the parent table.

    The tables are unioned and grouped by key instead of joined, so hot keys are pre-aggregated before the shuffle.
    """
    child_keys = child_df.select(key, lit(1).alias("rows"), lit(False).alias("known"))
    parent_keys = parent_df.select(key, lit(0).alias("rows"), lit(True).alias("known"))
    key_counts = (
        child_keys.unionByName(parent_keys)
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), F.max("known").alias("known"))
    )
    is_orphan = col(key).isNotNull() & ~col("known")
    return key_counts.agg(
        zero_if_null(F.sum("rows")).alias("row_count"),
        _count_rows_where(col(key).isNull()).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def find_amount_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return current orders whose header and current lines do not reconcile, with the first ``issue`` that applies."""
    headers = orders.select(
        "order_id",
        col("total_order_amount").alias("header_amount"),
        lit(True).alias("header"),
    )
    line_totals = (
        lines.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            sum_amount(line_net_amount()).alias("lines_amount"),
            bool_or(line_net_amount().isNull()).alias("unpriced_line"),
        )
    )
    difference = (col("header_amount") - col("lines_amount")).cast(MONEY_TYPE)
    issue = (
        when(col("header").isNull(), "no_header")
        .when(col("unpriced_line").isNull(), "no_lines")
        .when(col("header_amount").isNull() | col("unpriced_line"), "incomplete")
        .when(difference != 0, "amount_differs")
    )
    return (
        headers.join(line_totals, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            "header_amount",
            "lines_amount",
            difference.alias("difference"),
        )
        .where(col("issue").isNotNull())
    )


def double_counted_sales(orders: DataFrame) -> DataFrame:
    """Break down monthly raw order revenue into exact duplicates, superseded versions and current rows.

    The marts count every row, so ``overstatement`` is the fraction by which they exceed current order revenue.
    """
    month = month_start_of("order_timestamp").alias("sales_month")
    amount = col("total_order_amount")
    sales = orders.select("order_id", LOADED_AT, month, amount)
    versions = materialize(
        sales.groupBy(*sales.columns).agg(count("*").alias("copies"))
    )
    amount_dfs = [
        versions.select(
            "sales_month",
            (amount * col("copies")).alias("reported"),
            amount.alias("once"),
        ),
        newest(versions, "order_id", LOADED_AT).select(
            "sales_month", amount.alias("current")
        ),
    ]
    reported, deduplicated, current = (
        sum_amount_or_zero(name) for name in ("reported", "once", "current")
    )
    return (
        union_by_name(amount_dfs)
        .groupBy("sales_month")
        .agg(
            reported.alias("reported_sales"),
            (reported - deduplicated).alias("repeated_sales"),
            (deduplicated - current).alias("superseded_sales"),
            current.alias("current_sales"),
            safe_divide(reported - current, current).alias("overstatement"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, distinct and blank counts, top value frequency and maximum string length.

    The table is scanned once: cells are unpivoted to a column position and a numeric or text value, then aggregated.
    """
    cells = [
        struct(lit(position).alias("position"), *_encode_cell(field))
        for position, field in enumerate(df.schema)
    ]
    unpivoted_df = df.select(inline(array(*cells)))
    value_counts = unpivoted_df.groupBy("position", "number", "text").agg(
        count("*").alias("rows")
    )
    is_not_null = col("number").isNotNull() | col("text").isNotNull()
    # Add an uncounted placeholder per column so that an empty table still yields one row for each.
    placeholders = df.sparkSession.range(0, len(cells), 1, 1).select(
        col("id").cast("int").alias("position")
    )
    stats_df = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            _count_rows_where(~is_not_null).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            zero_if_null(F.max(when(is_not_null, col("rows")))).alias("top_count"),
            _count_rows_where(trim("text") == "").alias("blank_count"),
            F.max(length("text")).cast("long").alias("max_length"),
        )
    )
    is_string = get(
        lit([field.dataType == StringType() for field in df.schema]), "position"
    )
    profile_df = stats_df.withColumn("blank_count", when(is_string, col("blank_count")))
    return profile_df.select(
        get(lit(df.columns), "position").alias("column_name"), *stats_df.columns[1:]
    )


def _encode_cell(field: StructField) -> tuple[Column, Column]:
    """Encode a value as ``number`` or ``text``, keeping distinct values distinct."""
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return lit(None).cast("long").alias("number"), value.alias("text")
    if isinstance(data_type, TimestampNTZType):
        value = epoch_micros(value)
    elif isinstance(data_type, DateType):
        value = unix_date(value)
    elif isinstance(data_type, DecimalType):
        value = value * 10**data_type.scale
    return value.cast("long").alias("number"), lit(None).cast("string").alias("text")


def _count_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(when(condition, col("rows"))))
