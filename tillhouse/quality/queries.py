"""Entry points for running data tests and audits against a raw table directory or any other raw source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.models.staging import FACT_SALES
from tillhouse.operators.frames import union_by_name
from tillhouse.quality import audits, data_tests
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import Source, read_current_rows, open_source
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS, RAW_TABLES, InputTable


def negative_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales rows with a negative amount, including duplicates. The test passes if the result is empty."""
    return data_tests.negative_orders(
        FACT_SALES.read(open_source(spark, source))
    ).offenders


def row_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report row, distinct ID, duplicate and superseded version counts, and the latest load time, per raw table."""
    raw_dfs = _read_raw_tables(spark, source)
    return union_by_name(
        _prepend_labels(audits.row_counts(df, table.key), table_name=table.name)
        for table, df in raw_dfs.items()
    )


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows with a null or unmatched value for each foreign key in the star schema."""
    raw_dfs = _read_raw_tables(spark, source)
    return union_by_name(
        _prepend_labels(
            audits.count_orphans(raw_dfs[child], raw_dfs[parent], parent.key),
            table_name=child.name,
            column_name=parent.key,
        )
        for child, parent in audits.FOREIGN_KEYS
    )


def order_amount_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose header amount differs from the net total of their lines, or that lack a header or lines."""
    return audits.find_amount_mismatches(
        *read_current_rows(spark, source, ORDERS, ORDER_ITEMS)
    )


def double_counted_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much monthly revenue in the marts comes from duplicate and superseded order rows."""
    return audits.double_counted_sales(open_source(spark, source).read(ORDERS))


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, distinct values, skew, blanks and string length for every column of every raw table."""
    raw_dfs = _read_raw_tables(spark, source)
    return union_by_name(
        _prepend_labels(audits.profile_columns(df), table_name=table.name)
        for table, df in raw_dfs.items()
    )


def _read_raw_tables(
    spark: SparkSession, source: Source
) -> dict[InputTable, DataFrame]:
    return dict(
        zip(
            RAW_TABLES,
            run_concurrently(spark, open_source(spark, source).read, RAW_TABLES),
            strict=True,
        )
    )


def _prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
