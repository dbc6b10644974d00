"""Helpers for building small test inputs and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillhouse.sources.schemas import INPUT_TABLES, LOADED_AT, RAW_TABLES, InputTable
from tillhouse.storage.tables import Table

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from dicts. Missing columns are null; decimals, dates and timestamps may be strings."""

    def parse_value(value, data_type):
        parser = _PARSERS.get(type(data_type))
        return value if value is None or parser is None else parser(str(value))

    records = [
        {
            field.name: parse_value(row.get(field.name), field.dataType)
            for field in schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def raw(spark: SparkSession, table: InputTable, *rows: dict) -> DataFrame:
    """Create a DataFrame for an input table, with the ingestion date defaulting to 2025-01-01."""
    records = ({LOADED_AT: "2025-01-01"} | row for row in rows)
    return spark.createDataFrame(
        create_arrow_table(table.schema, records), table.schema
    )


def write_tables(data_dir: Path, rows_by_table: dict[InputTable, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = ({LOADED_AT: "2025-01-01"} | row for row in rows_by_table.get(table, []))
        pq.write_table(
            create_arrow_table(table.schema, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(table_name: str) -> AbstractContextManager:
    """Inject and expect a crash after the table's files are written but before they become visible to readers."""
    return _crash_at_step("publish", table_name)


def crash_after_commit(table_name: str) -> AbstractContextManager:
    """Inject and expect a crash immediately after the write to the table is committed."""
    return _crash_at_step("register", table_name)


@contextmanager
def _crash_at_step(step: str, table_name: str) -> Iterator[None]:
    original_method = getattr(Table, step)

    def crash_or_delegate(table: Table, *args) -> None:
        if table.name == table_name:
            raise SimulatedCrash(f"stopped at {table_name}")
        original_method(table, *args)

    expected_failure = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=f"stopped at {table_name}"
    )
    with mock.patch.object(Table, step, crash_or_delegate), expected_failure:
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_duckdb_query(
    data_dir: str, sql: str, result_df: DataFrame | None = None
) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir``, exposing ``result_df`` as the view ``result`` if given."""
    with connect_duckdb(data_dir) as connection:
        if result_df is not None:
            connection.from_arrow(result_df.toArrow()).create_view("result")
        return connection.sql(sql).df()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with a view per input table, plus latest-record-per-key views without the ``_raw`` suffix."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    for table in RAW_TABLES:
        if (Path(data_dir) / f"{table.name}.parquet").exists():
            is_latest = f"row_number() OVER (PARTITION BY {table.key} ORDER BY {LOADED_AT} DESC) = 1"
            connection.sql(
                f"CREATE VIEW {table.name.removesuffix('_raw')} AS FROM {table.name} QUALIFY {is_latest}"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB query, ignoring row order and floating-point rounding."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        expected = sorted(relation.fetchall(), key=_nulls_first_key)
        actual = sorted(
            connection.from_arrow(result_df.toArrow()).fetchall(), key=_nulls_first_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _nulls_first_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
