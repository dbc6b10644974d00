"""Data quality tests. Each test returns its failing rows and passes if there are none."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.defaults import AUDIT_SCHEMA
from tillhouse.functions.money import MONEY_TYPE, sum_amount
from tillhouse.models.staging import DIM_CUSTOMERS, FACT_SALES
from tillhouse.operators.frames import merge_aggregates
from tillhouse.session import run_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.schemas import (
    CUSTOMERS,
    INPUT_TABLES,
    ORDERS,
    SchemaMismatchError,
)
from tillhouse.storage.tables import MissingTableError
from tillhouse.storage.warehouse import Warehouse

RESULTS_TABLE = "data_test_results"

_RESULT_COLUMNS = {
    "test_name": "string",
    "failing_rows": "long",
    "passed": "boolean",
    "built_value": MONEY_TYPE,
    "raw_value": MONEY_TYPE,
    "status": "string",
    "error": "string",
}


class FailedCheckError(RuntimeError):
    """Raised when a job's output fails validation and is not published."""


@dataclass(frozen=True)
class DataTestResult:
    """A test's failing rows and a single-row summary with ``failing_rows``, ``built_value`` and ``raw_value``."""

    offenders: DataFrame
    figures: DataFrame


@dataclass(frozen=True)
class DataTestReport:
    """The stored result of every test, the failing rows of those that could run, and whether all tests passed."""

    results: DataFrame
    offenders: dict[str, DataFrame]
    passed: bool


def negative_orders(sales: DataFrame) -> DataTestResult:
    """Check that no sales row has a negative amount. Zero and null amounts pass."""
    return _counted(
        sales.where(col("total_order_amount") < 0).select(
            "order_id", "total_order_amount"
        )
    )


def reconcile_sales_total(
    sales: DataFrame, raw_orders: DataFrame, strict: bool = False
) -> DataTestResult:
    """Check that revenue in the sales fact matches the raw orders to the cent.

    A side with no amounts has a null total, which passes unless ``strict`` enables null-safe comparison.
    """
    totals = merge_aggregates(
        sales.agg(sum_amount("total_order_amount").alias("fact_amount")),
        raw_orders.agg(sum_amount("total_order_amount").alias("raw_amount")),
    )
    fact_amount = col("fact_amount")
    raw_amount = col("raw_amount")
    return _comparison_result(
        totals.select(
            fact_amount,
            raw_amount,
            (
                ~fact_amount.eqNullSafe(raw_amount)
                if strict
                else fact_amount != raw_amount
            ).alias("differs"),
        )
    )


def reconcile_customer_count(
    customers: DataFrame, raw_customers: DataFrame, strict: bool = False
) -> DataTestResult:
    """Check that the customer dimension and the raw table have the same number of distinct customers.

    Distinct counts cannot detect duplicated rows, so ``strict`` also compares row counts.
    """
    counts = merge_aggregates(
        customers.agg(
            count_distinct("customer_id").alias("dim_count"),
            count("*").alias("dim_rows"),
        ),
        raw_customers.agg(
            count_distinct("customer_id").alias("raw_count"),
            count("*").alias("raw_rows"),
        ),
    )
    is_mismatch = col("dim_count") != col("raw_count")
    if strict:
        is_mismatch |= col("dim_rows") != col("raw_rows")
    return _comparison_result(
        counts.select("dim_count", "raw_count", is_mismatch.alias("differs"))
    )


def _comparison_result(comparison_df: DataFrame) -> DataTestResult:
    """Build a test result from a single row holding a built value, a raw value and a mismatch flag."""
    built_col, raw_col, mismatch_col = comparison_df.columns
    metrics = comparison_df.select(
        when(col(mismatch_col), 1).otherwise(0).cast("long").alias("failing_rows"),
        col(built_col).cast(MONEY_TYPE).alias("built_value"),
        col(raw_col).cast(MONEY_TYPE).alias("raw_value"),
    )
    return DataTestResult(
        comparison_df.where(mismatch_col).select(built_col, raw_col), metrics
    )


def select_test(
    statement: str, source: RawSource, warehouse: Warehouse
) -> DataTestResult:
    """Run a custom SQL test, given as a SELECT statement that returns the failing rows.

    Input tables and tables in the default schema can be referenced unqualified; all others must be schema-qualified.
    The statement runs as a subquery, so one that would modify a table fails to parse.
    """
    tokens = set(re.findall(r"\w+", statement.lower()))
    ctes = {
        table.name: source.select_sql(table, "*")
        for table in INPUT_TABLES
        if table.name in tokens
    }
    for table in warehouse.tables():
        schema, _, name = table.name.lower().partition(".")
        if {schema, name} <= tokens:
            table.register()
        if name in tokens and schema == warehouse.schema().lower():
            ctes[name] = table.select_sql()
    with_clause = (
        "WITH " + ", ".join(f"{name} AS ({query})" for name, query in ctes.items())
        if ctes
        else ""
    )
    return _counted(
        warehouse.spark.sql(
            f"{with_clause} SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
        )
    )


def _counted(failing_df: DataFrame) -> DataTestResult:
    null_cols = [
        lit(None).cast(MONEY_TYPE).alias(name) for name in ("built_value", "raw_value")
    ]
    return DataTestResult(
        failing_df, failing_df.agg(count("*").alias("failing_rows"), *null_cols)
    )


DATA_TESTS: dict[str, Callable[[RawSource, Warehouse, bool], DataTestResult]] = {
    "negative_orders": lambda source, warehouse, strict: negative_orders(
        warehouse.table(FACT_SALES.name).read()
    ),
    "reconcile_sales_total": lambda source, warehouse, strict: reconcile_sales_total(
        warehouse.table(FACT_SALES.name).read(), source.read(ORDERS), strict
    ),
    "reconcile_customer_count": lambda source, warehouse, strict: reconcile_customer_count(
        warehouse.table(DIM_CUSTOMERS.name).read(), source.read(CUSTOMERS), strict
    ),
}


def run_data_tests(
    source: RawSource,
    warehouse: Warehouse,
    only: Sequence[str] | None = None,
    *,
    custom: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataTestReport:
    """Run all built-in and custom tests, or just those named in ``only``.

    ``custom`` maps test names to :func:`select_test` statements. ``strict`` also fails a reconciliation on an empty
    side or duplicated rows. A test's ``status`` is 'pass', 'fail', or 'error' if it cannot run; errors count as not
    passed. The results overwrite ``audit.data_test_results``. Tests run independently and modify no other table.
    """
    tests = {
        name: partial(test, source, warehouse, strict)
        for name, test in DATA_TESTS.items()
    }
    for name, statement in (custom or {}).items():
        if name in tests:
            raise ValueError(f"{name} is the name of a built-in test")
        tests[name] = partial(select_test, statement, source, warehouse)
    if unknown_tests := set(only or ()) - set(tests):
        raise ValueError(f"unknown data tests: {', '.join(sorted(unknown_tests))}")
    failing_dfs = {}

    def run_test(name: str) -> dict:
        try:
            result = tests[name]()
            (metrics,) = result.figures.collect()
        except (
            PySparkException,
            Py4JJavaError,
            MissingTableError,
            SchemaMismatchError,
        ) as exc:
            return {
                "test_name": name,
                "passed": False,
                "status": "error",
                "error": str(exc).strip().split("\n")[0],
            }
        failing_dfs[name], passed = result.offenders, metrics.failing_rows == 0
        return {
            "test_name": name,
            "passed": passed,
            "status": "pass" if passed else "fail",
            **metrics.asDict(),
        }

    def to_struct(row: dict) -> Column:
        return struct(
            *(
                lit(row.get(name)).cast(data_type).alias(name)
                for name, data_type in _RESULT_COLUMNS.items()
            )
        )

    rows = run_concurrently(
        warehouse.spark, run_test, [name for name in tests if not only or name in only]
    )
    table = warehouse.table(RESULTS_TABLE, AUDIT_SCHEMA)
    table.replace(
        warehouse.spark.range(0, 1, 1, 1).select(inline(array(*map(to_struct, rows))))
    )
    return DataTestReport(
        table.read(), failing_dfs, passed=all(row["passed"] for row in rows)
    )
