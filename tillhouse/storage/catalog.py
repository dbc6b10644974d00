"""Spark catalog helpers for exposing the warehouse to SQL users."""

import re
from contextlib import AbstractContextManager
from threading import RLock

from pyspark.sql import SparkSession

_PERSISTENT_SCHEMA_MARKER = "Kept by a Tillhouse warehouse"

_name_locks: dict[str, AbstractContextManager] = {}


def validate_identifier(name: str) -> str:
    """Return the trimmed schema or table name after validating that it is safe in both SQL and paths."""
    trimmed = name.strip()
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", trimmed):
        raise ValueError(f"{name!r} is not a valid schema or table name")
    return trimmed


def parquet_relation(location: str) -> str:
    """Return a SQL relation for the Parquet files at ``location``, for use in a FROM clause."""
    return "parquet.`{}`".format(location.replace("`", "``"))


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with get_name_lock(name):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{escaped_location}'")


def mark_schema_persistent(spark: SparkSession, schema: str) -> None:
    """Mark a schema as belonging to a persistent warehouse."""
    spark.sql(f"COMMENT ON SCHEMA {schema} IS '{_PERSISTENT_SCHEMA_MARKER}'")


def is_schema_persistent(spark: SparkSession, schema: str) -> bool:
    """Return whether the schema is marked as belonging to a persistent warehouse."""
    return (
        spark.catalog.databaseExists(schema)
        and spark.catalog.getDatabase(schema).description == _PERSISTENT_SCHEMA_MARKER
    )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update a view. An existing view is altered because replacing it would briefly drop it."""
    with get_name_lock(name):
        ddl_command = "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW"
        spark.sql(f"{ddl_command} {name} AS {query}")


def get_name_lock(name: str) -> AbstractContextManager:
    """Return the lock that stops other threads in this application from defining the named schema or view."""
    return _name_locks.setdefault(name, RLock())
