"""Read and parse order exports: unquoted, pipe-delimited files with the raw order columns in schema order.

Spark's CSV reader and casts are too permissive for this format (they trim, round and accept signs), so fields are
validated against regular expressions before casting.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

from tillhouse.functions.dates import to_utc_ntz
from tillhouse.sources.schemas import LOADED_AT, ORDERS

HEADER_PREFIX = f"{ORDERS.key}|"

# Reject reasons for lines with the correct field count, in priority order. Only the first match is reported.
REJECT_REASONS = ("bad_id", "bad_timestamp", "bad_amount", "too_long")

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in a directory as one row per line, with the columns of ``order_export_lines``.

    ``received_at`` is the file modification time in UTC. Line IDs are unique within a single read.
    """
    return spark.read.text(folder).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
        to_utc_ntz("_metadata.file_modification_time").alias("received_at"),
    )


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed order columns, or a ``reject_reason`` and its ``line_text`` if invalid.

    Header lines and empty lines are skipped. Empty fields become null, except for the load time, which defaults
    to the file's ``received_at``.
    """
    line_text = col("line_text")
    split_df = lines_df.where(
        (line_text != "") & ~line_text.startswith(HEADER_PREFIX)
    ).withColumn("fields", split(line_text, r"\|", -1))
    fields_df = split_df.withColumns(
        {
            name: nullif(get("fields", position), lit(""))
            for position, name in enumerate(ORDERS.columns)
        }
    )

    field_checks = [
        _validate_field(col(name), data_type)
        for name, data_type in ORDERS.columns.items()
    ]
    reject_reason = when(size("fields") != len(ORDERS.columns), "field_count")
    for reason in REJECT_REASONS:
        reject_reason = reject_reason.when(
            reduce(
                or_,
                [
                    is_invalid
                    for check_reason, is_invalid in field_checks
                    if check_reason == reason
                ],
            ),
            reason,
        )

    is_valid = col("reject_reason").isNull()
    typed_columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in ORDERS.schema
    }
    typed_columns[LOADED_AT] = coalesce(typed_columns[LOADED_AT], "received_at")
    return fields_df.withColumn("reject_reason", reject_reason).select(
        "line_id",
        "file_name",
        *(when(is_valid, value).alias(name) for name, value in typed_columns.items()),
        "reject_reason",
        when(~is_valid, line_text).alias("line_text"),
    )


def _validate_field(field: Column, data_type: DataType) -> tuple[str, Column]:
    """Return the reject reason for this data type and the condition that triggers it. Nulls are never rejected."""
    if isinstance(data_type, LongType):
        return "bad_id", ~field.rlike(_ID_PATTERN)
    if isinstance(data_type, TimestampNTZType):
        return "bad_timestamp", field.isNotNull() & (
            ~field.rlike(_TIME_PATTERN) | field.try_cast(data_type).isNull()
        )
    if isinstance(data_type, DecimalType):
        return "bad_amount", ~field.rlike(_AMOUNT_PATTERN)
    return "too_long", length(field) > data_type.length
