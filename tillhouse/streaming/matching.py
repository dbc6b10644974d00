"""Join the order line stream to the order header stream.

A stream-stream outer join emits an unmatched line only after both watermarks advance, so the last lines of an idle
stream would never be emitted. It also keeps all lines of a hot order in one state partition. Instead, both streams
go through a single sink, which joins each micro-batch with a persisted buffer of the last few days.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from tillhouse.defaults import LIVE_SCHEMA
from tillhouse.functions.dates import epoch_micros, hour_interval, wall_clock
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.schemas import LOADED_AT
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Batch, WriteRequest, write_tables
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import OutOfOrderError, Sink, run_streams

_LINE_COLUMNS = ("product_id", "quantity")
_HEADER_COLUMNS = ("customer_id", "store_id", "order_timestamp")
_PENDING = "waiting"
_MICROS_PER_HOUR = 3_600_000_000


def match_lines_to_headers(
    lines: DataFrame,
    headers: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 48,
    interval: str | None = None,
) -> DataFrame:
    """Join each line to every header of its order loaded ``within_hours`` of it, in ``live.order_line_matches``.

    An unmatched line produces one row with null header columns, flagged ``waiting`` while its header can still
    arrive. Only those rows are rewritten by the next batch; all others are final. Each stream must deliver its loads
    in order, but one may lag behind the other.
    """
    partition_expr = f"if(waiting, '{_PENDING}', 'final')"
    matches = warehouse.table(
        "order_line_matches", LIVE_SCHEMA, partition_by=partition_expr, rebalance=False
    )
    buffer = warehouse.table("order_line_matches_buffer", LIVE_SCHEMA)
    is_line = isnotnull("order_item_id")
    combined_stream = union_by_name(
        [
            lines.select("order_id", LOADED_AT, "order_item_id", *_LINE_COLUMNS),
            headers.select("order_id", LOADED_AT, *_HEADER_COLUMNS),
        ]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if buffer.has_taken(batch):
            return
        buffered = buffer.read_or_empty(like=batch_df)
        flagged = union_by_name(
            [
                batch_df.withColumn("new", lit(True)),
                buffered.withColumn("new", lit(False)),
            ]
        )
        events = materialize(
            flagged.groupBy(*batch_df.columns).agg(bool_and("new").alias("new"))
        )
        min_new_load_time, *max_load_times = events.agg(
            F.min(when(col("new"), col(LOADED_AT))),
            *(F.max(when(side, col(LOADED_AT))) for side in (is_line, ~is_line)),
        ).first()
        if (
            min_new_load_time
            and min_new_load_time.isoformat()
            < buffer.current().notes.get("reached", "")
        ):
            raise OutOfOrderError(
                f"the load of {min_new_load_time} arrived after both streams had passed it"
            )

        # The slower stream sets the watermark: neither stream can still deliver anything older.
        watermark = min(ts or datetime.min for ts in max_load_times)
        cutoff = wall_clock(watermark) - hour_interval(within_hours)
        joined = _match_lines_to_headers(
            events.where(is_line), events.where(~is_line), within_hours
        )
        is_pending = isnull("header_ingested_at") & (col("line_ingested_at") >= cutoff)
        # Retain headers while any buffered line can match them, or that line would later appear unmatched.
        retain = col(LOADED_AT) >= when(is_line, cutoff).otherwise(
            cutoff - hour_interval(within_hours)
        )
        write_tables(
            WriteRequest(
                matches, joined.withColumn("waiting", is_pending), replaces=[_PENDING]
            ),
            WriteRequest(
                buffer,
                events.where(retain).drop("new"),
                replaces=None,
                notes={"reached": watermark.isoformat()},
            ),
            batch=batch,
        )

    run_streams(
        warehouse,
        Sink("order_line_matches", combined_stream, process_batch),
        interval=interval,
    )
    return matches.read()


def _match_lines_to_headers(
    lines: DataFrame, headers: DataFrame, within_hours: int
) -> DataFrame:
    """Return the matches that involve a ``new`` row, plus all unmatched lines.

    This is a range join over time buckets as wide as a header's match window, so each window overlaps exactly two
    buckets. Adding the bucket to the join key avoids comparing the lines of a frequently resent order with all of
    its headers.
    """
    tolerance = hour_interval(within_hours)
    line_ts = col("line_ingested_at")
    header_ts = col("header_ingested_at")

    def to_bucket(ts: Column) -> Column:
        micros = epoch_micros(ts)
        return micros - pmod(micros, lit(2 * within_hours * _MICROS_PER_HOUR))

    left = lines.select(
        "order_item_id",
        col(LOADED_AT).alias("line_ingested_at"),
        "order_id",
        *_LINE_COLUMNS,
        "new",
    )
    right = headers.select(
        "order_id",
        col(LOADED_AT).alias("header_ingested_at"),
        *_HEADER_COLUMNS,
        col("new").alias("new_header"),
    )
    joined = skew_join(
        left.withColumn("period", to_bucket(line_ts)),
        right.withColumn(
            "period",
            explode(
                array(
                    to_bucket(header_ts - tolerance), to_bucket(header_ts + tolerance)
                )
            ),
        ),
        ["order_id", "period"],
        "left",
        where=line_ts.between(header_ts - tolerance, header_ts + tolerance),
    )
    return joined.where(header_ts.isNull() | col("new") | col("new_header")).select(
        "order_item_id",
        line_ts,
        header_ts,
        "order_id",
        *_LINE_COLUMNS,
        *_HEADER_COLUMNS,
    )
