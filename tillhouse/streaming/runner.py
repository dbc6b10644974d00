"""Write streams to warehouse tables with exactly-once semantics.

After a restart, Spark replays the last micro-batch with the same batch ID and rows. Every table write carries that
ID, and a table skips a batch it has already committed. A job that reads one of its own tables commits that table
last, so a replayed batch sees the same state as the first attempt.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.keyed import KeyedTable
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import Batch, Table
from tillhouse.storage.warehouse import Warehouse

_POLL_SECONDS = 5


class OutOfOrderError(RuntimeError):
    """Raised when a job that requires ``ingestion_date`` order receives a load too late to process it correctly."""


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its micro-batch handler. The name identifies its checkpoint."""

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"


def append_sink(name: str, stream_df: DataFrame, table: Table) -> Sink:
    """Create a sink that appends the rows of a stateless stream to a table."""
    return Sink(
        name, stream_df, lambda batch_df, batch: table.append(batch_df, batch=batch)
    )


def upsert_sink(name: str, aggregated_df: DataFrame, table: KeyedTable) -> Sink:
    """Create a sink that upserts the updated groups of a streaming aggregation into a table."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.changes.has_taken(batch):
            # Spark commits aggregation state only when the output is consumed, so evaluate replayed batches too.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(batch_df, batch)

    return Sink(name, aggregated_df, upsert_batch, output_mode="update")


def run_streams(
    warehouse: Warehouse, *sinks: Sink, interval: str | None = None
) -> None:
    """Run one query per sink concurrently until all terminate. If one fails, the others are stopped."""
    queries: list[StreamingQuery] = []
    try:
        for sink in sinks:
            queries.append(_start(warehouse, sink, interval))
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
            for sink, query in zip(sinks, queries, strict=True):
                _fail_on_dropped_rows(sink, query)
    finally:
        for query in queries:
            query.stop()


def _start(warehouse: Warehouse, sink: Sink, interval: str | None) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink.write(batch_df, Batch(sink.name, batch_id))

    writer = (
        sink.rows.writeStream.outputMode(sink.output_mode)
        .option(
            "checkpointLocation", warehouse.job_folder(f"stream_{sink.name}").location
        )
        .foreachBatch(process_batch)
    )
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    ).start()


def _fail_on_dropped_rows(sink: Sink, query: StreamingQuery) -> None:
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        raise OutOfOrderError(f"{sink.name} received rows from behind its watermark")
