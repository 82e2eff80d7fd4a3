"""Sinks that write micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval. Without an interval, a query processes available data and stops."""

    checkpoint: str
    interval: str | None = None

    @classmethod
    def of(
        cls, job_name: str, warehouse: Warehouse, interval: str | None = None
    ) -> "StreamOptions":
        """Create options with the checkpoint stored in the warehouse under the job's name."""
        return cls(f"{warehouse.path}/_streams/{job_name}", interval)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch ID."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=options.checkpoint)


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it has already been committed.

    Spark may replay the last batch after a restart. Each query's latest batch ID is committed
    atomically with its rows, so replays can be detected.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_batch_key = f"last_batch:{query_id}"
    if batch_id > table.create_if_missing().version().notes.get(last_batch_key, -1):
        table.append(rows, {last_batch_key: batch_id})


def start_append_sink(
    stream_df: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Append every row of a stateless stream to a table."""
    return start(stream_df, partial(append_once, table.create_if_missing()), options)


def start_overwrite_sink(
    aggregate_df: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Overwrite a table with a streaming aggregate after each batch. Intended for small, date-bucketed results."""
    table.create_if_missing()
    return start(
        aggregate_df, lambda rows, _: table.replace(rows), options, mode="complete"
    )
