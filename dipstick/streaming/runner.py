"""Helpers for starting streaming queries and awaiting their termination."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dipstick.session import stash
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Outputs

log = logging.getLogger(__name__)


def run_streams(
    outputs: Outputs,
    writers: dict[str, DataStreamWriter],
    every: timedelta | None,
    on_tick: Callable[[], None] = lambda: None,
) -> None:
    """Run the named streams once over the available data, or at trigger interval ``every`` until one stops.

    ``on_tick`` is called about once per interval whether or not rows arrived, and at the end of a
    one-time run. If one stream fails, the others are stopped and the exception is propagated.
    """
    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_path = outputs.path(f"_progress/{name}")
            queries.append(
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        if every:
            _wait_until_stopped(queries, every, on_tick)
        else:
            for query in queries:
                query.awaitTermination()
                _report_late_rows(query, after_batch=-1)
            on_tick()
    finally:
        for query in queries:
            query.stop()


def _wait_until_stopped(
    queries: list[StreamingQuery], every: timedelta, on_tick: Callable[[], None]
) -> None:
    last_batch_ids = [-1] * len(queries)
    while not any(
        query.awaitTermination(every.total_seconds() / len(queries))
        for query in queries
    ):
        last_batch_ids = list(map(_report_late_rows, queries, last_batch_ids))
        on_tick()


def _report_late_rows(query: StreamingQuery, after_batch: int) -> int:
    """Warn about rows dropped by the watermark since ``after_batch``, and return the last batch ID checked."""
    progress_updates = [
        progress
        for progress in query.recentProgress
        if progress.batchId > after_batch and progress.numInputRows
    ]
    dropped_count = sum(
        operator.numRowsDroppedByWatermark
        for progress in progress_updates
        for operator in progress.stateOperators
    )
    if dropped_count:
        log.warning(
            "At least %d rows landed behind the watermark and were not counted.",
            dropped_count,
        )
    return max([after_batch, *(progress.batchId for progress in progress_updates)])


def quarantine_late_rows(late_df: DataFrame, quarantine: DailyLog) -> None:
    """Append a batch's late rows to the quarantine table and log their count."""
    late_df = stash(late_df)
    if count := late_df.count():
        log.warning(
            "%d rows came too late to count and are kept in %s.", count, quarantine.path
        )
        quarantine.append_missing(late_df)


def create_append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet table. Spark's file sink guarantees exactly-once writes."""
    return rows.writeStream.format("parquet").outputMode("append").option("path", path)


def create_foreach_batch_writer(
    rows: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that calls ``handler`` for each micro-batch. The last batch may be replayed on restart."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        handler(batch_df)

    return rows.writeStream.foreachBatch(process_batch)


def append_and_read(
    rows: DataFrame, outputs: Outputs, name: str, every: timedelta | None
) -> DataFrame:
    """Append a stream to the table ``name`` and return the full table."""
    run_streams(outputs, {name: create_append_writer(rows, outputs.path(name))}, every)
    return outputs.spark.read.schema(rows.schema).parquet(outputs.path(name))
