"""Streaming jobs that maintain the current inventory and its derived tables.

State is a published table with one reading per storage and no watermark. Readings are accepted
however late they arrive, inactive storages keep their rows, and replaying a batch is idempotent.
"""

import threading
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, STORAGE_KEY
from dipstick.functions.clock import log_clock_now, timestamp_lit, staleness_flags
from dipstick.plans.inventory import publish_snapshot
from dipstick.plans.loading import (
    CURRENT_INVENTORY,
    select_upsert_candidates,
    merge_readings,
)
from dipstick.plans.masters import get_visible_storages, get_stores
from dipstick.sinks.publication import Outputs, Publication
from dipstick.sources.delimited import SNAPSHOT_FILE
from dipstick.sources.tables import Tables
from dipstick.streaming.runner import create_foreach_batch_writer, run_streams


def stream_latest_reading(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the latest reading for each storage into ``latest_reading``."""
    outputs = Outputs(spark, out_dir)
    table = outputs["latest_reading"]
    readings = select_upsert_candidates(Tables(spark, data_dir).stream("log_inventory"))
    run_streams(
        outputs,
        {
            "latest_reading": create_foreach_batch_writer(
                readings, lambda batch_df: merge_readings(table, batch_df)
            )
        },
        every,
    )
    return table.read(CURRENT_INVENTORY)


def _publish_continuously(
    tables: Tables,
    outputs: Outputs,
    name: str,
    publish: Callable[[DataFrame, Publication], object],
    every: timedelta | None,
) -> Publication:
    """Publish a view of the current readings after every batch and in every idle trigger interval."""
    state = outputs[f"_state/{name}"]
    target = outputs[name]
    lock = threading.Lock()
    batch_processed = threading.Event()

    def process_batch(batch_df: DataFrame) -> None:
        with lock:
            publish(merge_readings(state, batch_df), target)
            batch_processed.set()

    def publish_if_idle() -> None:
        with lock:
            if not batch_processed.is_set():
                publish(state.read(CURRENT_INVENTORY), target)
            batch_processed.clear()

    readings = select_upsert_candidates(tables.stream("log_inventory"))
    run_streams(
        outputs,
        {name: create_foreach_batch_writer(readings, process_batch)},
        every,
        publish_if_idle,
    )
    return target


def stream_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Overwrite the pipe-delimited ``snapshot``, one line per storage, after every batch of readings."""
    tables = Tables(spark, data_dir)

    def publish(inventory_df: DataFrame, target: Publication) -> None:
        publish_snapshot(inventory_df, tables, target)

    snapshot = _publish_continuously(
        tables, Outputs(spark, out_dir), "snapshot", publish, every
    )
    return SNAPSHOT_FILE.read(spark, snapshot.folders[0])


def compute_store_staleness(
    inventory_df: DataFrame, tables: Tables, now: datetime
) -> DataFrame:
    """Return each store's count of storages with readings, oldest update time and staleness flags."""
    return (
        inventory_df.join(get_visible_storages(tables), STORAGE_KEY)
        .select("store_name", "last_updated")
        .unionByName(get_stores(tables).select("store_name"), allowMissingColumns=True)
        .groupBy("store_name")
        .agg(
            F.count("last_updated").alias("storages"),
            F.min("last_updated").alias("oldest_update"),
        )
        .select("*", *staleness_flags("oldest_update", timestamp_lit(now)))
    )


def stream_stale_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Keep ``stale_stores`` up to date for all stores, even when no readings arrive.

    A one-time run evaluates staleness as of ``now``; a continuous run uses the clock.
    """
    tables = Tables(spark, data_dir)

    def publish(inventory_df: DataFrame, target: Publication) -> None:
        target.replace(
            compute_store_staleness(
                inventory_df, tables, log_clock_now() if every else now
            )
        )

    return _publish_continuously(
        tables, Outputs(spark, out_dir), "stale_stores", publish, every
    ).read()
