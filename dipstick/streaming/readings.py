"""Streaming jobs for inventory readings: ingestion, windowed aggregation and alerting."""

from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, EXPIRY_MINUTES, POLL_INTERVAL, STORAGE_KEY
from dipstick.functions.clock import (
    MICROSECOND,
    interval_lit,
    from_event_time,
    log_clock_now,
    timestamp_lit,
    to_event_time,
)
from dipstick.functions.gauges import all_not_null, is_low, is_displayed_storage
from dipstick.operators.joins import join_dimension
from dipstick.operators.timeline import Timeline
from dipstick.plans.loading import get_rejection_reason
from dipstick.plans.masters import get_storage_warning_levels
from dipstick.session import stash
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Outputs
from dipstick.sources.schemas import (
    FLAG,
    INT,
    STORAGE_IDS,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    columns,
)
from dipstick.sources.tables import Tables
from dipstick.streaming.runner import (
    append_and_read,
    create_append_writer,
    create_foreach_batch_writer,
    run_streams,
    quarantine_late_rows,
)

# State per storage: one ``settled`` point up to which alerts are final, plus any later pending points.
LOW_STATE = columns(
    **STORAGE_IDS, last_updated=TIME, low=FLAG, warning_level=INT, settled=FLAG
)
ALERTS = columns(**STORAGE_IDS, changed_at=TIME, change=TEXT, warning_level=INT)


def stream_inventory_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append arriving readings to ``log_inventory.parquet`` exactly once, and return that log.

    Copies are found by looking at the stored hours they fall in, so no reading is ever too late and
    the stream keeps no state. Rows without ids or time are quarantined.
    """
    outputs = Outputs(spark, out_dir)
    path = outputs.path("log_inventory.parquet")
    inventory_log = DailyLog(
        spark, path, TABLE_SCHEMAS["log_inventory"], "last_updated", by_hour=True
    )
    readings = (
        Tables(spark, data_dir)
        .stream("log_inventory")
        .withColumn("reason", get_rejection_reason())
    )
    writers = {
        "log_inventory": create_foreach_batch_writer(
            readings.where(~all_not_null("reason")), inventory_log.append_missing
        ),
        "bad_readings": create_append_writer(
            readings.where(all_not_null("reason")), outputs.path("quarantine/readings")
        ),
    }
    run_streams(outputs, writers, every)
    return inventory_log.read()


def stream_interval_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Aggregate readings by site and poll interval, appending closed windows to ``site_intervals``.

    A window closes and its state is evicted once a reading from 17 minutes after its end arrives.
    Future-dated readings are dropped because they would advance the watermark past every open window.
    A one-off run uses ``now`` as the current time; a long-running stream uses the wall clock.
    """
    current_time = (
        from_event_time(F.current_timestamp()) if every else timestamp_lit(now)
    )
    interval_stats = (
        Tables(spark, data_dir)
        .stream("log_inventory")
        .where(
            is_displayed_storage()
            & all_not_null(*STORAGE_KEY)
            & (F.col("last_updated") <= current_time)
        )
        .select(
            "site_id",
            "last_updated",
            "gross_volume",
            to_event_time("last_updated").alias("event_time"),
        )
        .withWatermark("event_time", f"{EXPIRY_MINUTES} minutes")
        .groupBy("site_id", F.window("event_time", f"{POLL_INTERVAL.seconds} seconds"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("gross_volume").isNull()).alias("missing_volumes"),
            F.min("last_updated").alias("first_reading"),
            F.max("last_updated").alias("last_reading"),
        )
        .select(
            "site_id",
            from_event_time(F.col("window.start")).alias("interval_start"),
            from_event_time(F.col("window.end")).alias("interval_end"),
            "readings",
            "missing_volumes",
            "first_reading",
            "last_reading",
        )
    )
    return append_and_read(
        interval_stats, Outputs(spark, out_dir), "site_intervals", every
    )


def _find_low_status_runs(points: DataFrame, measured_on: DataFrame) -> DataFrame:
    """Group each storage's points into runs of low or normal status; the first contains its ``settled`` point."""
    aggregations = dict.fromkeys(["low", "warning_level", "settled"], F.max)
    timeline = Timeline.of_points(
        points, STORAGE_KEY, "last_updated", aggregations, measured_on
    )
    return timeline.runs(
        ["low"], warning_level=F.max("warning_level"), settled=F.max("settled")
    ).rows


def _get_status_transitions(runs: DataFrame) -> DataFrame:
    change = F.when(F.col("low"), "low").otherwise("recovered").alias("change")
    new_runs = runs.where(~F.col("settled"))
    return new_runs.select(
        *STORAGE_KEY, F.col("run_first").alias("changed_at"), change, "warning_level"
    )


def _get_finalized_points(runs: DataFrame) -> DataFrame:
    """Return the end of each storage's last run as its ``settled`` point.

    A trailing normal reading is not finalized, since a low reading with the same timestamp may still arrive.
    """
    is_end_provisional = ~F.col("low") & (F.col("run_rows") > 1)
    finalized_until = F.when(
        is_end_provisional, F.col("run_last") - interval_lit(MICROSECOND)
    ).otherwise(F.col("run_last"))
    return runs.groupBy(*STORAGE_KEY).agg(
        F.max(finalized_until).alias("last_updated"),
        F.max_by("low", "run_last").alias("low"),
        F.lit(True).alias("settled"),
    )


def stream_low_level_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Append to ``low_level_alerts`` when a storage falls to its warning level and when it recovers.

    Appended alerts are never retracted, so readings older than the storage's watermark are quarantined.
    Alerts that on-time readings could still invalidate stay in ``provisional_alerts`` until finalized:
    recoveries at the storage's latest timestamp, and alerts dated after the current time (``now`` for
    a one-off run, otherwise the wall clock). Both final and provisional alerts are returned.

    Each batch is sorted on a time-sliced timeline, so a high-volume gauge's backlog is spread across
    many tasks. Alerts are written before the state is updated, so a failure in between loses no alerts.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    readings = (
        tables.stream("log_inventory")
        .where(is_displayed_storage() & all_not_null(*STORAGE_KEY, "last_updated"))
        .select(*STORAGE_KEY, "last_updated", "gross_volume")
    )
    alert_log = DailyLog(spark, outputs.path("low_level_alerts"), ALERTS, "changed_at")
    late_readings_log = DailyLog(
        spark, outputs.path("quarantine/late_readings"), readings.schema, "last_updated"
    )
    state = outputs["_state/low_level_alerts"]
    provisional_alerts = outputs["provisional_alerts"]
    get_warning_levels = cache(lambda: stash(get_storage_warning_levels(tables)))
    reading_time = F.col("last_updated")

    def update_alerts_and_state(batch: DataFrame, batch_id: int) -> None:
        previous_state = state.read(LOW_STATE)
        finalized_points = stash(
            get_warning_levels()
            .join(
                previous_state.where("settled").drop("warning_level"),
                STORAGE_KEY,
                "left",
            )
            .withColumn(
                "last_updated", F.coalesce(reading_time, timestamp_lit(datetime.min))
            )
            .fillna({"low": False, "settled": True})
        )
        watermarks = finalized_points.select(
            *STORAGE_KEY, "warning_level", reading_time.alias("judged_until")
        )
        enriched_batch = join_dimension(batch, watermarks, STORAGE_KEY).withColumns(
            {"low": is_low(), "settled": F.lit(False)}
        )
        if state.version:
            quarantine_late_rows(
                enriched_batch.where(reading_time < F.col("judged_until")),
                late_readings_log,
            )
        candidate_points = enriched_batch.where(
            reading_time > F.col("judged_until")
        ).select(*LOW_STATE.names)
        candidate_points = candidate_points.unionByName(
            previous_state.where("NOT settled")
        )

        is_due = reading_time <= timestamp_lit(log_clock_now() if every else now)
        runs = stash(
            _find_low_status_runs(
                candidate_points.where(is_due).unionByName(finalized_points), batch
            )
        )
        is_provisional = (
            F.col("run_next").isNull()
            & (F.col("run_rows") == 1)
            & ~F.col("low")
            & ~F.col("settled")
        )
        alert_log.append_missing(_get_status_transitions(runs.where(~is_provisional)))
        provisional_points = (
            runs.where(is_provisional)
            .withColumnRenamed("run_first", "last_updated")
            .select(*LOW_STATE.names)
        )
        pending_points = (
            candidate_points.where(~is_due).distinct().unionByName(provisional_points)
        )
        next_state = pending_points.unionByName(
            _get_finalized_points(runs.where(~is_provisional)), allowMissingColumns=True
        )
        state.replace(next_state, batch_id=batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if state.notes.get("batch_id") != batch_id:
            update_alerts_and_state(batch, batch_id)
        points = state.read(LOW_STATE)
        provisional_alerts.replace(
            _get_status_transitions(_find_low_status_runs(points, points))
        )

    run_streams(
        outputs,
        {"low_level_alerts": readings.writeStream.foreachBatch(process_batch)},
        every,
    )
    return alert_log.read().unionByName(provisional_alerts.read(ALERTS))
