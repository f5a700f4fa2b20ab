"""Streaming jobs that detect patterns in incoming alarms."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipstick.fleet import DEFAULT_NOW, EXPIRY_MINUTES, POLL_INTERVAL, TANK_KEY
from dipstick.functions.clock import (
    MINUTE,
    interval_lit,
    log_clock_now,
    timestamp_lit,
    slot_index,
)
from dipstick.functions.gauges import all_not_null, is_tank
from dipstick.operators.joins import lookup
from dipstick.operators.slicing import deduplicate_skewed_rows
from dipstick.plans.alarms import is_real_alarm, tank_alarms
from dipstick.session import settings, run_concurrently, stash
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Outputs
from dipstick.sources.schemas import BIGINT, DOUBLE, INT, TIME, columns
from dipstick.sources.tables import Tables
from dipstick.streaming.runner import (
    create_foreach_batch_writer,
    run_streams,
    quarantine_late_rows,
)

_ALARM = {
    "alarm_id": BIGINT,
    "site_id": BIGINT,
    "storage_id": BIGINT,
    "code": INT,
    "date_time": TIME,
}
ALARM_SIDE = columns(**_ALARM)
READING_SIDE = columns(
    site_id=BIGINT, storage_id=BIGINT, read_at=TIME, gross_volume=DOUBLE
)
PAIRS = columns(**_ALARM, read_at=TIME, gross_volume=DOUBLE)

_DEVICE = {"site_id": BIGINT, "code": INT, "device": BIGINT}
_BURST = {**_DEVICE, "first_raised": TIME, "last_raised": TIME, "alarms": BIGINT}
BURSTS = columns(**_BURST)

# Alarms that may still be redelivered keep their own row and ID for deduplication. Older ones are merged.
BURST_PARTS = columns(**_BURST, alarm_id=BIGINT)

_LATENESS = EXPIRY_MINUTES * MINUTE


def _merge_adjacent_intervals(parts: DataFrame) -> DataFrame:
    """Merge each device's partial bursts that are at most one poll interval apart."""
    session_gap = (
        F.col("last_raised") - F.col("first_raised") + interval_lit(POLL_INTERVAL)
    ).cast("decimal(18,6)")
    return (
        parts.groupBy(
            *_DEVICE,
            F.session_window("first_raised", F.make_interval(secs=session_gap)),
        )
        .agg(
            F.min("first_raised").alias("first_raised"),
            F.max("last_raised").alias("last_raised"),
            F.sum("alarms").alias("alarms"),
        )
        .select(*BURSTS.names)
    )


def stream_alarm_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    now: datetime = DEFAULT_NOW,
    fewest_alarms: int = 3,
) -> DataFrame:
    """Sessionize alarms by device and alarm code, and append closed bursts to ``alarm_bursts``.

    Consecutive alarms in a burst are at most one poll interval apart. A burst closes once the watermark,
    which trails the latest alarm by 17 minutes, reaches the end of that gap. Late alarms are quarantined.

    Only alarms up to the current time (``now`` in a one-time run, otherwise the clock) advance the
    watermark, so clock skew on one device cannot make every other alarm late. Bursts that only a
    future-dated alarm would close are returned with the stored bursts but remain open.
    """
    outputs = Outputs(spark, out_dir)
    alarms = (
        Tables(spark, data_dir)
        .stream("log_alarms")
        .where(is_real_alarm() & all_not_null("site_id", "date_time"))
    )
    alarms = alarms.select("alarm_id", *_DEVICE, "date_time")
    burst_log = DailyLog(spark, outputs.path("alarm_bursts"), BURSTS, "first_raised")
    quarantine = DailyLog(
        spark, outputs.path("quarantine/late_alarms"), alarms.schema, "date_time"
    )
    state = outputs["_state/alarm_bursts"]
    last_raised = F.col("last_raised")
    is_burst = F.col("alarms") >= fewest_alarms

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state.notes.get("batch_id") == batch_id:
            return
        max_event_time = datetime.fromisoformat(
            state.notes.get("newest", datetime.min.isoformat())
        )
        is_on_time = F.col("date_time") > timestamp_lit(max_event_time) - interval_lit(
            _LATENESS
        )
        if state.version:
            quarantine_late_rows(batch_df.where(~is_on_time), quarantine)
        part_columns = {
            "first_raised": F.col("date_time"),
            "last_raised": F.col("date_time"),
            "alarms": F.lit(1),
        }
        new_parts = (
            batch_df.where(is_on_time)
            .withColumns(part_columns)
            .select(*BURST_PARTS.names)
        )
        parts = stash(state.read(BURST_PARTS).unionByName(new_parts).distinct())

        current_time = timestamp_lit(log_clock_now() if every else now)
        max_event_time = max(
            max_event_time,
            parts.where(last_raised <= current_time).agg(F.max(last_raised)).first()[0]
            or max_event_time,
        )
        watermark = timestamp_lit(max_event_time) - interval_lit(_LATENESS)
        sessions = stash(
            _merge_adjacent_intervals(parts.where(last_raised <= watermark))
        )
        is_closed = last_raised + interval_lit(POLL_INTERVAL) <= watermark
        burst_log.append_missing(sessions.where(is_closed & is_burst))
        open_parts = sessions.where(~is_closed).unionByName(
            parts.where(last_raised > watermark), allowMissingColumns=True
        )
        state.replace(open_parts, batch_id=batch_id, newest=max_event_time.isoformat())

    # Merge sessions before the shuffle so a noisy device's individual alarms do not all go to one task.
    with settings(
        spark,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"},
    ):
        run_streams(
            outputs,
            {"alarm_bursts": alarms.writeStream.foreachBatch(process_batch)},
            every,
        )
        open_bursts = stash(_merge_adjacent_intervals(state.read(BURST_PARTS)))
    latest_alarm_time = timestamp_lit(
        open_bursts.agg(F.max(last_raised)).first()[0] or now
    )
    is_provisionally_closed = (
        last_raised + interval_lit(POLL_INTERVAL + _LATENESS) <= latest_alarm_time
    )
    return burst_log.read().unionByName(
        open_bursts.where(is_burst & is_provisionally_closed)
    )


def join_readings_to_alarms(alarms: DataFrame, readings: DataFrame) -> DataFrame:
    """Join tank alarms to the same tank's readings within one poll interval before or after.

    The join key includes a 15-minute time bucket, so each alarm is compared with only three buckets
    of readings, and a high-volume tank is spread across many tasks.
    """
    alarm_bucket = slot_index("date_time", POLL_INTERVAL)
    bucketed_alarms = alarms.withColumn(
        "slot", F.explode(F.sequence(alarm_bucket - 1, alarm_bucket + 1))
    )
    bucketed_readings = readings.withColumn(
        "slot", slot_index("read_at", POLL_INTERVAL)
    )
    is_in_range = F.abs(F.col("read_at") - F.col("date_time")) <= interval_lit(
        POLL_INTERVAL
    )
    return (
        lookup(bucketed_readings, bucketed_alarms, [*TANK_KEY, "slot"])
        .where(is_in_range)
        .select(*PAIRS.names)
    )


def stream_alarm_reading_join(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append pairs of tank alarms and readings close in time to ``alarm_readings``, regardless of arrival order.

    Readings can arrive more than a day late, so a watermarked join would hold days of data in the
    state store and still miss matches. Instead, both sides are stored in tables partitioned by hour,
    and each batch is joined with only the overlapping partitions of the other side.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def create_hourly_log(name: str, schema: StructType, time_col: str) -> DailyLog:
        return DailyLog(spark, outputs.path(name), schema, time_col, by_hour=True)

    pair_log = create_hourly_log("alarm_readings", PAIRS, "date_time")
    seen_alarms = create_hourly_log(
        "_state/alarm_readings/alarms", ALARM_SIDE, "date_time"
    )
    seen_readings = create_hourly_log(
        "_state/alarm_readings/readings", READING_SIDE, "read_at"
    )

    def get_window_bounds(df: DataFrame, time_col: str) -> DataFrame:
        bounds = F.array(
            F.col(time_col) - interval_lit(POLL_INTERVAL),
            F.col(time_col) + interval_lit(POLL_INTERVAL),
        )
        return df.select(F.explode(bounds))

    def process_batch(batch_df: DataFrame) -> None:
        alarms = stash(
            tank_alarms(
                batch_df.where(all_not_null("alarm_id"))
                .select(*ALARM_SIDE.names)
                .distinct(),
                tables,
            )
        )
        readings = deduplicate_skewed_rows(
            batch_df.where(all_not_null("read_at")).select(*READING_SIDE.names)
        )
        all_readings = readings.unionByName(
            seen_readings.read_around(get_window_bounds(alarms, "date_time"))
        )
        matched_df = join_readings_to_alarms(alarms, all_readings).unionByName(
            join_readings_to_alarms(
                seen_alarms.read_around(get_window_bounds(readings, "read_at")),
                readings,
            )
        )
        run_concurrently(
            spark,
            lambda: pair_log.append_missing(stash(matched_df)),
            lambda: seen_alarms.append(alarms),
            lambda: seen_readings.append(readings),
        )

    alarm_stream = (
        tables.stream("log_alarms")
        .where(all_not_null("site_id", "device", "date_time"))
        .withColumnRenamed("device", "storage_id")
        .select(*ALARM_SIDE.names)
    )
    reading_stream = (
        tables.stream("log_inventory")
        .where(is_tank() & all_not_null(*TANK_KEY, "last_updated"))
        .withColumnRenamed("last_updated", "read_at")
        .select(*READING_SIDE.names)
    )
    combined_stream = alarm_stream.unionByName(reading_stream, allowMissingColumns=True)
    run_streams(
        outputs,
        {"alarm_readings": create_foreach_batch_writer(combined_stream, process_batch)},
        every,
    )
    return pair_log.read()
