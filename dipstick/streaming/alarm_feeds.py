"""Streaming jobs that populate the alarm page."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW
from dipstick.functions.clock import DAY, date_of, log_clock_now
from dipstick.functions.gauges import all_not_null
from dipstick.plans.alarms import (
    REPORT,
    decode_alarms,
    is_active_alarm,
    publish_alarm_page,
)
from dipstick.session import stash
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Outputs
from dipstick.sources.tables import Tables
from dipstick.streaming.runner import create_foreach_batch_writer, run_streams

Clock = Callable[[], datetime]

_IDENTITY = ["alarm_id"]


def stream_active_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    day: date | None = None,
    now: datetime = DEFAULT_NOW,
    clock: Clock = log_clock_now,
) -> DataFrame:
    """Append decoded, deduplicated active alarms for ``day`` to ``alarm_feed`` and return that day's rows.

    If ``day`` is omitted, a one-time run uses the date of ``now``, and a continuous run rolls over
    to each new day like ``stream_alarm_calendar``.
    """
    state = _AlarmFeedState(Tables(spark, data_dir), Outputs(spark, out_dir))
    if day is None and every:
        state.run(every, clock)
        return state.feed.read_days([clock().date()])
    day = day or now.date()

    def process_batch(batch_df: DataFrame) -> None:
        state.feed.append_missing(decode_alarms(batch_df, state.tables), _IDENTITY)

    daily_alarms = state.arrivals().where(date_of("last_updated") == day)
    run_streams(
        state.outputs,
        {f"alarm_feed/{day}": create_foreach_batch_writer(daily_alarms, process_batch)},
        every,
    )
    return state.feed.read_days([day])


def stream_alarm_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    now: datetime = DEFAULT_NOW,
    clock: Clock = log_clock_now,
) -> DataFrame:
    """Append active alarms to the date-partitioned ``alarm_feed`` and publish today's to ``active_alarms``.

    Future-dated alarms are buffered until their date. A continuous run reads the clock on every refresh.
    A one-time run refreshes as of ``now``; if the feed is empty, it first backfills as of the previous day.
    Returns the feed with an ``on_page`` flag marking the alarms currently on the page.
    """
    state = _AlarmFeedState(Tables(spark, data_dir), Outputs(spark, out_dir))
    if not every and state.feed.is_empty():
        state.run(None, lambda: now - DAY)
    state.run(every, clock if every else lambda: now)
    page_df = (
        state.outputs["active_alarms"]
        .read(REPORT)
        .select("alarm_id", F.lit(True).alias("on_page"))
    )
    feed_df = (
        state.feed.read().join(page_df, "alarm_id", "left").fillna({"on_page": False})
    )
    return feed_df.select(date_of("last_updated").alias("feed_date"), "*")


class _AlarmFeedState:
    """Manages the feed, the future-dated alarm buffer and the page. A lock serializes batches and refreshes."""

    def __init__(self, tables: Tables, outputs: Outputs):
        self.tables, self.outputs = tables, outputs
        self.feed = DailyLog(
            tables.spark, outputs.path("alarm_feed"), REPORT, "last_updated"
        )
        self._ahead = DailyLog(
            tables.spark,
            outputs.path("_state/alarm_calendar/ahead"),
            REPORT,
            "last_updated",
        )
        self._turn = Lock()

    def arrivals(self) -> DataFrame:
        return self.tables.stream("log_alarms").where(
            is_active_alarm() & all_not_null("last_updated")
        )

    def run(self, every: timedelta | None, clock: Clock) -> None:
        def process_batch(batch_df: DataFrame) -> None:
            with self._turn:
                self._file(
                    stash(decode_alarms(batch_df, self.tables)),
                    self._advance(clock().date()),
                )
            if every:
                refresh_page()

        def refresh_page() -> None:
            with self._turn:
                today = self._advance(clock().date())
                publish_alarm_page(
                    self.feed.read_days([today]), self.outputs["active_alarms"]
                )

        run_streams(
            self.outputs,
            {
                "alarm_calendar": create_foreach_batch_writer(
                    self.arrivals(), process_batch
                )
            },
            every,
            refresh_page,
        )

    def _file(self, alarms: DataFrame, today: date) -> None:
        is_due = date_of("last_updated") <= today
        self.feed.append_missing(alarms.where(is_due), _IDENTITY)
        self._ahead.append_missing(alarms.where(~is_due), _IDENTITY)

    def _advance(self, today: date) -> date:
        """Append buffered alarms that became due since the last call to the feed, and return ``today``."""
        day_state = self.outputs["_state/alarm_calendar/day"]
        last_ordinal = day_state.notes.get("day", today.toordinal())
        if last_ordinal < today.toordinal():
            due_dates = map(
                date.fromordinal, range(last_ordinal + 1, today.toordinal() + 1)
            )
            self.feed.append_missing(self._ahead.read_days(due_dates), _IDENTITY)
        if day_state.notes.get("day") != today.toordinal():
            day_state.note(day=today.toordinal())
        return today
