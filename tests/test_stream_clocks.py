"""Streaming tests for clock skew, timestamp ties across batches and midnight rollover."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Publication
from dipstick.streaming.alarm_feeds import stream_active_alarms, stream_alarm_calendar
from dipstick.streaming.alarms import stream_alarm_bursts, stream_alarm_reading_join
from dipstick.streaming.readings import (
    stream_interval_rollup,
    stream_inventory_ingest,
    stream_low_level_alerts,
)
from tests.support import (
    at,
    append_input_files,
    read_published,
    reading,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def store(tmp_path) -> str:
    """Write input tables for one store with one tank (warning level 700) and one known alarm code."""
    return write_tables(
        tmp_path / "in",
        site_master=[(1, "Mart")],
        storage_master=[(1, 1, 100, "Tank", "Regular")],
        product_levels=[("Mart", "Regular", 700, False)],
        const_alarm=[
            ("codes", 1, "Low", 1, 1),
            ("categories", 1),
            ("devices", 1),
            ("statuses", 1),
        ],
    )


def make_alarm(alarm_id: int, event_time: str, device: int = 1) -> tuple:
    return alarm_id, 1, 1, at(event_time), device, "UST", 1, 1, at(event_time)


def wait_until(condition: Callable[[], bool]) -> None:
    for _ in range(480):
        if condition():
            return
        time.sleep(0.25)
    pytest.fail("The stream did not get there in time.")


@contextmanager
def running(spark, job, data_dir: str, **options) -> Iterator[None]:
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, data_dir, every=timedelta(seconds=1), **options
        )
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result(timeout=120)


def test_future_reading_does_not_suppress_subsequent_alerts(spark, store, out_dir):
    def run_batch(now: str, *rows: dict) -> list[tuple]:
        append_input_files(Path(store), log_inventory=list(rows))
        return collect_sorted_rows(
            stream_low_level_alerts(spark, store, out_dir=out_dir, now=at(now)),
            "changed_at",
            "change",
        )

    future_alert = (at("13 09:00"), "low")
    assert run_batch(
        "12 12:00", reading("13 09:00", 5.0), reading("12 12:00", 900.0)
    ) == [future_alert]
    on_time_alerts = [(at("12 12:15"), "low"), (at("12 12:30"), "recovered")]
    rows = [
        reading("12 12:15", 700.9),
        reading("12 12:30", 701.0),
        reading("12 12:45", 800.0),
    ]
    assert run_batch("12 13:00", *rows) == [*on_time_alerts, future_alert]
    assert collect_sorted_rows(
        read_published(spark, out_dir, "provisional_alerts"), "changed_at", "change"
    ) == [future_alert]
    assert run_batch("13 10:00", reading("13 10:00", 4.0)) == [
        *on_time_alerts,
        future_alert,
    ]
    assert read_published(spark, out_dir, "provisional_alerts").isEmpty()


@pytest.mark.parametrize(
    ("earlier_volume", "low_since"), [(900.0, "12 12:15"), (5.0, "12 12:00")]
)
def test_low_reading_in_later_batch_takes_precedence_on_timestamp_tie(
    spark, store, out_dir, earlier_volume, low_since
):
    for rows in (
        [reading("12 12:00", earlier_volume), reading("12 12:15", 900.0)],
        [reading("12 12:15", 5.0)],
    ):
        append_input_files(Path(store), log_inventory=rows)
        alerts_df = stream_low_level_alerts(spark, store, out_dir=out_dir)
    assert collect_sorted_rows(alerts_df, "changed_at", "change") == [
        (at(low_since), "low")
    ]


def test_future_alarm_does_not_suppress_subsequent_bursts(spark, store, out_dir):
    for rows in (
        [make_alarm(9, "20 00:00", 2)],
        [make_alarm(1, "12 10:00"), make_alarm(2, "12 10:15")] * 2,
        [make_alarm(3, "12 10:30")],
    ):
        append_input_files(Path(store), log_alarms=rows)
        bursts_df = stream_alarm_bursts(spark, store, out_dir=out_dir)
    assert collect_sorted_rows(bursts_df, "first_raised", "last_raised", "alarms") == [
        (at("12 10:00"), at("12 10:30"), 3)
    ]


def test_burst_closes_after_exactly_32_minutes_and_late_rows_are_quarantined(
    spark, store, out_dir, caplog
):
    def run_batch(*rows: tuple) -> list[tuple]:
        append_input_files(Path(store), log_alarms=list(rows))
        return collect_sorted_rows(
            stream_alarm_bursts(spark, store, out_dir=out_dir), "alarms"
        )

    burst = [
        make_alarm(1, "12 09:50"),
        make_alarm(2, "12 09:55"),
        make_alarm(3, "12 10:00:00.000501"),
    ]
    assert run_batch(*burst, make_alarm(4, "12 10:32:00.000500", 2)) == []
    assert run_batch(make_alarm(5, "12 10:32:00.000501", 2)) == [(3,)]
    assert "too late" not in caplog.text
    assert run_batch(make_alarm(6, "12 10:01")) == [(3,)]
    assert "1 rows came too late" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine/late_alarms"), "alarm_id"
    ) == [(6,)]


def test_running_stream_warns_about_rows_behind_watermark(
    spark, store, out_dir, caplog
):
    append_input_files(Path(store), log_inventory=[reading("12 12:00", 1.0)])
    stream_interval_rollup(spark, store, out_dir=out_dir)
    append_input_files(Path(store), log_inventory=[reading("12 09:00", 1.0)])
    with running(spark, stream_interval_rollup, store, out_dir=out_dir):
        wait_until(lambda: "behind the watermark" in caplog.text)


def test_running_feed_rolls_over_at_midnight_without_new_alarms(spark, store, out_dir):
    def read_active_alarm_ids() -> list[tuple] | None:
        publication = Publication(spark, f"{out_dir}/active_alarms")
        return (
            collect_sorted_rows(publication.read(), "alarm_id")
            if publication.version
            else None
        )

    clock_times = [at("11 23:59")]
    append_input_files(
        Path(store), log_alarms=[make_alarm(1, "11 23:00"), make_alarm(2, "12 00:00")]
    )
    with running(
        spark,
        stream_active_alarms,
        store,
        out_dir=out_dir,
        clock=lambda: clock_times[-1],
    ):
        wait_until(lambda: read_active_alarm_ids() == [(1,)])
        clock_times.append(at("12 00:00"))
        wait_until(lambda: read_active_alarm_ids() == [(2,)])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/alarm_feed"), "alarm_id"
    ) == [(1,), (2,)]


def test_calendar_assigns_late_early_and_duplicate_alarms_to_event_date(
    spark, store, out_dir
):
    def run_batch(now: str, *rows: tuple) -> list[tuple]:
        append_input_files(Path(store), log_alarms=list(rows))
        feed_df = stream_alarm_calendar(spark, store, out_dir=out_dir, now=at(now))
        return collect_sorted_rows(
            feed_df.selectExpr("alarm_id", "day(feed_date)", "on_page")
        )

    assert run_batch(
        "10 12:00",
        make_alarm(1, "10 08:00"),
        make_alarm(2, "11 08:00"),
        make_alarm(3, "13 00:00"),
    ) == [(1, 10, True)]
    updated_rows = run_batch(
        "12 23:59",
        make_alarm(1, "10 08:00"),
        make_alarm(4, "09 08:00"),
        make_alarm(5, "12 08:00"),
    )
    assert updated_rows == [
        (1, 10, False),
        (2, 11, False),
        (4, 9, False),
        (5, 12, True),
    ]


@pytest.mark.parametrize("job", [stream_inventory_ingest, stream_alarm_reading_join])
def test_late_row_scans_only_its_hour_partition(
    spark, store, out_dir, monkeypatch, job
):
    event_times = [f"11 {hour:02}:30" for hour in range(8, 13)]
    alarms = [
        make_alarm(alarm_id, event_time)
        for alarm_id, event_time in enumerate(event_times)
    ]
    append_input_files(
        Path(store),
        log_inventory=[reading(event_time, 1.0) for event_time in event_times],
        log_alarms=alarms,
    )
    initial_count = job(spark, store, out_dir=out_dir).count()

    scanned_partitions = set()
    original_read_around = DailyLog.read_around

    def record_scanned_partitions(log: DailyLog, times):
        df = original_read_around(log, times)
        scanned_partitions.update(Path(path).parent.name for path in df.inputFiles())
        return df

    monkeypatch.setattr(DailyLog, "read_around", record_scanned_partitions)
    append_input_files(Path(store), log_inventory=[reading("11 10:31", 2.0)])
    assert job(spark, store, out_dir=out_dir).count() == initial_count + 1
    assert scanned_partitions == {"log_hour=10"}
