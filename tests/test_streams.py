"""Tests for streaming jobs across micro-batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dipstick.functions.clock import log_clock_now
from dipstick.jobs import JOBS
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Publication
from dipstick.sources.schemas import TABLE_SCHEMAS
from dipstick.streaming import runner, streams_sql
from dipstick.streaming.inventory import stream_stale_stores
from dipstick.streaming.readings import (
    stream_interval_rollup,
    stream_inventory_ingest,
    stream_low_level_alerts,
)
from dipstick.streaming.thresholds import stream_level_edits
from tests.support import (
    assert_matches_sql,
    at,
    failing,
    append_input_files,
    reading,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ROUND_ROBIN_BATCH_EXPR = "row_number() OVER () % 3"


def time_ordered_batch_expr(column: str) -> str:
    return f"CASE WHEN {column} < '2025-03-10 12:07' THEN 0 WHEN {column} < '2025-03-12 12:37' THEN 1 ELSE 2 END"


# For each job, map its streamed tables to the SQL expression that assigns each row to one of three batches.
BATCH_ASSIGNMENTS = {
    "stream_latest_reading": {"log_inventory": ROUND_ROBIN_BATCH_EXPR},
    "stream_snapshot_publish": {"log_inventory": ROUND_ROBIN_BATCH_EXPR},
    "stream_stale_stores": {"log_inventory": ROUND_ROBIN_BATCH_EXPR},
    "stream_inventory_ingest": {"log_inventory": ROUND_ROBIN_BATCH_EXPR},
    "stream_active_alarms": {"log_alarms": ROUND_ROBIN_BATCH_EXPR},
    "stream_alarm_calendar": {"log_alarms": ROUND_ROBIN_BATCH_EXPR},
    "stream_level_edits": {"level_edits": ROUND_ROBIN_BATCH_EXPR},
    "stream_alarm_reading_join": {
        "log_alarms": ROUND_ROBIN_BATCH_EXPR,
        "log_inventory": ROUND_ROBIN_BATCH_EXPR,
    },
    "stream_interval_rollup": {
        "log_inventory": time_ordered_batch_expr("last_updated")
    },
    "stream_low_level_alerts": {
        "log_inventory": time_ordered_batch_expr("last_updated")
    },
    "stream_alarm_bursts": {"log_alarms": time_ordered_batch_expr("date_time")},
}


def arrivals(source_dir: str, target_dir, batch_exprs: dict[str, str]):
    """Copy tables from ``source_dir`` to ``target_dir``, yielding after each of three batches of streamed rows."""
    append_input_files(
        target_dir,
        **{
            name: run_sql(f"FROM {name}", source_dir).to_pylist()
            for name in TABLE_SCHEMAS
            if name not in batch_exprs
        },
    )
    rows_by_table = {
        name: run_sql(f"SELECT *, {expr} AS part FROM {name}", source_dir).to_pylist()
        for name, expr in batch_exprs.items()
    }
    for batch_index in range(3):
        yield append_input_files(
            target_dir,
            **{
                name: [row for row in rows_by_table[name] if row["part"] == batch_index]
                for name in batch_exprs
            },
        )


@pytest.mark.parametrize("job", BATCH_ASSIGNMENTS)
def test_incremental_runs_match_reference_sql(
    spark, awkward_fleet, tmp_path, out_dir, job
):
    for data_dir in arrivals(awkward_fleet, tmp_path / "in", BATCH_ASSIGNMENTS[job]):
        JOBS[job](spark, data_dir, out_dir=out_dir)
    rerun_df = JOBS[job](spark, data_dir, out_dir=out_dir)
    assert_matches_sql(rerun_df, getattr(streams_sql, job.upper()), awkward_fleet)


@pytest.mark.parametrize(
    ("job", "sink", "write"),
    [
        ("stream_inventory_ingest", DailyLog, "append"),
        ("stream_alarm_reading_join", DailyLog, "append"),
        ("stream_low_level_alerts", DailyLog, "append"),
        ("stream_low_level_alerts", Publication, "replace"),
        ("stream_alarm_bursts", DailyLog, "append"),
        ("stream_alarm_bursts", Publication, "replace"),
        ("stream_alarm_calendar", DailyLog, "append"),
        ("stream_snapshot_publish", Publication, "replace"),
        ("stream_level_edits", Publication, "replace"),
    ],
)
def test_failure_after_write_causes_no_data_loss_or_duplicates(
    spark, awkward_fleet, tmp_path, out_dir, monkeypatch, job, sink, write
):
    original_write = getattr(sink, write)
    for batch_index, data_dir in enumerate(
        arrivals(awkward_fleet, tmp_path / "in", BATCH_ASSIGNMENTS[job])
    ):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    sink,
                    write,
                    lambda *args, **kwargs: failing(original_write(*args, **kwargs)),
                )
                JOBS[job](spark, data_dir, out_dir=out_dir)
        result_df = JOBS[job](spark, data_dir, out_dir=out_dir)
    assert_matches_sql(result_df, getattr(streams_sql, job.upper()), awkward_fleet)
    assert not spark.streams.active


def test_invalid_readings_and_edits_are_quarantined_once(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        log_inventory=[
            reading("12 10:00", 1.0),
            reading(None, 2.0),
            reading(None, 3.0, site=None),
        ],
        level_file=[(1, "Mart 1|1|1|100|Tank 1|Regular|5")],
        level_edits=[
            (1, at("12 10:00"), "id_1_1", "x"),
            (2, at("12 10:00"), "id_2_1", "6"),
        ],
    )
    for _ in range(2):
        stream_inventory_ingest(spark, data_dir, out_dir=out_dir)
        stream_level_edits(spark, data_dir, out_dir=out_dir)
    readings_df, edits_df = (
        spark.read.parquet(f"{out_dir}/quarantine/{name}")
        for name in ("readings", "posted_edits")
    )
    assert collect_sorted_rows(readings_df, "gross_volume", "reason") == [
        (2.0, "missing_time"),
        (3.0, "missing_key"),
    ]
    assert collect_sorted_rows(edits_df, "edit_id", "reason") == [
        (1, "unreadable_level"),
        (2, "unknown_storage"),
    ]


def test_large_batch_is_scanned_once_for_sizing_and_once_for_writing(
    spark, tmp_path, monkeypatch, rows_per_task
):
    rows = [reading("12 10:00", float(volume)) for volume in range(2 * rows_per_task)]
    input_row_counts = []

    def record_input_row_count(query, after_batch: int) -> None:
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )

    monkeypatch.setattr(runner, "_report_late_rows", record_input_row_count)
    assert stream_inventory_ingest(
        spark, append_input_files(tmp_path, log_inventory=rows)
    ).count() == len(rows)
    assert max(input_row_counts) == 2 * len(rows)


def test_ingest_handles_large_batch_with_duplicates_and_nulls(
    spark, tmp_path, out_dir, rows_per_task
):
    hot_key_rows = [reading("12 10:00", None)] * 6 * rows_per_task
    duplicate_rows = [
        reading("12 10:00", 1.0),
        reading(None, 1.0),
        reading("12 10:00", 1.0, site=None),
        {},
    ] * 2
    for rows in ([], hot_key_rows + duplicate_rows):
        data_dir = write_tables(tmp_path / "in", log_inventory=rows)
        ingested_df = stream_inventory_ingest(spark, data_dir, out_dir=out_dir)
        assert_matches_sql(ingested_df, streams_sql.STREAM_INVENTORY_INGEST, data_dir)
    assert spark.read.parquet(f"{out_dir}/quarantine/readings").count() == 6


def test_interval_closes_after_exactly_17_minutes_and_ignores_late_rows(
    spark, tmp_path, out_dir, caplog
):
    def run_batch(*event_times: str) -> list[tuple]:
        data_dir = append_input_files(
            tmp_path / "in",
            log_inventory=[reading(event_time, 1.0) for event_time in event_times],
        )
        return collect_sorted_rows(
            stream_interval_rollup(spark, data_dir, out_dir=out_dir),
            "interval_start",
            "readings",
        )

    assert run_batch("09 02:00", "09 02:31:59.999", "13 00:00") == []
    assert run_batch("09 02:14:59.999999", "09 02:32") == [(at("09 02:00"), 2)]
    assert "behind the watermark" not in caplog.text
    assert run_batch("09 02:01") == [(at("09 02:00"), 2)]
    assert "behind the watermark" in caplog.text


def test_reading_older_than_last_processed_is_quarantined(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", site_master=[(1, "Mart 1")], storage_master=[(1, 1, 100)]
    )
    for rows in (
        [reading("12 10:00", None)],
        [reading("12 09:00", 0.0), reading("12 11:00", 5.0)],
    ):
        append_input_files(tmp_path / "in", log_inventory=rows)
        alerts_df = stream_low_level_alerts(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(alerts_df, "changed_at", "change") == [
        (at("12 10:00"), "low"),
        (at("12 11:00"), "recovered"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine/late_readings"), "last_updated"
    ) == [(at("12 09:00"),)]


def test_store_becomes_stale_without_new_rows(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", site_master=[(1, "Mart 1")], storage_master=[(1, 1, 100)]
    )
    append_input_files(tmp_path / "in", log_inventory=[reading("12 14:00", 1.0)])
    for now, expired in ((at("12 14:17"), False), (at("12 14:18"), True)):
        assert collect_sorted_rows(
            stream_stale_stores(spark, data_dir, out_dir=out_dir, now=now),
            "time_expired",
        ) == [(expired,)]


def test_running_stream_uses_wall_clock_until_stopped(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", site_master=[(1, "Mart 1")], storage_master=[(1, 1, 100)]
    )

    def wait_until(expired: bool) -> None:
        for _ in range(240):
            publication = Publication(spark, f"{out_dir}/stale_stores")
            if (
                publication.version
                and publication.read().first().time_expired == expired
            ):
                return
            time.sleep(0.25)
        pytest.fail("The flags were not published in time.")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_stale_stores,
            spark,
            data_dir,
            out_dir=out_dir,
            every=timedelta(seconds=1),
        )
        try:
            wait_until(expired=True)
            append_input_files(
                tmp_path / "in", log_inventory=[reading(log_clock_now(), 1.0)]
            )
            wait_until(expired=False)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert collect_sorted_rows(future.result(timeout=60), "storages") == [(1,)]
