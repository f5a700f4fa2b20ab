"""Tests for the command-line interface."""

from datetime import date, timedelta

import pytest

from dipstick.cli import build_parser, main
from dipstick.functions.clock import log_clock_now
from dipstick.jobs import JOBS
from tests.support import read_published, reading, collect_sorted_rows, write_tables


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "OUT_DIR" in capsys.readouterr().out


def test_options_are_typed_and_now_defaults_to_current_time():
    options = build_parser().parse_args(["stream_stale_stores", "in", "out", "--every"])
    assert options.every == timedelta(minutes=15)
    assert abs(options.now - log_clock_now()) < timedelta(minutes=1)
    assert build_parser().parse_args(
        ["readings_of_day", "in", "out", "--day", "2025-01-02"]
    ).day == date(2025, 1, 2)


def test_successful_job_publishes_result(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in",
        log_inventory=[reading("06 23:59", 1.0), reading("07 00:00", 2.0)],
    )
    assert main(["readings_of_day", data_dir, out_dir, "--day", "2025-03-07"]) == 0
    assert collect_sorted_rows(
        read_published(spark, out_dir, "results/readings_of_day"), "gross_volume"
    ) == [(2.0,)]


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, out_dir, caplog):
    assert main(["scheduled_refresh", str(tmp_path / "nowhere"), out_dir]) == 1
    assert "scheduled_refresh failed" in caplog.text


def test_job_fails_on_missing_input_columns(spark, tmp_path, out_dir, caplog):
    spark.range(1).write.parquet(str(tmp_path / "in" / "log_inventory.parquet"))
    assert main(["latest_reading", str(tmp_path / "in"), out_dir]) == 1
    assert "log_inventory.site_id should be bigint, is missing" in caplog.text
