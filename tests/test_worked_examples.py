"""Boundary tests for business rules, with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from dipstick.jobs import JOBS
from tests.support import at, reading, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path, thin_slices):
    """Provide a function that runs a job on the given rows and returns the named columns."""

    def run_job(job: str, columns: str, **tables: list) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job](spark, write_tables(tmp_path, **tables)), *columns.split()
        )

    return run_job


def make_hourly_readings(*volumes: float | None) -> list[dict]:
    return [
        reading(at("06 20:00") + timedelta(hours=hour), volume)
        for hour, volume in enumerate(volumes)
    ]


def make_alarm(
    alarm_id: int, code: int, raised_at: str, last_seen: str | None = None
) -> dict:
    timestamps = {
        "date_time": at(raised_at),
        "last_updated": at(last_seen or raised_at),
    }
    return {
        "alarm_id": alarm_id,
        "site_id": 1,
        "device": 1,
        "code": code,
        "is_active": 0,
        **timestamps,
    }


def test_delivery_spans_flat_and_invalid_readings_but_ends_on_decrease(run):
    readings = make_hourly_readings(
        500, 500, 600, 600, 99999, 700, 700, 699, 898.9, 898, 1098
    )
    assert run(
        "delivery_detection", "start_time end_time delivered", log_inventory=readings
    ) == [
        (at("06 21:00"), at("07 01:00"), 200.0),
        (at("07 05:00"), at("07 06:00"), 200.0),
    ]


def test_volume_change_across_midnight_is_attributed_to_new_day(run):
    readings = [
        *make_hourly_readings(900, 880, 0, 850, 800, 1000, 990),
        reading("07 00:00", 10.0),
    ]
    assert run(
        "daily_tank_usage",
        "usage_date opening_volume gained used closing_volume",
        log_inventory=readings,
    ) == [
        (date(2025, 3, 6), 900.0, 0.0, 50.0, 850.0),
        (date(2025, 3, 7), 850.0, 200.0, 60.0, 990.0),
    ]


def test_poll_is_low_if_any_reading_at_its_timestamp_is_low(run):
    master_tables = {
        "site_master": [(1, "Mart 1")],
        "storage_master": [(1, 1, 100, "SET", " REGULAR")],
        "product_levels": [("Mart 1", "Regular", 700, True)],
    }
    readings = [
        *make_hourly_readings(701, 700.9, 900, 701, None),
        reading("06 22:00", None),
    ]
    assert run(
        "low_level_episodes",
        "start_time recovered_at polls min_volume",
        log_inventory=readings,
        **master_tables
    ) == [
        (at("06 21:00"), at("06 23:00"), 2, 700.9),
        (at("07 00:00"), None, 1, None),
    ]


def test_water_ingress_lookback_is_exactly_24_hours(run):
    levels = {
        "06 10:00": 0.25,
        "06 22:00": 0.5,
        "07 10:00": 0.75,
        "07 10:00:00.000001": 0.75,
    }
    readings = [
        reading(event_time, None, water_level=level)
        for event_time, level in levels.items()
    ]
    alerts = run(
        "water_ingress_alerts", "alerts first_alert max_rise", log_inventory=readings
    )
    assert alerts == [(1, at("07 10:00"), 0.5)]


def test_poll_gap_must_exceed_threshold(run):
    readings = [
        reading(event_time, None, kind=None)
        for event_time in ("12 13:00", "12 13:17", "12 13:34:00.5", "12 15:00")
    ]
    assert run(
        "poll_gaps",
        "last_heard next_heard gap_seconds",
        log_inventory=readings,
        site_master=[(1,)],
    ) == [
        (at("12 13:17"), at("12 13:34:00.5"), 1020),
        (at("12 13:34:00.5"), None, 2159),
    ]


def test_alarms_overlapping_at_boundary_merge_into_one_incident(run):
    first_alarm = make_alarm(1, 5, "06 10:00", "06 11:00")
    alarms = [
        first_alarm,
        first_alarm,
        make_alarm(2, 6, "06 11:00", "06 12:00"),
        make_alarm(3, 5, "06 12:00:00.000001"),
    ]
    assert run(
        "alarm_incidents",
        "start_time end_time alarms codes peak_open",
        log_alarms=alarms,
    ) == [
        (at("06 10:00"), at("06 12:00"), 2, 2, 2),
        (at("06 12:00:00.000001"), at("06 12:00:00.000001"), 1, 1, 1),
    ]


def test_following_alarm_is_strictly_later_and_within_one_poll_interval(run):
    raised_at_by_code = {
        5: "06 10:07",
        6: "06 10:07",
        7: "06 10:22",
        8: "06 10:22:00.000001",
    }
    alarms = [
        make_alarm(code, code, raised_at)
        for code, raised_at in raised_at_by_code.items()
    ]
    assert run("alarm_follow_pairs", "first_code next_code", log_alarms=alarms) == [
        (5, 7),
        (6, 7),
        (7, 8),
    ]


def test_alarm_joins_latest_reading_at_or_before_its_timestamp(run):
    alarms = [
        make_alarm(1, 5, "06 19:59"),
        make_alarm(2, 5, "06 20:00"),
        make_alarm(3, 5, "12 00:00"),
    ]
    tables = {
        "log_alarms": alarms,
        "log_inventory": make_hourly_readings(500, None),
        "const_alarm": [("codes", 5, "Low", 1, 1)],
    }
    assert run("alarm_reading_context", "alarm_id read_at gross_volume", **tables) == [
        (1, None, None),
        (2, at("06 20:00"), 500.0),
        (3, at("06 21:00"), None),
    ]


def test_daylight_saving_starts_at_2am_log_time(run):
    sites = [
        {"site_id": 1, "time_zone_id": "America/Denver"},
        {"site_id": 2, "time_zone_offset": -90},
    ]
    readings = [
        reading("09 01:59", None),
        reading("09 02:00", None),
        reading("09 03:00", None, site=2),
    ]
    assert run(
        "daylight_saving_adjust",
        "adjusted_time site_time",
        log_inventory=readings,
        site_master=sites,
    ) == [
        (at("09 01:59"), at("09 00:59")),
        (at("09 03:00"), at("09 01:00")),
        (at("09 04:00"), at("09 07:30")),
    ]
