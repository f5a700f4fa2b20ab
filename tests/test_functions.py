"""Tests for scalar column expressions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dipstick.fleet import POLL_INTERVAL
from dipstick.functions import clock
from dipstick.functions.gauges import fill_ratio, is_low
from dipstick.functions.text import (
    parse_decimal,
    format_display_name,
    parse_unsigned_int,
)
from dipstick.operators.ranking import sort_naturally
from dipstick.session import create_small_dataframe
from dipstick.sources.schemas import DOUBLE, INT, TEXT, TIME, columns
from tests.support import at, collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over the ``value`` column against an ``{input: expected}`` dict."""

    def assert_expression(expression, data_type, cases: dict) -> None:
        input_df = create_small_dataframe(
            spark, [(value,) for value in cases], columns(value=data_type)
        )
        assert (
            dict(
                collect_sorted_rows(
                    input_df.select("value", expression.alias("result"))
                )
            )
            == cases
        )

    return assert_expression


def test_format_display_name_preserves_short_words_and_does_not_split_on_hyphens(check):
    cases = {
        "  diesel \t HD\r\n": "Diesel HD",
        "E-85 FLEX": "E-85 Flex",
        "OFF-ROAD": "Off-road",
        "éxtra\vAÑIL": "Éxtra Añil",
        "NO BREAK": "No break",
        "a😀 ab😀": "a😀 Ab😀",
        " ": "",
        None: None,
    }
    check(format_display_name("value"), TEXT, cases)


def test_parse_unsigned_int_requires_ascii_digits_and_rejects_overflow(check):
    invalid_cases = dict.fromkeys(
        ["2147483648", "7\n", " 7", "+7", "-7", "7.0", "٧", "", None]
    )
    check(
        parse_unsigned_int(F.col("value"), "int"),
        TEXT,
        {"0" * 30 + "7": 7, "2147483647": 2**31 - 1, **invalid_cases},
    )


def test_parse_decimal_accepts_only_plain_decimal_notation(check):
    invalid_cases = dict.fromkeys(
        ["1e3", ".5", "5.", "+5", "NaN", "5d", "1,000", "5\n", "-"]
    )
    check(
        parse_decimal(F.col("value")),
        TEXT,
        {"-12.50": -12.5, "007": 7.0, **invalid_cases},
    )


def test_natural_sort_compares_numbers_of_any_length(spark):
    names = [
        None,
        "",
        "2",
        "10",
        "10 A",
        " A",
        "A",
        "A1",
        "A 0",
        "A 07",
        "A 7",
        "A 07B",
        "A 10",
        "A " + "9" * 40,
        "a",
    ]
    stores_df = create_small_dataframe(
        spark, [(name,) for name in reversed(names)], columns(name=TEXT)
    )
    assert [
        store.name for store in sort_naturally(stores_df, "name").collect()
    ] == names


def test_is_low_truncates_volume_to_whole_gallons(spark):
    cases = [
        (700.9, 700, True),
        (701.0, 700, False),
        (None, 0, True),
        (-0.5, -1, False),
        (-1.5, -1, True),
    ]
    input_df = create_small_dataframe(
        spark, cases, columns(gross_volume=DOUBLE, warning_level=INT)
    )
    assert set(collect_sorted_rows(input_df.withColumn("low", is_low()))) == set(cases)


def test_fill_ratio_is_null_for_zero_capacity(spark):
    schema = columns(gross_volume=DOUBLE, ullage=DOUBLE, gross_water_volume=DOUBLE)
    input_df = create_small_dataframe(
        spark, [(0.0, 0.0, 0.0), (20.0, 75.0, 5.0)], schema
    )
    assert collect_sorted_rows(input_df.select(fill_ratio())) == [(None,), (0.25,)]


def test_intervals_include_start_and_exclude_end(check):
    cases = {
        at("12 12:14:59.999999"): at("12 12:00"),
        at("12 12:15"): at("12 12:15"),
        at("09 02:31"): at("09 02:30"),
        datetime(1899, 12, 30, 0, 7): datetime(1899, 12, 30),
    }
    check(
        clock.slot_start(clock.slot_index("value", POLL_INTERVAL), POLL_INTERVAL),
        TIME,
        cases,
    )


def test_formats_times_and_dates_for_display(check):
    time_cases = {
        at("07 13:05:09"): "01:05 PM",
        at("07 00:00"): "12:00 AM",
        at("09 02:30"): "02:30 AM",
        None: None,
    }
    check(clock.format_time("value"), TIME, time_cases)
    check(
        clock.format_date("value"), TIME, {datetime(2015, 1, 7, 13, 5): "Jan 07, '15"}
    )


def test_staleness_threshold_is_exclusive_and_future_dates_are_stale(check):
    now = clock.timestamp_lit(at("12 14:10"))
    check(
        clock.time_expired("value", now),
        TIME,
        {at("12 13:53"): False, at("12 13:52:59.999999"): True, None: True},
    )
    check(
        clock.date_expired("value", now),
        TIME,
        {at("12 00:00"): False, at("13 00:00"): True, None: True},
    )


def test_floor_seconds_rounds_down_positive_and_negative_durations(check):
    start = at("09 01:59:59")
    cases = {
        start + timedelta(seconds=seconds): seconds // 1
        for seconds in (-1.5, -0.5, 0, 0.5, 3601.5)
    }
    check(clock.floor_seconds(F.col("value") - clock.timestamp_lit(start)), TIME, cases)


def test_event_time_round_trips_across_dst_gap(check):
    timestamps = [at("09 02:30:00.000001"), at("09 03:30")]
    check(
        clock.from_event_time(clock.to_event_time("value")),
        TIME,
        dict(zip(timestamps, timestamps)),
    )
