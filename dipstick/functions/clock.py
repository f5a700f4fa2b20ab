"""Helpers for timezone-naive log timestamps. All results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipstick.fleet import EXPIRY_MINUTES, LOG_UTC_OFFSET

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_UNIX_EPOCH = datetime(1970, 1, 1)


def log_clock_now() -> datetime:
    """Return the current time as a naive datetime in the log time zone."""
    return datetime.now(UTC).replace(tzinfo=None) + LOG_UTC_OFFSET


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def floor_to(timestamp: datetime, duration: timedelta) -> datetime:
    """Round ``timestamp`` down to a multiple of ``duration``."""
    return timestamp - (timestamp - datetime.min) % duration


def timestamp_lit(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def whole_units(elapsed: Column, unit: timedelta) -> Column:
    """Divide the interval ``elapsed`` by ``unit``, truncating toward zero."""
    return F.call_function("div", elapsed, interval_lit(unit))


def floor_seconds(elapsed: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    micros = whole_units(elapsed, MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000)
    )


def in_hours(elapsed: Column) -> Column:
    """Convert an interval to fractional hours."""
    return whole_units(elapsed, MICROSECOND) / (HOUR / MICROSECOND)


def slot_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the ``duration``-sized time slot containing ``timestamp`` (start inclusive)."""
    column = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return whole_units(column - timestamp_lit(datetime.min), duration)


def ceil_slot_index(time_col: str, duration: timedelta) -> Column:
    """Return the index of the first time slot starting at or after ``time_col``."""
    return whole_units(
        F.col(time_col)
        - timestamp_lit(datetime.min)
        + interval_lit(duration - MICROSECOND),
        duration,
    )


def slot_index_from_datetime(timestamp: datetime, duration: timedelta) -> int:
    """Compute ``slot_index`` for a datetime known when the query plan is built."""
    return (timestamp - datetime.min) // duration


def slot_start(slot: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp for a slot index."""
    column = F.col(slot) if isinstance(slot, str) else slot
    return timestamp_lit(datetime.min) + interval_lit(duration) * column


def date_of(time_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time_col).cast("date")


def to_event_time(time_col: str) -> Column:
    """Convert a naive log timestamp to TIMESTAMP_LTZ, as required for watermarks."""
    return F.timestamp_micros(
        whole_units(
            F.col(time_col) - timestamp_lit(_UNIX_EPOCH + LOG_UTC_OFFSET), MICROSECOND
        )
    )


def from_event_time(timestamp: Column) -> Column:
    """Convert an event time to a naive log timestamp. Inverse of ``to_event_time``."""
    return timestamp_lit(_UNIX_EPOCH + LOG_UTC_OFFSET) + interval_lit(
        MICROSECOND
    ) * F.unix_micros(timestamp)


def to_local_time(timestamp: Column, zone: str) -> Column:
    """Convert a TIMESTAMP_LTZ column to wall-clock time in ``zone``."""
    return timestamp_lit(_UNIX_EPOCH) + interval_lit(MICROSECOND) * F.unix_micros(
        F.from_utc_timestamp(timestamp, zone)
    )


def format_time(time_col: str) -> Column:
    """Format a timestamp as a 12-hour time, e.g. ``01:05 PM``.

    ``date_format`` would convert through the session time zone and shift times that fall in a DST gap.
    """
    hour = F.hour(time_col)
    am_pm = F.when(hour < 12, "AM").otherwise("PM")
    formatted = F.format_string(
        "%02d:%02d %s", (hour + 11) % 12 + 1, F.minute(time_col), am_pm
    )
    return F.when(hour.isNotNull(), formatted)


def format_date(time_col: str) -> Column:
    """Format a timestamp as a date, e.g. ``Jan 07, '15``."""
    return F.date_format(date_of(time_col), "MMM dd, ''yy")


def date_expired(updated_at_col: str, now: Column) -> Column:
    """Check whether ``updated_at_col`` is null or on a different date from ``now``."""
    return F.coalesce(date_of(updated_at_col) != now.cast("date"), F.lit(True))


def time_expired(
    updated_at_col: str, now: Column, expiry_minutes: int = EXPIRY_MINUTES
) -> Column:
    """Check whether ``updated_at_col`` is null or more than ``expiry_minutes`` before ``now``."""
    return F.coalesce(
        F.col(updated_at_col) < now - interval_lit(expiry_minutes * MINUTE), F.lit(True)
    )


def staleness_flags(
    updated_at_col: str, now: Column, expiry_minutes: int = EXPIRY_MINUTES
) -> list[Column]:
    """Return the ``date_expired`` and ``time_expired`` flags shown on a store's dashboard tile."""
    return [
        date_expired(updated_at_col, now).alias("date_expired"),
        time_expired(updated_at_col, now, expiry_minutes).alias("time_expired"),
    ]
