"""Keys, codes and operating constants of the polling system."""

from datetime import datetime, timedelta

# A manifold shares its storage_id with its first tank, so the storage key must include the type.
STORAGE_KEY = ["site_id", "storage_id", "storage_type_id"]
TANK_KEY = ["site_id", "storage_id"]

# Storage types. Totals are never displayed.
TANK = 100
MANIFOLD = 101
TOTAL = 102

# Alarm codes, and the device type that identifies a tank alarm.
LOW_FUEL = 2001
HIGH_WATER = 2003
ROUTINE_NOTICE = 7112
TANK_DEVICE = 1

# A failed probe reports either this sentinel value or a non-positive volume.
FAULT_VOLUME = 99999

# Gauges are polled every 15 minutes; a poll is overdue after a two-minute grace period.
POLL_INTERVAL = timedelta(minutes=15)
POLL_GRACE_MINUTES = 2
EXPIRY_MINUTES = 17

# Log timestamps use this zone's standard time all year (no DST).
LOG_ZONE = "America/Chicago"
LOG_UTC_OFFSET = timedelta(hours=-6)

# Jobs never read the system clock, so runs are reproducible. This is the default as-of time
# when the caller provides none; the CLI passes the current time.
DEFAULT_NOW = datetime(2025, 3, 12, 14, 10)
DEFAULT_TODAY = DEFAULT_NOW.date()
