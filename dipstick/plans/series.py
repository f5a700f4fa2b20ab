"""Volume time series per storage, used by all consumption, delivery and leak jobs.

Fault values are excluded. Readings are deduplicated by storage and timestamp, keeping the maximum volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY, TANK_KEY
from dipstick.functions.clock import MINUTE, interval_lit, slot_index
from dipstick.functions.gauges import (
    all_not_null,
    has_valid_volume,
    is_displayed_storage,
    is_tank,
)
from dipstick.operators.newest import get_max_row_per_key
from dipstick.operators.slicing import SLICE
from dipstick.operators.timeline import Timeline

# Hourly poll interval plus the grace period. Consumption over a longer gap cannot be attributed to one hour.
MAX_READING_GAP = 62 * MINUTE


def get_storage_volumes(readings: DataFrame) -> DataFrame:
    """Return valid tank and manifold volumes by ``STORAGE_KEY``, without deduplicating timestamps."""
    is_valid = (
        is_displayed_storage()
        & has_valid_volume()
        & all_not_null(*STORAGE_KEY, "last_updated")
    )
    return readings.where(is_valid).select(*STORAGE_KEY, "last_updated", "gross_volume")


def get_tank_volumes(readings: DataFrame) -> DataFrame:
    """Return valid tank volumes by ``TANK_KEY``, without deduplicating timestamps."""
    return get_storage_volumes(readings).where(is_tank()).drop("storage_type_id")


def get_tank_series_rows(volumes: DataFrame) -> DataFrame:
    """Return the maximum volume per tank and timestamp, for jobs that do not need ordered rows."""
    return volumes.groupBy(*TANK_KEY, "last_updated").agg(
        F.max("gross_volume").alias("gross_volume")
    )


def build_time_series(volumes: DataFrame, keys: list[str]) -> Timeline:
    """Build a time-ordered series of the maximum volume per key and timestamp."""
    return Timeline.of_points(volumes, keys, "last_updated", {"gross_volume": F.max})


def get_closing_volumes(volumes: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Return each tank's last reading per time bucket, with the bucket index in ``slot``."""
    bucketed = volumes.withColumn("slot", slot_index("last_updated", bucket_size))
    return get_max_row_per_key(
        bucketed, [*TANK_KEY, "slot"], ["last_updated", "gross_volume"]
    )


def compute_volume_balance(
    timeline: Timeline, period: Column, max_gap: timedelta | None = None
) -> DataFrame:
    """Sum volume increases (``gained``) and decreases (``used``) per key and ``period``.

    The delta between consecutive readings is attributed to the later reading's period. It counts toward
    ``steps`` and the sums only if the readings are at most ``max_gap`` apart. ``opening_volume`` is the
    last volume before the period, falling back to the period's first volume.

    Deltas are first aggregated locally within each slice. The delta across each slice boundary is then
    derived from the partial aggregates' first and last readings, so the rows are shuffled only once.
    """
    keys = timeline.keys

    def compute_delta(
        time: Column, volume: Column, prev_time: Column, prev_volume: Column
    ) -> Column:
        within_max_gap = (
            F.lit(True)
            if max_gap is None
            else time - prev_time <= interval_lit(max_gap)
        )
        return F.when(within_max_gap, volume - prev_volume)

    time = F.col("last_updated")
    volume = F.col("gross_volume")
    zero = F.lit(0.0)
    increase = F.greatest(F.col("change"), zero)
    decrease = F.greatest(zero - F.col("change"), zero)
    in_slice_delta = compute_delta(
        time,
        volume,
        F.lag(time).over(timeline.window),
        F.lag(volume).over(timeline.window),
    )
    partial_aggregates = (
        timeline.rows.withColumn("change", in_slice_delta)
        .groupBy(*keys, SLICE, period.alias("period"))
        .agg(
            F.count("*").alias("readings"),
            F.count("change").alias("steps"),
            F.sum(increase).alias("gained"),
            F.sum(decrease).alias("used"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.min_by(volume, time).alias("first_volume"),
            F.max_by(volume, time).alias("closing_volume"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_time = F.lag("last_time").over(window)
    prev_volume = F.lag("closing_volume").over(window)
    boundary_delta = compute_delta(
        F.col("first_time"), F.col("first_volume"), prev_time, prev_volume
    )
    with_boundary_deltas = partial_aggregates.withColumns(
        {
            "change": F.when(F.lag(SLICE).over(window) != F.col(SLICE), boundary_delta),
            "opening_volume": F.coalesce(prev_volume, "first_volume"),
        }
    )
    return with_boundary_deltas.groupBy(*keys, "period").agg(
        F.sum("readings").alias("readings"),
        (F.sum("steps") + F.count("change")).alias("steps"),
        F.sum(F.col("gained") + increase).alias("gained"),
        F.sum(F.col("used") + decrease).alias("used"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min_by("opening_volume", "first_time").alias("opening_volume"),
        F.max_by("closing_volume", "last_time").alias("closing_volume"),
    )
