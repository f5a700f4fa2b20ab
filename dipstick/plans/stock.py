"""Fuel inventory over time: closing volumes, deliveries, usage and reordering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, STORAGE_KEY, TANK_KEY
from dipstick.functions.clock import (
    DAY,
    date_of,
    interval_lit,
    in_hours,
    slot_index_from_datetime,
    slot_start,
)
from dipstick.functions.gauges import all_not_null, is_low, is_displayed_storage
from dipstick.operators.grid import forward_fill
from dipstick.operators.joins import join_dimension, lookup
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.plans.masters import get_storage_warning_levels
from dipstick.plans.series import (
    MAX_READING_GAP,
    get_closing_volumes,
    build_time_series,
    get_storage_volumes,
    get_tank_volumes,
    compute_volume_balance,
)
from dipstick.session import stash
from dipstick.sources.tables import Tables


def daily_closing_inventory(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each tank's daily closing volume up to ``now``, forward-filling days without a reading."""
    closing_volumes = get_closing_volumes(
        get_tank_volumes(Tables(spark, data_dir).up_to("log_inventory", now)), DAY
    )
    return forward_fill(
        closing_volumes, TANK_KEY, slot_index_from_datetime(now, DAY)
    ).select(
        *TANK_KEY,
        slot_start("slot", DAY).cast("date").alias("stock_date"),
        F.col("gross_volume").alias("closing_volume"),
        F.col("last_updated").alias("read_at"),
        (F.col("slot") > F.col("source_slot")).alias("carried"),
    )


def daily_tank_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tank's daily opening volume, fuel gained, fuel used and closing volume."""
    tank_series = build_time_series(
        get_tank_volumes(Tables(spark, data_dir)["log_inventory"]), TANK_KEY
    )
    return compute_volume_balance(tank_series, date_of("last_updated")).selectExpr(
        *TANK_KEY,
        "period AS usage_date",
        "readings",
        "opening_volume",
        "gained",
        "used",
        "closing_volume",
    )


def delivery_detection(
    spark: SparkSession, data_dir: str, *, least_gallons: float = 200
) -> DataFrame:
    """Detect deliveries: volume increases totaling at least ``least_gallons`` with no decrease in between."""
    is_rising = F.col("rising")
    delivered_volume = F.col("end_volume") - F.col("start_volume")
    deliveries = (
        build_time_series(
            get_tank_volumes(Tables(spark, data_dir)["log_inventory"]), TANK_KEY
        )
        .with_previous(start_time="last_updated", start_volume="gross_volume")
        .where(F.col("gross_volume") != F.col("start_volume"))
        .with_columns(
            rising=F.col("gross_volume") > F.col("start_volume"),
            end_volume=F.col("gross_volume"),
        )
        .runs(
            ["rising"],
            keep=is_rising & (delivered_volume >= least_gallons),
            start_time=F.min("start_time"),
            start_volume=F.min("start_volume"),
            end_volume=F.max("end_volume"),
        )
    )
    return deliveries.rows.select(
        *TANK_KEY,
        "start_time",
        F.col("run_last").alias("end_time"),
        "start_volume",
        "end_volume",
        delivered_volume.alias("delivered"),
    )


def reorder_list(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    lead_hours: float = 24
) -> DataFrame:
    """List storages projected to reach their warning level within ``lead_hours`` at their average usage rate."""
    tables = Tables(spark, data_dir)
    storage_series = build_time_series(
        get_storage_volumes(tables.up_to("log_inventory", now)), STORAGE_KEY
    )
    usage_rates = (
        compute_volume_balance(storage_series, F.lit(0))
        .where(F.col("used") > 0)
        .withColumn(
            "hourly_usage",
            F.try_divide("used", in_hours(F.col("last_time") - F.col("first_time"))),
        )
    )
    hours_left = F.try_divide(
        F.col("closing_volume") - F.col("warning_level"), "hourly_usage"
    )
    return (
        usage_rates.join(get_storage_warning_levels(tables), STORAGE_KEY)
        .select(
            *STORAGE_KEY,
            F.col("last_time").alias("read_at"),
            F.col("closing_volume").alias("gross_volume"),
            "warning_level",
            "hourly_usage",
            F.greatest(hours_left, F.lit(0.0)).alias("hours_left"),
        )
        .where(F.col("hours_left") <= lead_hours)
    )


def low_level_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a storage was at or below its warning level.

    A timestamp counts as low if any of its readings is low. Gaps in polling do not end a period.
    """
    tables = Tables(spark, data_dir)
    readings = tables["log_inventory"].where(
        is_displayed_storage() & all_not_null(*STORAGE_KEY, "last_updated")
    )
    flagged = join_dimension(
        readings, stash(get_storage_warning_levels(tables)), STORAGE_KEY
    ).withColumn("low", is_low())
    timeline = Timeline.of_points(
        flagged,
        STORAGE_KEY,
        "last_updated",
        {"low": F.max, "gross_volume": F.min},
        measured_on=readings,
    )
    return timeline.runs(
        ["low"], keep=F.col("low"), gross_volume=F.min("gross_volume")
    ).rows.selectExpr(
        *STORAGE_KEY,
        "run_first AS start_time",
        "run_last AS last_low_time",
        "run_next AS recovered_at",
        "run_rows AS polls",
        "gross_volume AS min_volume",
    )


def runout_lost_sales(
    spark: SparkSession, data_dir: str, *, dry_gallons: float = 250
) -> DataFrame:
    """Estimate lost sales for each runout, a period in which a tank was at or below ``dry_gallons``.

    Each tank's baseline sales rate by hour of day comes from intervals between consecutive non-dry
    readings. Lost volume is the expected sales over a runout's intervals minus the actual sales.
    """
    timestamp = F.col("last_updated")
    volume = F.col("gross_volume")
    zero = F.lit(0.0)
    is_dry = volume <= dry_gallons
    was_dry = F.coalesce(F.col("volume_before") <= dry_gallons, F.lit(False))
    elapsed = timestamp - F.col("time_before")
    is_valid_interval = (elapsed <= interval_lit(MAX_READING_GAP)) & (is_dry == was_dry)
    # Aggregate runout and baseline intervals in a single pass. Baseline rows have a null start_time.
    hourly_totals = stash(
        build_time_series(
            get_tank_volumes(Tables(spark, data_dir)["log_inventory"]), TANK_KEY
        )
        .with_previous(time_before="last_updated", volume_before="gross_volume")
        .with_running(
            dry_since=RunningAggregate(F.max, F.when(is_dry & ~was_dry, timestamp))
        )
        .rows.groupBy(
            *TANK_KEY,
            F.when(is_dry, F.col("dry_since")).alias("start_time"),
            F.hour(timestamp).alias("hour"),
        )
        .agg(
            F.max(timestamp).alias("end_time"),
            F.sum(F.when(is_valid_interval, in_hours(elapsed))).alias("hours"),
            F.sum(
                F.when(
                    is_valid_interval, F.greatest(F.col("volume_before") - volume, zero)
                )
            ).alias("sold"),
        )
    )
    baseline_rates = hourly_totals.where(~all_not_null("start_time")).select(
        *TANK_KEY, "hour", F.try_divide("sold", "hours").alias("rate")
    )
    return (
        lookup(
            hourly_totals.where(all_not_null("start_time")),
            baseline_rates,
            [*TANK_KEY, "hour"],
            "left",
        )
        .groupBy(*TANK_KEY, "start_time")
        .agg(
            F.max("end_time").alias("end_time"),
            F.zeroifnull(F.sum(F.col("hours") * F.col("rate"))).alias(
                "expected_volume"
            ),
            F.zeroifnull(F.sum("sold")).alias("sold_volume"),
        )
        .withColumn(
            "lost_volume",
            F.greatest(F.col("expected_volume") - F.col("sold_volume"), zero),
        )
    )
