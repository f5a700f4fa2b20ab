"""Tank health checks for leaks, water ingress and stuck gauges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipstick.fleet import TANK_KEY
from dipstick.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    date_of,
    interval_lit,
    slot_index,
)
from dipstick.functions.gauges import all_not_null, is_tank
from dipstick.operators.joins import join_dimension
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.plans.series import (
    build_time_series,
    get_tank_series_rows,
    get_tank_volumes,
)
from dipstick.session import stash
from dipstick.sources.tables import Tables

# A night runs from midnight to this hour. It counts as quiet if it has enough readings and a small volume range.
NIGHT_END_HOUR = 5
QUIET_NIGHT_READINGS = 8
QUIET_NIGHT_GALLONS = 25

_MICROS_PER_DAY = DAY // MICROSECOND


def overnight_leak_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    gallons_per_hour: float = 0.2,
    fewest_nights: int = 2
) -> DataFrame:
    """Find tanks whose average loss exceeds ``gallons_per_hour`` on nights without sales or deliveries."""
    volumes = get_tank_volumes(Tables(spark, data_dir)["log_inventory"])
    hours_since_midnight = (
        slot_index("last_updated", MICROSECOND) % _MICROS_PER_DAY / (HOUR / MICROSECOND)
    )
    volume_range = F.max("gross_volume") - F.min("gross_volume")
    return (
        get_tank_series_rows(volumes.where(F.hour("last_updated") < NIGHT_END_HOUR))
        .groupBy(*TANK_KEY, date_of("last_updated"))
        .agg(
            (
                (F.count("*") >= QUIET_NIGHT_READINGS)
                & (volume_range < QUIET_NIGHT_GALLONS)
            ).alias("quiet"),
            (-F.regr_slope("gross_volume", hours_since_midnight)).alias("loss"),
        )
        .where("quiet")
        .groupBy(*TANK_KEY)
        .agg(F.count("*").alias("quiet_nights"), F.avg("loss").alias("loss_rate"))
        .where(
            (F.col("quiet_nights") >= fewest_nights)
            & (F.col("loss_rate") > gallons_per_hour)
        )
    )


def water_ingress_alerts(
    spark: SparkSession, data_dir: str, *, inches: float = 0.45
) -> DataFrame:
    """Find days on which a tank's water level exceeded its rolling 24-hour minimum by more than ``inches``.

    Daily min/max aggregates prune nearly all days before any raw readings are shuffled. For the rest,
    the rolling minimum combines two running minimums: the current day so far, and the previous day from
    the same time of day onward. A sliding window would scan a day of rows for every reading.
    """
    readings = (
        Tables(spark, data_dir)["log_inventory"]
        .where(is_tank() & all_not_null(*TANK_KEY, "last_updated", "water_level"))
        .select(
            *TANK_KEY,
            date_of("last_updated").alias("day"),
            "last_updated",
            "water_level",
        )
    )
    two_day_window = (
        Window.partitionBy(*TANK_KEY).orderBy(F.unix_date("day")).rangeBetween(-1, 0)
    )
    candidate_days = stash(
        readings.groupBy(*TANK_KEY, "day")
        .agg(F.min("water_level").alias("least"), F.max("water_level").alias("most"))
        .withColumn(
            "possible_rise", F.col("most") - F.min("least").over(two_day_window)
        )
        .where(F.col("possible_rise") > inches)
        .select(*TANK_KEY, F.col("day").alias("alert_date"))
        .withColumn(
            "day", F.explode(F.array("alert_date", F.date_sub("alert_date", 1)))
        )
    )
    is_alert_date = F.col("day") == F.col("alert_date")
    aligned_readings = stash(
        join_dimension(readings, candidate_days, [*TANK_KEY, "day"]).select(
            *TANK_KEY,
            "alert_date",
            (slot_index("last_updated", MICROSECOND) % _MICROS_PER_DAY).alias(
                "time_of_day"
            ),
            F.when(is_alert_date, F.col("water_level")).alias("level"),
            F.when(~is_alert_date, F.col("water_level")).alias("day_before"),
        )
    )
    rise = F.col("level") - F.least("low_today", "low_day_before")
    first_alert = F.col("alert_date").cast("timestamp_ntz") + interval_lit(
        MICROSECOND
    ) * F.min("time_of_day")
    return (
        Timeline.of_points(
            aligned_readings,
            [*TANK_KEY, "alert_date"],
            "time_of_day",
            {"level": F.max, "day_before": F.max},
        )
        .with_running(
            low_today=RunningAggregate(F.min, "level"),
            low_day_before=RunningAggregate(F.min, "day_before", "onward"),
        )
        .rows.where(rise > inches)
        .groupBy(*TANK_KEY, "alert_date")
        .agg(
            F.count("*").alias("alerts"),
            first_alert.alias("first_alert"),
            F.max(rise).alias("max_rise"),
        )
    )


def stuck_gauge_runs(
    spark: SparkSession, data_dir: str, *, hours: float = 12
) -> DataFrame:
    """Find gauges that reported exactly the same volume for ``hours`` or more."""
    meets_min_duration = F.col("run_last") - F.col("run_first") >= interval_lit(
        hours * HOUR
    )
    tank_series = build_time_series(
        get_tank_volumes(Tables(spark, data_dir)["log_inventory"]), TANK_KEY
    )
    return tank_series.runs(["gross_volume"], keep=meets_min_duration).rows.selectExpr(
        *TANK_KEY,
        "run_first AS start_time",
        "run_last AS end_time",
        "gross_volume",
        "run_rows AS readings",
    )
