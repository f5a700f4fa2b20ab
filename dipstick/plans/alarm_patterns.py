"""Alarm history analytics by site, device and alarm code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipstick.fleet import POLL_INTERVAL, TANK_KEY
from dipstick.functions.clock import (
    MICROSECOND,
    SECOND,
    date_of,
    interval_lit,
    slot_index,
    slot_start,
    whole_units,
)
from dipstick.functions.gauges import all_not_null, is_tank
from dipstick.operators.joins import lookup, null_safe_lookup
from dipstick.operators.ranking import exact_percentiles
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.plans.alarms import is_real_alarm, tank_alarms
from dipstick.sources.tables import Tables


def _read_real_alarms(
    tables: Tables, *columns: str, needed: tuple[str, ...] = ()
) -> DataFrame:
    """Read the given columns of non-routine alarms, deduplicated. Drop rows with a null ID or ``needed`` column."""
    alarms = tables["log_alarms"].where(
        is_real_alarm() & all_not_null("alarm_id", *needed)
    )
    return alarms.select("alarm_id", *needed, *columns).distinct()


def alarm_reading_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tank alarm to the tank's latest reading at or before the time it was raised.

    Alarms and readings are unioned into one timeline per tank and the readings are forward-filled. This
    shuffles the log once, whereas a range join would pair each alarm with every earlier reading.
    """
    tables = Tables(spark, data_dir)
    alarm_columns = ["alarm_id", "site_id", "device", "code", "date_time"]
    alarms = tank_alarms(tables["log_alarms"], tables).select(*alarm_columns)
    has_join_keys = all_not_null("site_id", "device", "date_time")
    alarm_events = alarms.where(has_join_keys).selectExpr(
        "site_id", "device AS storage_id", "date_time AS at", "alarm_id", "code"
    )
    reading = F.struct(
        F.col("last_updated").alias("read_at"), "gross_volume", "water_level"
    )
    reading_events = (
        tables["log_inventory"]
        .where(is_tank() & all_not_null(*TANK_KEY, "last_updated"))
        .select(*TANK_KEY, F.col("last_updated").alias("at"), reading.alias("reading"))
    )
    events = reading_events.unionByName(alarm_events, allowMissingColumns=True)
    enriched_alarms = (
        Timeline.of_rows(events, TANK_KEY, "at", merge={"reading": F.max})
        .with_running(last_reading=RunningAggregate(F.max, "reading"))
        .rows.where(all_not_null("alarm_id"))
        .selectExpr(
            "alarm_id",
            "site_id",
            "storage_id AS device",
            "code",
            "at AS date_time",
            "last_reading.*",
        )
    )
    return enriched_alarms.unionByName(
        alarms.where(~has_join_keys), allowMissingColumns=True
    ).distinct()


def alarm_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm counts and time-to-clear statistics per district and alarm code."""
    tables = Tables(spark, data_dir)
    alarms = _read_real_alarms(
        tables, "site_id", "code", "is_active", "date_time", "last_updated"
    )
    is_cleared = (F.col("is_active") == 0) & (
        F.col("last_updated") >= F.col("date_time")
    )
    duration = F.when(
        is_cleared, whole_units(F.col("last_updated") - F.col("date_time"), SECOND)
    ).otherwise(-1)
    histogram = (
        lookup(
            alarms,
            tables["site_master"].select("site_id", "group_id"),
            ["site_id"],
            "left",
        )
        .groupBy("group_id", "code", duration.alias("seconds"))
        .agg(
            F.count("*").alias("alarms"),
            F.count_if(F.col("is_active") == 1).alias("active"),
            F.count_if(is_cleared).alias("cleared"),
        )
    )
    count_cols = ["alarms", "active", "cleared"]
    return exact_percentiles(
        histogram,
        ["group_id", "code"],
        "seconds",
        "cleared",
        {"median_seconds": 50, "p95_seconds": 95},
        *(F.sum(name).alias(name) for name in count_cols),
        F.max(F.when(F.col("cleared") > 0, F.col("seconds"))).alias("max_seconds"),
    ).select(
        "group_id", "code", *count_cols, "median_seconds", "p95_seconds", "max_seconds"
    )


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each site's overlapping alarms into incidents and compute the peak number of concurrent alarms.

    Uses a sweep line: each alarm emits +1 when raised and -1 when last seen, and an incident lasts while
    the running sum is positive. Each microsecond has two ticks, with starts ordered before ends, so
    alarms that share only one instant still overlap.
    """
    tables = Tables(spark, data_dir)

    def to_boundary_events(alarms: DataFrame) -> DataFrame:
        start_event = F.struct(
            (slot_index("date_time", MICROSECOND) * 2).alias("tick"),
            F.lit(1).alias("step"),
        )
        end_event = F.struct(
            (slot_index("last_updated", MICROSECOND) * 2 + 1).alias("tick"),
            F.lit(-1).alias("step"),
        )
        valid_intervals = alarms.where(F.col("last_updated") >= F.col("date_time"))
        return valid_intervals.select(
            "site_id", "code", F.inline(F.array(start_event, end_event))
        )

    events = (
        to_boundary_events(
            _read_real_alarms(
                tables, needed=("site_id", "code", "date_time", "last_updated")
            )
        )
        .groupBy("site_id", "tick", "code")
        .agg(F.sum("step").alias("step"))
    )
    timeline = Timeline.of_rows(
        events,
        ["site_id"],
        "tick",
        measured_on=to_boundary_events(tables["log_alarms"]),
    )
    tick_window = timeline.window.rangeBetween(Window.currentRow, Window.currentRow)
    incident_timeline = (
        timeline.with_running(open=RunningAggregate(F.sum, "step"))
        .with_columns(
            opening=F.when(
                F.col("open") == F.sum("step").over(tick_window), F.col("tick")
            )
        )
        .with_running(first_tick=RunningAggregate(F.max, "opening"))
    )
    return (
        incident_timeline.rows.groupBy("site_id", "first_tick")
        .agg(
            slot_start(F.shiftright("first_tick", 1), MICROSECOND).alias("start_time"),
            slot_start(F.shiftright(F.max("tick"), 1), MICROSECOND).alias("end_time"),
            F.sum(F.greatest("step", F.lit(0))).alias("alarms"),
            F.count_distinct("code").alias("codes"),
            F.max("open").alias("peak_open"),
        )
        .drop("first_tick")
    )


def top_alarm_sites(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top sites by alarm count per district and day, including ties.

    Ranks are computed over a district's distinct alarm counts, which stay few regardless of the number of sites.
    """
    tables = Tables(spark, data_dir)
    sites = tables["site_master"].select(
        "site_id", "group_id", F.col("name").alias("site_name")
    )
    daily_counts = (
        _read_real_alarms(tables, needed=("site_id", "date_time"))
        .groupBy("site_id", date_of("date_time").alias("alarm_date"))
        .agg(F.count("*").alias("alarms"))
    )
    site_counts = lookup(daily_counts, sites, ["site_id"])
    partition_cols = ["group_id", "alarm_date"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc("alarms"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_counts = (
        site_counts.groupBy(*partition_cols, "alarms")
        .agg(F.count("*").alias("sites"))
        .withColumn("site_rank", F.sum("sites").over(rank_window) - F.col("sites") + 1)
        .withColumn(
            "share",
            F.col("alarms")
            / F.sum(F.col("alarms") * F.col("sites")).over(total_window),
        )
        .where(F.col("site_rank") <= places)
    )
    return null_safe_lookup(
        site_counts, top_counts, [*partition_cols, "alarms"]
    ).select(*partition_cols, "site_id", "site_name", "alarms", "site_rank", "share")


def alarm_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alarm code is followed by another at the same site within one poll interval.

    A code follows an alarm if it last occurs later in the same 15-minute slot, or first occurs in the next
    slot within the interval. Joining to one aggregate per slot and code avoids a row-level self-join.
    """
    alarms = _read_real_alarms(
        Tables(spark, data_dir), needed=("site_id", "code", "date_time")
    )
    alarms_with_slot = alarms.withColumn("slot", slot_index("date_time", POLL_INTERVAL))
    slot_summaries = (
        alarms_with_slot.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "site_id",
            (F.col("slot") - F.col("ahead")).alias("slot"),
            F.col("code").alias("next_code"),
        )
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("date_time"))).alias(
                "last_in_slot"
            ),
            F.min(F.when(F.col("ahead") == 1, F.col("date_time"))).alias(
                "first_in_next"
            ),
        )
    )
    raised_at = F.col("date_time")
    is_followed = (F.col("last_in_slot") > raised_at) | (
        F.col("first_in_next") <= raised_at + interval_lit(POLL_INTERVAL)
    )
    pairs = (
        lookup(alarms_with_slot, slot_summaries, ["site_id", "slot"])
        .where((F.col("code") != F.col("next_code")) & is_followed)
        .groupBy("code", "next_code")
        .agg(F.count("*").alias("followed"), F.count_distinct("site_id").alias("sites"))
    )
    totals = alarms.groupBy("code").agg(F.count("*").alias("first_alarms"))
    return (
        pairs.join(totals, "code")
        .withColumnRenamed("code", "first_code")
        .withColumn("share", F.col("followed") / F.col("first_alarms"))
    )
