"""Time-range extracts, poll-interval resampling and time zone conversion for the reading log."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import (
    DEFAULT_NOW,
    LOG_UTC_OFFSET,
    LOG_ZONE,
    POLL_INTERVAL,
    STORAGE_KEY,
    TANK_KEY,
)
from dipstick.functions import clock
from dipstick.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    interval_lit,
    timestamp_lit,
)
from dipstick.functions.gauges import all_not_null, is_displayed_storage
from dipstick.operators.grid import forward_fill
from dipstick.operators.joins import join_dimension, lookup
from dipstick.plans.masters import get_visible_storages, get_stores
from dipstick.plans.series import get_closing_volumes, get_tank_volumes
from dipstick.session import checkpoint
from dipstick.sources.tables import Tables

log = logging.getLogger(__name__)

# IANA time zone IDs that Java only supports under a different name.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def readings_of_day(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 3, 10)
) -> DataFrame:
    """Extract the readings whose poll timestamp falls on the given calendar day."""
    return Tables(spark, data_dir).between(
        "log_inventory", clock.start_of_day(day), clock.start_of_day(day) + DAY
    )


def extract_readings_between(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = DEFAULT_NOW - DAY,
    last: datetime = DEFAULT_NOW
) -> DataFrame:
    """Extract the readings between ``first`` and ``last``, inclusive."""
    return Tables(spark, data_dir).between("log_inventory", first, last + MICROSECOND)


def site_interval_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    site_id: int = 1,
    at: datetime = datetime(2025, 3, 12, 12, 6)
) -> DataFrame:
    """Return one site's readings for the poll interval containing ``at`` and the two adjacent intervals."""
    current_start = clock.floor_to(at, POLL_INTERVAL)
    interval_start = clock.slot_start(
        clock.slot_index("last_updated", POLL_INTERVAL), POLL_INTERVAL
    )
    interval_name = (
        F.when(interval_start < timestamp_lit(current_start), "previous")
        .when(interval_start > timestamp_lit(current_start), "next")
        .otherwise("current")
    )
    return (
        Tables(spark, data_dir)
        .between(
            "log_inventory",
            current_start - POLL_INTERVAL,
            current_start + 2 * POLL_INTERVAL,
        )
        .where(F.col("site_id") == site_id)
        .select(
            interval_name.alias("interval_name"),
            interval_start.alias("interval_start"),
            (interval_start + interval_lit(POLL_INTERVAL)).alias("interval_end"),
            *STORAGE_KEY,
            "last_updated",
            "product_level",
            "gross_volume",
            "ullage",
            "water_level",
            "gross_water_volume",
            "temperature",
            "net_volume",
        )
    )


def interval_inventory(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """List all sites' readings for the current poll interval, falling back to the previous one if it is empty.

    Each site without readings in the interval gets a placeholder row, so that missing data is visible.
    """
    tables = Tables(spark, data_dir)
    storage_cols = [*STORAGE_KEY, "tank_name", "product_name", "combined_name"]
    volume_cols = ["gross_volume", "ullage", "gross_water_volume"]
    current_start = clock.floor_to(now, POLL_INTERVAL)
    for interval_start in (current_start, current_start - POLL_INTERVAL):
        raw_readings = tables.between(
            "log_inventory", interval_start, interval_start + POLL_INTERVAL
        )
        enriched_readings = lookup(
            raw_readings, get_visible_storages(tables), STORAGE_KEY
        )
        readings = checkpoint(
            enriched_readings.select(*storage_cols, *volume_cols, "store_name")
        )
        if not readings.isEmpty():
            break
    else:
        log.warning(
            "No readings in the current or the previous poll interval at %s.", now
        )
    sites_without_readings = get_stores(tables).join(
        readings.select("site_id").distinct(), "site_id", "left_anti"
    )
    inventory = readings.unionByName(sites_without_readings, allowMissingColumns=True)
    return inventory.select(timestamp_lit(interval_start).alias("interval_start"), "*")


def interval_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reading log to one row per storage and poll interval."""
    closing_reading = F.max(F.struct("last_updated", "gross_volume"))
    return (
        Tables(spark, data_dir)["log_inventory"]
        .where(is_displayed_storage() & all_not_null(*STORAGE_KEY, "last_updated"))
        .withColumn("slot", clock.slot_index("last_updated", POLL_INTERVAL))
        .groupBy(*STORAGE_KEY, "slot")
        .agg(
            clock.slot_start("slot", POLL_INTERVAL).alias("interval_start"),
            F.count("*").alias("readings"),
            F.min("gross_volume").alias("min_volume"),
            F.max("gross_volume").alias("max_volume"),
            closing_reading["last_updated"].alias("closing_time"),
            closing_reading["gross_volume"].alias("closing_volume"),
        )
        .drop("slot")
    )


def interval_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each tank to one row per poll interval, forward-filling the volume for missed polls."""
    closing_volumes = get_closing_volumes(
        get_tank_volumes(Tables(spark, data_dir)["log_inventory"]), POLL_INTERVAL
    )
    return forward_fill(closing_volumes, TANK_KEY).select(
        *TANK_KEY,
        clock.slot_start("slot", POLL_INTERVAL).alias("interval_start"),
        F.col("last_updated").alias("read_at"),
        "gross_volume",
        (F.col("slot") - F.col("source_slot")).alias("intervals_back"),
    )


def _get_valid_time_zones(sites: DataFrame) -> list[str]:
    """Return the site time zones that exactly match an IANA ID. Spark would also accept offsets and fail on typos."""
    java = sites.sparkSession._jvm.java
    java_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_ids_csv = ",".join(
        zone_id
        for zone_id in [*java_zone_ids, *_ZONE_ALIASES]
        if not zone_id.startswith("SystemV/")
    )
    valid_zones = sites.select("time_zone_id").where(
        F.find_in_set("time_zone_id", F.lit(zone_ids_csv)) > 0
    )
    return sorted(zone for (zone,) in valid_zones.distinct().collect())


def daylight_saving_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's timestamp to UTC, DST-adjusted log time and site local time.

    Sites without a valid time zone ID fall back to their fixed offset. The zones in use, a few hundred
    at most, are inlined as literals in the query plan so that Spark does not parse a zone ID for every row.
    """
    tables = Tables(spark, data_dir)
    sites = tables["site_master"].select("site_id", "time_zone_id", "time_zone_offset")
    log_time = F.col("last_updated")
    utc_time = F.col("utc_time")
    instant = F.col("instant")
    dst_time = log_time + interval_lit(HOUR)
    local_time_exprs = [
        F.when(
            F.col("time_zone_id") == zone,
            clock.to_local_time(instant, _ZONE_ALIASES.get(zone, zone)),
        )
        for zone in _get_valid_time_zones(sites)
    ]
    return (
        join_dimension(tables["log_inventory"], sites, ["site_id"], "left")
        .withColumns(
            {
                "utc_time": log_time - interval_lit(LOG_UTC_OFFSET),
                "instant": clock.to_event_time("last_updated"),
            }
        )
        .select(
            *STORAGE_KEY,
            log_time,
            utc_time,
            F.when(clock.to_local_time(instant, LOG_ZONE) == dst_time, dst_time)
            .otherwise(log_time)
            .alias("adjusted_time"),
            F.coalesce(
                *local_time_exprs,
                utc_time + interval_lit(MINUTE) * F.col("time_zone_offset"),
            ).alias("site_time"),
        )
    )
