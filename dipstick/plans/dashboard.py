"""Dashboard jobs: current tank inventory per store and hourly status history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, EXPIRY_MINUTES, STORAGE_KEY
from dipstick.functions import clock
from dipstick.functions.clock import DAY, HOUR, MICROSECOND
from dipstick.functions.gauges import (
    capacity,
    fill_ratio,
    all_not_null,
    is_low,
    is_displayed_storage,
    whole_gallons,
)
from dipstick.operators.grid import forward_fill
from dipstick.operators.joins import lookup
from dipstick.operators.newest import get_max_row_per_key
from dipstick.operators.ranking import sort_naturally, with_natural_rank
from dipstick.plans.alarms import get_active_alarms
from dipstick.plans.inventory import MEASURES, get_latest_readings
from dipstick.plans.masters import (
    get_visible_storages,
    get_storage_warning_levels,
    get_stores,
    with_normalized_names,
    with_warning_level,
)
from dipstick.session import run_concurrently
from dipstick.sinks.publication import Outputs
from dipstick.sources.tables import Tables

DEFAULT_FIRST_HOUR = datetime(2025, 3, 6, 1)


def tank_entry_struct() -> Column:
    """Build the dashboard struct for one reading. The row must include the storage's warning level."""
    return F.struct(
        "site_id",
        "storage_type_id",
        "storage_id",
        "tank_name",
        "product_name",
        whole_gallons("gross_volume").alias("gross_volume"),
        whole_gallons("ullage").alias("ullage"),
        "last_updated",
        is_low().alias("tank_low"),
    )


def build_store_tiles(
    newest: DataFrame, tables: Tables, now: datetime, expiry_minutes: int
) -> DataFrame:
    """Build one dashboard record per store from the latest readings, in natural order of store name."""
    storages = with_warning_level(
        get_visible_storages(tables), tables["product_levels"]
    )
    tiles = (
        lookup(newest, storages, STORAGE_KEY)
        .select("store_name", tank_entry_struct().alias("tank"))
        .unionByName(get_stores(tables).select("store_name"), allowMissingColumns=True)
        .groupBy("store_name")
        .agg(
            F.sort_array(F.collect_list("tank")).alias("tanks"),
            F.min("tank.last_updated").alias("oldest_update"),
        )
    )
    ranked_tiles, no_active_alarms = run_concurrently(
        tables.spark,
        lambda: with_natural_rank(tiles, "store_name", "store_rank"),
        lambda: get_active_alarms(tables, now.date()).isEmpty(),
    )
    return ranked_tiles.select(
        "store_name",
        "store_rank",
        "tanks",
        "oldest_update",
        clock.format_time("oldest_update").alias("update_time"),
        clock.format_date("oldest_update").alias("update_date"),
        *clock.staleness_flags(
            "oldest_update", clock.timestamp_lit(now), expiry_minutes
        ),
        F.lit(not no_active_alarms).alias("any_alarms"),
    )


def inventory_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    expiry_minutes: int = EXPIRY_MINUTES,
) -> DataFrame:
    """Publish ``dashboard``, with one record per store containing its tank volumes and status flags.

    A store's staleness is based on its least recently updated tank. Sites with the same name are
    grouped into one store. A store without readings has no tanks and both staleness flags set.
    """
    tables = Tables(spark, data_dir)
    tiles = build_store_tiles(
        get_latest_readings(tables, *MEASURES), tables, now, expiry_minutes
    )
    return Outputs(spark, out_dir)["dashboard"].replace(tiles)


def capacity_dashboard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute each tank's capacity and fill ratio, along with its store's oldest update time.

    Publishes ``capacity_dashboard`` with one record per store and returns one row per tank.
    """
    tables = Tables(spark, data_dir)
    tank_struct = F.struct(
        *STORAGE_KEY,
        "tank_name",
        "product_name",
        F.col("gross_water_volume").alias("water_volume"),
        capacity().alias("max_capacity"),
        fill_ratio().alias("fill_ratio"),
        "last_updated",
    )
    enriched_readings = lookup(
        get_latest_readings(tables, *MEASURES),
        with_normalized_names(get_visible_storages(tables)),
        STORAGE_KEY,
    )
    tiles = enriched_readings.groupBy("store_name").agg(
        F.min("last_updated").alias("oldest_update"),
        F.sort_array(F.collect_list(tank_struct)).alias("tank_list"),
    )
    tiles = tiles.withColumn("store_update_time", clock.format_time("oldest_update"))
    dashboard = Outputs(spark, out_dir)["capacity_dashboard"].replace(
        sort_naturally(tiles, "store_name")
    )
    return dashboard.select("store_name", F.inline("tank_list"), "store_update_time")


def dashboard_history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_hour: datetime = DEFAULT_FIRST_HOUR,
    now: datetime = DEFAULT_NOW,
    only_day: date | None = None,
) -> DataFrame:
    """Backfill each site's low-storage count and staleness flag as of every hour boundary.

    Covers ``first_hour`` through ``now``, restricted to ``only_day`` if given. Overwrites the day
    partitions of ``dashboard_history`` in that range and leaves all other partitions unchanged.
    """
    tables = Tables(spark, data_dir)
    if only_day:
        first_hour = max(first_hour, clock.start_of_day(only_day))
        now = min(now, clock.start_of_day(only_day) + DAY - MICROSECOND)
    first_slot = clock.slot_index_from_datetime(first_hour + HOUR - MICROSECOND, HOUR)
    last_slot = clock.slot_index_from_datetime(now, HOUR)

    # Break timestamp ties by taking the lowest volume, treating null as lower than any value.
    readings = (
        tables.up_to("log_inventory", clock.floor_to(now, HOUR))
        .where(is_displayed_storage() & all_not_null(*STORAGE_KEY))
        .select(
            *STORAGE_KEY,
            F.greatest(
                clock.ceil_slot_index("last_updated", HOUR), F.lit(first_slot)
            ).alias("slot"),
            "last_updated",
            F.coalesce(-F.col("gross_volume"), F.lit(float("inf"))).alias("emptiness"),
        )
        .where(F.lit(first_slot <= last_slot))
    )
    closing_readings = get_max_row_per_key(
        readings, [*STORAGE_KEY, "slot"], ["last_updated", "emptiness"]
    )
    # There is at most one row per storage and hour, so this join can share its shuffle with the window.
    storage_states = (
        closing_readings.join(
            get_storage_warning_levels(tables).hint("merge"), STORAGE_KEY
        )
        .withColumn("gross_volume", -F.col("emptiness"))
        .select(*STORAGE_KEY, "slot", "last_updated", is_low().alias("low"))
    )
    history = (
        forward_fill(storage_states, STORAGE_KEY, last_slot)
        .groupBy("site_id", "slot")
        .agg(
            clock.slot_start("slot", HOUR).alias("as_of"),
            F.count("*").alias("storages"),
            F.count_if("low").alias("low_storages"),
            F.min("last_updated").alias("oldest_update"),
        )
        .drop("slot")
        .withColumn("time_expired", clock.time_expired("oldest_update", F.col("as_of")))
        .withColumn("day", clock.date_of("as_of"))
    )
    backfill_days = [
        date.fromordinal(ordinal)
        for ordinal in range(first_hour.toordinal(), now.toordinal() + 1)
    ]
    return (
        Outputs(spark, out_dir)["dashboard_history"]
        .replace_days(history, "day", also=backfill_days)
        .drop("day")
    )
