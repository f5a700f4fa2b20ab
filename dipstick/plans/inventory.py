"""Current inventory per storage and the snapshot file exported to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import FAULT_VOLUME, STORAGE_KEY
from dipstick.functions.gauges import (
    all_not_null,
    is_low,
    is_displayed_storage,
    is_tank,
    whole_gallons,
)
from dipstick.operators.joins import lookup, right_outer_lookup
from dipstick.operators.newest import get_max_row_per_key, get_latest_rows
from dipstick.plans.masters import (
    get_visible_storages,
    get_stores,
    get_stores_without_storage,
    with_normalized_names,
    with_warning_level,
)
from dipstick.sinks.publication import Outputs, Publication
from dipstick.sources.delimited import SNAPSHOT_FILE
from dipstick.sources.tables import Tables

MEASURES = ["gross_volume", "ullage", "gross_water_volume", "water_level"]
NAMES = ["tank_name", "product_name", "store_name"]


def get_latest_readings(tables: Tables, *measures: str) -> DataFrame:
    """Return the key, ``measures`` and timestamp of each displayed storage's latest readings, keeping ties."""
    readings = (
        tables["log_inventory"]
        .where(is_displayed_storage())
        .select(*STORAGE_KEY, *measures, "last_updated")
    )
    return get_latest_rows(readings, STORAGE_KEY, "last_updated")


def join_inventory_names(newest: DataFrame, tables: Tables) -> DataFrame:
    """Join readings of known storages to their raw names; sites without readings get a row with only the store name."""
    storages = tables["storage_master"].select(
        *STORAGE_KEY, F.col("name").alias("tank_name"), "product_name"
    )
    tanks = lookup(newest, storages, STORAGE_KEY).withColumn("site", F.col("site_id"))
    sites = get_stores(tables).withColumnRenamed("site_id", "site")
    return right_outer_lookup(tanks, sites, ["site"]).select(*newest.columns, *NAMES)


def publish_snapshot(newest: DataFrame, tables: Tables, target: Publication) -> str:
    """Overwrite ``target`` with the readings and their names, sorted by site, and return the new directory."""
    return SNAPSHOT_FILE.publish(
        join_inventory_names(newest, tables).orderBy(*STORAGE_KEY, "store_name"), target
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of each storage's latest reading, keeping ties and duplicates."""
    return get_latest_rows(
        Tables(spark, data_dir)["log_inventory"].where(is_displayed_storage()),
        STORAGE_KEY,
        "last_updated",
    )


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings with tank, product and store names, the dashboard's underlying data.

    Storages without readings are excluded; ``latest_inventory_keep_unread`` includes them.
    """
    tables = Tables(spark, data_dir)
    return join_inventory_names(get_latest_readings(tables, *MEASURES), tables)


def latest_inventory_keep_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest readings with names, plus storages without readings and sites without storages."""
    tables = Tables(spark, data_dir)
    tanks = right_outer_lookup(
        get_latest_readings(tables, *MEASURES),
        get_visible_storages(tables),
        STORAGE_KEY,
    )
    state = (
        F.when(F.col("storage_id").isNull(), "no_storage")
        .when(F.col("last_updated").isNull(), "unread")
        .otherwise("read")
    )
    return tanks.unionByName(
        get_stores_without_storage(tables, is_displayed_storage()),
        allowMissingColumns=True,
    ).select(*STORAGE_KEY, *MEASURES, "last_updated", *NAMES, state.alias("state"))


def tank_low_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storage's warning level, the source of that level, and whether the latest volume is low."""
    tables = Tables(spark, data_dir)
    storages = with_warning_level(
        get_visible_storages(tables), tables["product_levels"]
    )
    return lookup(
        get_latest_readings(tables, "gross_volume"), storages, STORAGE_KEY
    ).select(
        *STORAGE_KEY,
        "store_name",
        "product_name",
        whole_gallons("gross_volume").alias("gross_volume"),
        "warning_level",
        "level_source",
        F.col("gross_volume").isNull().alias("volume_missing"),
        is_low().alias("tank_low"),
    )


def snapshot_publish(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest inventory as the pipe-delimited ``snapshot`` and return the rows read back from it."""
    tables = Tables(spark, data_dir)
    snapshot_dir = publish_snapshot(
        get_latest_readings(tables, *MEASURES),
        tables,
        Outputs(spark, out_dir)["snapshot"],
    )
    return SNAPSHOT_FILE.read(spark, snapshot_dir)


def distinct_readings_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by storage and volumes, keeping the last time each combination was seen."""
    return (
        Tables(spark, data_dir)["log_inventory"]
        .where(is_displayed_storage())
        .groupBy(*STORAGE_KEY, "gross_volume", "ullage", "gross_water_volume")
        .agg(F.max("last_updated").alias("last_seen"))
    )


def product_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current volume and ullage by district and product, with subtotals.

    Only tanks are included, since a manifold would double-count the volume of its tanks. A tank whose
    probe reports a fault value is included in the tank count but excluded from the sums.
    """
    tables = Tables(spark, data_dir)
    order_cols = ["last_updated", "gross_volume", "ullage"]
    readings = tables["log_inventory"].where(
        is_tank() & all_not_null(*STORAGE_KEY, "last_updated")
    )
    latest_readings = get_max_row_per_key(
        readings.select(*STORAGE_KEY, *order_cols), STORAGE_KEY, order_cols
    )
    tanks = latest_readings.join(
        with_normalized_names(get_visible_storages(tables, "group_id")), STORAGE_KEY
    )
    has_valid_volume = (F.col("gross_volume") >= 0) & (
        F.col("gross_volume") < FAULT_VOLUME
    )
    totals = [
        F.zeroifnull(F.sum(F.when(has_valid_volume, F.col(name)))).alias(name)
        for name in order_cols[1:]
    ]
    scope = F.get(
        F.lit(["group_product", "group", "product", "fleet"]),
        F.grouping_id().cast("int"),
    )
    return (
        tanks.cube("group_id", "product_name")
        .agg(scope.alias("scope"), F.count("*").alias("tanks"), *totals)
        .select("scope", "group_id", "product_name", "tanks", "gross_volume", "ullage")
    )
