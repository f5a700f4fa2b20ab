"""Manifolds: tanks that are piped together and also report as one storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import MANIFOLD, STORAGE_KEY, TANK, TANK_KEY
from dipstick.functions.clock import date_of
from dipstick.functions.gauges import all_not_null, has_valid_volume, is_tank
from dipstick.functions.text import parse_unsigned_int
from dipstick.operators.components import find_connected_components
from dipstick.operators.joins import lookup
from dipstick.plans.tank_setup import join_readings_to_vendor_values
from dipstick.session import stash
from dipstick.sources.setup_reports import VENDOR_KEY, get_latest_tank_setups
from dipstick.sources.tables import Tables


def manifold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tanks into connected components using each tank's partner in the setup report.

    Edges are undirected, so only one tank needs to list the other. Returns each tank with its group's
    lowest tank number and size.
    """
    setups = get_latest_tank_setups(Tables(spark, data_dir)["setup_export"], "partner")
    tanks = stash(
        setups.select(
            *VENDOR_KEY, parse_unsigned_int(F.col("partner")).alias("partner")
        )
    )
    candidate_edges = tanks.where(all_not_null("partner")).withColumnRenamed(
        "tank_no", "node"
    )
    edges = lookup(
        candidate_edges,
        tanks.selectExpr("store_no", "tank_no AS partner"),
        ["store_no", "partner"],
    )
    components = find_connected_components(edges, "store_no").withColumnRenamed(
        "node", "tank_no"
    )
    members = tanks.join(components, VENDOR_KEY, "left").withColumn(
        "label", F.coalesce("label", "tank_no")
    )
    groups = members.groupBy("store_no", "label").agg(
        F.min("tank_no").alias("first_tank"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["store_no", "label"]).select(
        *VENDOR_KEY, "first_tank", "group_size"
    )


def manifold_balance_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each manifold's volume against the sum of its tanks and count mismatches per day.

    A reading is compared only if every tank in the manifold has a reading with the same timestamp.
    """
    tables = Tables(spark, data_dir)
    members = manifold_groups(spark, data_dir).where("group_size > 1")
    readings = tables["log_inventory"].where(
        F.col("storage_type_id").isin(TANK, MANIFOLD)
        & has_valid_volume()
        & all_not_null("last_updated")
    )
    volumes = (
        join_readings_to_vendor_values(readings, members, tables)
        .groupBy(*STORAGE_KEY, "first_tank", "group_size", "last_updated")
        .agg(F.max("gross_volume").alias("volume"))
    )
    join_keys = ["site_id", "first_tank", "last_updated"]
    tank_totals = (
        volumes.where(is_tank())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("tanks_read"), F.sum("volume").alias("tank_volume"))
    )
    is_complete = F.col("tanks_read").eqNullSafe(F.col("group_size"))
    exceeds_tolerance = (
        F.abs(F.col("volume") - F.col("tank_volume")) > F.col("volume") * tolerance
    )
    return (
        lookup(volumes.where(~is_tank()), tank_totals, join_keys, "left")
        .groupBy(*TANK_KEY, date_of("last_updated").alias("reading_date"))
        .agg(
            F.max("group_size").alias("members"),
            F.count_if(is_complete).alias("compared"),
            F.count_if(~is_complete).alias("incomplete"),
            F.count_if(is_complete & exceeds_tolerance).alias("off_balance"),
        )
    )
