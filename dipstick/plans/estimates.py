"""Approximate fleet-wide aggregates using sketches, which need little memory and minimal shuffling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY
from dipstick.functions.clock import HOUR, date_of, slot_index, slot_start
from dipstick.functions.gauges import (
    capacity,
    fill_ratio,
    all_not_null,
    is_displayed_storage,
    is_tank,
)
from dipstick.operators.joins import join_dimension
from dipstick.session import checkpoint
from dipstick.sinks.publication import Outputs
from dipstick.sources.tables import Tables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of tank fill ratio per district and day."""
    tables = Tables(spark, data_dir)
    fill_ratios = (
        tables["log_inventory"]
        .where(is_tank() & all_not_null("last_updated") & (capacity() > 0))
        .select(
            "site_id",
            date_of("last_updated").alias("reading_date"),
            fill_ratio().alias("fill"),
        )
    )
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        join_dimension(
            fill_ratios,
            tables["site_master"].select("site_id", "group_id"),
            ["site_id"],
        )
        .groupBy("group_id", "reading_date")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(
                "fill", list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def estimate_reporting_storages(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate the distinct storage count per hour, per day and overall."""

    def period_struct(name: str, start: Column) -> Column:
        return F.struct(
            F.lit(name).alias("period"),
            start.cast("timestamp_ntz").alias("period_start"),
        )

    periods = F.array(
        period_struct("hour", F.col("hour")),
        period_struct("day", date_of("hour")),
        period_struct("all", F.lit(None)),
    )
    return (
        hourly_sketches.select("readings", "sketch", F.inline(periods))
        .groupBy("period", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("storages"),
        )
    )


def approx_reporting_storages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct storages that reported per hour, per day and overall.

    Publishes one HyperLogLog sketch per hour as ``hourly_storage_sketches``. Pass these to
    ``estimate_reporting_storages`` to estimate any longer period without rescanning the log.
    """
    hourly_sketches = (
        Tables(spark, data_dir)["log_inventory"]
        .where(is_displayed_storage() & all_not_null(*STORAGE_KEY, "last_updated"))
        .select(
            slot_index("last_updated", HOUR).alias("slot"),
            F.xxhash64(*STORAGE_KEY).alias("storage"),
        )
        .groupBy("slot")
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("storage", SKETCH_BITS).alias("sketch"),
        )
        .select(slot_start("slot", HOUR).alias("hour"), "readings", "sketch")
    )
    return estimate_reporting_storages(
        Outputs(spark, out_dir)["hourly_storage_sketches"].replace(hourly_sketches)
    )


def approx_chatty_storages(
    spark: SparkSession, data_dir: str, *, percent: float = 1
) -> DataFrame:
    """Find heavy hitters: storages that account for at least ``percent`` percent of the reading log.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second pass counts
    the candidates exactly and puts all other storages in one group, which avoids shuffling every storage key.
    """
    readings = Tables(spark, data_dir)["log_inventory"].where(
        all_not_null(*STORAGE_KEY)
    )
    hashed_readings = readings.withColumn("digest", F.xxhash64(*STORAGE_KEY))
    (candidate_hashes,) = hashed_readings.freqItems(["digest"], percent / 200).first()
    candidate_key = F.when(
        F.col("digest").isin(candidate_hashes), F.struct(*STORAGE_KEY)
    )
    counts = checkpoint(hashed_readings.groupBy(candidate_key.alias("storage")).count())
    return (
        counts.select(
            "storage.*",
            F.col("count").alias("estimated_rows"),
            counts.agg(F.sum("count")).scalar().alias("total_rows"),
        )
        .where(all_not_null("site_id"))
        .where(F.col("estimated_rows") * 100 >= F.col("total_rows") * percent)
    )
