"""Polling health metrics: gaps, site availability and gauge clock drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipstick.fleet import (
    DEFAULT_NOW,
    EXPIRY_MINUTES,
    POLL_GRACE_MINUTES,
    POLL_INTERVAL,
)
from dipstick.functions.clock import (
    DAY,
    MINUTE,
    date_of,
    interval_lit,
    floor_seconds,
    start_of_day,
    timestamp_lit,
    slot_index,
)
from dipstick.functions.gauges import all_not_null
from dipstick.operators.ranking import exact_percentiles
from dipstick.session import checkpoint
from dipstick.sources.tables import Tables


def poll_gaps(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Find gaps in each site's readings that exceed its poll interval plus the grace period.

    Readings are grouped into time buckets as wide as the smallest gap threshold. No reportable gap fits
    within a bucket, so only each bucket's first and last timestamps are needed. This caps the window input
    at 480 rows per site per day, regardless of data volume.
    """
    tables = Tables(spark, data_dir)
    frequency = F.col("push_frequency").cast("bigint")
    max_gap_minutes = F.when(frequency >= 1, frequency + POLL_GRACE_MINUTES).otherwise(
        EXPIRY_MINUTES
    )
    sites = tables["site_master"].select(
        "site_id", (interval_lit(MINUTE) * max_gap_minutes).alias("allowance")
    )
    gap = F.coalesce("next_heard", timestamp_lit(now)) - F.col("last_heard")
    return (
        tables.up_to("log_inventory", now)
        .groupBy(
            "site_id",
            slot_index("last_updated", (1 + POLL_GRACE_MINUTES) * MINUTE).alias(
                "stretch"
            ),
        )
        .agg(
            F.min("last_updated").alias("first_heard"),
            F.max("last_updated").alias("last_heard"),
        )
        .withColumn(
            "next_heard",
            F.lead("first_heard").over(
                Window.partitionBy("site_id").orderBy("stretch")
            ),
        )
        .join(sites, "site_id")
        .where(gap > F.col("allowance"))
        .select(
            "site_id",
            "last_heard",
            "next_heard",
            floor_seconds(gap).alias("gap_seconds"),
        )
    )


def site_poll_availability(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the fraction of poll intervals with a reading, for each site and each date in the log."""
    tables = Tables(spark, data_dir)
    observed_intervals = checkpoint(
        tables.up_to("log_inventory", now)
        .groupBy("site_id", date_of("last_updated").alias("poll_date"))
        .agg(
            F.count_distinct(slot_index("last_updated", POLL_INTERVAL))
            .cast("int")
            .alias("heard")
        )
    )
    report_dates = observed_intervals.agg(F.collect_set("poll_date")).scalar()
    intervals_started_today = (now - start_of_day(now.date())) // POLL_INTERVAL + 1
    intervals = F.when(
        F.col("poll_date") == now.date(), intervals_started_today
    ).otherwise(DAY // POLL_INTERVAL)
    return (
        tables["site_master"]
        .select("site_id", report_dates.alias("dates"))
        .select("site_id", F.explode("dates").alias("poll_date"))
        .join(observed_intervals, ["site_id", "poll_date"], "left")
        .select(
            "site_id",
            "poll_date",
            intervals.alias("intervals"),
            F.zeroifnull("heard").alias("intervals_heard"),
        )
        .withColumn("availability", F.col("intervals_heard") / F.col("intervals"))
    )


def gauge_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many seconds the gauge clock lags the polling clock, per site and day."""
    lag_seconds = floor_seconds(F.col("last_updated") - F.col("date_time"))
    lag_counts = (
        Tables(spark, data_dir)["log_inventory"]
        .where(all_not_null("site_id", "last_updated", "date_time"))
        .select("site_id", "last_updated", "date_time")
        .distinct()
        .groupBy(
            "site_id",
            date_of("last_updated").alias("poll_date"),
            lag_seconds.alias("lag"),
        )
        .agg(F.count("*").alias("polls"))
    )
    drift = exact_percentiles(
        lag_counts,
        ["site_id", "poll_date"],
        "lag",
        "polls",
        {"median_lag": 50},
        F.sum("polls").alias("polls"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
    )
    drifting = F.abs("median_lag") > EXPIRY_MINUTES * 60
    return drift.select(
        "site_id",
        "poll_date",
        "polls",
        "min_lag",
        "median_lag",
        "max_lag",
        drifting.alias("drifting"),
    )
