"""Demand models: hourly usage forecasts, suggested warning levels and site clustering."""

import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY, TANK_KEY
from dipstick.functions.clock import (
    DAY,
    HOUR,
    date_of,
    in_hours,
    start_of_day,
    slot_index_from_datetime,
    slot_index,
    slot_start,
)
from dipstick.plans.series import (
    MAX_READING_GAP,
    build_time_series,
    get_storage_volumes,
    get_tank_volumes,
    compute_volume_balance,
)
from dipstick.session import checkpoint, run_concurrently
from dipstick.sinks.publication import Outputs
from dipstick.sources.tables import Tables

HOURS = 24

# Forecast smoothing weights for the previous, current and next hour.
NEIGHBOUR_WEIGHTS = {-1: 1, 0: 4, 1: 1}

# Safety stock is this many standard deviations of daily usage, clamped to these fractions of that usage.
SAFETY_DEVIATIONS = 2.0
LEAST_MARGIN, MOST_MARGIN = 0.4, 0.75

SITES_PER_PARTITION = 2_000

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
KMEANS_STARTS = 3


def hourly_balance(readings: DataFrame) -> DataFrame:
    """Return gallons ``used`` and ``gained`` per tank and clock hour, indexed by ``slot``."""
    tank_series = build_time_series(get_tank_volumes(readings), TANK_KEY)
    balance = compute_volume_balance(
        tank_series, slot_index("last_updated", HOUR), MAX_READING_GAP
    )
    return balance.where(F.col("steps") > 0).selectExpr(
        *TANK_KEY, "period AS slot", "used", "gained"
    )


def hourly_usage_forecast(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 3, 11)
) -> DataFrame:
    """Return each tank's forecast and actual usage for every hour of ``day``.

    The forecast is the median usage at the same hour on earlier days, smoothed with the adjacent hours.
    The median is robust to a single theft or probe glitch. Hours without history use the tank's average rate.
    """
    readings = Tables(spark, data_dir).between(
        "log_inventory", None, start_of_day(day) + DAY
    )
    first_slot = slot_index_from_datetime(start_of_day(day), HOUR)
    is_past = F.col("slot") < first_slot
    # Round off floating-point noise from summation order so that forecasts are deterministic.
    rounded_usage = F.rint(F.col("used") * 1e6) / 1e6
    hourly_stats = F.struct(
        F.median(F.when(is_past, rounded_usage)).alias("typical"),
        F.count_if(is_past).alias("days"),
        F.max(F.when(~is_past, F.col("used"))).alias("actual"),
    )
    profiles = (
        hourly_balance(readings)
        .groupBy(*TANK_KEY, (F.col("slot") % HOURS).alias("hour"))
        .agg(hourly_stats.alias("facts"))
        .groupBy(*TANK_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "facts"))).alias(
                "rhythm"
            ),
            F.avg("facts.typical").alias("general_rate"),
        )
        .where(F.col("general_rate").isNotNull())
    )

    def get_stats(offset: int) -> Column:
        return F.try_element_at("rhythm", (F.col("hour") + offset + HOURS) % HOURS)

    weights = {
        offset: F.zeroifnull(get_stats(offset)["days"]) * weight
        for offset, weight in NEIGHBOUR_WEIGHTS.items()
    }
    weighted_sum = sum(
        weight * F.zeroifnull(get_stats(offset)["typical"])
        for offset, weight in weights.items()
    )
    return profiles.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1)))
    ).select(
        *TANK_KEY,
        slot_start(F.col("hour") + first_slot, HOUR).alias("hour_start"),
        get_stats(0)["actual"].alias("actual"),
        F.round(
            F.coalesce(
                F.try_divide(weighted_sum, sum(weights.values())), "general_rate"
            ),
            6,
        ).alias("forecast"),
    )


def warning_level_suggestion(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_day: date = date(2025, 3, 10),
    test_days: int = 2,
) -> DataFrame:
    """Suggest a warning level for each storage that covers one day's demand.

    The level is the mean daily usage before ``first_test_day`` plus a safety stock that scales with
    its standard deviation. Usage on the test days is reported alongside but held out from training.
    """
    readings = Tables(spark, data_dir).between(
        "log_inventory", None, start_of_day(first_test_day) + test_days * DAY
    )
    daily_balance = compute_volume_balance(
        build_time_series(get_storage_volumes(readings), STORAGE_KEY),
        date_of("last_updated"),
    )
    is_test = F.col("period") >= first_test_day

    def train_only(column: str) -> Column:
        return F.when(~is_test, F.col(column))

    # Count at least half a day of history, or a few hours of data would inflate the daily rate.
    observed_hours = F.greatest(
        in_hours(F.max(train_only("last_time")) - F.min(train_only("first_time"))),
        F.lit(HOURS / 2),
    )
    margin = SAFETY_DEVIATIONS * F.try_divide("deviation", "daily_use")
    level = F.col("daily_use") * (
        1 + F.greatest(F.least(margin, F.lit(MOST_MARGIN)), F.lit(LEAST_MARGIN))
    )
    return (
        daily_balance.groupBy(*STORAGE_KEY)
        .agg(
            F.sum(train_only("readings")).alias("past_readings"),
            (F.sum(train_only("used")) * HOURS / observed_hours).alias("daily_use"),
            F.stddev(train_only("used")).alias("deviation"),
            F.count_if(is_test).cast("int").alias("test_days"),
            F.sum(F.when(is_test, F.col("used")).otherwise(0.0)).alias("test_usage"),
        )
        .where(F.col("past_readings") >= 2)
        .withColumn(
            "suggested_level",
            F.least(F.ceil(F.round(level, 3)), F.lit(2**31 - 1)).cast("int"),
        )
        .select(*STORAGE_KEY, "suggested_level", "test_days", "test_usage")
    )


def _with_cluster(profiles: DataFrame, clusters: int) -> DataFrame:
    """Cluster sites with k-means, first fixing the partitioning and row order that its initialisation depends on."""
    site_count = profiles.count()
    if site_count < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = (
        profiles.repartition(math.ceil(site_count / SITES_PER_PARTITION), "site_id")
        .sortWithinPartitions("site_id")
        .withColumn(
            "features",
            array_to_vector(F.transform("profile", lambda share: F.round(share, 6))),
        )
        .persist()
    )
    estimators = [
        KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster")
        for seed in range(KMEANS_STARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    features_df.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / site_count, 9)
    )
    return best_model.transform(features_df).drop("features")


def site_demand_clusters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster sites by the share of their fuel sold in each hour of the day.

    Publishes the cluster centroids as ``demand_profiles`` and returns every site with its
    cluster and its Euclidean distance from the centroid.
    """
    usage_by_hour = [
        F.sum(F.when(F.col("hour") == hour, F.col("used")).otherwise(0.0))
        for hour in range(HOURS)
    ]
    profiles = checkpoint(
        hourly_balance(Tables(spark, data_dir)["log_inventory"])
        .withColumn("hour", F.col("slot") % HOURS)
        .groupBy("site_id")
        .agg(
            F.sum("used").alias("total_usage"), F.array(*usage_by_hour).alias("profile")
        )
        .where(F.col("total_usage") > 0)
        .withColumn(
            "profile",
            F.transform("profile", lambda usage: usage / F.col("total_usage")),
        )
    )
    sites = _with_cluster(profiles, clusters)
    mean_profile = F.array(*(F.avg(F.get("profile", hour)) for hour in range(HOURS)))
    centroids = Outputs(spark, out_dir)["demand_profiles"].replace(
        sites.groupBy("cluster").agg(
            F.count("*").alias("sites"), mean_profile.alias("mean_profile")
        )
    )
    diffs = F.zip_with("profile", "mean_profile", lambda share, mean: share - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return sites.join(centroids, "cluster").select(
        "site_id", "total_usage", "cluster", distance.alias("distance")
    )
