"""Estimate the probability that a tank runs low before its next delivery."""

import logging
import math
from datetime import date, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipstick.fleet import TANK_KEY
from dipstick.functions.clock import (
    DAY,
    HOUR,
    start_of_day,
    timestamp_lit,
    ceil_slot_index,
    slot_index_from_datetime,
    slot_start,
)
from dipstick.operators.slicing import repartition_by_keys, deduplicate_skewed_rows
from dipstick.plans.series import get_tank_volumes
from dipstick.session import checkpoint, stash
from dipstick.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON_HOURS = 12

# Low-stock threshold, as a fraction of the tank's maximum observed volume.
LOW_SHARE = 0.25

CELLS_PER_UNIT = 20


def _build_hourly_examples(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Build ``features`` and a label for every full hour at which a tank was above its low-stock threshold.

    ``settled`` rows have their whole horizon before the cutoff. Features use only those rows and the
    readings up to their own hour. Windows run over a tank's hourly aggregates, never its raw readings.
    """
    volume = F.col("gross_volume")
    row_count = readings.count()
    slotted = deduplicate_skewed_rows(get_tank_volumes(readings)).withColumn(
        "slot", ceil_slot_index("last_updated", HOUR)
    )
    # Both aggregations share one shuffle by tank and hour; for a large log, ``repartition_by_keys`` replaces it.
    hourly_volumes = (
        repartition_by_keys(
            slotted.repartition(*TANK_KEY, "slot"), [*TANK_KEY, "slot"], row_count
        )
        .groupBy(*TANK_KEY, "slot", "last_updated")
        .agg(F.max(volume).alias("gross_volume"))
        .groupBy(*TANK_KEY, "slot")
        .agg(
            F.max_by(volume, "last_updated").alias("volume"),
            F.min(volume).alias("least"),
            F.max(F.when(F.col("last_updated") < timestamp_lit(cutoff), volume)).alias(
                "most"
            ),
        )
    )
    tank_window = Window.partitionBy(*TANK_KEY)
    ordered_window = tank_window.orderBy("slot")
    horizon_window = ordered_window.rangeBetween(1, HORIZON_HOURS)
    hour_of_day_window = Window.partitionBy(*TANK_KEY, F.col("slot") % 24)

    volume_drop = F.greatest(
        F.lag("volume").over(ordered_window) - F.col("volume"), F.lit(0.0)
    )
    is_train = F.col("slot") + HORIZON_HOURS < slot_index_from_datetime(cutoff, HOUR)
    # Exclude the row's own demand from its expected demand to avoid target leakage.
    leave_one_out_mean = F.try_divide(
        F.sum("demand").over(hour_of_day_window) - F.zeroifnull("demand"),
        F.count("demand").over(hour_of_day_window)
        - F.col("demand").isNotNull().cast("int"),
    )
    expected_demand = F.greatest(
        F.coalesce(leave_one_out_mean, F.col("mean_fall") * HORIZON_HOURS), F.lit(0.0)
    )
    return (
        repartition_by_keys(hourly_volumes, TANK_KEY, row_count)
        .withColumns(
            {
                "mark": F.max("most").over(tank_window) * LOW_SHARE,
                "fall": volume_drop
                / (F.col("slot") - F.lag("slot").over(ordered_window)),
                "least_ahead": F.min("least").over(horizon_window),
                "least_so_far": F.min("least").over(ordered_window),
            }
        )
        .withColumns(
            {
                "demand": F.when(
                    is_train, F.avg("fall").over(horizon_window) * HORIZON_HOURS
                ),
                "mean_fall": F.avg(F.when(is_train, F.col("fall"))).over(tank_window),
            }
        )
        .withColumn("expected", expected_demand)
        .where((F.col("volume") > F.col("mark")) & F.col("least_ahead").isNotNull())
        .select(
            *TANK_KEY,
            "slot",
            is_train.alias("settled"),
            (F.col("least_ahead") <= F.col("mark")).alias("ran_low"),
            F.array(*_feature_columns()).alias("features"),
        )
    )


def _feature_columns() -> list[Column]:
    """Return clipped features for demand coverage, headroom above the threshold and minimum volume so far."""

    def clip(value: Column, limit: float) -> Column:
        return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))

    threshold = F.col("mark")
    headroom = F.col("volume") - threshold
    log_coverage = F.log(
        (headroom + threshold / 20) / (F.col("expected") + threshold / 20)
    )
    min_ratio = F.col("least_so_far") / threshold
    return [
        clip(log_coverage, 3.0),
        clip(log_coverage, 0.3),
        clip(headroom / threshold, 3.0),
        clip(min_ratio, 1.5),
    ]


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, list[float]]:
    """Fit a logistic regression and return its intercept and weights.

    Features are bounded, so rounding maps any number of examples to a fixed set of bins.
    The regression then iterates over the count-weighted bins instead of the fleet's full history.
    """
    binned_features = F.transform(
        "features", lambda feature: F.rint(feature * CELLS_PER_UNIT) / CELLS_PER_UNIT
    )
    bins = checkpoint(
        examples.groupBy(binned_features.alias("cell"), "ran_low").count()
    )
    class_counts = dict(bins.groupBy("ran_low").sum("count").collect())
    if len(class_counts) < 2:
        positives = class_counts.get(True, 0)
        negatives = class_counts.get(False, 0)
        log.warning(
            "The history has %d low and %d other hours; every risk is their smoothed rate.",
            positives,
            negatives,
        )
        return math.log((positives + 1) / (negatives + 1)), []
    labelled = bins.withColumns(
        {
            "features": array_to_vector(F.col("cell")),
            "label": F.col("ran_low").cast("int"),
        }
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=0.001
    ).fit(labelled)
    return round(model.intercept, 4), [
        round(float(weight), 4) for weight in model.coefficients
    ]


def low_stock_risk(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 3, 11)
) -> DataFrame:
    """Predict the probability of running low within twelve hours, for each tank and full hour of ``day``.

    A single logistic regression is trained across all tanks on the hours before ``day``. ``ran_low`` holds
    the actual outcome, so the result also serves as an evaluation on held-out data.
    """
    cutoff = start_of_day(day)
    readings = Tables(spark, data_dir).between(
        "log_inventory", None, cutoff + DAY + HORIZON_HOURS * HOUR
    )
    examples = stash(_build_hourly_examples(readings, cutoff))
    intercept, weights = _fit_logistic_regression(examples.where("settled"))
    log_odds = sum(
        (weight * F.get("features", index) for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    first_slot = slot_index_from_datetime(cutoff, HOUR)
    return examples.where(F.col("slot").between(first_slot, first_slot + 23)).select(
        *TANK_KEY,
        slot_start("slot", HOUR).alias("as_of"),
        "ran_low",
        (1 / (1 + F.exp(-log_odds))).alias("risk"),
    )
