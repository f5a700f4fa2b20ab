"""Detect fuel losses and probe readings that deviate from a tank's baseline."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dipstick.fleet import TANK_KEY
from dipstick.functions.clock import HOUR, slot_index, slot_start
from dipstick.functions.gauges import all_not_null, has_valid_volume, is_tank
from dipstick.models.demand import HOURS, hourly_balance
from dipstick.plans.alarms import tank_alarms
from dipstick.sources.tables import Tables

# Gauge noise floor, in gallons per hour.
GAUGE_NOISE = 2.0

# Lower bound on the relative variation of sales, since a short history can understate it.
LEAST_VARIATION = 0.2

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
MAD_TO_DEVIATION = 1.4826

# A leak is an excess loss sustained for this many hours. Longer durations require a smaller excess.
LEAK_HOURS = (3, 6)

# Probe failure scores, per fault value and per hour with no volume change. A frozen reading
# scores higher during hours when the tank normally has sales.
FAULT_SCORE = 10.0
FROZEN_TRADING_HOUR_SCORE = 2.0
FROZEN_HOUR_SCORE = 0.25


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 6.0
) -> DataFrame:
    """Score every hour of every tank for signs of theft, a leak or a failing probe.

    The baseline loss per hour of day and the tank's spread around it use medians, so they are robust
    to the anomalies themselves. ``score`` is the strongest signal, on the scale of standard deviations.
    Hours scoring at least ``threshold`` get a ``suspicion`` label: ``probe`` for fault values, a volume
    frozen during trading hours, or a loss reversed within an hour; ``leak`` for a sustained excess loss;
    otherwise ``theft``. ``alarms`` counts the tank's alarms in that hour; 0 means the console
    raised none.
    """
    tables = Tables(spark, data_dir)
    readings = tables["log_inventory"]
    join_keys = [*TANK_KEY, "slot"]
    faults = (
        readings.where(
            is_tank() & all_not_null(*TANK_KEY, "last_updated") & ~has_valid_volume()
        )
        .groupBy(*TANK_KEY, slot_index("last_updated", HOUR).alias("slot"))
        .agg(F.count_distinct("last_updated").alias("faults"))
    )
    alarms = (
        tank_alarms(tables["log_alarms"], tables)
        .groupBy(
            "site_id",
            F.col("device").alias("storage_id"),
            slot_index("date_time", HOUR).alias("slot"),
        )
        .agg(F.count_distinct("alarm_id").alias("alarms"))
    )
    probe_score = F.greatest("frozen", F.zeroifnull("faults") * FAULT_SCORE)
    score = F.greatest("sudden", "lasting", probe_score)
    suspected_cause = (
        F.when(
            (probe_score >= threshold)
            | (F.col("comes_back") & (F.col("sudden") >= threshold)),
            "probe",
        )
        .when(F.col("lasting") >= threshold, "leak")
        .when(score >= threshold, "theft")
    )
    return (
        _with_anomaly_signals(hourly_balance(readings))
        .join(faults, join_keys, "full")
        .join(alarms, join_keys, "left")
        .select(
            *TANK_KEY,
            slot_start("slot", HOUR).alias("hour_start"),
            F.col("used").alias("loss"),
            "usual_loss",
            F.zeroifnull("faults").alias("faults"),
            score.alias("score"),
            suspected_cause.alias("suspicion"),
            F.zeroifnull("alarms").alias("alarms"),
        )
    )


def _with_anomaly_signals(hours: DataFrame) -> DataFrame:
    """Add hourly scores for ``sudden`` and ``lasting`` excess loss and ``frozen`` readings, using per-tank windows."""
    tank_window = Window.partitionBy(*TANK_KEY)
    time_window = tank_window.orderBy("slot")
    frozen_run_window = Window.partitionBy(*TANK_KEY, "moves_so_far")
    excess = F.col("used") - F.col("usual_loss")
    is_trading_hour = F.col("usual_loss") > GAUGE_NOISE
    # Add a fraction of the tank's average demand, since sales from adjacent hours spill over into idle ones.
    smoothed_demand = F.col("usual_loss") + F.col("general_loss") / 4
    variation = MAD_TO_DEVIATION * F.median(
        F.when(is_trading_hour, F.abs(excess) / smoothed_demand)
    ).over(tank_window)
    stddev = (
        F.greatest(variation, F.lit(LEAST_VARIATION)) * smoothed_demand + GAUGE_NOISE
    )
    is_frozen = F.col("used") + F.col("gained") == 0
    frozen_score = F.when(is_frozen & is_trading_hour, FROZEN_TRADING_HOUR_SCORE).when(
        is_frozen, FROZEN_HOUR_SCORE
    )

    def score_sustained_excess(num_hours: int) -> Column:
        """Return the combined z-score of the excess reached by ``num_hours`` nearby hours, including this one."""
        nearby_scores = F.collect_list("sudden").over(
            time_window.rangeBetween(1 - num_hours, num_hours - 1)
        )
        nth_highest = F.zeroifnull(
            F.get(F.sort_array(nearby_scores, asc=False), num_hours - 1)
        )
        return F.least("sudden", nth_highest) * math.sqrt(num_hours)

    return (
        hours.withColumn(
            "usual_loss",
            F.median("used").over(Window.partitionBy(*TANK_KEY, F.col("slot") % HOURS)),
        )
        .withColumn("general_loss", F.avg("usual_loss").over(tank_window))
        .withColumn("sudden", F.greatest(excess / stddev, F.lit(0.0)))
        .withColumns(
            {
                "lasting": F.greatest(*map(score_sustained_excess, LEAK_HOURS)),
                "comes_back": F.abs(
                    F.sum("gained").over(time_window.rangeBetween(-1, 1)) - excess
                )
                <= excess / 2,
                "moves_so_far": F.count_if(~is_frozen).over(time_window),
            }
        )
        .withColumn(
            "frozen", F.when(is_frozen, F.sum(frozen_score).over(frozen_run_window))
        )
    )
