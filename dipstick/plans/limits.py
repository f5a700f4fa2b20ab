"""Console limit jobs: current status, change history and limit breaches."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import HIGH_WATER, LOW_FUEL, TANK_KEY
from dipstick.functions.clock import date_of, timestamp_lit
from dipstick.functions.gauges import all_not_null, is_tank
from dipstick.operators.newest import get_latest_rows
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.sinks.publication import Outputs
from dipstick.sources.tables import Tables

log = logging.getLogger(__name__)

REPORT_KEY = ["site_id", "tank_id"]

# Maps each limit's console abbreviation (also the prefix of its status column) to its value column.
LIMITS = {
    "hhpll": "high_high_product_level_limit",
    "hpll": "high_product_level_limit",
    "hwll": "high_water_level_limit",
    "lpvl": "low_product_volume_limit",
    "llpvl": "low_low_product_volume_limit",
}


def _get_valid_reports(tables: Tables) -> DataFrame:
    return tables["log_limit_status"].where(all_not_null(*REPORT_KEY, "last_updated"))


def limit_status_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the full limit status log to ``limit_status``. Empty input only logs a warning."""
    exported = Outputs(spark, out_dir)["limit_status"].replace(
        Tables(spark, data_dir)["log_limit_status"]
    )
    if exported.isEmpty():
        log.warning("The limit status log is empty.")
    return exported


def current_limit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five limits and their statuses from each tank's latest report, one row per limit."""
    limit_columns = [*LIMITS.values(), *(f"{name}_status" for name in LIMITS)]
    limit_structs = [
        F.struct(
            F.lit(name).alias("limit_name"),
            "last_updated",
            F.col(value_column).alias("limit_value"),
            F.col(f"{name}_status").alias("status"),
        )
        for name, value_column in LIMITS.items()
    ]
    return (
        get_latest_rows(
            _get_valid_reports(Tables(spark, data_dir)), REPORT_KEY, "last_updated"
        )
        .groupBy(*REPORT_KEY, "last_updated")
        .agg(*(F.max(name).alias(name) for name in limit_columns))
        .select(*REPORT_KEY, F.inline(F.array(*limit_structs)))
    )


def limit_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each tank's limits, with version numbers and validity ranges."""
    value_columns = list(LIMITS.values())
    reports = _get_valid_reports(Tables(spark, data_dir))
    timeline = Timeline.of_points(
        reports, REPORT_KEY, "last_updated", dict.fromkeys(value_columns, F.max)
    )
    versions = timeline.runs(value_columns).numbered("version").rows
    return versions.selectExpr(
        *REPORT_KEY,
        "version",
        "run_first AS valid_from",
        "run_next AS valid_to",
        "run_rows AS reports",
        *value_columns,
    )


def limit_breach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count limit breaches per tank and day, using the limits in effect at the time of each reading."""
    tables = Tables(spark, data_dir)
    report_struct = F.struct(
        "last_updated", *(F.max(column).alias(name) for name, column in LIMITS.items())
    )
    reports = (
        _get_valid_reports(tables)
        .groupBy("site_id", F.col("tank_id").alias("storage_id"), "last_updated")
        .agg(report_struct.alias("report"))
    )
    readings = (
        tables["log_inventory"]
        .where(is_tank() & all_not_null(*TANK_KEY, "last_updated"))
        .select(
            *TANK_KEY, "last_updated", "gross_volume", "product_level", "water_level"
        )
        .withColumn("copies", F.lit(1))
    )
    events = readings.unionByName(reports, allowMissingColumns=True)
    timeline = Timeline.of_rows(
        events, TANK_KEY, "last_updated", merge={"copies": F.sum}
    ).with_running(limits=RunningAggregate(F.max, "report"))
    conditions = {
        "readings": F.lit(True),
        "without_limits": F.col("limits").isNull(),
        "low": F.col("gross_volume") <= F.col("limits.lpvl"),
        "low_low": F.col("gross_volume") <= F.col("limits.llpvl"),
        "high": F.col("product_level") >= F.col("limits.hpll"),
        "high_high": F.col("product_level") >= F.col("limits.hhpll"),
        "water": F.col("water_level") >= F.col("limits.hwll"),
    }
    return (
        timeline.rows.where(all_not_null("copies"))
        .groupBy(*TANK_KEY, date_of("last_updated").alias("reading_date"))
        .agg(
            *(
                F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def unalarmed_limit_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-fuel or high-water reports with no matching open alarm.

    A report is covered if the latest end time of the alarms raised by then is at or after the report time.
    """
    tables = Tables(spark, data_dir)
    key_columns = [*REPORT_KEY, "expected_code"]
    expected_codes = F.array(
        F.when(F.col("lpvl_status") == 1, LOW_FUEL),
        F.when(F.col("hwll_status") == 1, HIGH_WATER),
    )
    expected_alarms = _get_valid_reports(tables).select(
        *REPORT_KEY,
        F.explode(F.array_compact(expected_codes)).alias("expected_code"),
        F.col("last_updated").alias("at"),
        F.lit(True).alias("reported"),
    )
    open_until = F.when(F.col("is_active") == 1, timestamp_lit(datetime.max)).otherwise(
        F.col("last_updated")
    )
    alarms = (
        tables["log_alarms"]
        .where(
            F.col("code").isin(LOW_FUEL, HIGH_WATER)
            & all_not_null("site_id", "device", "date_time")
        )
        .withColumnsRenamed(
            {"device": "tank_id", "code": "expected_code", "date_time": "at"}
        )
        .select(*key_columns, "at", open_until.alias("open_until"))
    )
    events = expected_alarms.unionByName(alarms, allowMissingColumns=True)
    return (
        Timeline.of_points(
            events, key_columns, "at", {"reported": F.max, "open_until": F.max}
        )
        .with_running(covered_until=RunningAggregate(F.max, "open_until"))
        .rows.where("reported AND (covered_until IS NULL OR covered_until < at)")
        .select(*REPORT_KEY, F.col("at").alias("reported_at"), "expected_code")
    )
