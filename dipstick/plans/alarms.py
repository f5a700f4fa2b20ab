"""Today's active alarms, decoded using the alarm lookup tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_TODAY, ROUTINE_NOTICE, TANK_DEVICE
from dipstick.functions.clock import DAY, start_of_day
from dipstick.functions.text import null_to_empty
from dipstick.operators.joins import join_dimension, null_safe_lookup
from dipstick.operators.ranking import with_natural_rank
from dipstick.session import checkpoint
from dipstick.sinks.publication import Outputs, Publication
from dipstick.sources.schemas import BIGINT, TEXT, TIME, columns
from dipstick.sources.tables import Tables

REPORT = columns(
    alarm_id=BIGINT,
    site_name=TEXT,
    category=TEXT,
    device=TEXT,
    device_name=TEXT,
    description=TEXT,
    status=TEXT,
    date_time=TIME,
    last_updated=TIME,
)


def is_real_alarm() -> Column:
    """Whether the alarm code is non-null and not the console's routine notice."""
    return F.col("code") != ROUTINE_NOTICE


def is_active_alarm() -> Column:
    """Whether the row is a non-routine alarm that is still active."""
    return (F.col("is_active") == 1) & is_real_alarm()


def read_code_table(tables: Tables, name: str) -> DataFrame:
    """Read one alarm lookup table: codes, categories, devices, statuses or types."""
    return tables["const_alarm"].where(F.col("list_name") == name)


def tank_alarms(alarms: DataFrame, tables: Tables) -> DataFrame:
    """Filter to tank alarms, whose ``device`` is the tank's ``storage_id``."""
    tank_codes = (
        read_code_table(tables, "codes")
        .where(F.col("device") == TANK_DEVICE)
        .select("code")
    )
    return alarms.join(tank_codes, "code", "left_semi")


def decode_alarms(alarms: DataFrame, tables: Tables) -> DataFrame:
    """Resolve alarm codes to names using the lookup tables.

    An alarm is dropped if its site, its status, its code or that code's category or device is unknown.
    """

    def read_name_lookup(list_name: str, code_col: str, name: str) -> DataFrame:
        return read_code_table(tables, list_name).select(
            F.col("code").alias(code_col), F.col("name").alias(name)
        )

    codes = (
        read_code_table(tables, "codes")
        .selectExpr(
            "code",
            "name AS description",
            "category AS category_code",
            "device AS kind_code",
        )
        .join(
            read_name_lookup("categories", "category_code", "category"), "category_code"
        )
        .join(read_name_lookup("devices", "kind_code", "kind"), "kind_code")
    )
    matched_alarms = (
        alarms.withColumnRenamed("status", "status_code")
        .join(codes, "code")
        .join(read_name_lookup("statuses", "status_code", "status"), "status_code")
    )
    sites = tables["site_master"].select("site_id", F.col("name").alias("site_name"))
    return (
        join_dimension(matched_alarms, sites, ["site_id"])
        .withColumn(
            "device",
            F.concat(null_to_empty("kind"), F.lit(" "), null_to_empty("device")),
        )
        .select(*REPORT.names, "site_id", "category_code")
    )


def get_active_alarms(tables: Tables, today: date) -> DataFrame:
    """Return the active alarms seen ``today``, deduplicated and decoded."""
    todays_alarms = tables.between(
        "log_alarms", start_of_day(today), start_of_day(today) + DAY
    )
    return decode_alarms(todays_alarms.where(is_active_alarm()).distinct(), tables)


def publish_alarm_page(alarms: DataFrame, publication: Publication) -> DataFrame:
    """Overwrite ``publication`` with materialized, decoded alarms in natural site name order and return them."""
    ranks = with_natural_rank(
        alarms.select("site_name").distinct(), "site_name", "site_rank"
    )
    return publication.replace(
        null_safe_lookup(alarms, ranks, ["site_name"]).orderBy("site_rank", "alarm_id")
    )


def active_alarms_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = DEFAULT_TODAY
) -> DataFrame:
    """Publish today's active alarms as ``active_alarms``, in natural sort order by site name."""
    alarms = checkpoint(
        get_active_alarms(Tables(spark, data_dir), today).select(*REPORT.names)
    )
    return publish_alarm_page(alarms, Outputs(spark, out_dir)["active_alarms"])


def site_alarm_summary(
    spark: SparkSession, data_dir: str, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Count today's active alarms for every site and flag the sites that have any."""
    tables = Tables(spark, data_dir)
    counts = (
        get_active_alarms(tables, today)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("alarms"),
            F.count_distinct("category_code").alias("categories"),
            F.min("date_time").alias("first_raised"),
        )
    )
    return (
        tables["site_master"]
        .join(counts, "site_id", "left")
        .select(
            "site_id",
            F.col("name").alias("site_name"),
            F.zeroifnull("alarms").alias("alarms"),
            F.col("alarms").isNotNull().alias("has_alarms"),
            F.zeroifnull("categories").alias("categories"),
            "first_raised",
        )
    )
