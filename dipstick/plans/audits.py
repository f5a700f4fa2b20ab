"""Data dictionary, data quality and referential integrity audits."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, STORAGE_KEY
from dipstick.functions.clock import timestamp_lit
from dipstick.functions.gauges import all_not_null, has_valid_volume
from dipstick.operators.joins import lookup
from dipstick.plans.alarms import read_code_table
from dipstick.session import create_small_dataframe
from dipstick.sinks.files import Folder
from dipstick.sinks.publication import Outputs
from dipstick.sources.schemas import INT, TABLE_SCHEMAS, TEXT, columns
from dipstick.sources.tables import Tables

DICTIONARY = columns(
    table_name=TEXT,
    column_position=INT,
    column_name=TEXT,
    data_type=TEXT,
    column_list=TEXT,
)


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    foreign_tables: bool = False,
) -> DataFrame:
    """Build a data dictionary from the actual file schemas of the stored tables.

    With ``foreign_tables``, tables that no job reads are included. Publishes ``data_dictionary`` with
    two reports: one column per line, and a comma-separated column list per table.
    """
    tables = Tables(spark, data_dir)
    schemas = tables.stored_schemas(
        *(
            name
            for name in tables.stored_names()
            if foreign_tables or name in TABLE_SCHEMAS
        )
    )

    def write_reports(path: str) -> None:
        folder = Folder(spark, path)
        for filename, separator in (("columns.txt", "\n"), ("column_lists.txt", ", ")):
            entries = (
                f"{table}\n{separator.join(schema.names)}\n"
                for table, schema in schemas.items()
            )
            folder.create_text(filename, "\n".join(entries))

    Outputs(spark, out_dir)["data_dictionary"].replace_with(write_reports)
    rows = [
        (
            table,
            position,
            field.name,
            field.dataType.simpleString(),
            ", ".join(schema.names),
        )
        for table, schema in schemas.items()
        for position, field in enumerate(schema, start=1)
    ]
    return create_small_dataframe(spark, rows, DICTIONARY)


def reading_quality_profile(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count each type of data quality issue in the reading log per site."""
    readings = Tables(spark, data_dir)["log_inventory"]

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    timestamp_stats = (
        readings.groupBy(*readings.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*STORAGE_KEY, "last_updated")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_rows"),
            count_rows_where(F.col("gross_volume").isNull()).alias("missing_volume"),
            count_rows_where(~has_valid_volume()).alias("fault_volume"),
            (F.min("gross_volume") < F.max("gross_volume")).alias("volumes_differ"),
        )
    )
    return timestamp_stats.groupBy("site_id").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - F.col("distinct_rows")).alias("repeats"),
        count_rows_where(~all_not_null(*STORAGE_KEY)).alias("missing_key"),
        count_rows_where(~all_not_null("last_updated")).alias("missing_time"),
        count_rows_where(F.col("last_updated") > timestamp_lit(now)).alias("future"),
        F.sum("missing_volume").alias("missing_volume"),
        F.sum("fault_volume").alias("fault_volume"),
        F.count_if(
            all_not_null(*STORAGE_KEY, "last_updated") & F.col("volumes_differ")
        ).alias("conflicts"),
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned readings, storages, sites and alarms, which the reports silently drop.

    The logs are pre-aggregated by key, so the joins never process individual log rows.
    """
    tables = Tables(spark, data_dir)
    unit_count = F.lit(1).cast("bigint").alias("row_count")
    sites = tables["site_master"].select("site_id", unit_count)
    storages = tables["storage_master"].select(*STORAGE_KEY, unit_count)
    alarms = (
        tables["log_alarms"]
        .where(all_not_null("site_id"))
        .groupBy("site_id", "code")
        .count()
    )
    readings = (
        tables["log_inventory"]
        .where(all_not_null(*STORAGE_KEY))
        .groupBy(*STORAGE_KEY)
        .agg(F.count("*").alias("readings"), F.count("last_updated").alias("timed"))
    )

    def label_finding(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("finding", F.lit(name))

    def sum_by_site(counts: DataFrame) -> DataFrame:
        return counts.groupBy("site_id").agg(F.sum("count").alias("row_count"))

    orphan_type = F.when(F.col("row_count").isNull(), "reading_without_storage").when(
        F.zeroifnull("timed") == 0, "storage_without_reading"
    )
    findings = [
        readings.join(storages, STORAGE_KEY, "full")
        .select(
            orphan_type.alias("finding"),
            *STORAGE_KEY,
            F.coalesce("row_count", "readings").alias("row_count"),
        )
        .where(all_not_null("finding")),
        label_finding(
            "storage_without_site", lookup(storages, sites, ["site_id"], "left_anti")
        ),
        label_finding(
            "site_without_storage",
            sites.join(storages.select("site_id").distinct(), "site_id", "left_anti"),
        ),
        label_finding(
            "alarm_without_site",
            sum_by_site(alarms).join(sites, "site_id", "left_anti"),
        ),
        label_finding(
            "alarm_without_code",
            sum_by_site(
                alarms.join(read_code_table(tables, "codes"), "code", "left_anti")
            ),
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )
