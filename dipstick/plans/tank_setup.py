"""The tank setup table, and the validation checks and status bands derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY, TANK_KEY
from dipstick.functions.gauges import (
    band,
    contents,
    all_not_null,
    has_valid_volume,
    is_tank,
)
from dipstick.functions.text import parse_unsigned_int
from dipstick.operators.joins import join_dimension, lookup
from dipstick.operators.newest import get_latest_rows
from dipstick.operators.ranking import sort_naturally
from dipstick.plans.inventory import get_latest_readings
from dipstick.plans.masters import get_visible_storages, get_stores_without_storage
from dipstick.session import checkpoint, run_concurrently, stash
from dipstick.sinks.publication import Outputs, resolve_current_path
from dipstick.sources.delimited import SETUP_FILE
from dipstick.sources.schemas import TABLE_SCHEMAS
from dipstick.sources.setup_reports import (
    EXPORT_VALUE_INDEXES,
    VENDOR_KEY,
    parse_export,
    parse_sheet,
    read_export_files,
    get_skipped_sheet_lines,
    get_latest_tank_setups,
)
from dipstick.sources.tables import Tables

# Water limit, in inches, for tanks whose limit sheet value is missing or unparseable.
DEFAULT_WATER_LIMIT = 3.0

# Status band thresholds, as multiples of the delivery threshold and the water limit respectively.
RED_BUFFER, YELLOW_BUFFER = 1.25, 1.5
WATER_LOW_MARK, WATER_HIGH_MARK = 0.8, 0.9

# Reference temperature for net volume, in degrees Fahrenheit.
STANDARD_TEMPERATURE = 60

# Maximum sites per store number for joining sites directly to all of that store's tanks (limits fan-out).
SITES_PER_STORE_NUMBER = 16


def _get_tanks_with_vendor_keys(tables: Tables) -> DataFrame:
    """Return the tanks of known sites with the vendor's store and tank numbers."""
    tanks = get_visible_storages(tables, "export_site_id").where(is_tank())
    return tanks.withColumns(
        {"store_no": F.col("export_site_id"), "tank_no": F.col("storage_id")}
    )


def _join_vendor_values(
    rows: DataFrame, vendor_rows: DataFrame, tables: Tables, how: str
) -> DataFrame:
    """Join storage rows to ``vendor_rows`` on the vendor's store and tank numbers."""
    sites = tables["site_master"].select(
        "site_id", F.col("export_site_id").alias("store_no")
    )
    keyed_rows = lookup(rows, sites, ["site_id"], how).withColumn(
        "tank_no", F.col("storage_id")
    )
    return lookup(keyed_rows, vendor_rows, VENDOR_KEY, how)


def join_readings_to_vendor_values(
    readings: DataFrame, vendor_rows: DataFrame, tables: Tables
) -> DataFrame:
    """Inner-join readings to their tanks' values in ``vendor_rows``, joining the log only once.

    The log is first scanned for distinct tank keys only if many sites share a store number, since
    joining those sites to all of the store's tanks could produce more rows than the log itself.
    """
    sites = (
        tables["site_master"]
        .select("site_id", F.col("export_site_id").alias("store_no"))
        .dropna()
    )
    if (
        sites.groupBy("store_no")
        .count()
        .where(F.col("count") > SITES_PER_STORE_NUMBER)
        .isEmpty()
    ):
        tanks = lookup(vendor_rows, sites, ["store_no"]).withColumn(
            "storage_id", F.col("tank_no")
        )
    else:
        tanks = _join_vendor_values(
            readings.select(*TANK_KEY).distinct(), vendor_rows, tables, "inner"
        )
    return join_dimension(readings, stash(tanks), TANK_KEY)


def _get_latest_tank_readings(tables: Tables) -> DataFrame:
    return get_latest_rows(
        tables["log_inventory"].where(is_tank()), TANK_KEY, "last_updated"
    )


def setup_export_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor's setup report into typed rows. An invalid value does not affect other fields."""
    parsed = parse_export(Tables(spark, data_dir)["setup_export"])
    partner_tank = parse_unsigned_int(F.col("partner"), most_digits=9)
    return parsed.withColumn("partner_tank", partner_tank).drop("line", "partner")


def setup_file_load(
    spark: SparkSession, tab_file: str, *, key_file: str, out_dir: str | None = None
) -> DataFrame:
    """Load the vendor's keyless TSV file and its key file into ``setup_export``, which the setup jobs read.

    The key file is a CSV with the header ``position,store_no,tank_no``. It must reference every line exactly
    once, or nothing is written. Each tank's last well-formed line is loaded, and lines that are malformed
    or lack a key are quarantined. Returns every line's outcome and parsed numeric values.
    """
    outputs = Outputs(spark, out_dir)
    parsed = parse_export(read_export_files(spark, tab_file, key_file))
    last_lines = (
        parsed.where("valid")
        .groupBy(*VENDOR_KEY)
        .agg(F.max("line_no").alias("last_line"))
    )
    outcome = (
        F.when(~F.col("valid"), "malformed")
        .when(~all_not_null(*VENDOR_KEY), "missing_key")
        .when(F.col("line_no") < F.col("last_line"), "superseded")
        .otherwise("loaded")
    )
    joined = lookup(parsed, last_lines, VENDOR_KEY, "left")
    lines = stash(
        joined.withColumns({"position": F.col("line_no"), "outcome": outcome})
    )
    rejected = lines.where(F.col("outcome").isin("malformed", "missing_key"))
    outputs.quarantine(
        "setup_export", rejected.select("position", *VENDOR_KEY, "line", "outcome")
    )
    outputs["setup_export"].replace(
        lines.where(F.col("outcome") == "loaded").select(
            *TABLE_SCHEMAS["setup_export"].names
        )
    )
    return lines.select("position", *VENDOR_KEY, "outcome", *EXPORT_VALUE_INDEXES).drop(
        "thermal_coefficient"
    )


def limit_sheet_parse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the manually entered limit sheet into rows keyed by store and tank, quarantining skipped lines."""
    sheet = Tables(spark, data_dir)["limit_sheet"]
    parsed, _ = run_concurrently(
        spark,
        lambda: parse_sheet(sheet),
        lambda: Outputs(spark, out_dir).quarantine(
            "limit_sheet", get_skipped_sheet_lines(sheet)
        ),
    )
    return parsed.drop("line")


def _publish_setup_table(tables: Tables, sheet: DataFrame, outputs: Outputs) -> str:
    limits = (
        _get_tanks_with_vendor_keys(tables)
        .transform(
            lookup,
            get_latest_tank_setups(tables["setup_export"], *EXPORT_VALUE_INDEXES),
            VENDOR_KEY,
            "left",
        )
        .transform(
            lookup, sheet.select(*VENDOR_KEY, "water_level_limit"), VENDOR_KEY, "left"
        )
    )
    setup_table = limits.unionByName(
        get_stores_without_storage(tables, is_tank()), allowMissingColumns=True
    )
    return SETUP_FILE.publish(
        sort_naturally(setup_table, "store_name", *TANK_KEY), outputs["tank_setup"]
    )


def _get_unused_setup_lines(tables: Tables, sheet: DataFrame) -> DataFrame:
    known_keys = (
        _get_tanks_with_vendor_keys(tables)
        .select(*VENDOR_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    export = parse_export(tables["setup_export"]).withColumn(
        "source", F.lit("setup_export")
    )
    sheet = sheet.withColumns({"source": F.lit("limit_sheet"), "valid": F.lit(True)})
    columns = ["source", "line_no", "line", "valid", *VENDOR_KEY]
    reason = F.when(~F.col("valid"), "wrong_field_count").when(
        F.col("known").isNull(), "unknown_tank"
    )
    return (
        lookup(
            export.select(*columns).unionByName(sheet.select(*columns)),
            known_keys,
            VENDOR_KEY,
            "left",
        )
        .select("source", "line_no", "line", reason.alias("reason"))
        .where(all_not_null("reason"))
        .unionByName(
            get_skipped_sheet_lines(tables["limit_sheet"]).withColumn(
                "source", F.lit("limit_sheet")
            )
        )
    )


def tank_setup_build(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish ``tank_setup``, a CSV of every tank's dimensions and limits, then read it back and return it.

    The master table, vendor report and limit sheet are joined on store and tank number, never on
    file position. Malformed lines and lines for unknown tanks are quarantined.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    sheet = checkpoint(parse_sheet(tables["limit_sheet"]))
    setup_path, _ = run_concurrently(
        spark,
        lambda: _publish_setup_table(tables, sheet, outputs),
        lambda: outputs.quarantine(
            "setup_lines", _get_unused_setup_lines(tables, sheet)
        ),
    )
    return SETUP_FILE.read(spark, setup_path)


def inventory_with_setup_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    setup_file: str | None = None,
) -> DataFrame:
    """Join the latest readings to the setup table's limits, filling missing limits with defaults.

    Manifolds are not in the setup table and always use the defaults. If ``setup_file`` is omitted,
    a new ``tank_setup`` is published first.
    """
    tables = Tables(spark, data_dir)

    def resolve_or_publish_setup() -> str:
        if setup_file is not None:
            return resolve_current_path(spark, setup_file)
        return _publish_setup_table(
            tables, parse_sheet(tables["limit_sheet"]), Outputs(spark, out_dir)
        )

    setup_path, latest_readings = run_concurrently(
        spark,
        resolve_or_publish_setup,
        lambda: get_latest_readings(tables, "gross_volume", "water_level"),
    )
    storages = (
        get_visible_storages(tables)
        .select(*STORAGE_KEY)
        .join(SETUP_FILE.read(spark, setup_path), STORAGE_KEY, "left")
    )
    return lookup(latest_readings, storages, STORAGE_KEY).select(
        *STORAGE_KEY,
        "gross_volume",
        "water_level",
        F.zeroifnull("high").alias("high"),
        F.zeroifnull("low").alias("low"),
        F.zeroifnull("delivery_limit").alias("delivery_needed"),
        F.coalesce("water_level_limit", F.lit(DEFAULT_WATER_LIMIT)).alias(
            "water_level_limit"
        ),
    )


def product_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tank's latest contents as red, yellow or green relative to its delivery threshold.

    The threshold is the tank's delivery limit, falling back to its low limit if unset.
    """
    tables = Tables(spark, data_dir)
    setups = get_latest_tank_setups(tables["setup_export"], "low", "delivery_limit")
    delivery_threshold = F.when(
        F.col("delivery_limit") >= 0.5, F.col("delivery_limit")
    ).otherwise(F.zeroifnull("low"))
    return (
        _join_vendor_values(_get_latest_tank_readings(tables), setups, tables, "left")
        .select(
            *TANK_KEY,
            contents().alias("contents"),
            delivery_threshold.alias("need"),
            (delivery_threshold * RED_BUFFER).alias("red_limit"),
            (delivery_threshold * YELLOW_BUFFER).alias("yellow_limit"),
            (delivery_threshold * YELLOW_BUFFER + 1).alias("optimum"),
        )
        .withColumn(
            "band",
            band("contents", "red_limit", "yellow_limit", ("red", "yellow", "green")),
        )
    )


def water_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tank's latest water level as green, yellow or red relative to its water limit."""
    tables = Tables(spark, data_dir)
    latest_readings, sheet = run_concurrently(
        spark,
        lambda: _get_latest_tank_readings(tables),
        lambda: parse_sheet(tables["limit_sheet"]),
    )
    limit = F.coalesce("water_level_limit", F.lit(DEFAULT_WATER_LIMIT))
    return (
        _join_vendor_values(latest_readings, sheet, tables, "left")
        .select(
            *TANK_KEY,
            "water_level",
            limit.alias("water_level_limit"),
            (limit * WATER_LOW_MARK).alias("low_mark"),
            (limit * WATER_HIGH_MARK).alias("high_mark"),
            (limit + 1).alias("meter_max"),
        )
        .withColumn(
            "band",
            band("water_level", "low_mark", "high_mark", ("green", "yellow", "red")),
        )
    )


def limit_sheet_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Validate the sheet's limits against the vendor report and its products against the master table.

    Sheet values are rounded, so limits may differ by up to ``tolerance`` gallons. A product mismatch
    usually means that an earlier line is missing from the sheet.
    """
    tables = Tables(spark, data_dir)
    setups = get_latest_tank_setups(
        tables["setup_export"], "low", "delivery_limit"
    ).withColumnsRenamed(
        {
            "line_no": "setup_line",
            "low": "setup_low",
            "delivery_limit": "setup_delivery",
        }
    )
    sheet = parse_sheet(tables["limit_sheet"]).withColumnsRenamed(
        {
            "line_no": "sheet_line",
            "low": "sheet_low",
            "delivery_needed": "sheet_delivery",
        }
    )

    def exceeds_tolerance(limit_name: str) -> Column:
        return (
            F.abs(
                F.zeroifnull(f"setup_{limit_name}")
                - F.zeroifnull(f"sheet_{limit_name}")
            )
            > tolerance
        )

    def normalize_name(col_name: str) -> Column:
        return F.lower(F.regexp_replace(col_name, r"[_\s]", ""))

    status = (
        F.when(~all_not_null("setup_line", "sheet_line"), "missing")
        .when(exceeds_tolerance("low") | exceeds_tolerance("delivery"), "differs")
        .otherwise("ok")
    )
    return (
        _get_tanks_with_vendor_keys(tables)
        .transform(lookup, setups, VENDOR_KEY, "left")
        .transform(lookup, sheet, VENDOR_KEY, "left")
        .select(
            *TANK_KEY,
            "setup_low",
            "sheet_low",
            "setup_delivery",
            "sheet_delivery",
            status.alias("verdict"),
            F.coalesce(
                normalize_name("product") == normalize_name("product_name"),
                F.lit(False),
            ).alias("product_matches"),
        )
    )


def net_volume_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Compare console-reported net volumes with those computed from each tank's thermal coefficient."""
    tables = Tables(spark, data_dir)
    coefficients = (
        get_latest_tank_setups(tables["setup_export"], "thermal_coefficient")
        .withColumnRenamed("thermal_coefficient", "coefficient")
        .where(all_not_null("coefficient"))
    )
    readings = tables["log_inventory"].where(
        is_tank() & has_valid_volume() & all_not_null("net_volume", "temperature")
    )
    expansion = F.col("coefficient") * (F.col("temperature") - STANDARD_TEMPERATURE)
    error = F.abs(F.col("net_volume") - F.col("gross_volume") * (1 - expansion))
    return (
        join_readings_to_vendor_values(readings, coefficients, tables)
        .groupBy(*TANK_KEY, "coefficient")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(error > tolerance).alias("off_readings"),
            F.max(error).alias("max_error"),
        )
    )
