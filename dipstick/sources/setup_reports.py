"""Parsers for the gauge vendor's tank setup report and the manually maintained limit sheet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.functions.gauges import all_not_null
from dipstick.functions.text import parse_decimal, parse_unsigned_int, words
from dipstick.operators.newest import get_max_row_per_key
from dipstick.operators.timeline import Timeline
from dipstick.session import stash
from dipstick.sources.lines import read_numbered_lines
from dipstick.sources.schemas import BIGINT, TABLE_SCHEMAS, columns

# Both sources identify a tank by the vendor's store number and the tank number.
VENDOR_KEY = ["store_no", "tank_no"]

# Report line layout: the expected field count and the zero-based index of each value.
EXPORT_FIELD_COUNT = 36
EXPORT_VALUE_INDEXES = {
    "capacity": 25,
    "diameter": 26,
    "max_product": 27,
    "high": 28,
    "low": 29,
    "overfill": 30,
    "delivery_limit": 31,
    "thermal_coefficient": 32,
}
EXPORT_PARTNER_INDEX = 33

# Minimum tokens per sheet line: a store number, a product name of one or more tokens, and three limits.
SHEET_TOKEN_COUNT = 5


class KeyFileError(ValueError):
    """Raised when a key file does not reference each line of its TSV file exactly once."""


def read_export_files(spark: SparkSession, tsv_path: str, key_path: str) -> DataFrame:
    """Read the report lines and join them to their keys, returning the ``setup_export`` columns.

    ``tsv_path`` may be a directory of part files, which are read in name order. The key file is a CSV
    with the header ``position,store_no,tank_no``, where ``position`` is the one-based line number.
    """
    lines_df = read_numbered_lines(spark, tsv_path).withColumn(
        "line", F.regexp_replace("line", r"\r\z", "")
    )
    key_schema = columns(position=BIGINT, store_no=BIGINT, tank_no=BIGINT)
    keys_df = stash(
        spark.read.csv(
            key_path, key_schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
    )
    line_count = lines_df.count()
    position = F.col("position")
    key_count, matched_count = keys_df.agg(
        F.count("*"),
        F.count_distinct(F.when(position.between(1, line_count), position)),
    ).first()
    if not key_count == matched_count == line_count:
        raise KeyFileError(
            f"{key_path} has {key_count} rows, which name {matched_count} of the {line_count} lines of {tsv_path}."
        )
    return lines_df.join(
        keys_df.withColumnRenamed("position", "line_no"), "line_no"
    ).select(*TABLE_SCHEMAS["setup_export"].names)


def parse_export(export_df: DataFrame) -> DataFrame:
    """Parse report lines, adding ``valid``, the numeric fields and ``partner`` (text identifying a connected tank)."""

    def extract_field(index: int) -> Column:
        return F.when(
            F.col("valid"), F.trim(F.translate(F.get("fields", index), '",', ""))
        )

    raw_fields_df = (
        export_df.withColumn("fields", F.split("line", "\t"))
        .withColumn("valid", F.size("fields").eqNullSafe(EXPORT_FIELD_COUNT))
        .withColumns(
            {name: extract_field(index) for name, index in EXPORT_VALUE_INDEXES.items()}
        )
    )
    numeric_cols = [
        parse_decimal(F.col(name)).alias(name) for name in EXPORT_VALUE_INDEXES
    ]
    return raw_fields_df.select(
        *export_df.columns,
        "valid",
        *numeric_cols,
        extract_field(EXPORT_PARTNER_INDEX).alias("partner"),
    )


def get_latest_tank_setups(export_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``line_no`` and ``value_cols`` from the last valid line for each tank."""
    valid_df = parse_export(export_df).where(F.col("valid") & all_not_null(*VENDOR_KEY))
    return get_max_row_per_key(
        valid_df.select(*VENDOR_KEY, "line_no", *value_cols), VENDOR_KEY, ["line_no"]
    )


def _with_store_no(sheet_df: DataFrame) -> DataFrame:
    store_no = F.when(
        F.size("tokens") >= SHEET_TOKEN_COUNT, parse_unsigned_int(F.get("tokens", 0))
    )
    return sheet_df.withColumn("tokens", words("line")).withColumn("store_no", store_no)


def parse_sheet(sheet_df: DataFrame) -> DataFrame:
    """Parse the sheet lines that contain tank limits.

    The sheet has no tank numbers, so a store's nth line maps to tank n. Lines are numbered per store
    so that a missing line does not shift the values of all subsequent stores.
    """
    tank_lines_df = _with_store_no(sheet_df).where(all_not_null("store_no"))
    numbered_df = (
        Timeline.of_rows(tank_lines_df, ["store_no"], "line_no")
        .numbered("tank_no")
        .rows
    )
    delivery, low, water = (
        F.try_element_at("tokens", F.lit(index)) for index in (-3, -2, -1)
    )
    product = F.array_join(F.slice("tokens", 2, F.size("tokens") - 4), " ")
    return numbered_df.select(
        "line_no",
        *VENDOR_KEY,
        F.translate(product, "_", " ").alias("product"),
        parse_decimal(delivery).alias("delivery_needed"),
        parse_decimal(low).alias("low"),
        F.when(water == "-", 0.0)
        .otherwise(parse_decimal(water))
        .alias("water_level_limit"),
        "line",
    )


def get_skipped_sheet_lines(sheet_df: DataFrame) -> DataFrame:
    """Return skipped headers, notes and incomplete lines, each with a reason. Blank lines are not reported."""
    skipped_df = _with_store_no(sheet_df).where(
        F.col("store_no").isNull() & (F.size("tokens") > 0)
    )
    reason = F.when(F.size("tokens") < SHEET_TOKEN_COUNT, "too_few_tokens").otherwise(
        "no_store_number"
    )
    return skipped_df.select("line_no", "line", reason.alias("reason"))
