"""Parse and publish the threshold file, and parse the form submissions that edit it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY
from dipstick.functions.text import matches_fully, strip, parse_unsigned_int
from dipstick.operators.newest import get_max_row_per_key
from dipstick.session import run_concurrently
from dipstick.sinks.publication import Outputs
from dipstick.sources.delimited import find_changed_names, unquoted
from dipstick.sources.lines import filter_valid_rows, with_pushdown_barrier
from dipstick.sources.schemas import THRESHOLDS_SCHEMA

# Wildcard ``addressed_type`` for edits whose field name omits the storage type.
ANY_STORAGE_TYPE = -1
EDIT_KEY = ["site_id", "storage_id", "addressed_type"]


def parse_threshold_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into seven typed fields, with a rejection ``reason`` if it is invalid.

    Each line is stripped of surrounding whitespace, but individual fields are not. Quotes are treated literally.
    """
    fields = F.col("fields")
    values = {
        field.name: F.get(fields, index)
        for index, field in enumerate(THRESHOLDS_SCHEMA)
    }
    reason = F.when(F.coalesce(strip("line"), F.lit("")) == "", "blank_line").when(
        F.size(fields) != len(THRESHOLDS_SCHEMA), "wrong_field_count"
    )
    for name in [*STORAGE_KEY, "warning_level"]:
        values[name] = parse_unsigned_int(
            values[name], THRESHOLDS_SCHEMA[name].dataType.simpleString()
        )
        reason = reason.when(values[name].isNull(), f"unreadable_{name}")
    parsed_fields = with_pushdown_barrier(
        *(value.alias(name) for name, value in values.items()), reason.alias("reason")
    )
    return lines_df.withColumn("fields", F.split(strip("line"), r"\|")).select(
        "line_no", "line", parsed_fields
    )


def get_last_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the last valid line for each storage key."""
    return get_max_row_per_key(
        filter_valid_rows(parsed_df).drop("line"), STORAGE_KEY, ["line_no"]
    )


def publish_threshold_file(
    thresholds_df: DataFrame, outputs: Outputs, name: str
) -> None:
    """Replace the output ``name`` with one pipe-delimited line per row.

    Rows with their original names are published to ``NAME_rows``. Names altered by serialization are
    reported in the quarantine output ``NAME_names``.
    """
    output_df = thresholds_df.select(*THRESHOLDS_SCHEMA.names)
    run_concurrently(
        outputs.spark,
        lambda: outputs[f"{name}_rows"].replace(output_df),
        lambda: outputs.quarantine(
            f"{name}_names", find_changed_names(output_df, unquoted)
        ),
    )
    line = F.concat_ws(
        "|", *(unquoted(F.col(field)) for field in THRESHOLDS_SCHEMA.names)
    )
    outputs[name].replace_with(output_df.select(line).write.text)


def parse_edits(edits_df: DataFrame) -> DataFrame:
    """Parse each form field into its ``EDIT_KEY`` columns, ``new_level`` and, if invalid, a rejection ``reason``.

    ``id_7_2`` targets storage 2 at site 7 regardless of type; ``id_7_2_101`` targets only the manifold.
    """
    field_name = F.col("field_name")
    name_parts = F.split(field_name, "_")
    level = parse_unsigned_int(F.trim("field_value"), "int", most_digits=9)
    addressed_type = F.when(F.size(name_parts) == 3, ANY_STORAGE_TYPE).otherwise(
        F.get(name_parts, 3).try_cast("int")
    )
    reason = F.when(
        ~F.coalesce(matches_fully(field_name, r"id_\d+_\d+(?:_\d+)?"), F.lit(False)),
        "unknown_field",
    ).when(level.isNull(), "unreadable_level")
    return edits_df.select(
        "*",
        with_pushdown_barrier(
            F.get(name_parts, 1).try_cast("bigint").alias("site_id"),
            F.get(name_parts, 2).try_cast("bigint").alias("storage_id"),
            addressed_type.alias("addressed_type"),
            level.alias("new_level"),
            reason.alias("reason"),
        ),
    )
