"""Parsing and serialization of snapshot rows embedded in published HTML documents."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from dipstick.functions.text import matches_fully, parse_decimal, parse_unsigned_int
from dipstick.sources.delimited import NULL_MARKER, unquoted
from dipstick.sources.lines import with_pushdown_barrier
from dipstick.sources.schemas import DOUBLE, SNAPSHOT_SCHEMA, TEXT, TIME

SNAPSHOT_TITLE = "Tank Snapshot"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"


def is_snapshot_title() -> Column:
    """Whether ``title`` is that of a district's snapshot, such as ``Tank Snapshot 12``."""
    return matches_fully(F.col("title"), rf"{SNAPSHOT_TITLE} \d+")


def format_snapshot_title(district_col: str) -> Column:
    """Format a district's snapshot title. Sites without a district share the reserved number ``00``."""
    district_no = F.when(
        F.col(district_col) >= 0, F.col(district_col).cast("string")
    ).otherwise("00")
    return F.concat(F.lit(f"{SNAPSHOT_TITLE} "), district_no)


def spans(html: Column | str) -> Column:
    """Extract the contents of single-line ``<span>`` elements without attributes, in document order."""
    return F.regexp_extract_all(html, F.lit(r"<span>([^\n]*?)</span>"), 1)


def parse_snapshot_rows(documents_df: DataFrame) -> DataFrame:
    """Return one row per span with the non-HTML columns, ``span_no``, ``span``, ``valid`` and the parsed fields.

    A span is valid if it has exactly the ten snapshot fields and each is null or parseable. All fields of
    an invalid span are null.
    """
    passthrough_cols = [column for column in documents_df.columns if column != "html"]
    raw_fields = {
        field.name: F.get("fields", index)
        for index, field in enumerate(SNAPSHOT_SCHEMA)
    }
    field_checks = [
        F.col(name).isNotNull() | (text == NULL_MARKER)
        for name, text in raw_fields.items()
    ]
    validated_df = (
        documents_df.select(
            *passthrough_cols, F.posexplode(spans("html")).alias("place", "span")
        )
        .withColumn("fields", F.split("span", r"\|"))
        .withColumns(
            {
                field.name: _parse_field(raw_fields[field.name], field.dataType)
                for field in SNAPSHOT_SCHEMA
            }
        )
        .withColumn(
            "valid",
            reduce(and_, field_checks, F.size("fields") == len(SNAPSHOT_SCHEMA)),
        )
    )
    fields = [
        F.when(F.col("valid"), F.col(name)).alias(name)
        for name in SNAPSHOT_SCHEMA.names
    ]
    span_no = (F.col("place") + 1).alias("span_no")
    return validated_df.select(
        *passthrough_cols,
        span_no,
        "span",
        with_pushdown_barrier(F.col("valid"), *fields),
    )


def format_span() -> Column:
    """Serialize a snapshot row as a span. Numbers and timestamps round-trip exactly via ``parse_snapshot_rows``."""
    fields = [
        (
            _format_plain_decimal(field.name)
            if field.dataType == DOUBLE
            else F.col(field.name)
        )
        for field in SNAPSHOT_SCHEMA
    ]
    return F.concat(
        F.lit("<span>"), F.concat_ws("|", *map(_escape_field, fields)), F.lit("</span>")
    )


def name_read_back(name: Column) -> Column:
    """Return the value of ``name`` after a round trip through the document format."""
    return _parse_field(_escape_field(name), TEXT)


def _escape_field(field: Column) -> Column:
    """Serialize a field, HTML-escaping only ``<`` because readers match store names without decoding entities."""
    return F.replace(unquoted(field), F.lit("<"), F.lit("&lt;"))


def _format_plain_decimal(col_name: str) -> Column:
    """Format a double without scientific notation, which the document format does not allow."""
    default_text = F.col(col_name).cast("string")
    fixed_point_text = F.regexp_replace(
        F.format_string("%.345f", col_name), r"\.?0*$", ""
    )
    return F.when(default_text.contains("E"), fixed_point_text).otherwise(default_text)


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return F.when(text != NULL_MARKER, text)
    if data_type == TIME:
        return F.when(
            matches_fully(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
        )
    if data_type == DOUBLE:
        return parse_decimal(text)
    return parse_unsigned_int(text, data_type.simpleString())
