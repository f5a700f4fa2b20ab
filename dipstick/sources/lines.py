"""Helpers for reading and parsing text files as DataFrames of numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.operators.ranking import with_row_number


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory's files in name order, into ``line_no`` and ``line`` columns.

    Line order matters in manually maintained files, but Spark does not preserve it by default.
    Large files are still read in parallel blocks.
    """
    lines_df = spark.read.option("lineSep", "\n").text(path)
    indexed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("in_block"),
        F.col("value").alias("line"),
    )
    return with_row_number(
        indexed_df.orderBy("file", "block", "in_block"), "line_no"
    ).select("line_no", "line")


def with_pushdown_barrier(*fields: Column) -> Column:
    """Wrap parsed ``fields`` in a generator expression to block predicate pushdown.

    Spark would otherwise push each filter below the projection and re-evaluate the parsing in it.
    """
    return F.inline(F.array(F.struct(*fields)))


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection ``reason``."""
    return parsed_df.where(F.col("reason").isNull()).drop("reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their line numbers and rejection reasons."""
    return parsed_df.where(F.col("reason").isNotNull()).select(
        "line_no", "line", "reason"
    )
