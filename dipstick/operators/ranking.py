"""Global ordering and exact order statistics, without an unpartitioned window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipstick.functions.text import natural_sort_key
from dipstick.operators.timeline import RunningAggregate, Timeline
from dipstick.session import checkpoint


def sort_naturally(df: DataFrame, sort_col: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``sort_col`` in natural order, nulls first, breaking ties by code point and then ``tiebreakers``."""
    return (
        df.withColumn("_natural", natural_sort_key(sort_col))
        .orderBy("_natural", sort_col, *tiebreakers)
        .drop("_natural")
    )


def with_row_number(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame, preserving its order.

    Rows are numbered within each partition and then offset by the sizes of the preceding partitions.
    The checkpoint keeps the partitions stable between the two steps, even if an executor is lost.
    Only one summary row per partition is collected to the driver.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_df.withColumns(position_cols))
    offsets, next_row_number = {}, 1
    for partition, first_id, size in sorted(
        indexed.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition] = next_row_number - first_id
        next_row_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    offset = F.expr(f"array({offsets_sql})[_partition]")
    return indexed.select(*sorted_df.columns, (F.col("_id") + offset).alias(output_col))


def with_natural_rank(df: DataFrame, sort_col: str, rank_col: str) -> DataFrame:
    """Sort rows with distinct ``sort_col`` values in natural order and add a 1-based rank."""
    return with_row_number(sort_naturally(df, sort_col), rank_col)


def exact_percentiles(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    weight_col: str,
    percentiles: dict[str, int],
    *other_aggregates: Column,
) -> DataFrame:
    """Compute each named percentile per key as the value at rank ``ceil(percent * n / 100)`` (nearest rank).

    ``histogram`` has one row per key and value, with the number of occurrences in ``weight_col``.
    """
    cumulative = Timeline.of_rows(checkpoint(histogram), keys, value_col).with_running(
        seen=RunningAggregate(F.sum, weight_col),
        total=RunningAggregate(F.sum, weight_col, "all"),
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col(weight_col) > 0) & (
            F.col("seen") * 100 >= F.col("total") * percent
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    percentile_aggs = [
        percentile(percent).alias(name) for name, percent in percentiles.items()
    ]
    return cumulative.rows.groupBy(*keys).agg(*percentile_aggs, *other_aggregates)
