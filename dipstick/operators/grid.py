"""Regular time grids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLOTS_PER_CHUNK = 4096


def forward_fill(
    df: DataFrame, keys: list[str], last_slot: int | None = None
) -> DataFrame:
    """Forward-fill each row into the empty slots that follow it.

    ``df`` has at most one row per key and ``slot``, so a key's row count is bounded by its time range,
    not its data volume. In the result, ``slot`` is contiguous up to ``last_slot``, or up to the key's
    own last slot, and ``source_slot`` is the slot the values came from. Long gaps are split into
    chunks and distributed across partitions, so an outlier date cannot overload a single task.
    """
    next_slot = F.lead("slot").over(Window.partitionBy(*keys).orderBy("slot"))
    fill_end = F.coalesce(
        next_slot - 1, F.col("slot") if last_slot is None else F.lit(last_slot)
    )
    gaps = df.withColumn("_until", fill_end).withColumnRenamed("slot", "source_slot")
    is_long_gap = F.col("_until") - F.col("source_slot") >= _SLOTS_PER_CHUNK
    # Chunks are tiny until exploded. An explicit partition count stops AQE from coalescing the partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        gaps.where(is_long_gap)
        .withColumn(
            "_from",
            F.explode(F.sequence("source_slot", "_until", F.lit(_SLOTS_PER_CHUNK))),
        )
        .repartition(num_partitions, *keys, "_from")
        .unionByName(gaps.where(~is_long_gap).withColumn("_from", F.col("source_slot")))
    )
    chunk_end = F.least(F.col("_from") + (_SLOTS_PER_CHUNK - 1), F.col("_until"))
    return chunks.withColumn("slot", F.explode(F.sequence("_from", chunk_end))).drop(
        "_from", "_until"
    )
