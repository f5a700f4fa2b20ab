"""Exact deduplication that handles heavy hitters on the map side to avoid shuffle skew.

Per-partition Misra-Gries summaries are merged into one, which is guaranteed to contain every digest
that occurs more than ``rows / (counters + 1)`` times. These candidates are counted exactly, and the
canonical row of each confirmed heavy hitter is broadcast. All groups left to shuffle are within that bound.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dipstick.llm.corpus import (
    Batches,
    ColumnBatches,
    wrap_row_in_struct,
    document_id,
    map_batches,
    store,
    sanitized_text,
)

# Limits each summary, and therefore both broadcasts, to about 20 MB.
MAX_COUNTERS = 1 << 18

_MIN_COUNTERS = 4096
_SUMMARIES_PER_MERGE = 64


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Null and empty texts
    form one group. Exactly one row per group is kept, even among identical rows: the one with the
    smallest ID, with null IDs sorted last. ``counters`` affects only the execution plan.
    """
    digests = store(
        docs.select(
            document_id(), _digest(), F.monotonically_increasing_id().alias("serial")
        )
    )
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest").orderBy(
        F.col("doc_id").asc_nulls_last(), "serial"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    non_skewed_rows = digests.join(heavy_hitters, "digest", "left_anti").select(
        "*",
        F.first("doc_id").over(window).alias("keep_id"),
        F.first("serial").over(window).alias("keep_serial"),
        F.count("*").over(window).alias("group_size"),
    )
    return non_skewed_rows.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("serial") == F.col("keep_serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the full rows kept by ``exact_duplicates``, filtering heavy-hitter duplicates before the shuffle."""
    digests = store(docs.select(document_id(), _digest(), F.lit(0).alias("serial")))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    is_keep_candidate = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    window = Window.partitionBy("digest").orderBy(
        F.col("doc_id").asc_nulls_last(), F.xxhash64("row.text")
    )
    return (
        wrap_row_in_struct(docs, document_id(), _digest())
        .join(heavy_hitters, "digest", "left")
        .where(is_keep_candidate)
        .withColumn("turn", F.row_number().over(window))
        .where(F.col("turn") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the count and canonical row of each ``digest`` occurring more than ``rows / (counters + 1)`` times.

    The result has at most ``counters`` rows. By default, ``counters`` is chosen so that every remaining
    group is small relative to a shuffle partition.
    """
    if counters is None:
        num_partitions = int(
            digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counters = min(max(_MIN_COUNTERS, 4 * num_partitions), MAX_COUNTERS)
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}.")
    canonical_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "serial"))
    verified = (
        digests.join(
            F.broadcast(_find_heavy_hitter_candidates(digests, counters)),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(canonical_row.alias("winner"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )
    return store(
        verified.selectExpr(
            "digest", "winner.doc_id keep_id", "winner.serial keep_serial", "group_size"
        )
    )


def misra_gries(batches: Batches, counters: int) -> pa.Table:
    """Summarize ``digest`` and ``weight`` rows in at most ``counters`` entries. Also used to merge summaries."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        combined = pa.concat_tables([summary, pa.table(batch).cast(summary.schema)])
        sums = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = sums["weight_sum"].to_numpy()
        decrement = (
            np.partition(weights, -counters - 1)[-counters - 1]
            if len(weights) > counters
            else 0
        )
        summary = pa.table(
            {"digest": sums["digest"], "weight": weights - decrement}
        ).filter(pc.field("weight") > 0)
    return summary


def _find_heavy_hitter_candidates(digests: DataFrame, counters: int) -> DataFrame:
    """Summarize each partition, then tree-reduce the summaries to limit how many each task reads."""

    def summarize_partition(batches: Batches) -> ColumnBatches:
        for batch in misra_gries(batches, counters).to_batches():
            yield batch.columns

    schema = "digest binary, weight long"
    summaries = map_batches(
        digests.select("digest", F.lit(1).alias("weight")), summarize_partition, schema
    )
    num_partitions = digests.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
        summaries = map_batches(
            summaries.repartition(num_partitions), summarize_partition, schema
        )
    return store(summaries.select("digest"))


def _digest() -> Column:
    # Single spaces are already normalized; skipping them avoids most regex matches.
    normalized = F.regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")
