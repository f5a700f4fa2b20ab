"""Split the history of skewed keys into slices that can be processed in parallel.

A window partitioned by key sends all of a key's rows to one task, and one gauge may write a third of
the log. Slice boundaries come from a bounded sample, so slices are roughly equal in size whether rows
arrive steadily or in bursts. The sample affects only partitioning: every row is kept,
and any choice of boundaries gives the same results.
"""

import math
from collections import Counter, defaultdict
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from dipstick.functions.clock import MICROSECOND, slot_index
from dipstick.session import settings, create_small_dataframe
from dipstick.sources.schemas import BIGINT, DOUBLE, INT, columns

# Slice id column: 0 for unsplit keys; increases with the order column for split keys.
SLICE = "_slice"

# Sorting or grouping this many rows takes a few hundred megabytes.
ROWS_PER_TASK = 500_000

# The sample size scales with the number of tasks, within fixed bounds.
FEWEST_DRAWS = 512
MOST_DRAWS = 65_536
DRAWS_PER_TASK = 16

DRAWS_PER_SLICE = 4
FEWEST_ROWS_PER_SLICE = 5_000

_SALTS = 64
_LANES = columns(_heavy=BIGINT, _lane=INT, _origin=DOUBLE, _scale=DOUBLE)
_DAY_TASKS = columns(_day=INT, _first_task=INT, _tasks=INT)


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the skewed keys of a table."""

    keys: list[str]
    order: str
    cuts: dict[int, list[float]]
    """Ascending slice boundaries by skewed key hash; fewer than ``MOST_DRAWS`` in total."""
    has_pile: bool
    """Whether any key has more rows at a single order value than the target slice size."""
    may_be_cut: Column
    """True for all rows of split keys. Uses raw id columns to allow predicate pushdown."""
    row_count: int

    @classmethod
    def measure(cls, rows: DataFrame, keys: list[str], order: str) -> "Slicing":
        """Choose slice boundaries for ``rows`` in one pass over the key and order columns.

        If the table is so large that a slice would fill half a task, it is resampled with more buckets.
        """
        num_buckets = _num_sample_buckets(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        samples, ids_by_hash, row_count = _sample_by_bucket(
            rows, keys, order, num_buckets
        )
        if (
            required_buckets := _num_sample_buckets(
                math.ceil(row_count / ROWS_PER_TASK)
            )
        ) > 2 * num_buckets:
            samples, ids_by_hash, row_count = _sample_by_bucket(
                rows, keys, order, required_buckets
            )
        stride = max(
            DRAWS_PER_SLICE,
            math.ceil(FEWEST_ROWS_PER_SLICE * len(samples) / max(row_count, 1)),
        )
        positions = defaultdict(list)
        for key_hash, position in sorted(samples):
            positions[key_hash].append(position)
        boundaries = {
            key_hash: sampled[stride::stride]
            for key_hash, sampled in positions.items()
            if len(sampled) > stride
        }
        skew_filter = F.lit(True)
        for index, key in enumerate(_id_columns(rows, keys)):
            values = {ids_by_hash[key_hash][index] for key_hash in boundaries}
            if None not in values:
                skew_filter &= F.col(key).isin(sorted(values))
        return cls(
            keys,
            order,
            boundaries,
            any(n > stride for n in Counter(samples).values()),
            skew_filter,
            row_count,
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column.

        Each skewed key is assigned a unit interval on a shared axis, and its positions are scaled into
        that interval. A single list of ``Bucketizer`` splits then covers all skewed keys.
        """
        if not self.cuts:
            return rows.withColumn(SLICE, F.lit(0))
        intervals, splits = [], {-math.inf, math.inf}
        for index, (key_hash, boundaries) in enumerate(self.cuts.items()):
            scale = 0.25 / max(boundaries[-1] - boundaries[0], 1.0)
            intervals.append((key_hash, index, boundaries[0], scale))
            splits.update(
                [
                    index - 0.5,
                    *(
                        index + (boundary - boundaries[0]) * scale
                        for boundary in boundaries
                    ),
                ]
            )
        interval_lookup = F.broadcast(
            create_small_dataframe(rows.sparkSession, intervals, _LANES)
        )
        offset = (_numeric_position(rows, self.order) - F.col("_origin")) * F.col(
            "_scale"
        )
        axis_position = F.col("_lane") + F.greatest(
            F.lit(-0.25), F.least(offset, F.lit(0.25))
        )
        scaled = rows.join(
            interval_lookup, F.xxhash64(*self.keys) == F.col("_heavy"), "left"
        ).select(*rows.columns, F.coalesce(axis_position, F.lit(-1.0)).alias("_axis"))
        bucketed = Bucketizer(
            splits=sorted(splits), inputCol="_axis", outputCol="_bucket"
        ).transform(scaled)
        return bucketed.select(*rows.columns, F.col("_bucket").cast("int").alias(SLICE))


def fits_one_task(row_count: int) -> bool:
    """Return whether a single task can sort or group ``row_count`` rows."""
    return row_count <= ROWS_PER_TASK


def repartition_by_keys(rows: DataFrame, keys: list[str], row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys`` into partitions of bounded size.

    A window, aggregation or join on these keys then needs no further shuffle. By default, Spark
    never exceeds the session's shuffle partition count and sizes partitions by compressed bytes,
    which puts millions of narrow rows into each. Input that fits one task is returned unchanged.
    """
    if fits_one_task(row_count):
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(row_count / ROWS_PER_TASK), cores), *keys)


def detect_skewed_keys(
    rows: DataFrame, keys: list[str], slicing: Slicing | None = None
) -> Column | None:
    """Return a predicate matching the few keys with too many rows for one task, or None if there are none.

    Pass a ``slicing`` already measured on these keys to avoid another scan.
    """
    skewed_hashes = (slicing or _measure_key_skew(rows, keys)).cuts
    return F.xxhash64(*keys).isin(list(skewed_hashes)) if skewed_hashes else None


def deduplicate_skewed_rows(
    rows: DataFrame, slicing: Slicing | None = None
) -> DataFrame:
    """Deduplicate rows with too many duplicates for one task; other rows pass through without a shuffle."""
    is_skewed = detect_skewed_keys(rows, rows.columns, slicing)
    return (
        rows
        if is_skewed is None
        else rows.where(~is_skewed).unionByName(rows.where(is_skewed).distinct())
    )


def distinct_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys`` using partitions of bounded size.

    A large table is shuffled first, or each task would hold its whole input split in a hash table.
    A single preliminary pass counts the rows and detects heavily duplicated ones.
    """
    slicing = _measure_key_skew(rows, rows.columns)
    if not fits_one_task(slicing.row_count):
        rows = repartition_by_keys(
            deduplicate_skewed_rows(rows, slicing), keys, slicing.row_count
        )
    return rows.dropDuplicates(keys)


def distinct_by_day(
    rows: DataFrame, day: str, order: str, sizes: dict[int, int]
) -> DataFrame:
    """Deduplicate rows into partitions of bounded size, each holding a single ``day`` sorted by ``order``.

    ``sizes`` maps ``unix_date`` to row count and only sets the partitions per day. Duplicates go to the same
    partition, so remove heavily duplicated rows first. Sort-based deduplication avoids a hash table.
    """
    other_cols = [name for name in rows.columns if name not in (day, order)]
    dedup_window = Window.partitionBy(day, order, *other_cols, "_task").orderBy(order)
    numbered = _repartition_by_day(rows, rows.columns, day, sizes).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    # Duplicates may differ in the sign of a zero. Normalise -0.0 to 0.0, as ``distinct`` does, whichever came first.
    normalised_cols = {
        name: F.col(name) + 0.0 for name, dtype in rows.dtypes if dtype == "double"
    }
    return (
        numbered.where(F.col("_copy") == 1)
        .select(*rows.columns)
        .withColumns(normalised_cols)
    )


def intersect_by_day(
    stored: DataFrame, rows: DataFrame, day: str, sizes: dict[int, int]
) -> DataFrame:
    """Return the rows of ``stored`` that also appear in ``rows``. ``stored`` must have no duplicates.

    Uses partitions of bounded size, as in ``distinct_by_day``; ``sizes`` holds both tables' combined row counts.
    """
    combined = rows.withColumn("_stored", F.lit(False)).unionByName(
        stored.withColumn("_stored", F.lit(True))
    )
    match_window = Window.partitionBy(*rows.columns, "_task").orderBy("_stored")
    numbered = _repartition_by_day(combined, rows.columns, day, sizes).withColumn(
        "_copy", F.row_number().over(match_window)
    )
    return numbered.where(F.col("_stored") & (F.col("_copy") > 1)).select(*rows.columns)


def use_small_input_splits(
    spark: SparkSession, sizes: dict[int, int]
) -> AbstractContextManager:
    """Return a context in which scans use about as many input splits as ``sizes`` needs shuffle partitions.

    A task streams its shuffle output only up to the bypass merge threshold. With more partitions it buffers
    all its rows in memory, and a default-sized input split has millions.
    """
    num_partitions = sum(math.ceil(size / ROWS_PER_TASK) for size in sizes.values())
    if num_partitions <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    ):
        return nullcontext()
    return settings(spark, {"spark.sql.files.minPartitionNum": str(num_partitions)})


def input_split_salt() -> Column:
    """Return a key salt derived from the input split, so that even exact duplicates are spread across tasks."""
    return F.spark_partition_id() % _SALTS


def _repartition_by_day(
    rows: DataFrame, keys: list[str], day: str, sizes: dict[int, int]
) -> DataFrame:
    """Allocate partitions to each day by row count, and hash its rows on ``keys`` to a partition id in ``_task``."""
    day_partitions, total_partitions = [], 0
    for epoch_day, size in sizes.items():
        num_partitions = math.ceil(size / ROWS_PER_TASK)
        day_partitions.append((epoch_day, total_partitions, num_partitions))
        total_partitions += num_partitions
    partition_lookup = F.broadcast(
        create_small_dataframe(rows.sparkSession, day_partitions, _DAY_TASKS)
    )
    partition_id = F.col("_first_task") + F.pmod(F.hash(*keys), "_tasks")
    joined = rows.join(partition_lookup, F.unix_date(day) == F.col("_day"), "left")
    return joined.select(*rows.columns, partition_id.alias("_task")).repartitionById(
        max(total_partitions, 1), "_task"
    )


def _measure_key_skew(rows: DataFrame, keys: list[str]) -> Slicing:
    return Slicing.measure(
        rows.select(*keys, F.lit(0).alias("_anywhere")), keys, "_anywhere"
    )


def _numeric_position(rows: DataFrame, order: str) -> Column:
    is_timestamp = isinstance(rows.schema[order].dataType, TimestampNTZType)
    return (slot_index(order, MICROSECOND) if is_timestamp else F.col(order)).cast(
        "double"
    )


def _id_columns(rows: DataFrame, keys: list[str]) -> list[str]:
    return [key for key in keys if isinstance(rows.schema[key].dataType, IntegralType)]


def _num_sample_buckets(num_tasks: int) -> int:
    return min(max(DRAWS_PER_TASK * num_tasks, FEWEST_DRAWS), MOST_DRAWS)


def _sample_by_bucket(
    rows: DataFrame, keys: list[str], order: str, num_buckets: int
) -> tuple[list[tuple[int, float]], dict[int, tuple], int]:
    """Randomly assign rows to ``num_buckets`` buckets and sample one row from each.

    Returns the sampled (key hash, position) pairs, the id values for each key hash, and the total row count.
    """
    id_cols = _id_columns(rows, keys)
    sampled_rows = (
        rows.select(
            F.xxhash64(*keys).alias("digest"),
            order,
            *id_cols,
            (F.rand(seed=1) * num_buckets).alias("ticket"),
        )
        .groupBy(F.col("ticket").cast("int"))
        .agg(
            *(
                F.min_by(name, "ticket").alias(name)
                for name in ["digest", order, *id_cols]
            ),
            F.count("*").alias("rows"),
        )
        .select(
            "digest", _numeric_position(rows, order).alias("position"), "rows", *id_cols
        )
        .collect()
    )
    samples = [(row.digest, row.position) for row in sampled_rows]
    return (
        samples,
        {row.digest: tuple(row[name] for name in id_cols) for row in sampled_rows},
        sum(row.rows for row in sampled_rows),
    )
