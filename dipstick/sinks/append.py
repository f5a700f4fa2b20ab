"""Idempotent appends to date-partitioned Parquet tables."""

import secrets
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipstick.functions.clock import date_of
from dipstick.operators.slicing import distinct_rows, fits_one_task, repartition_by_keys
from dipstick.session import fits_broadcast, stash
from dipstick.sinks.files import Folder
from dipstick.sources.schemas import LOG_DATE, LOG_HOUR


class DailyLog:
    """An append-only Parquet table partitioned by the date of the ``time`` column and, if ``by_hour``, its hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        by_hour: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time
        self.by_hour = by_hour

    def is_empty(self) -> bool:
        """Return whether the table has no rows yet."""
        return not Folder(self.spark, self.path).names()

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._read(Folder(self.spark, self.path).names())

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates."""
        return self._read(f"{LOG_DATE}={day}" for day in days)

    def read_around(self, timestamps_df: DataFrame) -> DataFrame:
        """Read the date or hour partitions covering the values in the single column of ``timestamps_df``."""
        if self.is_empty():
            return self._read([])
        segments = [
            F.concat(F.lit(f"{name}="), value)
            for name, value in self._split(timestamps_df.columns[0]).items()
        ]
        return self._read(
            partition
            for (partition,) in timestamps_df.select(F.concat_ws("/", *segments))
            .distinct()
            .collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating, rebalanced to avoid small files and sorted by timestamp."""
        partition_cols = self._split(self.time)
        rebalanced_df = (
            df.select(*self.schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        # Use a unique attempt ID: Hadoop commits all files staged under an ID, including those from a killed run.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = rebalanced_df.sortWithinPartitions(
            *partition_cols, self.time
        ).write.options(**attempt_options)
        writer.mode("append").partitionBy(*partition_cols).parquet(self.path)

    def append_missing(self, df: DataFrame, key_cols: list[str] | None = None) -> None:
        """Deduplicate and append rows not already in the table, reading only the affected partitions.

        Rows are compared on ``key_cols``, or on all columns by default. Deduplication checks the table
        itself, so duplicates are detected however late they arrive, and a partial append can be
        completed by rerunning it.
        """
        new_df = distinct_rows(
            df.select(*self.schema.names), key_cols or self.schema.names
        )
        if not self.is_empty():
            new_df = stash(new_df)
            new_df = _get_new_rows(
                new_df, self.read_around(new_df.select(self.time)), key_cols
            )
        self.append(new_df)

    def _split(self, time: str) -> dict[str, Column]:
        return {LOG_DATE: date_of(time)} | (
            {LOG_HOUR: F.hour(time)} if self.by_hour else {}
        )

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        existing_partitions = filter(
            Folder(self.spark, self.path).has, sorted(partitions)
        )
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.path}/{partition}" for partition in existing_partitions)
        )


def _get_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, key_cols: list[str] | None
) -> DataFrame:
    """Return rows of a deduplicated batch not in ``existing_df``. Both are on disk, so counting is cheap."""
    batch_count = batch_df.count()
    if not key_cols and fits_one_task(batch_count) and fits_broadcast(batch_df):
        # Intersect the existing rows with the batch first so Spark can broadcast the small batch.
        return batch_df.subtract(existing_df.intersect(batch_df))
    row_count = batch_count + existing_df.count()
    if key_cols:
        return repartition_by_keys(batch_df, key_cols, row_count).join(
            repartition_by_keys(existing_df, key_cols, row_count), key_cols, "left_anti"
        )
    union_df = batch_df.withColumn("_new", F.lit(True)).unionByName(
        existing_df.withColumn("_new", F.lit(False))
    )
    grouped_df = (
        repartition_by_keys(union_df, batch_df.columns, row_count)
        .groupBy(*batch_df.columns)
        .agg(F.bool_and("_new").alias("_new"))
    )
    return grouped_df.where("_new").drop("_new")
