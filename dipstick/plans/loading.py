"""Ingest raw readings into the validated log and upsert them into the current inventory table."""

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, STORAGE_KEY
from dipstick.functions.clock import date_of, start_of_day, timestamp_lit
from dipstick.functions.gauges import all_not_null, is_displayed_storage
from dipstick.operators.newest import get_max_row_per_key
from dipstick.operators.slicing import (
    intersect_by_day,
    distinct_by_day,
    fits_one_task,
    use_small_input_splits,
    deduplicate_skewed_rows,
)
from dipstick.plans.inventory import MEASURES
from dipstick.session import fits_broadcast, run_concurrently, stash
from dipstick.sinks.files import Folder
from dipstick.sinks.publication import Outputs, Publication
from dipstick.sources.schemas import DOUBLE, LOG_DATE, STORAGE_IDS, TIME, columns
from dipstick.sources.tables import Tables

CURRENT_INVENTORY = columns(
    **STORAGE_IDS, last_updated=TIME, **dict.fromkeys(MEASURES, DOUBLE)
)


def get_rejection_reason() -> Column:
    """Return the reason a reading fails validation, or null if it is valid."""
    return F.when(~all_not_null(*STORAGE_KEY), "missing_key").when(
        ~all_not_null("last_updated"), "missing_time"
    )


def inventory_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Validate and deduplicate raw readings and load them into ``log_inventory``.

    Rows with a null key or a null or future timestamp are quarantined. Each batch is merged into the
    affected date partitions of both the log and the quarantine table, so late-arriving rows are added to
    existing data and reruns are idempotent. Returns counts of all input rows by date and outcome.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tables.check("log_inventory")
    outcome = get_rejection_reason().when(
        F.col("last_updated") > timestamp_lit(now), "future"
    )
    raw = tables["log_inventory"].withColumns(
        {"outcome": outcome, LOG_DATE: date_of("last_updated")}
    )
    valid_rows = raw.where(F.col("outcome").isNull()).drop("outcome")
    # Count all valid rows as "repeat" first, then reclassify one as "loaded" per matching row in the table.
    input_counts = stash(
        raw.groupBy(
            LOG_DATE, F.coalesce("outcome", F.lit("repeat")).alias("outcome")
        ).count()
    )
    daily_counts = _collect_daily_counts(
        input_counts.where(F.col("outcome") == "repeat")
    )
    loaded_counts, _ = run_concurrently(
        spark,
        lambda: _merge_distinct_rows(
            outputs["log_inventory"], valid_rows, daily_counts
        ),
        lambda: _merge_preserving_duplicates(
            outputs["quarantine/log_inventory"], raw.where(all_not_null("outcome"))
        ),
    )
    deltas = loaded_counts.withColumns(
        {"loaded": F.col("count"), "repeat": -F.col("count")}
    )
    deltas_by_outcome = deltas.unpivot(
        LOG_DATE, ["loaded", "repeat"], "outcome", "count"
    )
    return (
        input_counts.unionByName(deltas_by_outcome)
        .groupBy(F.col(LOG_DATE).alias("reading_date"), "outcome")
        .agg(F.sum("count").alias("row_count"))
        .where(F.col("row_count") != 0)
    )


def _read_matching_partitions(table: Publication, rows: DataFrame) -> DataFrame:
    return table.read_days(
        rows.schema,
        LOG_DATE,
        [day for (day,) in rows.select(LOG_DATE).distinct().collect()],
    )


def _collect_daily_counts(counts: DataFrame) -> Counter:
    return Counter(dict(counts.select(F.unix_date(LOG_DATE), "count").collect()))


def _merge_distinct_rows(
    table: Publication, rows: DataFrame, daily_counts: Counter
) -> DataFrame:
    """Merge rows into the table without duplicates and return daily counts of stored rows matching the input.

    ``daily_counts`` holds the input row count per day before deduplication.
    """
    is_small = fits_one_task(daily_counts.total())
    incoming = rows if is_small else deduplicate_skewed_rows(rows)
    if not table.version:
        return (
            _overwrite_deduplicated_partitions(table, incoming, daily_counts)
            .groupBy(LOG_DATE)
            .count()
        )
    existing = _read_matching_partitions(table, rows)
    merged_counts = daily_counts + _collect_daily_counts(
        existing.groupBy(LOG_DATE).count()
    )
    stored = _overwrite_deduplicated_partitions(
        table, incoming.unionByName(existing), merged_counts
    )
    if is_small and fits_broadcast(rows):
        # Spark broadcasts a small batch, which avoids shuffling the stored partitions again.
        return stored.intersect(rows).groupBy(LOG_DATE).count()
    combined_counts = merged_counts + daily_counts
    with use_small_input_splits(table.spark, combined_counts):
        return stash(
            intersect_by_day(stored, incoming, LOG_DATE, combined_counts)
            .groupBy(LOG_DATE)
            .count()
        )


def _overwrite_deduplicated_partitions(
    table: Publication, rows: DataFrame, daily_counts: Counter
) -> DataFrame:
    deduplicated = distinct_by_day(rows, LOG_DATE, "last_updated", daily_counts)
    with use_small_input_splits(table.spark, daily_counts):
        return table.replace_days(
            deduplicated, LOG_DATE, order="last_updated", rebalance=False
        )


def _merge_preserving_duplicates(table: Publication, rows: DataFrame) -> None:
    """Merge rows into the table so that each occurs at least as many times as it does in the input."""
    if table.version:
        rows = rows.unionByName(_read_matching_partitions(table, rows).exceptAll(rows))
    table.replace_days(rows, LOG_DATE)


def select_upsert_candidates(readings: DataFrame) -> DataFrame:
    """Filter batch or streaming readings to eligible rows and select the current inventory columns."""
    return readings.where(
        is_displayed_storage() & all_not_null(*STORAGE_KEY, "last_updated")
    ).select(*CURRENT_INVENTORY.names)


def merge_readings(table: Publication, readings: DataFrame, **notes) -> DataFrame:
    """Upsert readings into the current inventory table and return the updated table.

    Keeps the latest reading per storage, breaking ties by the highest measure values, so the upsert is
    idempotent and independent of load order.
    """
    combined = table.read(CURRENT_INVENTORY).unionByName(
        select_upsert_candidates(readings)
    )
    return table.replace(
        get_max_row_per_key(combined, STORAGE_KEY, ["last_updated", *MEASURES]), **notes
    )


def merge_loads(table: Publication, loads: dict[str, DataFrame]) -> DataFrame:
    """Sequentially merge the named loads that have not been applied yet and return the table.

    Each applied load writes a marker file under ``_loads`` containing the resulting table version, so an
    interrupted run can resume and the load history is append-only.
    """
    marker_dir = Folder(table.spark, f"{table.root}/_loads")
    for name, readings in loads.items():
        if not marker_dir.has(name):
            merge_readings(table, readings)
            marker_dir.create_text(name, str(table.version))
    return table.read(CURRENT_INVENTORY)


def current_inventory_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Upsert a batch of readings into ``current_inventory``, which holds one reading per storage.

    Today's readings are loaded before earlier ones so that the table is usable sooner. Load names include
    a fingerprint of the input files, so a batch is never merged twice and new batches are merged without
    reprocessing previous ones.
    """
    tables = Tables(spark, data_dir)
    today = start_of_day(now.date())
    fingerprint = tables.fingerprint("log_inventory")
    loads = {
        f"{fingerprint}-from-{now.date()}": tables.between(
            "log_inventory", today, None
        ),
        f"{fingerprint}-before-{now.date()}": tables.between(
            "log_inventory", None, today
        ),
    }
    return merge_loads(Outputs(spark, out_dir)["current_inventory"], loads)
