"""Retention for the live reading log: move expired date partitions to an archive."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY
from dipstick.functions.clock import date_of, start_of_day, timestamp_lit
from dipstick.functions.gauges import all_not_null
from dipstick.operators.joins import join_dimension
from dipstick.session import stash
from dipstick.sinks.publication import Outputs, Publication
from dipstick.sources.schemas import DATED_READINGS_SCHEMA, LOG_DATE
from dipstick.sources.tables import Tables


class RowCountError(RuntimeError):
    """Raised when a written date partition does not have the expected row count."""


@dataclass(frozen=True)
class _ExpiredRows:
    """Live rows older than the retention cutoff, split into rows to archive and rows to retain."""

    moving: DataFrame
    staying: DataFrame
    counts: Counter
    """Row count per day across ``moving`` and ``staying``."""


def inventory_log_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = date(2025, 3, 11),
) -> DataFrame:
    """Keep the log from ``first_day`` on in ``live/log_inventory`` and the rest in ``archive/log_inventory``.

    Rows without a time and every storage's newest readings stay live, so the pages lose nothing. The
    input is not changed; rows that have joined it since the last run are taken in first, however late.
    A stopped run is completed by the next. Returns both tiers' row counts by site and date.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    live = outputs["live/log_inventory"]
    archive = outputs["archive/log_inventory"]
    _remove_archived(live, archive)
    _ingest_new_rows(tables, live, archive)
    archived_split = _copy_to_archive(live, archive, first_day)
    _remove_archived(live, archive, archived_split)
    return (
        live.read(DATED_READINGS_SCHEMA)
        .withColumn("tier", F.lit("live"))
        .unionByName(
            archive.read(DATED_READINGS_SCHEMA).withColumn("tier", F.lit("archive"))
        )
        .groupBy("tier", "site_id", F.col(LOG_DATE).alias("reading_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("last_updated").alias("first_reading"),
            F.max("last_updated").alias("last_reading"),
        )
    )


def _ingest_new_rows(tables: Tables, live: Publication, archive: Publication) -> None:
    """Ingest source rows that are in neither tier. Only partitions whose checksum has changed are compared."""
    fingerprint = tables.fingerprint("log_inventory")
    if live.notes.get("delivery") == fingerprint:
        return
    source_rows = tables["log_inventory"].withColumn(LOG_DATE, date_of("last_updated"))
    checksum = F.sum(F.xxhash64("*").cast("decimal(20,0)")).cast("string")
    checksums = dict(source_rows.groupBy(LOG_DATE).agg(checksum).collect())
    changed_days = [
        day
        for day, value in checksums.items()
        if live.notes.get("checksums", {}).get(str(day)) != value
    ]
    rows_to_write = source_rows
    if live.version:
        live_rows, archived_rows = (
            tier.read_days(DATED_READINGS_SCHEMA, LOG_DATE, changed_days)
            for tier in (live, archive)
        )
        candidates = source_rows.where(
            F.col(LOG_DATE).isin(changed_days)
            | (F.col(LOG_DATE).isNull() & F.lit(None in changed_days))
        )
        rows_to_write = live_rows.unionByName(
            candidates.exceptAll(live_rows.unionByName(archived_rows))
        )
    serialized_checksums = {str(day): value for day, value in checksums.items()}
    live.replace_days(
        rows_to_write, LOG_DATE, delivery=fingerprint, checksums=serialized_checksums
    )


def _split_expired_rows(live: Publication, first_day: date) -> _ExpiredRows:
    """Split live rows older than ``first_day`` into rows to retain (each storage's latest) and rows to archive."""
    live_rows = live.read(DATED_READINGS_SCHEMA)
    # Aggregate by storage and by day in one pass. Groups ending before the cutoff are stale storages and expired days.
    expired_groups = stash(
        live_rows.groupingSets([STORAGE_KEY, [LOG_DATE]], *STORAGE_KEY, LOG_DATE)
        .agg(
            F.max("last_updated").alias("last_updated"), F.count("*").alias("row_count")
        )
        .where(F.col("last_updated") < timestamp_lit(start_of_day(first_day)))
    )
    is_storage = all_not_null(*STORAGE_KEY)
    is_day = all_not_null(LOG_DATE)
    stale_storages = expired_groups.where(is_storage).select(
        *STORAGE_KEY, "last_updated", F.lit(True).alias("stays")
    )
    daily_stats = (
        expired_groups.groupBy(date_of("last_updated").alias("date"))
        .agg(
            F.sum(F.when(is_day, F.col("row_count"))).alias("row_count"),
            F.bool_or(is_storage).alias("keeps_rows"),
        )
        .collect()
    )
    expired = live_rows.where(F.col(LOG_DATE) < first_day)
    expired = join_dimension(
        expired, stale_storages, [*STORAGE_KEY, "last_updated"], "left"
    ).fillna({"stays": False})
    # To find the retained rows, scan only the partitions that hold a stale storage's latest reading.
    candidates = expired.where(
        F.col(LOG_DATE).isin([row.date for row in daily_stats if row.keeps_rows])
    )
    return _ExpiredRows(
        moving=expired.where(~F.col("stays")).select(*DATED_READINGS_SCHEMA.names),
        staying=stash(candidates.where("stays").select(*DATED_READINGS_SCHEMA.names)),
        counts=Counter({str(row.date): row.row_count for row in daily_stats}),
    )


def _copy_to_archive(
    live: Publication, archive: Publication, first_day: date
) -> _ExpiredRows | None:
    """Append eligible rows to the archive and record the live log's version in the archive metadata.

    Returns the split of the expired rows, or None if there was nothing to archive.
    """
    expired = _split_expired_rows(live, first_day)
    counts = expired.counts - _rows_by_day(expired.staying)
    if not counts:
        return None
    existing = archive.read_days(DATED_READINGS_SCHEMA, LOG_DATE, counts)
    move = {"live_version": live.version, "first_day": str(first_day), "counts": counts}
    _replace_counted(
        archive,
        existing.unionByName(expired.moving),
        counts + _rows_by_day(existing),
        list(counts),
        move=move,
    )
    return expired


def _remove_archived(
    live: Publication, archive: Publication, archived_split: _ExpiredRows | None = None
) -> None:
    """Delete the most recently archived rows from the live log. No-op if they were already deleted.

    Without ``archived_split``, such as after an interrupted run, the split is recomputed.
    """
    move = archive.notes.get("move")
    if move and move["live_version"] == live.version:
        days = list(move["counts"])
        expired = archived_split or _split_expired_rows(
            live, date.fromisoformat(move["first_day"])
        )
        retained_rows = expired.staying.where(F.col(LOG_DATE).cast("string").isin(days))
        expected = Counter({day: expired.counts[day] for day in days}) - Counter(
            move["counts"]
        )
        _replace_counted(live, retained_rows, expected, days)


def _replace_counted(
    tier: Publication, rows: DataFrame, expected: Counter, days: list[str], **notes
) -> None:
    def validate_row_counts(written: DataFrame) -> None:
        if (actual := _rows_by_day(written)) != expected:
            raise RowCountError(
                f"{tier.root} should get {dict(expected)} rows, but {dict(actual)} were written."
            )

    tier.replace_days(
        rows,
        LOG_DATE,
        also=days,
        order="last_updated",
        check=validate_row_counts,
        **notes,
    )


def _rows_by_day(rows: DataFrame) -> Counter:
    return Counter(dict(rows.groupBy(F.col(LOG_DATE).cast("string")).count().collect()))
