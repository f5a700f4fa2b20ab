"""Jobs that read and publish the HTML snapshot documents in the online folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import DEFAULT_NOW, STORAGE_KEY
from dipstick.functions.clock import timestamp_lit, staleness_flags
from dipstick.functions.gauges import all_not_null
from dipstick.operators.joins import lookup
from dipstick.operators.ranking import sort_naturally, with_row_number
from dipstick.operators.timeline import Timeline
from dipstick.plans.dashboard import tank_entry_struct
from dipstick.plans.inventory import MEASURES, get_latest_readings
from dipstick.plans.masters import get_visible_storages, get_stores, with_warning_level
from dipstick.session import checkpoint, run_concurrently
from dipstick.sinks.publication import Outputs
from dipstick.sources.delimited import find_changed_names
from dipstick.sources.documents import (
    format_span,
    is_snapshot_title,
    name_read_back,
    parse_snapshot_rows,
    format_snapshot_title,
    spans,
)
from dipstick.sources.tables import Tables


def document_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every span of every document into a typed snapshot row, flagging invalid rows."""
    return parse_snapshot_rows(
        Tables(spark, data_dir)["published_docs"].select("doc_id", "html")
    ).drop("span")


def _get_latest_document_per_title(documents: DataFrame) -> DataFrame:
    """Return the row with the highest ``doc_id`` per title and a ``documents`` count, without sorting HTML bodies."""
    latest_doc_ids = documents.groupBy("title").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("doc_id")
    )
    return documents.join(latest_doc_ids.drop("title"), "doc_id")


def document_pick_by_title(
    spark: SparkSession, data_dir: str, *, preview_rows: int = 5
) -> DataFrame:
    """Return the latest document (highest ``doc_id``) for each title, with a preview of its first rows."""
    return (
        _get_latest_document_per_title(
            Tables(spark, data_dir)["published_docs"].where(all_not_null("title"))
        )
        .withColumn("rows", spans(F.coalesce("html", F.lit(""))))
        .select(
            "title",
            "documents",
            "doc_id",
            "published_at",
            F.size("rows").cast("bigint").alias("row_count"),
            F.slice("rows", 1, preview_rows).alias("first_rows"),
        )
    )


def document_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    documents_dir: str | None = None
) -> DataFrame:
    """Build the dashboard from each district's latest snapshot document instead of the reading log.

    ``documents_dir`` overrides the source directory for ``published_docs``, e.g. to read the output of
    ``snapshot_documents_publish``. Staleness is evaluated as of the document's publication time. Publishes
    ``document_dashboard`` with the tanks nested, quarantines invalid rows, and returns one summary per
    title and store.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    documents = Tables(spark, documents_dir or data_dir)["published_docs"]
    parsed_rows = checkpoint(
        parse_snapshot_rows(
            _get_latest_document_per_title(documents.where(is_snapshot_title()))
        )
    )
    group_cols = ["title", "store_name", "doc_id", "published_at"]
    tanks = with_warning_level(
        parsed_rows.where("valid"), tables["product_levels"]
    ).select(
        *group_cols,
        F.when(all_not_null(*STORAGE_KEY), tank_entry_struct()).alias("tank")
    )

    def publish_dashboard() -> DataFrame:
        tiles = tanks.groupBy(*group_cols).agg(
            F.count("tank").alias("tanks"),
            F.count_if("tank.tank_low").alias("low_tanks"),
            F.min("tank.last_updated").alias("oldest_update"),
            F.sort_array(F.collect_list("tank")).alias("tank_list"),
        )
        flagged_tiles = tiles.select(
            "*", *staleness_flags("oldest_update", F.col("published_at"))
        )
        return outputs["document_dashboard"].replace(
            sort_naturally(flagged_tiles, "store_name", "title")
        )

    invalid_rows = parsed_rows.where("NOT valid").select(
        "doc_id", "span_no", "span", F.lit("invalid_row").alias("reason")
    )
    dashboard, _ = run_concurrently(
        spark,
        publish_dashboard,
        lambda: outputs.quarantine("document_rows", invalid_rows),
    )
    return dashboard.drop("published_at", "tank_list")


def snapshot_documents_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Overwrite ``published_docs`` with one snapshot document per district, in the format the document jobs read.

    A document has one line per latest reading, plus a line with only the store name for each site
    without readings. Names that the format cannot round-trip are reported in the ``document_names`` quarantine.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tanks = checkpoint(
        lookup(
            get_latest_readings(tables, *MEASURES),
            get_visible_storages(tables, "group_id"),
            STORAGE_KEY,
        )
    )
    sites_without_readings = get_stores(tables, "group_id").join(
        tanks.select("site_id").distinct(), "site_id", "left_anti"
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*STORAGE_KEY, format_span().alias("line")))
    )["line"]
    html_bodies = (
        tanks.unionByName(
            sites_without_readings.drop("site_id"), allowMissingColumns=True
        )
        .groupBy(format_snapshot_title("group_id").alias("title"))
        .agg(F.array_join(sorted_lines, "\n").alias("html"))
    )
    changed_names = find_changed_names(
        tanks.unionByName(sites_without_readings, allowMissingColumns=True),
        name_read_back,
    )
    numbered_documents, _ = run_concurrently(
        spark,
        lambda: with_row_number(sort_naturally(html_bodies, "title"), "doc_id"),
        lambda: outputs.quarantine("document_names", changed_names),
    )
    documents = numbered_documents.select(
        "doc_id", "title", timestamp_lit(now).alias("published_at"), "html"
    )
    return outputs["published_docs"].replace(documents)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the storages added, removed or changed between consecutive snapshots.

    Each document is parsed once and used in up to two comparisons: once as the new snapshot and once
    as the old one.
    """
    snapshots = Tables(spark, data_dir)["published_docs"].where(is_snapshot_title())
    comparisons = (
        Timeline.of_rows(snapshots.select("title", "doc_id"), ["title"], "doc_id")
        .with_previous(previous_doc_id="doc_id")
        .rows.where(all_not_null("previous_doc_id"))
        .select(
            "doc_id",
            "previous_doc_id",
            F.explode(F.array("doc_id", "previous_doc_id")).alias("side"),
        )
    )
    parsed_rows = parse_snapshot_rows(
        snapshots.select(F.col("doc_id").alias("side"), "html")
    ).where(all_not_null(*STORAGE_KEY))
    row_struct = F.struct(
        "span_no", F.struct("gross_volume", "last_updated").alias("reading")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        lookup(parsed_rows, comparisons, ["side"])
        .groupBy("doc_id", "previous_doc_id", *STORAGE_KEY)
        .agg(
            F.max(F.when(F.col("side") == F.col("previous_doc_id"), row_struct))[
                "reading"
            ].alias("old"),
            F.max(F.when(F.col("side") == F.col("doc_id"), row_struct))[
                "reading"
            ].alias("new"),
        )
        .withColumns(
            {
                "change": change_type,
                "old_volume": old["gross_volume"],
                "new_volume": new["gross_volume"],
            }
        )
        .where(all_not_null("change"))
        .drop("old", "new")
    )
