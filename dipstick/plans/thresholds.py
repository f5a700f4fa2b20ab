"""Build and edit the per-storage threshold file, and keep it in sync with the fleet.

The ``thresholds`` output is built from the agreed levels. Manual overrides are stored separately in
``saved_thresholds``, so that a refresh never overwrites an edit. Jobs read the text file or output
given by ``threshold_file``, falling back to ``saved_thresholds`` in their output directory and then
to the ``level_file`` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dipstick.fleet import STORAGE_KEY
from dipstick.functions.clock import MICROSECOND, slot_index, slot_start
from dipstick.functions.gauges import all_not_null
from dipstick.functions.text import tank_label
from dipstick.operators.joins import lookup
from dipstick.operators.newest import get_max_row_per_key
from dipstick.operators.ranking import with_natural_rank
from dipstick.operators.timeline import Timeline
from dipstick.plans.inventory import NAMES, snapshot_publish
from dipstick.plans.masters import get_visible_storages, with_warning_level
from dipstick.session import checkpoint, run_concurrently
from dipstick.sinks.publication import Outputs, resolve_current_path
from dipstick.sources.delimited import SNAPSHOT_FILE
from dipstick.sources.lines import (
    filter_valid_rows,
    read_numbered_lines,
    get_rejected_lines,
)
from dipstick.sources.schemas import TABLE_SCHEMAS, THRESHOLDS_SCHEMA
from dipstick.sources.tables import Tables
from dipstick.sources.thresholds import (
    EDIT_KEY,
    ANY_STORAGE_TYPE,
    get_last_valid_lines,
    parse_edits,
    parse_threshold_lines,
    publish_threshold_file,
)

SAVED_FILE = "saved_thresholds"

_EDIT_ORDER = ["posted_at", "edit_id"]


def threshold_lines(tables: Tables, threshold_file: str | None) -> DataFrame:
    """Return the parsed lines of ``threshold_file``, defaulting to the ``level_file`` table."""
    if threshold_file is None:
        return parse_threshold_lines(tables["level_file"])
    path = resolve_current_path(tables.spark, threshold_file)
    return parse_threshold_lines(read_numbered_lines(tables.spark, path))


def _get_saved_file_path(outputs: Outputs) -> str | None:
    return outputs.path(SAVED_FILE) if outputs[SAVED_FILE].version else None


def _get_file_levels(lines: DataFrame) -> DataFrame:
    return get_last_valid_lines(lines).select(
        *STORAGE_KEY, F.col("warning_level").alias("file_level")
    )


def with_edit_keys(storages: DataFrame) -> DataFrame:
    """Explode each storage into two edit join keys: one with its own type and one with the wildcard type."""
    return storages.withColumn(
        "addressed_type", F.explode(F.array("storage_type_id", F.lit(ANY_STORAGE_TYPE)))
    )


def apply_edits(levels: DataFrame, parsed_edits: DataFrame) -> DataFrame:
    """Update each storage in ``levels`` with the warning level from its latest matching edit.

    ``levels`` may include the ``posted_at`` and ``edit_id`` of previously applied edits. These are ranked
    together with the new edits, so the merge is idempotent and handles out-of-order edits.
    """
    edits = filter_valid_rows(parsed_edits).select(
        *EDIT_KEY, *_EDIT_ORDER, F.col("new_level").alias("warning_level")
    )
    latest_edits = get_max_row_per_key(edits, EDIT_KEY, _EDIT_ORDER)
    storages = with_edit_keys(levels.drop("warning_level", *_EDIT_ORDER))
    edited = storages.join(latest_edits, EDIT_KEY).drop("addressed_type")
    return get_max_row_per_key(
        levels.unionByName(edited, allowMissingColumns=True), STORAGE_KEY, _EDIT_ORDER
    )


def get_rejected_edits(parsed_edits: DataFrame, storages: DataFrame) -> DataFrame:
    """Return the edits that are invalid or match no storage, with a rejection reason."""
    known_keys = (
        with_edit_keys(storages)
        .select(*EDIT_KEY)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    reason = F.coalesce("reason", F.when(F.col("known").isNull(), "unknown_storage"))
    return (
        lookup(parsed_edits, known_keys, EDIT_KEY, "left")
        .select(*TABLE_SCHEMAS["level_edits"].names, reason.alias("reason"))
        .where(all_not_null("reason"))
    )


def warning_level_file_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    snapshot_file: str | None = None
) -> DataFrame:
    """Publish ``thresholds``: a line with the agreed level for every storage in the snapshot.

    The file format has no quoting, so the exact rows are written to ``thresholds_rows`` and sanitized
    names are reported. If ``snapshot_file`` is omitted, a new ``snapshot`` is published first.
    """
    outputs = Outputs(spark, out_dir)
    if snapshot_file is None:
        snapshot = snapshot_publish(spark, data_dir, out_dir=outputs.root)
    else:
        snapshot = SNAPSHOT_FILE.read(spark, resolve_current_path(spark, snapshot_file))
    storages = (
        snapshot.where(all_not_null(*STORAGE_KEY))
        .select(*STORAGE_KEY, *NAMES)
        .distinct()
    )
    agreed_levels = with_warning_level(
        storages, Tables(spark, data_dir)["product_levels"]
    )
    thresholds = checkpoint(
        agreed_levels.select(*THRESHOLDS_SCHEMA.names).orderBy(*STORAGE_KEY)
    )
    publish_threshold_file(thresholds, outputs, "thresholds")
    return thresholds


def warning_level_editor(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold_file: str | None = None
) -> DataFrame:
    """Return the edit page data: one row per store in the threshold file, with its tanks' labels and levels."""
    outputs = Outputs(spark, out_dir)
    lines = threshold_lines(
        Tables(spark, data_dir), threshold_file or _get_saved_file_path(outputs)
    )
    tank = F.struct(*STORAGE_KEY, tank_label().alias("label"), "warning_level")
    tanks_in_file_order = F.sort_array(
        F.collect_list(F.struct("line_no", tank.alias("tank")))
    )
    tanks_by_store = (
        get_last_valid_lines(lines)
        .groupBy("store_name")
        .agg(tanks_in_file_order["tank"].alias("tanks"))
    )
    ranked, _ = run_concurrently(
        spark,
        lambda: with_natural_rank(tanks_by_store, "store_name", "store_rank"),
        lambda: outputs.quarantine("threshold_lines", get_rejected_lines(lines)),
    )
    return ranked.select("store_name", "store_rank", "tanks")


def warning_level_edit_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold_file: str | None = None
) -> DataFrame:
    """Apply the posted edits to the threshold file and publish the result as ``saved_thresholds``.

    Edits never add or remove a storage, and a storage without a valid edit keeps its level.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    lines = threshold_lines(tables, threshold_file or _get_saved_file_path(outputs))
    edits = parse_edits(tables["level_edits"].distinct())
    levels = get_last_valid_lines(lines).withColumn("old_level", F.col("warning_level"))
    merged, _, _ = run_concurrently(
        spark,
        lambda: checkpoint(apply_edits(levels, edits).orderBy("line_no")),
        lambda: outputs.quarantine("threshold_lines", get_rejected_lines(lines)),
        lambda: outputs.quarantine(
            "level_edits", get_rejected_edits(edits, filter_valid_rows(lines))
        ),
    )
    publish_threshold_file(merged, outputs, SAVED_FILE)
    return merged.select(
        *THRESHOLDS_SCHEMA.names[:-1], "old_level", "warning_level", "edit_id"
    )


def warning_level_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    threshold_file: str | None = None
) -> DataFrame:
    """Sync the threshold file with the master tables and publish it as ``saved_thresholds``.

    New storages are inserted with their agreed level, retired ones are deleted, and manual overrides
    are preserved. Returns the action taken for each storage.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    lines = threshold_lines(tables, threshold_file or _get_saved_file_path(outputs))
    file_levels = _get_file_levels(lines)
    agreed_levels = with_warning_level(
        get_visible_storages(tables), tables["product_levels"]
    ).select(*THRESHOLDS_SCHEMA.names)
    is_active = all_not_null("warning_level")
    action = (
        F.when(~is_active, "deleted")
        .when(all_not_null("file_level"), "kept")
        .otherwise("inserted")
    )
    level = F.when(is_active, F.coalesce("file_level", "warning_level"))
    merged = agreed_levels.join(file_levels, STORAGE_KEY, "full").withColumns(
        {"action": action, "warning_level": level}
    )
    synced, _ = run_concurrently(
        spark,
        lambda: checkpoint(merged.orderBy(*STORAGE_KEY)),
        lambda: outputs.quarantine("threshold_lines", get_rejected_lines(lines)),
    )
    publish_threshold_file(synced.where(is_active), outputs, SAVED_FILE)
    return synced.select(*STORAGE_KEY, "action", "warning_level")


def warning_level_drift(
    spark: SparkSession, data_dir: str, *, threshold_file: str | None = None
) -> DataFrame:
    """List the storages whose level in the threshold file differs from the agreed level.

    These are the manual overrides that rebuilding the file would overwrite.
    """
    tables = Tables(spark, data_dir)
    agreed_levels = with_warning_level(
        get_visible_storages(tables), tables["product_levels"]
    )
    return (
        agreed_levels.join(
            _get_file_levels(threshold_lines(tables, threshold_file)), STORAGE_KEY
        )
        .withColumnRenamed("warning_level", "agreed_level")
        .where(F.col("file_level") != F.col("agreed_level"))
        .select(
            *STORAGE_KEY,
            "store_name",
            "product_name",
            "file_level",
            "agreed_level",
            "level_source",
        )
    )


def warning_level_history(
    spark: SparkSession, data_dir: str, *, threshold_file: str | None = None
) -> DataFrame:
    """Build each storage's SCD Type 2 history: the file's level, then one version per edit that changed it."""
    tables = Tables(spark, data_dir)
    levels = checkpoint(
        get_last_valid_lines(threshold_lines(tables, threshold_file)).select(
            *STORAGE_KEY, "warning_level"
        )
    )
    edit_keys = with_edit_keys(levels.select(*STORAGE_KEY))
    edits = lookup(
        filter_valid_rows(parse_edits(tables["level_edits"].distinct())),
        edit_keys,
        EDIT_KEY,
    ).select(
        *STORAGE_KEY,
        slot_index("posted_at", MICROSECOND).alias("tick"),
        "edit_id",
        F.col("new_level").alias("warning_level"),
    )
    # Give the file's level a sentinel tick of -1 so that it sorts before every edit.
    level_events = edits.unionByName(
        levels.withColumn("tick", F.lit(-1)), allowMissingColumns=True
    )
    level_events = checkpoint(
        level_events.select(
            *STORAGE_KEY, "tick", F.struct("edit_id", "warning_level").alias("setting")
        )
    )
    versions = (
        Timeline.of_points(level_events, STORAGE_KEY, "tick", {"setting": F.max})
        .with_columns(
            edit_id=F.col("setting.edit_id"),
            warning_level=F.col("setting.warning_level"),
        )
        .runs(["warning_level"], edit_id=F.min_by("edit_id", "run_first"))
        .numbered("version")
    )

    def tick_to_timestamp(tick_col: str) -> Column:
        return F.when(F.col(tick_col) >= 0, slot_start(tick_col, MICROSECOND))

    return versions.rows.select(
        *STORAGE_KEY,
        "version",
        "warning_level",
        tick_to_timestamp("run_first").alias("valid_from"),
        tick_to_timestamp("run_next").alias("valid_to"),
        "edit_id",
    )
