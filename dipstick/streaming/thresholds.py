"""Streaming job that applies edits from the threshold form."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dipstick.fleet import STORAGE_KEY
from dipstick.plans.thresholds import apply_edits, get_rejected_edits, threshold_lines
from dipstick.session import run_concurrently
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Outputs
from dipstick.sources.schemas import BIGINT, INT, STORAGE_IDS, TEXT, TIME, columns
from dipstick.sources.tables import Tables
from dipstick.sources.thresholds import get_last_valid_lines, parse_edits
from dipstick.streaming.runner import create_foreach_batch_writer, run_streams

LIVE_THRESHOLDS = columns(
    **STORAGE_IDS, warning_level=INT, posted_at=TIME, edit_id=BIGINT
)
REJECTED_EDITS = columns(
    edit_id=BIGINT, posted_at=TIME, field_name=TEXT, field_value=TEXT, reason=TEXT
)


def stream_level_edits(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    every: timedelta | None = None,
    threshold_file: str | None = None,
) -> DataFrame:
    """Merge form edits into ``live_thresholds``, which is initialized from the threshold file.

    The table records which edit set each level, so an out-of-order edit never overwrites a newer one.
    Edits that are invalid or match no storage are quarantined.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    table = outputs["live_thresholds"]
    if not table.version:
        table.replace(
            get_last_valid_lines(threshold_lines(tables, threshold_file)).select(
                *STORAGE_KEY, "warning_level"
            )
        )
    quarantine = DailyLog(
        spark, outputs.path("quarantine/posted_edits"), REJECTED_EDITS, "posted_at"
    )

    def process_batch(batch_df: DataFrame) -> None:
        edits = parse_edits(batch_df.distinct())
        levels = table.read(LIVE_THRESHOLDS)
        run_concurrently(
            spark,
            lambda: table.replace(apply_edits(levels, edits)),
            lambda: quarantine.append_missing(get_rejected_edits(edits, levels)),
        )

    run_streams(
        outputs,
        {
            "live_thresholds": create_foreach_batch_writer(
                tables.stream("level_edits"), process_batch
            )
        },
        every,
    )
    return table.read(LIVE_THRESHOLDS)
