"""Scheduled refresh of all datasets that the UI reads."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from dipstick.fleet import DEFAULT_NOW, EXPIRY_MINUTES
from dipstick.plans.alarms import active_alarms_report
from dipstick.plans.dashboard import build_store_tiles
from dipstick.plans.inventory import MEASURES, get_latest_readings, publish_snapshot
from dipstick.plans.tank_setup import tank_setup_build
from dipstick.plans.thresholds import warning_level_file_build
from dipstick.session import run_concurrently, create_small_dataframe, stash
from dipstick.sinks.publication import Outputs
from dipstick.sources.delimited import SNAPSHOT_FILE
from dipstick.sources.schemas import BIGINT, INT, TEXT, columns
from dipstick.sources.tables import Tables

log = logging.getLogger(__name__)

INPUTS = [
    "log_inventory",
    "storage_master",
    "site_master",
    "product_levels",
    "log_alarms",
    "const_alarm",
    "setup_export",
    "limit_sheet",
]
STEPS = [
    "snapshot_publish",
    "warning_level_file_build",
    "tank_setup_build",
    "active_alarms_report",
    "inventory_dashboard",
]
RECORD = columns(step_no=INT, job=TEXT, row_count=BIGINT)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Refresh the snapshot, threshold file, setup table, alarm report and dashboard.

    A run is identified by ``now``. Each step records its completion under ``refresh_runs``, so a
    restarted run skips completed steps. Independent steps run concurrently, and the latest readings
    are computed only once. Returns the row count for each step.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    tables.check(*INPUTS)
    run_state = {
        job: outputs[f"refresh_runs/{now:%Y-%m-%dT%H-%M-%S.%f}/{job}"] for job in STEPS
    }

    def run_step(job: str, job_fn: Callable[[], DataFrame]) -> None:
        if "row_count" in run_state[job].notes:
            log.info("%s was finished before.", job)
        else:
            run_state[job].note(row_count=job_fn().count())
            log.info("%s wrote %d rows.", job, run_state[job].notes["row_count"])

    @cache
    def load_latest_readings() -> DataFrame:
        return stash(get_latest_readings(tables, *MEASURES))

    def refresh_snapshot() -> DataFrame:
        snapshot_dir = publish_snapshot(
            load_latest_readings(), tables, outputs["snapshot"]
        )
        run_state["snapshot_publish"].note(folder=snapshot_dir)
        return SNAPSHOT_FILE.read(spark, snapshot_dir)

    def refresh_thresholds() -> DataFrame:
        snapshot_dir = run_state["snapshot_publish"].notes["folder"]
        return warning_level_file_build(
            spark, data_dir, out_dir=outputs.root, snapshot_file=snapshot_dir
        )

    def refresh_dashboard() -> DataFrame:
        return outputs["dashboard"].replace(
            build_store_tiles(load_latest_readings(), tables, now, EXPIRY_MINUTES)
        )

    def run_inventory_steps() -> None:
        run_step("snapshot_publish", refresh_snapshot)
        run_concurrently(
            spark,
            partial(run_step, "warning_level_file_build", refresh_thresholds),
            partial(run_step, "inventory_dashboard", refresh_dashboard),
        )

    setup_job = partial(tank_setup_build, spark, data_dir, out_dir=outputs.root)
    alarms_job = partial(
        active_alarms_report, spark, data_dir, out_dir=outputs.root, today=now.date()
    )
    run_concurrently(
        spark,
        run_inventory_steps,
        partial(run_step, "tank_setup_build", setup_job),
        partial(run_step, "active_alarms_report", alarms_job),
    )
    rows = [
        (step_no, job, run_state[job].notes["row_count"])
        for step_no, job in enumerate(STEPS, start=1)
    ]
    return create_small_dataframe(spark, rows, RECORD)
