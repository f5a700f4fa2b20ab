"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dipstick.models import anomalies, charts, demand, risk
from dipstick.plans import (
    alarm_patterns,
    alarms,
    archive,
    audits,
    dashboard,
    documents,
    estimates,
    extract,
    intervals,
    inventory,
    limits,
    loading,
    manifolds,
    masters,
    polling,
    refresh,
    stock,
    tank_health,
    tank_setup,
    thresholds,
)
from dipstick.streaming import alarm_feeds
from dipstick.streaming import alarms as alarm_streams
from dipstick.streaming import inventory as inventory_streams
from dipstick.streaming import readings as reading_streams
from dipstick.streaming import thresholds as threshold_streams

Job = Callable[..., DataFrame]

_MODULES = [
    dashboard,
    inventory,
    masters,
    alarms,
    alarm_patterns,
    thresholds,
    tank_setup,
    manifolds,
    documents,
    intervals,
    stock,
    tank_health,
    limits,
    polling,
    audits,
    estimates,
    extract,
    loading,
    archive,
    refresh,
    demand,
    risk,
    charts,
    anomalies,
    inventory_streams,
    reading_streams,
    alarm_feeds,
    alarm_streams,
    threshold_streams,
]


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    functions = [
        function for function in vars(module).values() if inspect.isfunction(function)
    ]
    return {
        function.__name__: function
        for function in functions
        if function.__module__ == module.__name__
        and not function.__name__.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}

# Batch jobs that return exactly the data they have already published.
RETURNS_OWN_OUTPUT = {
    alarms.active_alarms_report,
    dashboard.dashboard_history_backfill,
    dashboard.inventory_dashboard,
    documents.snapshot_documents_publish,
    inventory.snapshot_publish,
    limits.limit_status_export,
    loading.current_inventory_upsert,
    tank_setup.tank_setup_build,
    thresholds.warning_level_file_build,
}
