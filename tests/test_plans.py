"""Physical plan checks for log scans and sorts in the expensive jobs."""

import re

import pytest

from dipstick.jobs import JOBS
from dipstick.plans import tank_setup
from dipstick.session import settings
from tests.support import get_physical_plan


def get_log_scan_filters(spark, df) -> list[str]:
    """Return the pushed-down filters for each scan of the inventory log."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return re.findall(
            r"log_inventory\.parquet\]\nPushedFilters: (.*)", get_physical_plan(df)
        )


@pytest.mark.parametrize(
    "job", ["delivery_detection", "alarm_reading_context", "limit_breach_daily"]
)
def test_only_hot_key_is_rescanned(spark, fleet, monkeypatch, job):
    monkeypatch.setattr("dipstick.operators.slicing.FEWEST_ROWS_PER_SLICE", 2000)
    scans = get_log_scan_filters(spark, JOBS[job](spark, fleet))
    assert len(scans) > 1
    assert len([scan for scan in scans if "EqualTo(site_id,1)" not in scan]) == 1


def test_vendor_values_are_resolved_without_scanning_log(spark, fleet, monkeypatch):
    stashed_plans = []
    original_stash = tank_setup.stash
    monkeypatch.setattr(
        tank_setup,
        "stash",
        lambda df: stashed_plans.append(get_physical_plan(df)) or original_stash(df),
    )
    assert len(get_log_scan_filters(spark, JOBS["net_volume_check"](spark, fleet))) == 1
    assert stashed_plans and not any("log_inventory" in plan for plan in stashed_plans)


@pytest.mark.parametrize("job", ["document_pick_by_title", "current_limit_status"])
def test_plan_has_no_sort_aggregate(spark, fleet, job):
    assert "SortAggregate" not in get_physical_plan(JOBS[job](spark, fleet))
