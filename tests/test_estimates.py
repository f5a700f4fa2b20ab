"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import pytest

from dipstick.plans import estimates_sql
from dipstick.plans.estimates import (
    approx_chatty_storages,
    approx_fill_quantiles,
    approx_reporting_storages,
    estimate_reporting_storages,
)
from tests.support import read_published, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def wide_fleet(spark, tmp_path_factory) -> str:
    """Write a fleet whose storage cardinality far exceeds sketch capacity.

    Sites 1, 2 and 3 account for 1%, 0.4% and 30% of the rows, respectively.
    """
    folder = tmp_path_factory.mktemp("wide")
    spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 250 = 1 THEN 2 WHEN id % 10 > 6 THEN 3 ELSE id + 9 END AS site_id",
        "1L AS storage_id",
        "100 AS storage_type_id",
        "TIMESTAMP_NTZ '2025-03-08 20:00:00' + INTERVAL '0.1' SECOND * id AS last_updated",
    ).write.parquet(str(folder / "log_inventory.parquet"))
    return write_tables(folder)


@pytest.fixture(params=["fleet", "awkward_fleet", "wide_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("data_dir", ["fleet", "awkward_fleet"], indirect=True)
def test_fill_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = collect_sorted_rows(run_sql(estimates_sql.SORTED_FILLS, data_dir))
    estimated = collect_sorted_rows(approx_fill_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (group, day, len(fills)) for group, day, fills in exact
    ]
    for (*_, fills), (_, _, count, *quantiles) in zip(exact, estimated):
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count + 1)
            assert (
                fills[max(min_rank, 1) - 1]
                <= quantile
                <= fills[min(max_rank, count) - 1]
            )


def test_storage_counts_from_job_and_published_sketches_are_within_five_percent(
    spark, data_dir, out_dir
):
    exact = collect_sorted_rows(
        run_sql(estimates_sql.EXACT_REPORTING_STORAGES, data_dir)
    )
    result_df = approx_reporting_storages(spark, data_dir, out_dir=out_dir)
    for estimated in (
        collect_sorted_rows(result_df),
        collect_sorted_rows(
            estimate_reporting_storages(
                read_published(spark, out_dir, "hourly_storage_sketches")
            )
        ),
    ):
        assert [row[:3] for row in estimated] == [row[:3] for row in exact]
        assert [row[3] for row in estimated] == pytest.approx(
            [row[3] for row in exact], rel=0.05, abs=2
        )


def test_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    exact = collect_sorted_rows(run_sql(estimates_sql.EXACT_CHATTY_STORAGES, data_dir))
    assert exact
    assert collect_sorted_rows(approx_chatty_storages(spark, data_dir)) == exact


@pytest.mark.parametrize(
    "job", [approx_fill_quantiles, approx_reporting_storages, approx_chatty_storages]
)
def test_empty_log_yields_no_estimates(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()
