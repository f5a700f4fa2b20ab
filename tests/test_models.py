"""Tests that the ML jobs report correct observed values and are accurate on held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from dipstick.fleet import STORAGE_KEY, TANK_KEY
from dipstick.models import facts_sql
from dipstick.models.anomalies import reading_anomaly_scores
from dipstick.models.charts import tank_chart_fit
from dipstick.models.demand import (
    hourly_usage_forecast,
    site_demand_clusters,
    warning_level_suggestion,
)
from dipstick.models.risk import low_stock_risk
from dipstick.session import stash
from tests.support import (
    assert_matches_sql,
    at,
    append_input_files,
    get_max_partition_rows,
    read_published,
    reading,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

FACTS = [
    (hourly_usage_forecast, "forecast", facts_sql.FORECAST_HOURS),
    (low_stock_risk, "risk", facts_sql.RISK_OUTCOMES),
    (warning_level_suggestion, "suggested_level", facts_sql.SUGGESTION_TESTS),
    (tank_chart_fit, "volume", facts_sql.CHART_INCHES),
]


@pytest.fixture(params=["sf0.001", "sf0.01"])
def any_fleet(request, data_root) -> str:
    return str(data_root / request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def forecast_error_ratio(forecasts: pd.DataFrame, data_dir: str) -> float:
    usage = run_sql(facts_sql.HOURLY_USAGE, data_dir).to_pandas()
    baseline_means = (
        usage[usage.hour_start < at("11 00:00")]
        .groupby(TANK_KEY)
        .used.mean()
        .rename("plain_mean")
    )
    joined = forecasts.dropna().join(baseline_means, on=TANK_KEY)
    return (joined.actual - joined.forecast).abs().sum() / (
        joined.actual - joined.plain_mean
    ).abs().sum()


def area_under_curve(risks: pd.DataFrame) -> float:
    positives = risks.ran_low.sum()
    negatives = (~risks.ran_low).sum()
    return (
        risks.risk.rank()[risks.ran_low].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def coverage_and_surplus(levels: pd.DataFrame, data_dir: str) -> tuple[float, float]:
    daily_usage = (
        run_sql(facts_sql.TEST_DAY_USAGE, data_dir)
        .to_pandas()
        .merge(levels, on=STORAGE_KEY)
    )
    return (
        daily_usage.used <= daily_usage.suggested_level
    ).mean(), daily_usage.suggested_level.sum() / daily_usage.used.sum()


def chart_fit_rate(charts: pd.DataFrame, data_dir: str) -> float:
    readings_by_tank = (
        run_sql(facts_sql.CHART_READINGS, data_dir).to_pandas().groupby(TANK_KEY)
    )
    within_tolerance = []
    for tank, chart in charts.sort_values("inch").groupby(TANK_KEY):
        assert chart.volume.is_monotonic_increasing
        tank_readings = readings_by_tank.get_group(tank)
        abs_errors = (
            np.interp(tank_readings.product_level, chart.inch, chart.volume)
            - tank_readings.contents
        ).abs()
        within_tolerance.append(
            (abs_errors <= 0.005 * tank_readings.contents.max()).mean() >= 0.95
        )
    return np.mean(within_tolerance)


def unexplained_variance_ratio(sites: pd.DataFrame, data_dir: str) -> float:
    """Check usage totals and centroid distances, and return the ratio of within-cluster to total variance."""
    usage = run_sql(facts_sql.HOURLY_USAGE, data_dir).to_pandas()
    usage_by_hour = usage.pivot_table(
        "used", "site_id", usage.hour_start.dt.hour, "sum", fill_value=0.0
    )
    totals = usage_by_hour.sum(axis=1).loc[lambda total: total > 0]
    profiles = usage_by_hour.loc[totals.index].div(totals, axis=0)
    sites = sites.set_index("site_id").sort_index()
    assert sites.total_usage.to_dict() == pytest.approx(totals.to_dict())
    distances = np.linalg.norm(
        profiles - profiles.groupby(sites.cluster).transform("mean"), axis=1
    )
    assert sites.distance.to_list() == pytest.approx(list(distances), abs=1e-9)
    return (distances**2).sum() / ((profiles - profiles.mean()) ** 2).sum().sum()


@pytest.mark.parametrize(
    ("job", "estimate", "sql"), FACTS, ids=[job.__name__ for job, *_ in FACTS]
)
def test_observed_values_match_sql_and_estimates_are_finite_on_edge_cases(
    spark, awkward_fleet, thin_slices, job, estimate, sql
):
    result_df = job(spark, awkward_fleet)
    assert_matches_sql(result_df.drop(estimate), sql, awkward_fleet)
    assert all(
        math.isfinite(value) for (value,) in collect_sorted_rows(result_df, estimate)
    )


@pytest.mark.parametrize(
    "job", [*(job for job, *_ in FACTS), site_demand_clusters, reading_anomaly_scores]
)
def test_empty_log_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_forecast_outperforms_mean_baseline(spark, any_fleet):
    forecasts = to_pandas(hourly_usage_forecast(spark, any_fleet))
    assert forecasts.forecast.min() >= 0
    assert forecast_error_ratio(forecasts, any_fleet) <= 0.8


def test_low_stock_risk_meets_auc_threshold(spark, any_fleet):
    risks = to_pandas(low_stock_risk(spark, any_fleet))
    assert risks.risk.between(0, 1).all()
    assert area_under_curve(risks) >= 0.9


def test_suggested_levels_cover_most_days_without_overstocking(spark, fleet):
    coverage, surplus = coverage_and_surplus(
        to_pandas(warning_level_suggestion(spark, fleet)), fleet
    )
    assert coverage >= 0.85
    assert surplus <= 1.7


def test_charts_fit_readings_within_tolerance(spark, any_fleet):
    assert (
        chart_fit_rate(to_pandas(tank_chart_fit(spark, any_fleet)), any_fleet) >= 0.95
    )


def test_chart_fit_is_robust_to_outliers(spark, tmp_path):
    linear_points = [(1, tenths / 10, tenths * 10.0) for tenths in range(200, 400, 2)]
    outliers = [(1, 12.0, 9000.0), (1, 30.1, 50.0), (1, 47.5, 10.0)]
    within_one_inch = [
        (2, 20 + hundredths / 100, 2000.0 + hundredths) for hundredths in range(20, 60)
    ]
    rows = [
        reading(
            "06 00:00",
            gallons,
            storage=tank,
            product_level=height,
            gross_water_volume=0.0,
        )
        for tank, height, gallons in linear_points + outliers + within_one_inch
    ]
    chart = collect_sorted_rows(
        tank_chart_fit(spark, append_input_files(tmp_path, log_inventory=rows)),
        "storage_id",
        "inch",
        "volume",
    )
    expected_inches = [*((1, inch) for inch in range(12, 49)), (2, 20), (2, 21)]
    assert chart == [
        (tank, inch, pytest.approx(100.0 * inch)) for tank, inch in expected_inches
    ]


def test_clusters_explain_variance_in_site_demand_profiles(spark, any_fleet, out_dir):
    sites = to_pandas(site_demand_clusters(spark, any_fleet, out_dir=out_dir))
    assert unexplained_variance_ratio(sites, any_fleet) <= 0.35
    profiles = to_pandas(read_published(spark, out_dir, "demand_profiles"))
    assert set(profiles.cluster) == set(sites.cluster) <= {0, 1, 2, 3}
    assert profiles.mean_profile.map(sum).to_list() == pytest.approx(
        [1] * len(profiles)
    )


def test_clusters_are_independent_of_row_order(spark, fleet, tmp_path):
    rows = run_sql(
        "FROM log_inventory ORDER BY hash(last_updated, site_id)", fleet
    ).to_pylist()
    for part in range(3):
        append_input_files(tmp_path, log_inventory=rows[part::3])
    clusters = [
        collect_sorted_rows(site_demand_clusters(spark, data_dir), "site_id", "cluster")
        for data_dir in (fleet, str(tmp_path))
    ]
    assert clusters[0] == clusters[1]


@pytest.mark.parametrize(
    ("job", "cutoff", "columns", "condition"),
    [
        (
            hourly_usage_forecast,
            "2025-03-11",
            [*TANK_KEY, "hour_start", "forecast"],
            "true",
        ),
        (
            warning_level_suggestion,
            "2025-03-10",
            [*STORAGE_KEY, "suggested_level"],
            "true",
        ),
        (
            low_stock_risk,
            "2025-03-11 06:00:00.000001",
            [*TANK_KEY, "as_of", "risk"],
            "hour(as_of) <= 6",
        ),
    ],
    ids=["forecast", "suggestion", "risk"],
)
def test_future_readings_do_not_leak_into_estimates(
    spark, fleet, tmp_path, job, cutoff, columns, condition
):
    halved_volume_sql = f"CASE WHEN last_updated >= '{cutoff}' AND gross_volume < 99999 THEN 0.5 ELSE 1 END * gross_volume"
    altered_rows = run_sql(
        f"SELECT * REPLACE ({halved_volume_sql} AS gross_volume) FROM log_inventory",
        fleet,
    ).to_pylist()
    altered_dir = append_input_files(tmp_path, log_inventory=altered_rows)
    estimates = [
        collect_sorted_rows(job(spark, data_dir).where(condition), *columns)
        for data_dir in (fleet, altered_dir)
    ]
    assert estimates[0] == estimates[1]


@pytest.mark.parametrize("runs_low", [True, False])
def test_risk_trains_on_five_positives_and_falls_back_to_smoothed_rate_with_none(
    spark, tmp_path, caplog, runs_low
):
    volumes = [1000.0 - 140 * (hour % 5) for hour in range(72)]
    volumes[5] = 100.0 if runs_low else volumes[5]
    rows = [
        reading(at("09 00:00") + timedelta(hours=hour), volume)
        for hour, volume in enumerate(volumes)
    ]
    risks = {
        risk
        for (risk,) in collect_sorted_rows(
            low_stock_risk(spark, append_input_files(tmp_path, log_inventory=rows)),
            "risk",
        )
    }
    assert ("smoothed rate" in caplog.text) != runs_low
    assert (
        len(risks) > 1 and max(risks) < 0.02
        if runs_low
        else list(risks) == [pytest.approx(1 / 38)]
    )


def test_large_fleet_risks_are_unchanged_with_bounded_task_size(
    spark, tmp_path, monkeypatch, request
):
    rows = [
        reading(
            at("09 00:00") + timedelta(hours=hour),
            1000.0 - 30 * ((hour + site) % 28),
            site=site,
        )
        for site in range(400)
        for hour in range(72)
    ]
    data_dir = append_input_files(tmp_path, log_inventory=rows)
    expected = collect_sorted_rows(low_stock_risk(spark, data_dir))
    rows_per_task = request.getfixturevalue("rows_per_task")
    max_partition_sizes = []
    monkeypatch.setattr(
        "dipstick.models.risk.stash",
        lambda df: max_partition_sizes.append(get_max_partition_rows(df)) or stash(df),
    )
    assert expected and collect_sorted_rows(low_stock_risk(spark, data_dir)) == expected
    assert max(max_partition_sizes) < 1.5 * rows_per_task


def test_flags_only_injected_thefts_leaks_and_probe_faults(spark, tmp_path):
    def make_poll_times(start: str, count: int) -> list:
        return [at(start) + n * timedelta(minutes=15) for n in range(count)]

    rng = random.Random(7)
    injected_losses = {
        1: {at("09 02:15"): 400.0},
        2: dict.fromkeys(make_poll_times("10 00:00", 16), 15.0),
        5: dict.fromkeys(make_poll_times("10 10:00", 24), 25.0),
    }
    rows = []
    for tank in range(1, 8):
        volume = 20_000.0
        for poll_time in make_poll_times("06 00:00", 6 * 96):
            is_stuck = tank == 6 and at("11 10:00") <= poll_time < at("11 14:00")
            volume -= rng.uniform(10, 30) * (6 <= poll_time.hour < 22 and not is_stuck)
            volume -= injected_losses.get(tank, {}).get(poll_time, 0)
            volume += 5000.0 * (poll_time == at("08 12:00"))
            reported_volume = volume - 900.0 * (
                tank == 3 and poll_time == at("07 10:45")
            )
            rows.append(
                reading(
                    poll_time,
                    (
                        99999.0
                        if tank == 7 and poll_time in make_poll_times("07 03:00", 4)
                        else reported_volume
                    ),
                    storage=tank,
                )
            )
    tank_alarm = {
        "alarm_id": 1,
        "site_id": 1,
        "code": 2001,
        "device": 3,
        "date_time": at("07 10:50"),
    }
    sensor_alarm = {
        "alarm_id": 2,
        "site_id": 1,
        "code": 3102,
        "device": 1,
        "date_time": at("09 02:20"),
    }
    alarm_codes = [("codes", 2001, "Low", 1, 1), ("codes", 3102, "Sensor", 1, 2)]
    data_dir = write_tables(
        tmp_path,
        log_inventory=rows,
        log_alarms=[tank_alarm, tank_alarm, sensor_alarm],
        const_alarm=alarm_codes,
    )
    anomalies_df = reading_anomaly_scores(spark, data_dir).where(
        "suspicion IS NOT NULL"
    )
    assert collect_sorted_rows(
        anomalies_df, "storage_id", "hour_start", "suspicion", "alarms"
    ) == [
        (1, at("09 02:00"), "theft", 0),
        *((2, at(f"10 0{hour}:00"), "leak", 0) for hour in range(4)),
        (3, at("07 10:00"), "probe", 1),
        *((5, at(f"10 1{hour}:00"), "leak", 0) for hour in range(6)),
        *((6, at(f"11 1{hour}:00"), "probe", 0) for hour in range(4)),
        (7, at("07 03:00"), "probe", 0),
    ]
