"""Boundary tests for reports, with one hand-computed case per report."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from dipstick.jobs import JOBS
from tests.support import (
    at,
    make_export_line,
    reading,
    collect_sorted_rows,
    write_tables,
)


class Case(NamedTuple):
    columns: str
    expected: list[tuple]
    tables: dict[str, list]


def make_case(columns: str, *expected: tuple, **tables: list) -> Case:
    return Case(columns, list(expected), tables)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_alarm(
    alarm_id: int, raised_at: str, last_seen_at: str, site=1, code=2001, active=0
) -> tuple:
    return alarm_id, site, code, at(raised_at), 1, "UST", active, 1, at(last_seen_at)


def report(time: str, low_limit: float | None = None, **extra_columns) -> dict:
    return {
        "site_id": 1,
        "tank_id": 1,
        "last_updated": at(time),
        "low_product_volume_limit": low_limit,
        **extra_columns,
    }


def make_setup_row(
    tank: int, low_limit=" ", delivery=" ", coefficient=" ", partner="None"
) -> tuple:
    return (
        tank,
        7,
        tank,
        make_export_line("", "", "", "", low_limit, "", delivery, coefficient, partner),
    )


def snapshot(doc_id: int, **volumes: str) -> tuple:
    rows = [
        f"<span>1|{tank[-1]}|100|{volume}|None|None|None|T|P|Mart</span>"
        for tank, volume in volumes.items()
    ]
    return doc_id, "Tank Snapshot 1", at("05 10:00"), "".join(rows)


NOON = "12 12:00"
MART = [(1, "Mart", 7, 1)]
REGULAR_700 = [("Mart", "Regular", 700, True)]
ALARM_CODES = [("codes", 2001, "Low", 1, 1), ("codes", 7112, "Call", 1, 1)]
ALARM_CODES += [("categories", 1), ("devices", 1), ("statuses", 1)]

CASES = {
    "tank_low_status": make_case(
        "storage_id gross_volume warning_level level_source tank_low",
        (1, 700, 700, "product", True),
        (2, 701, 700, "product", False),
        (3, 1, 0, "override", False),
        (4, 0, 0, "default", True),
        (5, None, 700, "product", True),
        site_master=MART,
        product_levels=REGULAR_700,
        storage_master=[
            (1, 1, 101, "Manifold", "REGULAR"),
            (1, 2, 100, None, " regular "),
            (1, 3, 100, "Tank 12", "Regular"),
            (1, 4, 100, "Tank 4", "Diesel"),
            (1, 5, 100, "Tank 5", "Regular"),
        ],
        log_inventory=[
            reading(NOON, 700.9, kind=101),
            *(
                reading(NOON, volume, storage=tank)
                for tank, volume in [(2, 701.0), (3, 1.0), (4, -0.5), (5, None)]
            ),
        ],
    ),
    "latest_inventory": make_case(
        "site_id gross_volume store_name",
        (None, None, "Unread"),
        (1, 2.0, "Mart"),
        (1, 3.0, "Mart"),
        site_master=[*MART, (2, "Unread")],
        storage_master=[(1, 1, 100), (1, 2, 100), (2, 1, 100)],
        log_inventory=[
            reading("11 12:00", 1.0),
            reading(NOON, 2.0),
            reading(NOON, 3.0),
        ],
    ),
    "latest_inventory_keep_unread": make_case(
        "site_id storage_id gross_volume state",
        (1, 1, 2.0, "read"),
        (1, 2, None, "unread"),
        (2, None, None, "no_storage"),
        site_master=[*MART, (2, "Only a total")],
        storage_master=[(1, 1, 100), (1, 2, 100), (2, 1, 102)],
        log_inventory=[
            reading(NOON, 2.0),
            reading(None, 3.0, storage=2),
            reading(NOON, 4.0, storage=9),
        ],
    ),
    "product_level_bands": make_case(
        "storage_id need optimum band",
        (1, 400.0, 601.0, "red"),
        (2, 400.0, 601.0, "yellow"),
        (3, 0.5, 1.75, "green"),
        (4, 0.0, 1.0, None),
        site_master=MART,
        setup_export=[
            make_setup_row(1, "100", "400"),
            make_setup_row(2, "400", "0.49"),
            make_setup_row(3, "400", "0.5"),
        ],
        log_inventory=[
            reading(NOON, volume, storage=tank, gross_water_volume=water_volume)
            for tank, volume, water_volume in [
                (1, 490.0, 10.0),
                (2, 600.0, 0.0),
                (3, 1.0, 0.0),
                (4, 1.0, None),
            ]
        ],
    ),
    "water_level_bands": make_case(
        "storage_id water_level_limit meter_max band",
        (1, 10.0, 11.0, "green"),
        (2, 10.0, 11.0, "yellow"),
        (3, 0.0, 1.0, "red"),
        (4, 3.0, 4.0, None),
        site_master=MART,
        limit_sheet=list(
            enumerate(["7 A 1 1 10", "7 A 1 1 10", "note", "7 A 1 1 -", "7 A 1 1 n/a"])
        ),
        log_inventory=[
            reading(NOON, 1.0, storage=tank, water_level=level)
            for tank, level in enumerate([8.0, 9.0, 0.1, None], 1)
        ],
    ),
    "limit_sheet_check": make_case(
        "storage_id verdict product_matches",
        (1, "ok", True),
        (2, "differs", False),
        (3, "missing", False),
        site_master=MART,
        storage_master=[(1, tank, 100, "T", "OFF ROAD") for tank in (1, 2, 3)],
        setup_export=[
            make_setup_row(1, "1,000", " "),
            make_setup_row(2, "1000", "5"),
            make_setup_row(3, "1", "1"),
        ],
        limit_sheet=[(1, "7 Off_road 1 1001 2"), (2, "7 Diesel 5 1001.1 2")],
    ),
    "setup_export_parse": make_case(
        "line_no valid capacity diameter partner_tank",
        (1, True, 12345.5, None, 3),
        (2, False, None, None, None),
        (3, False, None, None, None),
        setup_export=[
            (1, 7, 1, make_export_line("12,345.50", "1e3", *" " * 6, "03")),
            (2, 7, 1, make_export_line("1") + "\t"),
            (3,),
        ],
    ),
    "net_volume_check": make_case(
        "storage_id readings off_readings max_error",
        (1, 2, 1, 1.5),
        site_master=MART,
        setup_export=[make_setup_row(1, coefficient="0.125"), make_setup_row(2)],
        log_inventory=[
            reading(None, volume, storage=tank, net_volume=net, temperature=62.0)
            for tank, volume, net in [
                (1, 100.0, 76.0),
                (1, 100.0, 73.5),
                (1, 99999.0, 1.0),
                (2, 100.0, 1.0),
            ]
        ],
    ),
    "manifold_groups": make_case(
        "tank_no first_tank group_size",
        *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        setup_export=[
            make_setup_row(1),
            *(
                make_setup_row(tank, partner=partner)
                for tank, partner in zip((2, 3, 4, 5), "3149")
            ),
        ],
    ),
    "manifold_balance_check": make_case(
        "site_id members compared incomplete off_balance",
        (1, 2, 2, 1, 1),
        site_master=[(site, "Mart", 7) for site in range(1, 20)],
        setup_export=[make_setup_row(1, partner="2"), make_setup_row(2)],
        log_inventory=[
            *(reading(f"12 0{hour}:00", 1000.0, kind=101) for hour in (1, 2, 3)),
            *(reading(f"12 0{hour}:00", 500.0) for hour in (1, 2, 3)),
            *(
                reading(f"12 0{hour}:00", volume, storage=2)
                for hour, volume in [(1, 510.0), (2, 510.5), (3, 0.0)]
            ),
        ],
    ),
    "site_alarm_summary": make_case(
        "site_id alarms has_alarms first_raised",
        (1, 1, True, at("10 08:00")),
        (2, 0, False, None),
        site_master=[*MART, (2, "Mart")],
        const_alarm=ALARM_CODES,
        log_alarms=[
            *[make_alarm(1, "10 08:00", "12 00:00", active=1)] * 2,
            make_alarm(2, "09 08:00", "11 23:59:59.999999", active=1),
            make_alarm(3, NOON, NOON, site=2, code=7112, active=1),
            make_alarm(4, NOON, NOON, site=2, code=5, active=1),
            make_alarm(5, NOON, NOON, site=2),
        ],
    ),
    "alarm_duration_stats": make_case(
        "group_id alarms active cleared median_seconds p95_seconds",
        (None, 1, 1, 0, None, None),
        (1, 3, 0, 2, 1, 60),
        site_master=MART,
        log_alarms=[
            *[make_alarm(1, NOON, "12 12:00:01.999")] * 2,
            make_alarm(2, NOON, "12 12:01"),
            make_alarm(3, NOON, "12 11:59"),
            make_alarm(4, NOON, NOON, site=9, active=1),
        ],
    ),
    "top_alarm_sites": make_case(
        "site_id site_rank share",
        *[(1, 1, 0.3), (2, 2, 0.2), (3, 2, 0.2), (4, 2, 0.2)],
        site_master=[(site, "Mart") for site in range(1, 6)],
        log_alarms=[
            make_alarm(alarm_id, NOON, NOON, site=int(site))
            for alarm_id, site in enumerate("1112233445")
        ],
    ),
    "unalarmed_limit_states": make_case(
        "reported_at expected_code",
        (at("12 09:59"), 2001),
        (at("12 11:00"), 2003),
        (at("12 11:01"), 2001),
        log_alarms=[make_alarm(1, "12 10:00", "12 11:00")],
        log_limit_status=[
            *(
                report(time, lpvl_status=1)
                for time in ("12 09:59", "12 10:00", "12 11:01")
            ),
            report("12 11:00", lpvl_status=1, hwll_status=1),
        ],
    ),
    "current_limit_status": make_case(
        "limit_name limit_value status",
        *((name, None, None) for name in ("hhpll", "hpll", "hwll", "llpvl")),
        ("lpvl", 5.0, 1),
        log_limit_status=[
            report("11 12:00", 9.0, high_water_level_limit=2.0),
            report(NOON, 5.0, lpvl_status=0),
            report(NOON, None, lpvl_status=1),
        ],
    ),
    "limit_change_history": make_case(
        "version valid_to reports low_product_volume_limit",
        (1, at("12 03:00"), 2, 5.0),
        (2, at("12 04:00"), 1, None),
        (3, None, 1, 5.0),
        log_limit_status=[
            report(f"12 0{hour}:00", low_limit)
            for hour, low_limit in [(1, 5.0), (2, 5.0), (2, 4.0), (3, None), (4, 5.0)]
        ],
    ),
    "limit_breach_daily": make_case(
        "readings without_limits low water",
        (5, 1, 2, 1),
        log_limit_status=[
            report(NOON, 100.0, high_water_level_limit=2.0),
            report("12 13:00"),
        ],
        log_inventory=[
            reading("12 11:59", 1.0),
            *[reading(NOON, 100.0)] * 2,
            reading("12 12:30", 100.5, water_level=2.0),
            reading("12 13:00", 1.0),
        ],
    ),
    "document_pick_by_title": make_case(
        "title documents doc_id row_count first_rows",
        ("A", 2, 2, 0, []),
        ("a", 1, 3, 6, ["", "1", "2", "3", "4"]),
        published_docs=[
            (1, "A", at(NOON), "<span>x</span>"),
            (2, "A", at("05 12:00"), None),
            (
                3,
                "a",
                at(NOON),
                "<span>cut\n</span><span></span>"
                + "".join(f"<span>{n}</span>" for n in "12345"),
            ),
            (4, None, at(NOON), "<span>x</span>"),
        ],
    ),
    "snapshot_changes": make_case(
        "doc_id storage_id change old_volume new_volume",
        (5, 2, "changed", 2.0, None),
        (5, 3, "removed", 3.0, None),
        (5, 4, "added", None, 4.0),
        published_docs=[
            snapshot(1, tank1="1", tank2="2", tank3="3"),
            snapshot(5, tank1="1.00", tank2="None", tank4="4"),
        ],
    ),
    "warning_level_history": make_case(
        "version warning_level valid_from valid_to edit_id",
        (1, 5, None, at("12 02:00"), None),
        (2, 7, at("12 02:00"), at("12 04:00"), 3),
        (3, 5, at("12 04:00"), None, 5),
        level_file=[(1, "Mart|1|1|100|T|P|4"), (2, "Mart|1|1|100|T|P|5")],
        level_edits=[
            (edit_id, at(f"12 0{hour}:00"), "id_01_1", value)
            for edit_id, (hour, value) in enumerate(
                [(1, "5"), (2, "6"), (2, " 7 "), (3, "-1"), (4, "5")], 1
            )
        ],
    ),
    "warning_level_drift": make_case(
        "storage_id file_level agreed_level level_source",
        (1, 700, 0, "override"),
        site_master=MART,
        product_levels=REGULAR_700,
        storage_master=[
            (1, 1, 100, "Tank 1", "Regular"),
            (1, 3, 100, "Tank 3", "Regular"),
        ],
        level_file=[(tank, f"Mart|1|{tank}|100|T|P|700") for tank in (1, 3, 9)],
    ),
    "warning_level_coverage_audit": make_case(
        "store_name product_name finding storages",
        ("Mart", "Diesel", "no_level", 2),
        ("Mart", "diesel", "unused_level", 0),
        ("mart", "Regular", "unknown_store", 1),
        site_master=[*MART, (2, "mart")],
        product_levels=[*REGULAR_700, ("Mart", "diesel", 5, False)],
        storage_master=[
            (site, tank, 100, "T", product)
            for tank, (site, product) in enumerate(
                [(1, "REGULAR"), (1, "diesel"), (1, "DIESEL"), (2, "Regular")]
            )
        ],
    ),
    "tidy_tank_names": make_case(
        "storage_id tank_name label",
        (1, "E-85 Flex", "E-85 Flex (Off-road)"),
        (2, None, " (Diesel HD we)"),
        (3, "", " ()"),
        storage_master=[
            (1, 1, 100, " E-85\tFLEX ", "OFF-ROAD"),
            (1, 2, 102, None, "diesel HD we"),
            (1, 3, 100, " "),
        ],
    ),
    "store_tile_layout": make_case(
        "store_rank store_name sites tile_row tile_column",
        *[
            (1, None, 1, 0, 0),
            (2, "A 3", 2, 0, 1),
            (3, "A 07", 1, 0, 2),
            (4, "A 7", 1, 0, 3),
            (5, "A 10", 1, 1, 0),
        ],
        site_master=list(enumerate(["A 10", "A 7", "A 07", "A 3", "A 3", None])),
    ),
    "product_stock_rollup": make_case(
        "scope group_id product_name tanks gross_volume",
        ("fleet", None, None, 2, 5.0),
        ("group", 1, None, 2, 5.0),
        ("group_product", 1, "Regular", 2, 5.0),
        ("product", None, "Regular", 2, 5.0),
        site_master=MART,
        storage_master=[
            (1, 1, 100, "T", "REGULAR"),
            (1, 2, 100, "T", "regular"),
            (1, 1, 101, "M", "Regular"),
        ],
        log_inventory=[
            reading(NOON, 4.0),
            reading(NOON, 5.0),
            reading(NOON, 99999.0, 1, 2),
            reading(NOON, 9.0, kind=101),
        ],
    ),
    "distinct_readings_last_seen": make_case(
        "gross_volume last_seen",
        *[(None, None), (1.0, at(NOON)), (1.01, at("12 11:00"))],
        log_inventory=[
            reading("12 10:00", 1.0),
            reading("12 11:00", 1.01),
            reading(NOON, 1.0),
            reading(None, None),
        ],
    ),
    "site_interval_readings": make_case(
        "last_updated interval_name",
        *[
            (at("12 11:45"), "previous"),
            (at(NOON), "current"),
            (at("12 12:29:59.999999"), "next"),
        ],
        log_inventory=[
            *(
                reading(f"12 {time}", 1.0)
                for time in (
                    "11:44:59.999999",
                    "11:45",
                    "12:00",
                    "12:29:59.999999",
                    "12:30",
                )
            ),
            reading(NOON, 1.0, site=2),
        ],
    ),
    "interval_rollup": make_case(
        "interval_start readings min_volume closing_volume",
        (at(NOON), 3, 2.0, 2.0),
        (at("12 12:15"), 1, None, None),
        log_inventory=[
            reading(NOON, 9.0),
            *(reading("12 12:14:59.999", volume) for volume in (2.0, None)),
            reading("12 12:15", None),
        ],
    ),
    "interval_grid_fill": make_case(
        "interval_start gross_volume intervals_back",
        *[
            (at(NOON), 8.0, 0),
            (at("12 12:15"), 8.0, 1),
            (at("12 12:30"), 8.0, 2),
            (at("12 12:45"), 5.0, 0),
        ],
        log_inventory=[
            reading(f"12 12:{minute:02}", volume)
            for minute, volume in [(0, 9.0), (14, 8.0), (20, 0.0), (45, 5.0)]
        ],
    ),
    "daily_closing_inventory": make_case(
        "stock_date closing_volume carried",
        *[
            (march_date(10), 8.0, False),
            (march_date(11), 8.0, True),
            (march_date(12), 5.0, False),
        ],
        log_inventory=[
            reading("10 23:59", 8.0),
            reading("11 00:00", -1.0),
            reading("12 14:10", 5.0),
            reading("12 14:11", 4.0),
        ],
    ),
    "reorder_list": make_case(
        "storage_id hourly_usage hours_left",
        (3, 10.0, 24.0),
        (5, 1.0, 0.0),
        site_master=MART,
        product_levels=REGULAR_700,
        storage_master=[(1, tank, 100, "T", "Regular") for tank in (3, 4, 5, 6)],
        log_inventory=[
            reading(time, volume, storage=tank)
            for tank, *volumes in [
                (3, 960.0, 940.0),
                (4, 961.0, 941.0),
                (5, 5.0, 3.0),
                (6, 3.0, 5.0),
            ]
            for time, volume in zip(("12 10:00", NOON), volumes)
        ],
    ),
    "runout_lost_sales": make_case(
        "start_time end_time expected_volume sold_volume lost_volume",
        (at("11 10:00"), at("11 11:33"), 50.0, 10.0, 40.0),
        (at(NOON), at(NOON), 0.0, 0.0, 0.0),
        log_inventory=[
            *[reading("10 10:00", 900.0), reading("10 10:30", 850.0)],
            *[
                reading("11 10:00", 250.0),
                reading("11 10:30", 240.0),
                reading("11 11:33", 100.0),
            ],
            *[reading("12 11:45", 250.5), reading(NOON, 200.0)],
        ],
    ),
    "overnight_leak_screen": make_case(
        "storage_id quiet_nights loss_rate",
        (1, 2, pytest.approx(1.0)),
        log_inventory=[
            reading(
                at(f"0{day} 00:00") + n * timedelta(minutes=30),
                900.0 - n * loss_per_poll,
                storage=tank,
            )
            for tank, poll_count, loss_per_poll in [
                (1, 8, 0.5),
                (2, 7, 0.5),
                (3, 9, 3.125),
                (4, 8, 0.05),
            ]
            for day in (7, 8)
            for n in range(poll_count)
        ],
    ),
    "stuck_gauge_runs": make_case(
        "start_time end_time readings",
        (at("10 00:00"), at("10 12:00"), 2),
        log_inventory=[
            *[
                reading("10 00:00", 5.0),
                reading("10 06:00", 99999.0),
                reading("10 12:00", 5.0),
            ],
            *[
                reading("10 13:00", 5.1),
                reading("11 00:00", 5.0),
                reading("11 11:59:59", 5.0),
            ],
        ],
    ),
    "gauge_clock_drift": make_case(
        "site_id polls min_lag median_lag drifting",
        (1, 3, -1, 1020, False),
        (2, 1, -1021, -1021, True),
        log_inventory=[
            *(
                reading(NOON, 1.0, date_time=at(gauge_time))
                for gauge_time in ("12 12:00:00.5", "12 11:43", "12 11:43", "12 10:00")
            ),
            reading(NOON, 1.0, site=2, date_time=at("12 12:17:01")),
        ],
    ),
    "site_poll_availability": make_case(
        "site_id poll_date intervals intervals_heard",
        *[
            (1, march_date(10), 96, 2),
            (1, march_date(12), 57, 1),
            (2, march_date(10), 96, 0),
            (2, march_date(12), 57, 0),
        ],
        site_master=[*MART, (2, "Silent")],
        log_inventory=[
            reading(time, None)
            for time in ("10 00:00", "10 00:14:59", "10 00:15", "12 14:10", "12 14:16")
        ],
    ),
    "reading_quality_profile": make_case(
        "site_id row_count repeats missing_key missing_time future missing_volume fault_volume conflicts",
        (None, 1, 0, 1, 1, 0, 1, 0, 0),
        (1, 5, 1, 0, 0, 2, 1, 2, 1),
        log_inventory=[
            reading(None, None, site=None),
            *(reading("12 14:10", volume) for volume in (5.0, 5.0, 0.0)),
            *(reading("12 14:11", volume) for volume in (99999.0, None)),
        ],
    ),
    "orphan_key_audit": make_case(
        "finding site_id storage_id row_count",
        ("alarm_without_code", 9, None, 1),
        ("alarm_without_site", 9, None, 1),
        ("reading_without_storage", 1, 1, 2),
        ("site_without_storage", 1, None, 1),
        ("storage_without_reading", 2, 1, 1),
        ("storage_without_site", 2, 1, 1),
        site_master=MART,
        storage_master=[(2, 1, 100)],
        log_inventory=[
            *[reading(NOON, 1.0)] * 2,
            reading(None, 1.0, site=2),
            reading(NOON, 1.0, storage=None),
        ],
        log_alarms=[make_alarm(1, NOON, NOON, site=9, code=None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request) -> dict:
    """Run the selected cases concurrently and map each job to a future of its result rows."""

    def run_case(job: str, folder) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job](spark, write_tables(folder, **CASES[job].tables)),
            *CASES[job].columns.split(),
        )

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_case, job, tmp_path_factory.mktemp(job))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_boundary_case_returns_expected_rows(results, job):
    assert results[job].result() == CASES[job].expected
