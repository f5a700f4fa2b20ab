"""Tests for batch job outputs: published files, row order, quarantined records and reruns."""

import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dipstick.fleet import STORAGE_KEY
from dipstick.plans import loading, refresh
from dipstick.plans.alarms import active_alarms_report
from dipstick.plans.audits import data_dictionary
from dipstick.plans.dashboard import (
    capacity_dashboard,
    dashboard_history_backfill,
    inventory_dashboard,
)
from dipstick.plans.documents import (
    document_dashboard,
    document_rows_extract,
    snapshot_documents_publish,
)
from dipstick.plans.intervals import interval_inventory, readings_of_day
from dipstick.plans.inventory import snapshot_publish
from dipstick.plans.inventory_sql import SNAPSHOT_PUBLISH
from dipstick.plans.limits import limit_status_export
from dipstick.plans.loading import current_inventory_upsert, inventory_log_ingest
from dipstick.plans.refresh import scheduled_refresh
from dipstick.plans.tank_setup import (
    inventory_with_setup_levels,
    limit_sheet_parse,
    tank_setup_build,
)
from dipstick.plans.thresholds import (
    warning_level_edit_merge,
    warning_level_editor,
    warning_level_file_build,
    warning_level_sync,
)
from dipstick.sinks.publication import Publication
from dipstick.sources.schemas import SNAPSHOT_SCHEMA
from dipstick.sources.tables import SchemaError
from tests.support import (
    assert_matches_sql,
    at,
    make_export_line,
    failing,
    append_input_files,
    get_physical_plan,
    read_published,
    list_published_files,
    read_published_lines,
    reading,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def three_stores(tmp_path_factory) -> str:
    """Write three synthetic stores: one with a tank and its manifold, one with a single tank, and one with none."""
    snapshot_row = "<span>1|1|100|650.5|1.0|0.0|2025-03-12 14:00:00| TANK  1|REGULAR|Mart 10</span>"
    return write_tables(
        tmp_path_factory.mktemp("three_stores"),
        site_master=[(1, "Mart 10", 10), (2, "Mart 3", 3), (3, "Mart 7", 7)],
        storage_master=[
            (1, 1, 100, "TANK 1", "REGULAR"),
            (1, 1, 101, "A|B", "REGULAR"),
            (2, 1, 100, "TANK 1", None),
        ],
        product_levels=[("Mart 10", "Regular", 700, True)],
        log_inventory=[
            reading("11 09:00", 900.0),
            reading("12 14:00", 650.5),
            reading("12 14:00", 700.9, kind=101),
            reading("12 13:50:00.25", None, site=2),
        ],
        const_alarm=[
            ("codes", 1, "Low", 1, 1),
            ("categories", 1),
            ("devices", 1),
            ("statuses", 1),
        ],
        log_alarms=[
            (site, site, 1, at("12 08:00"), 1, "UST", 1, 1, at("12 14:00"))
            for site in (1, 2, 3)
        ],
        level_file=[
            (1, "Mart 10|1|1|100|Tank 1|Regular|111"),
            (2, "# note"),
            (3, "Old 9|9|1|100|Tank 1|Regular|5"),
        ],
        level_edits=[
            (1, at("12 09:00"), "id_1_1", " 222"),
            (2, at("12 10:00"), "id_1_1", "lots"),
            (3, at("12 10:00"), "id_1_1_101", "333"),
            (4, at("12 10:00"), "save", "1"),
        ],
        setup_export=[
            (
                1,
                10,
                1,
                make_export_line("8,000.00", "96", "7900", "7500", "400", "7100", " "),
            ),
            (2, 10, 5, make_export_line(*["1"] * 7)),
            (3, 3, 1, "cut"),
        ],
        limit_sheet=[
            (1, "Store fuel refill low water"),
            (2, " "),
            (3, "10 Regular 395 400 1.5"),
            (4, "10 E85 1 1 -"),
        ],
        published_docs=[
            (
                1,
                "Tank Snapshot 1",
                at("12 14:10"),
                f"{snapshot_row}<span>x</span><span>{'None|' * 9}Mart 7</span>",
            )
        ],
    )


def read_column_in_file_order(spark, out_dir: str, name: str, column: str) -> list:
    """Return the values of a Parquet output column in their stored order."""
    files = list_published_files(spark, out_dir, name)
    return [
        value
        for path in files
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "output", "column", "expected"),
    [
        (
            inventory_dashboard,
            "dashboard",
            "store_name",
            ["Mart 3", "Mart 7", "Mart 10"],
        ),
        (
            active_alarms_report,
            "active_alarms",
            "site_name",
            ["Mart 3", "Mart 7", "Mart 10"],
        ),
        (capacity_dashboard, "capacity_dashboard", "store_name", ["Mart 3", "Mart 10"]),
        (document_dashboard, "document_dashboard", "store_name", ["Mart 7", "Mart 10"]),
    ],
)
def test_reports_use_natural_sort_order(
    spark, three_stores, out_dir, nothing_small, job, output, column, expected
):
    job(spark, three_stores, out_dir=out_dir)
    assert read_column_in_file_order(spark, out_dir, output, column) == expected


def test_dashboard_applies_parameters_and_overwrites_previous_run(
    spark, three_stores, out_dir
):
    inventory_dashboard(spark, three_stores, out_dir=out_dir)
    inventory_dashboard(
        spark, three_stores, out_dir=out_dir, now=at("13 00:00"), expiry_minutes=600
    )
    dashboard_df = read_published(spark, out_dir, "dashboard")
    assert collect_sorted_rows(
        dashboard_df, "store_name", "date_expired", "time_expired", "any_alarms"
    ) == [
        ("Mart 10", True, False, False),
        ("Mart 3", True, True, False),
        ("Mart 7", True, True, False),
    ]


def test_document_dashboard_nests_normalized_tanks_and_quarantines_invalid_rows(
    spark, three_stores, out_dir
):
    document_dashboard(spark, three_stores, out_dir=out_dir)
    tanks_df = read_published(spark, out_dir, "document_dashboard").selectExpr(
        "inline(tank_list)"
    )
    assert collect_sorted_rows(
        tanks_df, "tank_name", "product_name", "gross_volume"
    ) == [("Tank 1", "Regular", 650)]
    assert collect_sorted_rows(
        read_published(spark, out_dir, "quarantine/document_rows"), "span_no", "span"
    ) == [(2, "x")]


def test_inventory_round_trips_through_published_documents(
    spark, awkward_fleet, tmp_path, out_dir
):
    snapshot_documents_publish(spark, awkward_fleet, out_dir=out_dir)
    column_names = SNAPSHOT_SCHEMA.names[:7]
    extracted_df = (
        document_rows_extract(spark, out_dir).where("valid").select(*column_names)
    )
    assert_matches_sql(
        extracted_df,
        f"SELECT {', '.join(column_names)} FROM ({SNAPSHOT_PUBLISH})",
        awkward_fleet,
    )
    assert snapshot_documents_publish(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_snapshot_lines_are_sorted_by_site(spark, three_stores, out_dir, nothing_small):
    snapshot_publish(spark, three_stores, out_dir=out_dir)
    assert read_published_lines(spark, out_dir, "snapshot") == [
        "None|None|None|None|None|None|None|None|None|Mart 7",
        "1|1|100|650.5|None|None|2025-03-12 14:00:00.000000|TANK 1|REGULAR|Mart 10",
        '1|1|101|700.9|None|None|2025-03-12 14:00:00.000000|"A|B"|REGULAR|Mart 10',
        "2|1|100|None|None|None|2025-03-12 13:50:00.250000|TANK 1|None|Mart 3",
    ]


def test_editor_parses_every_line_of_generated_threshold_file(
    spark, three_stores, out_dir
):
    snapshot_publish(spark, three_stores, out_dir=out_dir)
    warning_level_file_build(
        spark, three_stores, out_dir=out_dir, snapshot_file=f"{out_dir}/snapshot"
    )
    assert read_published_lines(spark, out_dir, "thresholds") == [
        "Mart 10|1|1|100|Tank 1|Regular|0",
        "Mart 10|1|1|101|A¦b|Regular|700",
        "Mart 3|2|1|100|Tank 1|None|0",
    ]
    editor_df = warning_level_editor(
        spark, three_stores, out_dir=out_dir, threshold_file=f"{out_dir}/thresholds"
    )
    assert collect_sorted_rows(
        editor_df.select("store_rank", "tanks.warning_level")
    ) == [(1, [0]), (2, [0, 700])]
    assert read_published(spark, out_dir, "quarantine/threshold_lines").isEmpty()


def test_edit_merge_saves_edits_quarantines_rejects_and_is_idempotent(
    spark, three_stores, out_dir
):
    warning_level_edit_merge(spark, three_stores, out_dir=out_dir)
    expected_lines = [
        "Mart 10|1|1|100|Tank 1|Regular|222",
        "Old 9|9|1|100|Tank 1|Regular|5",
    ]
    assert read_published_lines(spark, out_dir, "saved_thresholds") == expected_lines
    assert collect_sorted_rows(
        read_published(spark, out_dir, "quarantine/threshold_lines")
    ) == [(2, "# note", "wrong_field_count")]
    assert collect_sorted_rows(
        read_published(spark, out_dir, "quarantine/level_edits"), "edit_id", "reason"
    ) == [
        (2, "unreadable_level"),
        (3, "unknown_storage"),
        (4, "unknown_field"),
    ]
    rerun_df = warning_level_edit_merge(spark, three_stores, out_dir=out_dir)
    assert rerun_df.where("old_level <> warning_level").isEmpty()
    assert read_published_lines(spark, out_dir, "saved_thresholds") == expected_lines


def test_sync_is_idempotent(spark, awkward_fleet, out_dir):
    first_df = warning_level_sync(spark, awkward_fleet, out_dir=out_dir).where(
        "action <> 'deleted'"
    )
    saved_lines = read_published_lines(spark, out_dir, "saved_thresholds")
    second_df = warning_level_sync(spark, awkward_fleet, out_dir=out_dir)
    assert collect_sorted_rows(
        second_df.where("action = 'kept'").drop("action")
    ) == collect_sorted_rows(first_df.drop("action"))
    assert read_published_lines(spark, out_dir, "saved_thresholds") == saved_lines


def test_refresh_and_sync_preserve_saved_edit_in_same_directory(
    spark, three_stores, out_dir
):
    for job in (warning_level_edit_merge, scheduled_refresh, warning_level_sync):
        job(spark, three_stores, out_dir=out_dir)
    assert (
        read_published_lines(spark, out_dir, "saved_thresholds")[0]
        == "Mart 10|1|1|100|Tank 1|Regular|222"
    )
    for name in ("thresholds", "saved_thresholds"):
        assert ("A|b",) in collect_sorted_rows(
            read_published(spark, out_dir, f"{name}_rows"), "tank_name"
        )
        sanitized_names_df = read_published(spark, out_dir, f"quarantine/{name}_names")
        assert collect_sorted_rows(sanitized_names_df) == [
            (1, 1, 101, "tank_name", "A|b", "A¦b")
        ]


def test_setup_table_is_written_as_csv_and_read_by_inventory_job(
    spark, three_stores, out_dir, nothing_small
):
    tank_setup_build(spark, three_stores, out_dir=out_dir)
    assert read_published_lines(spark, out_dir, "tank_setup") == [
        "2,100,1,TANK 1,,Mart 3,,,,,,,,",
        "3,,,,,Mart 7,,,,,,,,",
        "1,100,1,TANK 1,REGULAR,Mart 10,8000.0,96.0,7900.0,7500.0,400.0,7100.0,,1.5",
    ]
    assert collect_sorted_rows(
        read_published(spark, out_dir, "quarantine/setup_lines"),
        "source",
        "line_no",
        "reason",
    ) == [
        ("limit_sheet", 1, "no_store_number"),
        ("limit_sheet", 4, "unknown_tank"),
        ("setup_export", 2, "unknown_tank"),
        ("setup_export", 3, "wrong_field_count"),
    ]
    limits_df = inventory_with_setup_levels(
        spark, three_stores, setup_file=f"{out_dir}/tank_setup"
    )
    assert collect_sorted_rows(limits_df, *STORAGE_KEY, "low", "water_level_limit") == [
        (1, 1, 100, 400.0, 1.5),
        (1, 1, 101, 0.0, 3.0),
        (2, 1, 100, 0.0, 3.0),
    ]


def test_blank_sheet_lines_are_not_quarantined(spark, three_stores, out_dir):
    limit_sheet_parse(spark, three_stores, out_dir=out_dir)
    assert collect_sorted_rows(
        read_published(spark, out_dir, "quarantine/limit_sheet"), "line_no"
    ) == [(1,)]


def test_data_dictionary_writes_both_reports(spark, three_stores, out_dir):
    data_dictionary(spark, three_stores, out_dir=out_dir)
    reports = {
        path.name: path.read_text()
        for path in list_published_files(spark, out_dir, "data_dictionary")
    }
    assert "\nlevel_file\nline_no\nline\n\n" in reports["columns.txt"]
    assert "\nlevel_file\nline_no, line\n\n" in reports["column_lists.txt"]


def test_data_dictionary_discovers_stored_tables(spark, tmp_path):
    data_dir = append_input_files(tmp_path, level_file=[])
    spark.range(0).write.parquet(f"{data_dir}/deliveries.parquet")
    assert collect_sorted_rows(data_dictionary(spark, data_dir), "column_name") == [
        ("line",),
        ("line_no",),
    ]
    assert collect_sorted_rows(data_dictionary(spark, data_dir, foreign_tables=True))[
        0
    ] == ("deliveries", 1, "id", "bigint", "id")


def test_warns_when_limit_log_is_empty(spark, three_stores, caplog):
    with caplog.at_level(logging.WARNING):
        assert limit_status_export(spark, three_stores).isEmpty()
    assert "is empty" in caplog.text


def test_interval_inventory_falls_back_one_interval_then_warns(
    spark, three_stores, caplog
):
    fallback_df = interval_inventory(spark, three_stores, now=at("12 14:15")).where(
        "storage_id IS NOT NULL"
    )
    assert collect_sorted_rows(fallback_df, "interval_start", "gross_volume") == [
        (at("12 14:00"), 650.5),
        (at("12 14:00"), 700.9),
    ]
    assert "No readings" not in caplog.text
    no_readings_df = interval_inventory(spark, three_stores, now=at("12 14:30"))
    assert (
        collect_sorted_rows(no_readings_df, "interval_start", "storage_id")
        == [(at("12 14:15"), None)] * 3
    )
    assert "No readings" in caplog.text


def test_single_day_backfill_overwrites_only_that_partition(
    spark, three_stores, tmp_path, out_dir
):
    all_rows = collect_sorted_rows(
        dashboard_history_backfill(spark, three_stores, out_dir=out_dir)
    )
    day_rows = collect_sorted_rows(
        dashboard_history_backfill(
            spark, three_stores, out_dir=out_dir, only_day=date(2025, 3, 12)
        )
    )
    assert day_rows == [row for row in all_rows if row[1].day == 12]
    assert (
        collect_sorted_rows(
            read_published(spark, out_dir, "dashboard_history").drop("day")
        )
        == all_rows
    )
    dashboard_history_backfill(
        spark,
        write_tables(tmp_path / "empty"),
        out_dir=out_dir,
        only_day=date(2025, 3, 11),
    )
    assert (
        collect_sorted_rows(
            read_published(spark, out_dir, "dashboard_history").drop("day")
        )
        == day_rows
    )


def test_ingest_is_idempotent_and_daily_reads_prune_partitions(
    spark, awkward_fleet, out_dir
):
    summary_rows = collect_sorted_rows(
        inventory_log_ingest(spark, awkward_fleet, out_dir=out_dir)
    )
    ingested_rows = collect_sorted_rows(read_published(spark, out_dir, "log_inventory"))
    assert (
        collect_sorted_rows(inventory_log_ingest(spark, awkward_fleet, out_dir=out_dir))
        == summary_rows
    )
    assert (
        collect_sorted_rows(read_published(spark, out_dir, "log_inventory"))
        == ingested_rows
    )

    totals = sum(
        (Counter({outcome: row_count}) for _, outcome, row_count in summary_rows),
        Counter(),
    )
    quarantine_counts_df = (
        read_published(spark, out_dir, "quarantine/log_inventory")
        .groupBy("outcome")
        .count()
    )
    assert dict(collect_sorted_rows(quarantine_counts_df)) == {
        name: totals[name] for name in ("future", "missing_key", "missing_time")
    }

    day_df = readings_of_day(spark, out_dir, day=date(2025, 3, 10))
    assert (date(2025, 3, 10), "loaded", day_df.count()) in summary_rows
    assert "PartitionFilters: [isnotnull(log_date" in get_physical_plan(day_df)


def test_upsert_resumes_and_late_rows_do_not_overwrite_newer_rows(
    spark, three_stores, tmp_path, out_dir, monkeypatch
):
    merge_fns = iter([loading.merge_readings, failing])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            loading,
            "merge_readings",
            lambda *args, **kwargs: next(merge_fns)(*args, **kwargs),
        )
        current_inventory_upsert(spark, three_stores, out_dir=out_dir)
    for _ in range(2):
        current_inventory_upsert(spark, three_stores, out_dir=out_dir)
    assert Publication(spark, f"{out_dir}/current_inventory").version == 2

    late_and_new_rows = [
        reading("12 13:00", 1.0),
        reading("12 14:05", None, kind=101),
        reading("06 00:00", 2.0, site=5),
    ]
    merged_df = current_inventory_upsert(
        spark,
        append_input_files(tmp_path, log_inventory=late_and_new_rows),
        out_dir=out_dir,
    )
    assert collect_sorted_rows(merged_df, *STORAGE_KEY, "gross_volume") == [
        (1, 1, 100, 650.5),
        (1, 1, 101, None),
        (2, 1, 100, None),
        (5, 1, 100, 2.0),
    ]


def test_restarted_refresh_skips_completed_steps_and_uses_its_own_snapshot(
    spark, three_stores, tmp_path, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "warning_level_file_build", failing)
        scheduled_refresh(spark, three_stores, out_dir=out_dir)
    snapshot_publish(spark, write_tables(tmp_path / "other"), out_dir=out_dir)

    run_log_df = scheduled_refresh(spark, three_stores, out_dir=out_dir)
    assert collect_sorted_rows(run_log_df, "step_no", "row_count") == [
        (1, 4),
        (2, 3),
        (3, 3),
        (4, 3),
        (5, 3),
    ]
    assert len(read_published_lines(spark, out_dir, "thresholds")) == 3
    outputs = ["snapshot", "thresholds", "tank_setup", "active_alarms", "dashboard"]
    assert [Publication(spark, f"{out_dir}/{name}").version for name in outputs] == [
        2,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("job", [scheduled_refresh, inventory_log_ingest])
def test_invalid_input_schema_fails_before_writing(spark, tmp_path, out_dir, job):
    data_dir = append_input_files(
        tmp_path, **{name: [] for name in refresh.INPUTS if name != "log_inventory"}
    )
    spark.range(1).write.parquet(f"{data_dir}/log_inventory.parquet")
    with pytest.raises(SchemaError):
        job(spark, data_dir, out_dir=out_dir)
    assert not Path(out_dir).exists()
