"""Batch job behavior for late data, repeated loads and jobs sharing an output directory."""

from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from dipstick.plans import archive, loading
from dipstick.plans.archive import RowCountError, inventory_log_archive
from dipstick.plans.archive_sql import INVENTORY_LOG_ARCHIVE
from dipstick.plans.dashboard import capacity_dashboard
from dipstick.plans.documents import (
    document_dashboard,
    document_rows_extract,
    snapshot_documents_publish,
)
from dipstick.plans.inventory import latest_reading
from dipstick.plans.loading import inventory_log_ingest, merge_loads
from dipstick.plans.loading_sql import INVENTORY_LOG_INGEST
from dipstick.plans.tank_setup import setup_file_load, tank_setup_build
from dipstick.session import settings
from dipstick.sinks.publication import Publication
from dipstick.sources.setup_reports import KeyFileError
from dipstick.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    at,
    make_export_line,
    failing,
    append_input_files,
    get_physical_plan,
    read_published,
    list_published_files,
    reading,
    collect_sorted_rows,
    write_tables,
)


def test_late_batch_merges_into_existing_partitions_and_quarantine(
    spark, tmp_path, out_dir
):
    first_batch = [
        *(reading(f"11 {hour:02}:00", 1.0) for hour in range(24)),
        *[reading(None, 1.0)] * 2,
    ]
    late_batch = [
        reading("11 10:30", 2.0),
        reading("12 01:00", 2.0),
        reading(None, 2.0),
    ]
    inventory_log_ingest(
        spark,
        append_input_files(tmp_path / "first", log_inventory=first_batch),
        out_dir=out_dir,
    )
    late_batch_dir = append_input_files(tmp_path / "second", log_inventory=late_batch)
    for _ in range(2):
        summary = collect_sorted_rows(
            inventory_log_ingest(spark, late_batch_dir, out_dir=out_dir)
        )
        assert summary == [
            (None, "missing_time", 1),
            *((date(2025, 3, day), "loaded", 1) for day in (11, 12)),
        ]
        assert read_published(spark, out_dir, "log_inventory").count() == 26
        quarantine_df = read_published(spark, out_dir, "quarantine/log_inventory")
        assert collect_sorted_rows(quarantine_df, "gross_volume") == [
            (1.0,),
            (1.0,),
            (2.0,),
        ]


def test_files_per_day_are_independent_of_shuffle_partitions(
    spark, awkward_fleet, out_dir, nothing_small
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        inventory_log_ingest(spark, awkward_fleet, out_dir=out_dir)
    day_partitions = Publication(spark, f"{out_dir}/log_inventory").folders
    assert (
        len(list_published_files(spark, out_dir, "log_inventory"))
        == len(day_partitions)
        > 1
    )


def test_ingest_bounds_task_size_for_large_day_partitions(
    spark, tmp_path, out_dir, rows_per_task
):
    duplicates = [reading("11 09:00", None)] * 6 * rows_per_task
    skewed_rows = [
        reading("11 10:00", float(volume)) for volume in range(10 * rows_per_task)
    ]
    first_batch = [
        *duplicates,
        *skewed_rows,
        *skewed_rows[:100],
        reading("10 10:00", 1.0),
    ]
    late_batch = [reading("11 08:00", 1.0), skewed_rows[0]]
    for name, rows, other_row_count in (
        ("first", first_batch, 2),
        ("late", late_batch, 3),
        ("again", first_batch, 3),
    ):
        data_dir = write_tables(tmp_path / name, log_inventory=rows)
        assert_matches_sql(
            inventory_log_ingest(spark, data_dir, out_dir=out_dir),
            INVENTORY_LOG_INGEST,
            data_dir,
        )
        files = list_published_files(spark, out_dir, "log_inventory")
        times_by_file = [
            pq.read_table(path)["last_updated"].to_pylist() for path in files
        ]
        assert sum(map(len, times_by_file)) == len(skewed_rows) + other_row_count
        assert all(
            len(times) < 1.5 * rows_per_task and times == sorted(times)
            for times in times_by_file
        )


def test_ingest_uses_one_shuffle_one_sort_and_no_hash_aggregate(spark, fleet, out_dir):
    with mock.patch.object(
        Publication, "replace_days", autospec=True, side_effect=Publication.replace_days
    ) as write_spy:
        inventory_log_ingest(spark, fleet, out_dir=out_dir)
    (write_call,) = (
        call
        for call in write_spy.call_args_list
        if call.args[0].root == f"{out_dir}/log_inventory"
    )
    plan = get_physical_plan(
        write_call.args[1].sortWithinPartitions("log_date", "last_updated")
    )
    assert [
        plan.count(f") {operator}\n")
        for operator in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 1, 0]
    assert not write_call.kwargs["rebalance"]


def test_large_subsequent_batch_is_summarized_without_sort_merge_join(
    spark, awkward_fleet, out_dir, nothing_small
):
    with mock.patch.object(loading, "stash", wraps=loading.stash) as stash_spy:
        for _ in range(2):
            summary_df = inventory_log_ingest(spark, awkward_fleet, out_dir=out_dir)
    computed_dfs = [summary_df, *(call.args[0] for call in stash_spy.call_args_list)]
    assert not any("SortMergeJoin" in get_physical_plan(df) for df in computed_dfs)
    assert_matches_sql(summary_df, INVENTORY_LOG_INGEST, awkward_fleet)


def test_input_splits_scale_with_ingest_task_count(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        log_inventory=[reading(at("11 10:00") - timedelta(n), 1.0) for n in range(201)],
    )
    splits_during_write = []
    replace_days = Publication.replace_days

    def count_input_splits() -> int:
        return Tables(spark, data_dir)["log_inventory"].rdd.getNumPartitions()

    def replace_days_spy(*args, **kwargs):
        splits_during_write.append(count_input_splits())
        return replace_days(*args, **kwargs)

    monkeypatch.setattr(Publication, "replace_days", replace_days_spy)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        baseline_splits = count_input_splits()
        assert_matches_sql(
            inventory_log_ingest(spark, data_dir, out_dir=out_dir),
            INVENTORY_LOG_INGEST,
            data_dir,
        )
        assert (
            max(splits_during_write) > 200 and count_input_splits() == baseline_splits
        )


def test_ingest_deduplicates_edge_case_values_like_distinct(
    spark, tmp_path, out_dir, nothing_small
):
    valid_rows = [
        reading("11 10:00", volume)
        for volume in (None, float("nan"), -float("nan"), -0.0, 0.0, float("inf"))
    ]
    invalid_rows = [
        {},
        reading(None, 1.0),
        reading("11 10:00", 1.0, site=None),
        reading("13 10:00", 1.0),
    ]
    for name, rows in (
        ("empty", []),
        ("bad", invalid_rows * 2),
        ("mixed", (valid_rows + invalid_rows) * 2),
        ("some", valid_rows[:4]),
    ):
        data_dir = write_tables(tmp_path / name, log_inventory=rows)
        assert_matches_sql(
            inventory_log_ingest(spark, data_dir, out_dir=out_dir),
            INVENTORY_LOG_INGEST,
            data_dir,
        )
    published_rows = read_published(spark, out_dir, "log_inventory").collect()
    assert sorted(str(row.gross_volume) for row in published_rows) == [
        "0.0",
        "None",
        "inf",
        "nan",
    ]


def test_merged_load_is_still_skipped_after_a_thousand_more_loads(
    spark, out_dir, monkeypatch
):
    merged = []
    monkeypatch.setattr(
        loading, "merge_readings", lambda table, readings: merged.append(readings)
    )
    merge_loads(Publication(spark, out_dir), {"first": 1})
    for load_number in range(1000):
        Path(out_dir, "_loads", f"load-{load_number}").write_text("1")
    merge_loads(Publication(spark, out_dir), {"last": 2, "first": 1, "load-0": 3})
    assert merged == [1, 2]


def test_large_store_is_one_record_in_both_nested_dashboards(spark, tmp_path, out_dir):
    readings = [reading("12 14:00", 1.0)] * 10_001
    data_dir = write_tables(
        tmp_path,
        site_master=[(1, "Mart")],
        storage_master=[(1, 1, 100)],
        log_inventory=readings,
    )
    capacity_dashboard(spark, data_dir, out_dir=out_dir)
    snapshot_documents_publish(spark, data_dir, out_dir=out_dir)
    document_dashboard(spark, data_dir, out_dir=out_dir, documents_dir=out_dir)
    for dashboard in ("capacity_dashboard", "document_dashboard"):
        assert collect_sorted_rows(
            read_published(spark, out_dir, dashboard).selectExpr("size(tank_list)")
        ) == [(10_001,)]


def test_dashboard_reads_published_documents_without_data_loss(
    spark, tmp_path, out_dir
):
    volumes = {1: 700.9996, 2: 1.25e-9, 3: -1.2e22}
    data_dir = write_tables(
        tmp_path,
        site_master=[
            (1, "Mart 1", 1, 4),
            (2, "A|B <x>", 2, 4),
            (3, "Mart 3", 3, 5),
            (4, "Empty", 4, None),
        ],
        storage_master=[(site, 1, 100, "Tank", "Regular") for site in volumes],
        product_levels=[("Mart 1", "Regular", 700, False)],
        log_inventory=[
            reading("12 14:00:00.000001", volume, site)
            for site, volume in volumes.items()
        ],
    )
    for now in (at("12 09:00"), at("12 14:10")):
        documents_df = snapshot_documents_publish(
            spark, data_dir, out_dir=out_dir, now=now
        )
    assert collect_sorted_rows(documents_df, "doc_id", "published_at") == [
        (doc_id, at("12 14:10")) for doc_id in (1, 2, 3)
    ]
    assert collect_sorted_rows(
        document_rows_extract(spark, out_dir), "site_id", "gross_volume"
    ) == [(None, None), *volumes.items()]
    dashboard_df = document_dashboard(spark, data_dir, documents_dir=out_dir)
    assert collect_sorted_rows(
        dashboard_df, "title", "store_name", "tanks", "low_tanks", "time_expired"
    ) == [
        ("Tank Snapshot 00", "Empty", 0, 0, True),
        ("Tank Snapshot 4", "A¦B &lt;x>", 1, 1, False),
        ("Tank Snapshot 4", "Mart 1", 1, 1, False),
        ("Tank Snapshot 5", "Mart 3", 1, 1, False),
    ]
    sanitized_names_df = read_published(spark, out_dir, "quarantine/document_names")
    assert collect_sorted_rows(
        sanitized_names_df, "site_id", "field", "name", "instead"
    ) == [(2, "store_name", "A|B <x>", "A¦B &lt;x>")]


def read_storage_tiers(spark, out_dir: str) -> list:
    return [
        Tables(spark, f"{out_dir}/{tier}")["log_inventory"]
        for tier in ("live", "archive")
    ]


def test_incremental_archiving_preserves_all_rows_and_keeps_latest_readings_live(
    spark, awkward_fleet, out_dir
):
    inventory_log_archive(
        spark, awkward_fleet, out_dir=out_dir, first_day=date(2025, 3, 10)
    )
    summary_df = inventory_log_archive(spark, awkward_fleet, out_dir=out_dir)
    assert_matches_sql(summary_df, INVENTORY_LOG_ARCHIVE, awkward_fleet)
    live_df, archive_df = read_storage_tiers(spark, out_dir)
    assert collect_sorted_rows(live_df.union(archive_df)) == collect_sorted_rows(
        Tables(spark, awkward_fleet)["log_inventory"]
    )
    assert collect_sorted_rows(
        latest_reading(spark, f"{out_dir}/live")
    ) == collect_sorted_rows(latest_reading(spark, awkward_fleet))
    version = Publication(spark, f"{out_dir}/live/log_inventory").version
    inventory_log_archive(spark, awkward_fleet, out_dir=out_dir)
    assert Publication(spark, f"{out_dir}/live/log_inventory").version == version


def test_late_rows_are_archived_exactly_once_after_interruption(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = append_input_files(
        tmp_path / "in",
        log_inventory=[reading("07 10:00", 1.0), reading("08 10:00", 2.0)],
    )
    inventory_log_archive(spark, data_dir, out_dir=out_dir)
    append_input_files(
        tmp_path / "in",
        log_inventory=[reading("07 10:00", 1.0), reading("12 10:00", 3.0)],
    )
    writers = iter([archive._replace_counted, failing])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            archive,
            "_replace_counted",
            lambda *args, **kwargs: next(writers)(*args, **kwargs),
        )
        inventory_log_archive(spark, data_dir, out_dir=out_dir)
    inventory_log_archive(spark, data_dir, out_dir=out_dir)
    assert [
        collect_sorted_rows(tier_df, "gross_volume")
        for tier_df in read_storage_tiers(spark, out_dir)
    ] == [[(3.0,)], [(1.0,), (1.0,), (2.0,)]]


def test_archive_row_count_mismatch_leaves_live_log_intact(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = append_input_files(
        tmp_path / "in",
        log_inventory=[reading(f"07 1{hour}:00", 1.0) for hour in range(3)],
    )
    original_write = archive._replace_counted
    monkeypatch.setattr(
        archive,
        "_replace_counted",
        lambda tier, df, *args, **_: original_write(tier, df.limit(1), *args),
    )
    with pytest.raises(RowCountError):
        inventory_log_archive(spark, data_dir, out_dir=out_dir)
    assert read_published(spark, out_dir, "live/log_inventory").count() == 3
    assert not Publication(spark, f"{out_dir}/archive/log_inventory").version


def test_archiving_scans_live_log_once_for_summary_and_once_per_tier(
    spark, tmp_path, out_dir
):
    readings = [
        reading("07 10:00", 1.0),
        reading("12 10:00", 2.0),
        reading("07 10:00", 3.0, site=2),
    ]
    with (
        mock.patch.object(archive, "stash", wraps=archive.stash) as stash_spy,
        mock.patch.object(
            archive, "_rows_by_day", wraps=archive._rows_by_day
        ) as count_spy,
        mock.patch.object(
            archive, "_replace_counted", wraps=archive._replace_counted
        ) as write_spy,
    ):
        inventory_log_archive(
            spark,
            append_input_files(tmp_path / "in", log_inventory=readings),
            out_dir=out_dir,
        )
    computed_dfs = [
        call.args[0] for call in stash_spy.call_args_list + count_spy.call_args_list
    ]
    computed_dfs += [call.args[1] for call in write_spy.call_args_list]
    assert (
        sum(
            "live/log_inventory/edition=v1-" in str(df.inputFiles())
            for df in computed_dfs
        )
        == 3
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_tied_and_duplicate_latest_rows_stay_live_and_null_keys_are_archived(
    spark, tmp_path, out_dir, broadcast_limit
):
    live_rows = [
        reading("06 10:00", 1.0, site=2),
        *[reading("08 10:00", 2.0)] * 2,
        reading("08 10:00", None),
        reading("11 00:00", 3.0, site=3),
        reading(None, 4.0),
    ]
    archived_rows = [
        *[reading("08 09:00", 5.0)] * 2,
        reading("08 11:00", 6.0, site=None),
        reading("09 10:00", 7.0, site=None, storage=None, kind=None),
        reading("10 23:59:59.999999", 8.0, site=3),
    ]
    data_dir = write_tables(tmp_path / "in", log_inventory=live_rows + archived_rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_matches_sql(
            inventory_log_archive(spark, data_dir, out_dir=out_dir),
            INVENTORY_LOG_ARCHIVE,
            data_dir,
        )
    volumes = [
        [volume for (volume,) in collect_sorted_rows(tier_df, "gross_volume")]
        for tier_df in read_storage_tiers(spark, out_dir)
    ]
    assert volumes == [[None, 1.0, 2.0, 2.0, 3.0, 4.0], [5.0, 5.0, 6.0, 7.0, 8.0]]


def delivery(directory: Path, key_rows: str) -> dict:
    """Write a key file and a five-line export split across two files, one with CRLF line endings."""
    (directory / "export").mkdir()
    (directory / "export" / "a.tsv").write_bytes(
        f"{make_export_line('100')}\r\n\r\n{make_export_line('300')}\r\n".encode()
    )
    (directory / "export" / "b.tsv").write_text(
        f"{make_export_line('4,000.5')}\n{make_export_line('500')}"
    )
    (directory / "keys.csv").write_text(
        "\n".join(["position,store_no,tank_no", *key_rows.split()])
    )
    return {
        "tab_file": str(directory / "export"),
        "key_file": str(directory / "keys.csv"),
    }


def test_builds_setup_table_from_tsv_export_and_key_file(spark, tmp_path):
    master_tables = {
        "site_master": [(1, "Mart", 7)],
        "storage_master": [(1, 1, 100), (1, 2, 100)],
    }
    data_dir = append_input_files(tmp_path / "in", limit_sheet=[], **master_tables)
    lines_df = setup_file_load(
        spark, **delivery(tmp_path, "5,7,2 4,7,1 3,7, 2,7,2 1,7,1"), out_dir=data_dir
    )
    assert collect_sorted_rows(lines_df, "position", "outcome", "capacity") == [
        (1, "superseded", 100.0),
        (2, "malformed", None),
        (3, "missing_key", 300.0),
        (4, "loaded", 4000.5),
        (5, "loaded", 500.0),
    ]
    assert collect_sorted_rows(
        read_published(spark, data_dir, "quarantine/setup_export"), "position"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        tank_setup_build(spark, data_dir), "storage_id", "capacity"
    ) == [(1, 4000.5), (2, 500.0)]


@pytest.mark.parametrize("positions", ["1234", "12344", "12346", "123455"])
def test_key_file_must_reference_each_line_exactly_once(
    spark, tmp_path, out_dir, positions
):
    with pytest.raises(KeyFileError):
        setup_file_load(
            spark,
            **delivery(tmp_path, " ".join(f"{position},7,1" for position in positions)),
            out_dir=out_dir,
        )
    assert not Path(out_dir).exists()
