"""Tests for publications, daily logs, delimited files and the table reader."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dipstick.session import (
    SCRATCH_DIR_CONFIG_KEY,
    get_scratch_root,
    settings,
    create_small_dataframe,
    stash,
)
from dipstick.sinks.append import DailyLog
from dipstick.sinks.publication import Publication
from dipstick.sources.delimited import SETUP_FILE, SNAPSHOT_FILE
from dipstick.sources.lines import read_numbered_lines
from dipstick.sources.schemas import (
    DOUBLE,
    INT,
    SETUP_TABLE_SCHEMA,
    SNAPSHOT_SCHEMA,
    TIME,
    columns,
)
from dipstick.sources.tables import SchemaError, Tables
from tests.support import (
    at,
    failing,
    get_max_partition_rows,
    collect_sorted_rows,
    write_tables,
)

# Synthetic names built from characters that need special handling in delimited files.
EDGE_CASE_FRAGMENTS = [
    "",
    "a",
    " ",
    "\t",
    "\n",
    "\r",
    '"',
    "\\",
    "|",
    ",",
    "#",
    "é",
    "\0",
    "None",
]
EDGE_CASE_NAMES = [
    None,
    *sorted(
        {"".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)}
    ),
]


def test_interrupted_publication_preserves_previous_version(spark, out_dir):
    Publication(spark, out_dir).replace(spark.range(3), run="first")

    def write_then_fail(path: str) -> None:
        spark.range(100).write.parquet(path)
        failing()

    with pytest.raises(InterruptedError):
        Publication(spark, out_dir).replace_with(write_then_fail, run="second")
    reopened = Publication(spark, out_dir)
    assert (reopened.read().count(), reopened.notes) == (3, {"run": "first"})
    reopened.replace(spark.range(1))
    assert collect_sorted_rows(Publication(spark, out_dir).read()) == [(0,)]
    assert spark.read.parquet(*reopened.superseded_folders()).count() == 103


def test_publication_resolves_latest_version(spark, out_dir):
    for version in range(1, 20):
        Publication(spark, out_dir).note(number=version)
        assert Publication(spark, out_dir).version == version


def test_stale_writer_fails_on_commit_conflict(spark, out_dir):
    slow_writer = Publication(spark, out_dir)
    fast_writer = Publication(spark, out_dir)
    fast_writer.note(by="fast")
    with pytest.raises(FileExistsError):
        slow_writer.note(by="slow")
    assert Publication(spark, out_dir).notes == {"by": "fast"}


def test_replace_days_preserves_other_partitions(spark, out_dir):
    def make_daily_df(*days: int | None, run: int):
        rows = [(run, day and date(2025, 3, day)) for day in days]
        return create_small_dataframe(spark, rows, columns(run=INT, day=DateType()))

    table = Publication(spark, out_dir)
    table.replace_days(make_daily_df(6, 7, 8, None, run=1), "day")
    table.replace_days(make_daily_df(7, run=2), "day", also=[date(2025, 3, 8), None])
    assert collect_sorted_rows(Publication(spark, out_dir).read()) == [
        (1, date(2025, 3, 6)),
        (2, date(2025, 3, 7)),
    ]


def test_daily_log_deduplicates_rows(spark, out_dir):
    schema = columns(time=TIME, volume=DOUBLE)
    rows = [(at("06 10:00"), None), (at("06 10:00"), 1.0), (at("07 10:00"), 1.0)]
    daily_log = DailyLog(spark, out_dir, schema, "time")
    for batch in ([], rows[:1] * 2, rows, rows[1:]):
        daily_log.append_missing(create_small_dataframe(spark, batch, schema))
    assert collect_sorted_rows(daily_log.read()) == rows


@pytest.mark.parametrize("identity", [None, ["id"]])
def test_backlog_is_deduplicated_with_bounded_partition_size(
    spark, out_dir, monkeypatch, rows_per_task, identity
):
    def make_batch(ids_df):
        return ids_df.selectExpr(
            "id",
            "make_timestamp_ntz(2025, 3, 6, int(id % 3), 0, 0) AS time",
            "array(NULL, double('NaN'), 0d, 1d)[id % 4] AS volume",
        )

    max_partition_sizes = []
    original_append = DailyLog.append
    monkeypatch.setattr(
        DailyLog,
        "append",
        lambda log, df: max_partition_sizes.append(get_max_partition_rows(df))
        or original_append(log, df),
    )
    hot_key_df = spark.range(20_000).selectExpr("4L AS id")
    expected_df = make_batch(spark.range(90_000))
    daily_log = DailyLog(spark, out_dir, expected_df.schema, "time", by_hour=True)
    daily_log.append_missing(
        make_batch(spark.range(40_000).union(spark.range(1000)).union(hot_key_df)),
        identity,
    )
    daily_log.append_missing(
        make_batch(spark.range(30_000, 90_000).union(hot_key_df)), identity
    )
    assert (
        daily_log.read().count() == 90_000
        and expected_df.subtract(daily_log.read()).isEmpty()
    )
    assert max(max_partition_sizes) < 1.5 * rows_per_task


def test_uncommitted_files_from_killed_append_are_ignored(spark, out_dir):
    df = create_small_dataframe(spark, [(at("06 10:00"),)], columns(time=TIME))
    df.write.parquet(
        f"{out_dir}/_temporary/0/task_202503061000_0001_m_000000/log_date=2025-03-06"
    )
    daily_log = DailyLog(spark, out_dir, df.schema, "time")
    daily_log.append_missing(df)
    assert collect_sorted_rows(daily_log.read()) == collect_sorted_rows(df)


def test_snapshot_values_round_trip(spark, out_dir):
    values = (2**63 - 1, None, 0.1 + 0.2, 1e-9, 12345678.9, at("09 02:30:00.000001"))
    rows = [
        (site, *values, name, None, name) for site, name in enumerate(EDGE_CASE_NAMES)
    ]
    SNAPSHOT_FILE.write(create_small_dataframe(spark, rows, SNAPSHOT_SCHEMA), out_dir)
    expected = [
        tuple(None if value == "None" else value for value in row) for row in rows
    ]
    assert collect_sorted_rows(SNAPSHOT_FILE.read(spark, out_dir)) == expected


def test_setup_csv_distinguishes_null_from_empty_string(spark, out_dir):
    rows = [
        (site, None, 1, name, "", None, 0.5, *[None] * 7)
        for site, name in enumerate(EDGE_CASE_NAMES)
    ]
    SETUP_FILE.write(create_small_dataframe(spark, rows, SETUP_TABLE_SCHEMA), out_dir)
    assert collect_sorted_rows(SETUP_FILE.read(spark, out_dir)) == rows


def test_lines_are_numbered_across_blocks_and_files(spark, tmp_path, nothing_small):
    lines = [f"line\r{i * 7919 % 1000}" if i % 50 else "" for i in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:1000]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[1000:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == list(
            enumerate(lines, start=1)
        )


def test_manually_maintained_tables_can_be_plain_text(spark, tmp_path):
    (tmp_path / "limit_sheet.txt").write_bytes(
        b"Store fuel\r\n1 Regular 395 436 1.5\r\n"
    )
    assert collect_sorted_rows(Tables(spark, str(tmp_path))["limit_sheet"]) == [
        (1, "Store fuel\r"),
        (2, "1 Regular 395 436 1.5\r"),
    ]


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path / "sound"))
    tables.check("log_inventory")
    invalid_df = (
        tables["log_inventory"]
        .drop("ullage")
        .withColumn("site_id", F.col("site_id").cast("string"))
    )
    invalid_df.write.parquet(str(tmp_path / "log_inventory.parquet"))
    with pytest.raises(
        SchemaError,
        match="site_id should be bigint, is string.*ullage should be double, is missing",
    ):
        Tables(spark, str(tmp_path)).check("log_inventory")


def test_scratch_data_is_written_to_configured_directory(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {SCRATCH_DIR_CONFIG_KEY: str(tmp_path)}):
            assert stash(spark.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))


def test_cluster_without_shared_scratch_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
