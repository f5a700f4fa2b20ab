"""Helpers for building small tables and comparing results."""

import math
import uuid
from contextlib import AbstractContextManager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from dipstick.operators import slicing
from dipstick.session import settings
from dipstick.sinks.publication import Publication
from dipstick.sources.schemas import TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse a day and time such as ``12 14:05`` into a datetime in March 2025."""
    return datetime.fromisoformat(f"2025-03-{text}")


def reading(
    time: str | datetime | None,
    volume: float | None,
    site=1,
    storage=1,
    kind=100,
    **extra_columns,
) -> dict:
    """Build a ``log_inventory`` row; unspecified columns are written as null."""
    last_updated = at(time) if isinstance(time, str) else time
    ids = {"site_id": site, "storage_id": storage, "storage_type_id": kind}
    return {
        **ids,
        "last_updated": last_updated,
        "gross_volume": volume,
        **extra_columns,
    }


def make_export_line(*values: str) -> str:
    """Build a vendor export line with ``values`` starting at the capacity field."""
    defaults = [*[" "] * 8, "None", "page", "1"]
    return "\t".join(
        f'"{field}"' for field in [*["head"] * 25, *values, *defaults[len(values) :]]
    )


def append_input_files(folder: Path, **tables: list) -> str:
    """Append the given rows (dicts or tuples) to each named table as a single Parquet file."""
    for name, rows in tables.items():
        records = [
            row if isinstance(row, dict) else dict(zip(TABLE_SCHEMAS[name].names, row))
            for row in rows
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_file = table_dir / f".{uuid.uuid4().hex}"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
            temp_file,
        )
        temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder``, adding an empty file for each unspecified table."""
    return append_input_files(
        folder, **{name: tables.get(name, []) for name in TABLE_SCHEMAS}
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, and return the row count.

    Doubles are compared with a tolerance because summation order may differ.
    """
    expected_table = run_sql(sql, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected_table.schema, True).simpleString()
    )
    actual_rows = collect_sorted_rows(df)
    expected_rows = collect_sorted_rows(expected_table)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert (len(actual_rows), mismatches[:2]) == (len(expected_rows), [])
    return len(actual_rows)


def force_skew_splitting() -> AbstractContextManager:
    """Treat nearly every key as skewed, so that runs and sums span many slice boundaries."""
    return mock.patch.multiple(slicing, FEWEST_ROWS_PER_SLICE=1, DRAWS_PER_SLICE=2)


def force_large_table_plans(spark) -> AbstractContextManager:
    """Disable automatic broadcast joins and adaptive coalescing of shuffle partitions."""
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    return settings(
        spark, no_broadcast | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def failing(*_, **__):
    """Raise ``InterruptedError`` to simulate a run being interrupted at the patched step."""
    raise InterruptedError("stopped by the test")


def read_published(spark, out_dir: str, name: str) -> DataFrame:
    """Read the currently published rows of a Parquet output."""
    return Publication(spark, f"{out_dir}/{name}").read()


def list_published_files(spark, out_dir: str, name: str) -> list[Path]:
    """List the currently published data files of an output, in order."""
    folders = Publication(spark, f"{out_dir}/{name}").folders
    return [path for folder in folders for path in sorted(Path(folder).glob("[!._]*"))]


def read_published_lines(spark, out_dir: str, name: str) -> list[str]:
    """Read the currently published lines of a text output, in order."""
    return [
        line
        for path in list_published_files(spark, out_dir, name)
        for line in path.read_text().splitlines()
    ]


def _sort_key(row: tuple) -> tuple:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return repr(value) if isinstance(value, list | dict) else value

    return tuple(
        (False, 0) if value is None else (True, normalize(value)) for value in row
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(one, tuple):
        return all(map(_is_close, one, other))
    return one == other
