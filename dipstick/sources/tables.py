"""Readers and schema validation for the tables in the input directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipstick.functions.clock import MICROSECOND, timestamp_lit
from dipstick.session import run_concurrently
from dipstick.sinks.files import Folder
from dipstick.sinks.publication import Publication
from dipstick.sources.lines import read_numbered_lines
from dipstick.sources.schemas import LOG_DATE, TABLE_SCHEMAS

MANUALLY_MAINTAINED_TABLES = ("level_file", "limit_sheet")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


class Tables:
    """Reads tables by name with their declared schemas.

    A table resolves to the Parquet file or directory ``NAME.parquet``, falling back to the publication
    ``NAME`` written by an ingestion job. The two manually maintained tables may also be supplied as ``NAME.txt``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, str(data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self.between(name, None, None)

    def between(
        self, name: str, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read log rows with ``start <= last_updated < end``; either bound may be ``None``.

        Applies partition pruning if the log is partitioned by date.
        """
        df = self._read(name, TABLE_SCHEMAS[name])
        is_partitioned = LOG_DATE in df.columns
        if start is not None:
            df = df.where(F.col("last_updated") >= timestamp_lit(start))
            df = df.where(F.col(LOG_DATE) >= start.date()) if is_partitioned else df
        if end is not None:
            df = df.where(F.col("last_updated") < timestamp_lit(end))
            df = (
                df.where(F.col(LOG_DATE) <= (end - MICROSECOND).date())
                if is_partitioned
                else df
            )
        return (
            df
            if df.columns == TABLE_SCHEMAS[name].names
            else df.select(*TABLE_SCHEMAS[name].names)
        )

    def up_to(self, name: str, as_of: datetime) -> DataFrame:
        """Read log rows with ``last_updated`` at or before ``as_of``."""
        return self.between(name, None, as_of + MICROSECOND)

    def fingerprint(self, name: str) -> str:
        """Return a hash of the table's file metadata that changes when a file is added or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            self._publication(name).folders
            if self._is_published(name)
            else self._path(name)
        )
        digest = F.hex(
            F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        )
        return files_df.agg(digest).first()[0]

    def stream(self, name: str) -> DataFrame:
        """Read files arriving in ``NAME.parquet`` as a stream."""
        # A glob pattern lets the path match either a single file or a directory.
        path_glob = f"{self._folder.path}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[name])
            .parquet(path_glob)
            .select(*TABLE_SCHEMAS[name].names)
        )

    def stored_names(self) -> list[str]:
        """List all Parquet tables in the directory, plus declared tables stored as text or publications."""
        entries = self._folder.names()
        parquet_tables = [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]
        text_tables = [
            name for name in MANUALLY_MAINTAINED_TABLES if f"{name}.txt" in entries
        ]
        published_tables = [
            name
            for name in TABLE_SCHEMAS
            if name in entries and self._is_published(name)
        ]
        return sorted({*parquet_tables, *text_tables, *published_tables})

    def stored_schemas(self, *names: str) -> dict[str, StructType]:
        """Return each table's schema as inferred from its files."""
        dfs = run_concurrently(
            self.spark, *(partial(self._read, name, None) for name in names)
        )
        return {name: df.schema for name, df in zip(names, dfs)}

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` unless the tables have all their declared columns and types."""
        errors = []
        for name, actual_schema in self.stored_schemas(*names).items():
            actual_types = {
                field.name: field.dataType.simpleString() for field in actual_schema
            }
            for field in TABLE_SCHEMAS[name]:
                expected_type = field.dataType.simpleString()
                if actual_types.get(field.name) != expected_type:
                    errors.append(
                        f"{name}.{field.name} should be {expected_type}, is {actual_types.get(field.name, 'missing')}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))

    def _read(self, name: str, schema: StructType | None) -> DataFrame:
        if name in MANUALLY_MAINTAINED_TABLES and self._folder.has(f"{name}.txt"):
            return read_numbered_lines(self.spark, f"{self._folder.path}/{name}.txt")
        if self._is_published(name):
            publication = self._publication(name)
            return publication.read(
                schema if publication.folders else TABLE_SCHEMAS[name]
            )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"

    def _is_published(self, name: str) -> bool:
        return (
            not self._folder.has(f"{name}.parquet")
            and self._publication(name).version > 0
        )

    def _publication(self, name: str) -> Publication:
        return Publication(self.spark, f"{self._folder.path}/{name}")
