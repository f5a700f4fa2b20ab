"""Versioned outputs with atomic commits.

Overwriting a directory deletes the old data before the new data exists. Instead, each run writes a new
directory and then commits a numbered manifest under ``_versions`` that lists the active directories.
Readers use the latest manifest, so an interrupted run leaves the previous version intact. This module
never deletes data; ``superseded_folders`` lists the directories eligible for cleanup.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dipstick.session import generate_scratch_path
from dipstick.sinks.files import Folder

_VERSION_DIR_PATTERN = re.compile(r"edition=v(\d+)-\w+")


class Publication:
    """A versioned output, pinned to the version that was current when it was opened.

    ``notes`` holds small JSON metadata committed with the data. Concurrency control is optimistic: if
    another writer commits first, this object's next commit fails instead of overwriting that change.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self.version = self._highest_version()
        manifest = (
            json.loads(self._versions.read_text(_format_manifest_name(self.version)))
            if self.version
            else {}
        )
        self._parts: dict[str, str] = manifest.get("parts", {})
        self.notes: dict = manifest.get("notes", {})

    @property
    def folders(self) -> list[str]:
        """The data directories of this version."""
        return [f"{self.root}/{path}" for path in self._parts.values()]

    def superseded_folders(self) -> list[str]:
        """Return directories of older versions that this one no longer references, for cleanup."""
        active_dirs = {path.split("/")[0] for path in self._parts.values()}
        version_matches = {
            name: _VERSION_DIR_PATTERN.fullmatch(name)
            for name in Folder(self.spark, self.root).names()
        }
        candidate_dirs = [
            name
            for name, match in version_matches.items()
            if match and int(match[1]) <= self.version
        ]
        return [
            f"{self.root}/{name}" for name in candidate_dirs if name not in active_dirs
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet output. If a schema is given, an unpublished output reads as empty."""
        return self._read(schema, self.folders)

    def read_days(
        self, schema: StructType, day: str, days: Iterable[object]
    ) -> DataFrame:
        """Read the given date partitions of an output partitioned by the ``day`` column."""
        partitions = {
            _format_partition_dir(day, value) for value in days
        } & self._parts.keys()
        return self._read(
            schema, [f"{self.root}/{self._parts[name]}" for name in sorted(partitions)]
        )

    def replace_with(self, write_fn: Callable[[str], object], **notes) -> str:
        """Call ``write_fn`` with a new directory path, commit it as the next version and return the path."""
        version_dir = self._new_edition()
        write_fn(f"{self.root}/{version_dir}")
        self._commit({"all": version_dir}, notes)
        return f"{self.root}/{version_dir}"

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Publish ``rows`` as Parquet and return a DataFrame backed by the written files."""
        self.replace_with(rows.write.parquet, **notes)
        return self.read(rows.schema)

    def replace_days(
        self,
        rows: DataFrame,
        day: str,
        also: Iterable[object] = (),
        order: str | None = None,
        check: Callable[[DataFrame], object] = lambda written_df: None,
        rebalance: bool = True,
        **notes,
    ) -> DataFrame:
        """Overwrite only the date partitions present in ``rows`` or listed in ``also``, and return the new rows.

        The file count scales with partition size, and each file is sorted by ``order``. Disable
        ``rebalance`` if the input is already partitioned by day. ``check`` validates the written data;
        if it raises, nothing is committed.
        """
        version_dir = self._new_edition()
        output_df = rows.hint("rebalance", day) if rebalance else rows
        output_df.sortWithinPartitions(day, order or day).write.partitionBy(
            day
        ).parquet(f"{self.root}/{version_dir}")
        written_df = self.spark.read.schema(rows.schema).parquet(
            f"{self.root}/{version_dir}"
        )
        check(written_df)
        cleared_partitions = {_format_partition_dir(day, value) for value in also}
        retained_partitions = {
            name: path
            for name, path in self._parts.items()
            if name not in cleared_partitions
        }
        new_partitions = {
            name: f"{version_dir}/{name}"
            for name in Folder(self.spark, f"{self.root}/{version_dir}").names()
        }
        self._commit(retained_partitions | new_partitions, notes)
        return written_df

    def note(self, **notes) -> None:
        """Commit a metadata-only update to ``notes``."""
        self._commit(self._parts, notes)

    def _read(self, schema: StructType | None, paths: list[str]) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*paths).drop("edition")

    def _new_edition(self) -> str:
        return f"edition=v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _commit(self, partitions: dict[str, str], notes: dict) -> None:
        notes = self.notes | notes
        self._versions.create_text(
            _format_manifest_name(self.version + 1),
            json.dumps({"parts": partitions, "notes": notes}),
        )
        self.version, self._parts, self.notes = self.version + 1, partitions, notes

    def _highest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        version, step = 0, 1
        while step:
            if self._versions.has(_format_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _format_manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _format_partition_dir(day: str, value: object) -> str:
    return f"{day}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Outputs:
    """A job's output directory. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.root = out_dir.rstrip("/") if out_dir else generate_scratch_path(spark)

    def __getitem__(self, name: str) -> Publication:
        return Publication(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Publish rejected input rows for manual review."""
        self[f"quarantine/{name}"].replace_with(rejected_df.write.parquet)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current data directory of the publication at ``path``, or ``path`` itself if unversioned."""
    publication = Publication(spark, path)
    return publication.folders[0] if publication.version else path
