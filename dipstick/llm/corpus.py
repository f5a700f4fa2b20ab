"""Shared helpers for reading documents, running Arrow code on executors and materializing intermediate tables."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dipstick.session import generate_scratch_path, settings, stash

Batches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Sequence]

# Composite key for identifying and sorting documents, even when IDs are null or duplicated.
DOCUMENT_KEY = ["place", "variant"]

_MAX_SORT_POSITION = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = weakref.WeakSet()


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. Rows share a key only if they have the same ID and text."""
    sort_position = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_SORT_POSITION))
    return [
        sort_position.alias("place"),
        F.xxhash64(F.col("doc_id").isNull(), sanitized_text()).alias("variant"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(document_id(), sanitized_text().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns along with the columns from ``select_texts``."""
    return docs.select(*document_key(), document_id(), sanitized_text().alias("text"))


def wrap_row_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``columns`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return stash(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], ColumnBatches], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields columns as Arrow arrays, NumPy arrays or lists.

    Sets the session's Arrow batch limit to 4 MB unless one is already configured. Spark's default
    batches are large for document-sized rows, and both the JVM and Python hold them off-heap.
    """
    _distribute_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4000000")
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors via the shared scratch directory, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files("dipstick"), "dipstick"):
            zip_file.writestr(name, source)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{generate_scratch_path(spark)}.zip"
    )
    file_system = path.getFileSystem(context._jsc.hadoopConfiguration())
    stream = file_system.create(path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    context.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_library.add(context)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
