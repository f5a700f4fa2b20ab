"""Delimited file formats for data exchanged between jobs and exported to users."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipstick.fleet import STORAGE_KEY
from dipstick.sinks.publication import Publication
from dipstick.sources.schemas import SETUP_TABLE_SCHEMA, SNAPSHOT_SCHEMA

# Represents null in pipe-delimited files and snapshot documents.
NULL_MARKER = "None"

# Unicode noncharacters, which should never occur in text. Using them as the null marker makes Spark
# distinguish a quoted empty field (empty string) from an unquoted one (null).
_TEXT_SENTINEL = "\uffff\ufffe"


def unquoted(field: Column) -> Column:
    """Serialize a field for pipe-delimited formats that do not support quoting.

    Readers reject lines with extra fields, so embedded pipes are replaced with broken bars and
    line breaks with spaces.
    """
    return F.coalesce(
        F.translate(field.cast("string"), "|\n\r", "¦  "), F.lit(NULL_MARKER)
    )


def find_changed_names(
    df: DataFrame, round_trip_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each store, tank or product ``name`` altered by a round trip, with the new value in ``instead``."""
    names_df = df.unpivot(
        STORAGE_KEY, ["store_name", "tank_name", "product_name"], "field", "name"
    )
    round_trip_df = names_df.withColumn("instead", round_trip_fn(F.col("name")))
    return round_trip_df.where(
        F.col("name").isNotNull() & ~F.col("name").eqNullSafe(F.col("instead"))
    ).distinct()


@dataclass(frozen=True)
class DelimitedFile:
    """A headerless delimited format that round-trips values losslessly.

    Fields containing the separator, a quote or a line break are quoted, with embedded quotes doubled.
    """

    schema: StructType
    separator: str
    null_text: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write one file per partition; file name order preserves row order."""
        options = {
            "nullValue": self.null_text,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        df.select(*self.schema.names).write.options(**self._dialect, **options).csv(
            path
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory; a malformed record fails the job."""
        options = {
            "nullValue": self.null_text or _TEXT_SENTINEL,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            "multiLine": True,
            "mode": "FAILFAST",
        }
        return (
            spark.read.schema(self.schema).options(**self._dialect, **options).csv(path)
        )

    def publish(self, df: DataFrame, target: Publication) -> str:
        """Replace ``target`` with ``df`` and return the new data directory."""
        return target.replace_with(lambda path: self.write(df, path))

    @property
    def _dialect(self) -> dict:
        return {
            "sep": self.separator,
            "escape": '"',
            "charToEscapeQuoteEscaping": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


SNAPSHOT_FILE = DelimitedFile(SNAPSHOT_SCHEMA, "|", NULL_MARKER)
SETUP_FILE = DelimitedFile(SETUP_TABLE_SCHEMA, ",", "")
