"""Column expressions for individual gauge readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipstick.fleet import FAULT_VOLUME, TANK, TOTAL


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_tank() -> Column:
    """Check whether the row represents a single tank."""
    return F.col("storage_type_id") == TANK


def is_displayed_storage() -> Column:
    """Check whether the storage type is displayed in the UI (all types except totals)."""
    return F.col("storage_type_id") != TOTAL


def has_valid_volume() -> Column:
    """Check whether ``gross_volume`` is a valid measurement rather than a probe fault value."""
    return (F.col("gross_volume") > 0) & (F.col("gross_volume") < FAULT_VOLUME)


def whole_gallons(volume_col: str) -> Column:
    """Truncate a volume toward zero, as displayed in the UI."""
    return F.col(volume_col).try_cast("bigint")


def is_low(
    volume_col: str = "gross_volume", threshold_col: str = "warning_level"
) -> Column:
    """Check whether the truncated volume is at or below the threshold. A null volume counts as low, to be safe."""
    gallons = F.col(volume_col)
    threshold = F.col(threshold_col).cast("double")
    return F.coalesce(
        F.when(threshold >= 0, gallons < threshold + 1).otherwise(gallons <= threshold),
        F.lit(True),
    )


def contents() -> Column:
    """Return the combined fuel and water volume in gallons."""
    return F.col("gross_volume") + F.col("gross_water_volume")


def capacity() -> Column:
    """Return the total storage capacity in gallons."""
    return F.col("gross_volume") + F.col("ullage") + F.col("gross_water_volume")


def fill_ratio() -> Column:
    """Return the fraction of capacity filled, or null if the capacity is zero."""
    return F.try_divide(contents(), capacity())


def band(
    value_col: str,
    lower_threshold_col: str,
    upper_threshold_col: str,
    labels: tuple[str, str, str],
) -> Column:
    """Bucket a value into one of three labeled bands, using each threshold as an inclusive upper bound."""
    reading = F.col(value_col)
    return (
        F.when(reading <= F.col(lower_threshold_col), labels[0])
        .when(reading <= F.col(upper_threshold_col), labels[1])
        .when(reading.isNotNull(), labels[2])
    )
