"""Select the latest or maximum row per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dipstick.functions.gauges import all_not_null
from dipstick.operators.joins import lookup
from dipstick.operators.slicing import input_split_salt
from dipstick.session import fits_broadcast, stash


def get_latest_rows(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Return all rows with the latest ``time_col`` for their key, including ties and duplicates.

    Rows with a null key or timestamp are dropped. If the latest timestamps fit the session's broadcast
    limit, a broadcast semi join filters a second scan and the log is not shuffled. Otherwise, only the
    latest rows per key within each input split are shuffled.
    """
    valid_df = df.where(all_not_null(*keys, time_col))
    latest_times = stash(valid_df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))
    if fits_broadcast(latest_times):
        latest_df = valid_df.join(
            F.broadcast(latest_times), [*keys, time_col], "left_semi"
        )
    else:
        latest_df = lookup(
            _prefilter_latest_rows(valid_df, keys, time_col),
            latest_times,
            [*keys, time_col],
            "left_semi",
        )
    return latest_df.select(*df.columns)


def _prefilter_latest_rows(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Return a small superset of the latest rows for each key.

    Spark pushes the rank-1 filter below the shuffle. Salting distributes the remaining rows across
    many tasks, even if one gauge has sent a huge number of duplicates of its latest reading.
    """
    latest_first_window = Window.partitionBy(*keys, "_salt").orderBy(F.desc(time_col))
    return (
        df.withColumn("_salt", input_split_salt())
        .withColumn("_rank", F.rank().over(latest_first_window))
        .where(F.col("_rank") == 1)
    )


def get_max_row_per_key(
    df: DataFrame, keys: list[str], order_cols: list[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, breaking ties on the other columns. Nulls sort lowest.

    Partial aggregation means each input split shuffles only one row per key. It can also run incrementally:
    applying it to earlier results plus new rows is equivalent to applying it to all rows at once.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*df.columns)
