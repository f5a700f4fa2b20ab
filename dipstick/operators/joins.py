"""Joins between a large, skewed fact table and a dimension table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.operators.slicing import detect_skewed_keys
from dipstick.session import fits_broadcast, stash


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can always split skewed partitions.

    Spark broadcasts the dimension if its measured size allows and otherwise shuffles both sides.
    It splits a skewed shuffle partition only if no adjacent operator shares the join's
    partitioning. Adding a hash of the keys as a join key gives the join its own partitioning.
    """
    for key in keys:
        if facts.schema[key].dataType != dimension.schema[key].dataType:
            raise TypeError(
                f"Key {key} has different types on the two sides of the join."
            )
    key_hash = F.xxhash64(*keys)
    left, right = (df.withColumn("_digest", key_hash) for df in (facts, dimension))
    return left.join(right, ["_digest", *keys], how).drop("_digest")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join facts that may be highly repetitive to a stored dimension with a fixed number of rows per key.

    A small dimension is broadcast in full. Above the broadcast limit, only its rows for the few skewed
    keys are broadcast, and the remaining facts are shuffled. AQE alone is not enough: it detects skew by
    compressed size, and the rows from a gauge that floods the log compress to almost nothing.
    """
    is_skewed = None if fits_broadcast(dimension) else detect_skewed_keys(facts, keys)
    if is_skewed is None:
        return lookup(facts, dimension, keys, how)
    skewed_joined = facts.where(is_skewed).join(
        F.broadcast(dimension.where(is_skewed)), keys, how
    )
    return lookup(facts.where(~is_skewed), dimension, keys, how).unionByName(
        skewed_joined
    )


def null_safe_lookup(
    facts: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner join on ``keys`` with null-safe equality."""
    left, right = (df.withColumn("_key", F.struct(*keys)) for df in (facts, dimension))
    return left.join(right.drop(*keys), "_key").drop("_key")


def right_outer_lookup(
    facts: DataFrame, dimension: DataFrame, keys: list[str]
) -> DataFrame:
    """Right outer join on ``keys``: each unmatched dimension row appears once, with null fact columns.

    Spark cannot split skewed partitions on the left side of a right outer join, so this unions an
    inner join with the unmatched dimension rows.
    """
    facts = stash(facts)
    unmatched = dimension.join(facts.select(*keys).distinct(), keys, "left_anti")
    return join_dimension(facts, dimension, keys).unionByName(
        unmatched, allowMissingColumns=True
    )
