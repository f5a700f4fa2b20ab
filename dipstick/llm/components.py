"""Connected components: in-memory for small graphs within a task, and distributed on Spark for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.llm.corpus import store
from dipstick.operators.joins import lookup


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all rows whose labels are connected by ``edges`` (``left``, ``right``).

    Each iteration maps every label to the label with the smallest hash in its neighborhood, then contracts
    the graph. Rehashing on each iteration eliminates a constant fraction of the labels, and a clique or
    star collapses immediately. High-degree labels only go through partial aggregations and splittable joins.
    """
    edges, iteration = store(edges), 0
    while not edges.isEmpty():
        endpoints = F.array("left", "right")
        neighbors = edges.withColumn("old", F.explode(endpoints)).select(
            "old", F.explode(endpoints).alias("new")
        )
        mapping = store(
            neighbors.groupBy("old").agg(
                F.min_by("new", F.xxhash64("new", F.lit(iteration))).alias("new")
            )
        )
        labels = _remap_labels(labels, "label", mapping)
        contracted = _remap_labels(
            _remap_labels(edges, "left", mapping), "right", mapping
        ).where(F.col("left") != F.col("right"))
        ordered = contracted.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = store(ordered.distinct())
        iteration = iteration + 1
    return labels


def _remap_labels(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.withColumnRenamed("old", column), [column], "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)
