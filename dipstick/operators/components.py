"""Connected components of a graph in which each node has at most one outgoing edge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipstick.operators.joins import lookup
from dipstick.session import stash

# Nodes whose ids differ only in this many low bits form a block.
_BLOCK_BITS = 5


def find_connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    ``edges`` has at most one ``partner`` per ``scope`` and ``node``. Every path ends either at a node
    with no outgoing edge, which is its own label, or in a cycle, whose minimum node is the label.

    Paths within a block of nearby ids are compressed in a single row, which resolves a typical store in
    one pass. Pointer jumping then doubles the path length covered on each iteration: a chain of a million
    nodes takes at most about twenty joins, and no task holds a whole component.
    """
    compressed_edges = _compress_paths_within_blocks(edges, scope)
    paths = stash(
        compressed_edges.withColumns(
            dict.fromkeys(["ahead", "least", "label"], F.col("partner"))
        )
    )
    while not _has_converged(paths, scope):
        paths = stash(_jump_pointers(paths, scope))
    return paths.select(scope, "node", "label")


def _compress_paths_within_blocks(edges: DataFrame, scope: str) -> DataFrame:
    """Point each node to where its path ends or leaves the block, or to the minimum node of its cycle."""
    block_size = F.size("partners")

    def follow_edge(acc: Column, step: Column) -> Column:
        next_node = F.coalesce(F.try_element_at("partners", acc["at"]), acc["at"])
        min_node = F.when(step <= block_size, next_node).otherwise(
            F.least(acc["least"], next_node)
        )
        return F.struct(next_node.alias("at"), min_node.alias("least"))

    initial = F.struct(F.col("node").alias("at"), F.col("node").alias("least"))
    return (
        edges.groupBy(scope, F.shiftright("node", _BLOCK_BITS))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("node", "partner"))).alias(
                "partners"
            )
        )
        .withColumn("node", F.explode(F.map_keys("partners")))
        .select(
            scope,
            "node",
            F.aggregate(F.sequence(F.lit(1), block_size * 2), initial, follow_edge)[
                "least"
            ].alias("partner"),
        )
    )


def _has_converged(paths: DataFrame, scope: str) -> bool:
    partner_labels = paths.selectExpr(
        scope, "node AS partner", "label AS partner_label"
    )
    labelled_edges = lookup(paths, partner_labels, [scope, "partner"], "left")
    return labelled_edges.where(
        F.col("label") != F.coalesce("partner_label", "partner")
    ).isEmpty()


def _jump_pointers(paths: DataFrame, scope: str) -> DataFrame:
    """Extend each path with the path of its end node, and label it with the minimum node of the extension."""
    next_paths = paths.selectExpr(
        scope, "node AS ahead", "ahead AS further", "least AS least_further"
    )
    label = F.coalesce("least_further", "ahead")
    return lookup(paths, next_paths, [scope, "ahead"], "left").select(
        scope,
        "node",
        "partner",
        F.coalesce("further", "ahead").alias("ahead"),
        F.least("least", label).alias("least"),
        label.alias("label"),
    )
