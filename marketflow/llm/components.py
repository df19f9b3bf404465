"""Connected components via distributed union-find, using only DataFrame operations.

Each pass hooks every node to its smallest neighbour, compresses paths by pointer jumping, and contracts the remaining
edges onto the roots. Every root is merged within two passes, so a component of n nodes takes O(log n) passes of
O(log n) jumps. Rows are never grouped by component: minima use map-side partial aggregation, and the joins are
lookups whose skewed partitions are split by adaptive query execution (AQE).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from marketflow.sources.scratch import Scratch


def replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root. Nodes missing from ``roots`` are left unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter("node <> root").select(*endpoints).distinct()


def _compress_paths(forest: DataFrame, scratch: Scratch) -> DataFrame:
    while True:
        compressed = scratch.table(
            replace_with_root(forest.withColumn("parent", col("root")), "root", forest)
        )
        forest = compressed.select("node", "root")
        if compressed.filter("root <> parent").isEmpty():
            return forest


def find_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to ``root``, the smallest node in its connected component.

    Root nodes have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    forests = []
    active_edges = scratch.table(_orient_edges(edges.toDF("node", "root")))
    while not active_edges.isEmpty():
        forests.append(
            _compress_paths(
                active_edges.groupBy("node").agg(F.min("root").alias("root")), scratch
            )
        )
        contracted = replace_with_root(
            replace_with_root(active_edges, "node", forests[-1]), "root", forests[-1]
        )
        active_edges = scratch.table(_orient_edges(contracted))
    roots = forests.pop() if forests else active_edges
    for forest in reversed(forests):
        roots = scratch.table(
            replace_with_root(forest, "root", roots).unionByName(roots)
        )
    return roots.select("node", "root")
