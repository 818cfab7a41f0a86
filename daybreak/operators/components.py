"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and long chains converge in a logarithmic number of iterations. Both
steps are salted, so the root of a giant component does not become a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct
from daybreak.operators.partitioning import with_group_aggregates
from daybreak.sources.storage import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes have no row of their own."""
    directed = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    parent_edges = directed.filter(F.col("node") != F.col("parent")).distinct()
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)), "components")
    return parent_edges.withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node, parent = F.col("node"), F.col("parent")
    neighbours = edges.select(
        F.inline(
            F.array(
                make_struct(centre=node, other=parent),
                make_struct(centre=parent, other=node),
            )
        )
    )
    with_min = with_group_aggregates(
        neighbours, ["centre"], "other", F.min("other").alias("least")
    ).filter("other > centre")
    return with_min.select(
        F.col("other").alias("node"), F.least("least", "centre").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min = with_group_aggregates(
        edges, ["node"], "parent", F.min("parent").alias("least")
    )
    return with_min.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = F.array(
        make_struct(end=F.col("node"), is_child=True),
        make_struct(end=F.col("parent"), is_child=False),
    )
    nodes = (
        edges.select(F.inline(endpoints))
        .groupBy("end")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").isEmpty()
