"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
steps grows logarithmically with the longest path, and no step increases the edge count. Edges
always point from a ``node`` to a smaller ``root``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to its root, the smallest node in its component.

    Roots themselves and nodes with only self-loops are omitted.
    """
    edges = _materialize_edges(raw_edges)
    steps = itertools.cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = _materialize_edges(next(steps)(edges))
    return edges


def _materialize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.select(
        F.greatest(*raw_edges.columns), F.least(*raw_edges.columns)
    ).toDF("node", "root")
    return materialize(edges.filter("node != root").distinct(), "edges")


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node among its root and that root's neighbours."""
    root_parents = _min_roots(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, root_parents, "root", salt_by="node")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its smallest root."""
    joined = lookup_join(edges, _min_roots(edges), "node", salt_by="root")
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source_node.alias("node"), "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(False), "root", F.lit(True))
    )
    is_root = F.col("is_root")
    role_count = F.count_if(~is_root) + F.max(is_root).cast("int")
    return (
        endpoints.toDF("end", "is_root")
        .groupBy("end")
        .agg(role_count.alias("n"))
        .filter("n > 1")
        .isEmpty()
    )
