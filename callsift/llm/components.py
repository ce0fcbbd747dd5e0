"""Connected components for corpus-scale edge lists, using only DataFrame operations.

Nothing is broadcast or collected. High-degree nodes are aggregated before each shuffle, and both
sides of every join come directly from a shuffle, so adaptive query execution can split skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.sources.scratch import materialize


def find_min_id_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge with its ``component``, the smallest reachable node.

    ``edges`` must have exactly two columns, the endpoints of each edge. Direction and duplicates do
    not matter, and self-loops and edges with a null endpoint are ignored.

    Each iteration contracts the nodes that choose the same representative. The first two choose the
    smallest id, which resolves any star graph. Later ones use a pseudorandom order, so even a long
    chain takes O(log n) iterations. Every iteration is materialized, so losing an executor only
    requires recomputing the current one.
    """
    edges = _materialize_edges(edges.toDF("node", "other"))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(
            _choose_representatives(edges, draw=len(mappings) // 2), "merges"
        )
        edges = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "node", mapping), "other", mapping
            ).distinct()
        )
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = _relabel_nodes(mapping, "component", components)
    components = materialize(components, "members")
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node")), "smallest"
    )
    return _relabel_nodes(components, "component", min_ids)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("other")), "links")


def _choose_representatives(edges: DataFrame, draw: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours.

    Nodes are ordered by a hash seeded with ``draw``, or by id if ``draw`` is 0.
    """
    endpoints = [
        F.struct(
            (F.xxhash64(F.lit(draw), node) if draw else F.lit(0)).alias("lot"),
            node.alias("id"),
        )
        for node in (F.col("node"), F.col("other"))
    ]
    candidates = edges.select(
        F.least(*endpoints).alias("offer"),
        F.explode(F.array("node", "other")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(df.columns)
