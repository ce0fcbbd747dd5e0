"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.joins import join_skewed
from callsift.session import run_concurrently
from callsift.sources.scratch import ScratchSteps, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies each node's connected component.

    ``nodes`` has the column ``node`` and should be materialized; ``edges`` has ``node`` and
    ``other``. Each iteration merges the nodes that select the same neighbor as representative.
    Using a new random order each time shrinks any graph by a constant fraction, so even a long
    path takes only O(log n) iterations. Every iteration is materialized, which truncates the
    lineage and limits recomputation after an executor failure to that iteration.
    """
    members = nodes.withColumn("component", F.col("node"))
    edges = _symmetrize_edges(edges)
    scratch = ScratchSteps(nodes.sparkSession)
    iteration = 0
    while not edges.isEmpty():
        iteration += 1
        with scratch.step():
            members, edges = _contract_graph(members, edges, iteration)
    return members


def _contract_graph(
    members: DataFrame, edges: DataFrame, iteration: int
) -> list[DataFrame]:
    neighbors = edges.select(
        "node", F.explode(F.array("node", "other")).alias("neighbour")
    )
    representative = F.min_by("neighbour", F.xxhash64(F.lit(iteration), "neighbour"))
    merges = materialize(
        neighbors.groupBy("node").agg(representative.alias("choice")), "merges"
    )

    def relabel_edges() -> DataFrame:
        src_relabeled = _apply_merges(edges, "node", merges, "other")
        return _symmetrize_edges(_apply_merges(src_relabeled, "other", merges, "node"))

    def relabel_members() -> DataFrame:
        return materialize(
            _apply_merges(members, "component", merges, "node"), "members"
        )

    return run_concurrently(members.sparkSession, relabel_members, relabel_edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("node") != F.col("other"))
    directed = without_self_loops.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return materialize(directed.distinct(), "links")


def _apply_merges(
    rows: DataFrame, column: str, merges: DataFrame, salt_col: str
) -> DataFrame:
    joined = join_skewed(
        rows, merges.toDF(column, "choice"), [column], [salt_col], "left"
    )
    return joined.withColumn(column, F.coalesce("choice", column)).drop("choice")
