"""Connected components and PageRank for undirected graphs, implemented as iterative joins.

Every step aggregates before shuffling and uses plain shuffle joins that adaptive query execution
(AQE) can split, so high-degree nodes don't cause straggler tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from exemptlake.operators.joins import join_aggregated
from exemptlake.session import materialize, scratch_tables

# PageRank's query plan grows with every iteration, so truncate the lineage at this interval.
_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``, ...) in both directions, as (``node``, ``neighbour``, ...)."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "*").drop(
        "a", "b"
    )


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined_df = df.join(leaders.toDF(node_col, "_leader"), node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``'s leader: the node with the lowest hash among itself and its neighbours."""
    endpoint_exprs = (
        f"struct(xxhash64({col}, {seed}) hash, {col} id)"
        for col in ("node", "neighbour")
    )
    leader = expr(f"min(least({', '.join(endpoint_exprs)})).id AS component")
    return symmetrize_edges(edges).groupBy("node").agg(leader)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``.

    Repeatedly contracts every node into its leader until no edges remain. Each iteration picks
    leaders with a new seed, so even a long path shrinks by a constant factor and the number of
    iterations is logarithmic. See Bögeholz, Brand and Todor, "In-database connected component
    analysis" (2020).
    """
    edges = materialize(edges.select("a", "b"))
    leader_mappings: list[DataFrame] = []
    with scratch_tables(edges.sparkSession) as write_scratch:
        while not leader_mappings or not edges.isEmpty():
            leaders = write_scratch(_find_leaders(edges, seed=len(leader_mappings)))
            contracted_edges = _relabel_nodes(
                _relabel_nodes(edges, "a", leaders), "b", leaders
            ).filter("a <> b")
            edges = write_scratch(
                contracted_edges.selectExpr(
                    "least(a, b) a", "greatest(a, b) b"
                ).distinct()
            )
            leader_mappings.append(leaders)
        # Compose the mappings in reverse so each join is only as large as the graph at that step.
        components = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            components = _relabel_nodes(leaders, "component", components)
        return materialize(components)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in the edges (``a``, ``b``, ``weight``).

    ``strength`` is the node's total edge weight. Scores are initialized uniformly and updated
    synchronously, so they sum to 1.
    """
    directed_edges = materialize(symmetrize_edges(edges))
    strengths = directed_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    num_nodes = max(strengths.count(), 1)
    scores = strengths.withColumn("score", lit(1 / num_nodes))
    incoming_score = F.sum(expr("score * weight / strength"))
    agg_exprs = [
        F.sum("weight").alias("strength"),
        ((1 - damping) / num_nodes + damping * incoming_score).alias("score"),
    ]
    for iteration in range(1, iterations + 1):
        contributions = join_aggregated(
            directed_edges, scores, ["node"], "inner", at_most=num_nodes
        )
        scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(*agg_exprs)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores
