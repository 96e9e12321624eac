"""Graph algorithms as iterative joins over an edge table with ``source`` and ``target`` columns.

Neighbours are aggregated, never collected into lists, so high-degree nodes need no extra memory.
Lineage is truncated by checkpointing to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from kerbstone.operators.joins import fits_broadcast, join_skewed_groups
from kerbstone.workspace import checkpoint_dataframe

STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n iterations, not n.
    """
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    while True:
        oriented_edges = checkpoint_dataframe(oriented_edges)
        nodes = checkpoint_dataframe(_summarize_neighbours(oriented_edges))
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if nodes.filter(col("smallest").isNotNull() & (col("links") > 1)).isEmpty():
            break
        oriented_edges = _small_star(_large_star(oriented_edges, nodes))
    leaves = oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    return leaves.union(roots)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, within a relative error of ``tolerance``.

    With probability ``damping``, the random walk follows an edge chosen in proportion to its
    ``weight``. Otherwise, and always at a dangling node, it teleports to a random node. Both
    endpoints of every edge must be in ``nodes``.

    The scores are proportional to the solution of ``score = teleport + inflow(score)`` for any
    positive ``teleport``. If an iteration changes no score by more than ``e * teleport``, every
    score is within a relative error ``e`` of that solution, so convergence guarantees the bound.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = checkpoint_dataframe(_build_transition_matrix(nodes, edges, damping))
    scores = nodes.select("node", lit(1.0).alias("score"))
    broadcast_scores = fits_broadcast(scores)
    if broadcast_scores:
        # With broadcast scores, partitioning by target avoids a shuffle in each iteration.
        transitions = transitions.repartition("target")
    teleport = 1 - damping
    delta = col("score") - col("previous")
    while True:
        scores = checkpoint_dataframe(
            _run_power_iterations(transitions, scores, teleport, broadcast_scores)
        )
        total, max_delta, mean_delta = scores.agg(
            F.sum("score"), F.max(F.abs(delta)), avg(delta)
        ).first()
        if total is None or max_delta <= teleport * tolerance / 2:
            return scores.select("node", (col("score") / (total or 1.0)).alias("score"))
        # Redistribute exactly the mass lost per iteration so that the total stops drifting.
        teleport -= mean_delta


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its degree (``links``) and its ``smallest`` lower neighbour, if any."""
    endpoints = edges.select("low", explode(array("low", "high")).alias("node"))
    min_neighbour = F.min(nullif("low", "node")).alias("smallest")
    return endpoints.groupBy("node").agg(min_neighbour, count("*").alias("links"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    internal_nodes = nodes.filter(col("links") > 1).withColumnRenamed("node", "low")
    joined_df = join_skewed_groups(edges, internal_nodes, ["low"], "links", "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    leaf = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined_df = edges.join(min_neighbours, "high")
    return joined_df.select(leaf.alias("high"), col("smallest").alias("low")).distinct()


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the damped transition probability (``share``) from each source to each target."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops retain nodes with no incoming edges and carry the previous scores.
    return transitions.union(nodes.select("node", "node", lit(0.0)))


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, teleport: float, broadcast_scores: bool
) -> DataFrame:
    """Run ``STEPS_PER_CHECKPOINT`` iterations and return each score with its ``previous`` value."""
    join_condition = col("source") == col("node")
    score = (teleport + F.sum(col("share") * col("score"))).alias("score")
    previous = F.max(when(col("source") == col("target"), col("score"))).alias(
        "previous"
    )
    target = col("target").alias("node")
    for _ in range(STEPS_PER_CHECKPOINT):
        contributions = transitions.join(
            broadcast(scores) if broadcast_scores else scores, join_condition
        )
        scores = contributions.groupBy(target).agg(score, previous)
    return scores
