"""Weighted PageRank by power iteration, with the scores kept in Spark throughout.

Each iteration needs the total rank mass that is about to teleport. That total is linear in the
previous iteration's ranks, so it is carried as an extra row with a null node. An iteration is then
a single join and aggregate, and several iterations run as one Spark query. Teleport transitions are
salted into buckets (``lane``), with that row replicated to each, to avoid a hot join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwake.operators.common.joins import join_per_group
from tailwake.operators.common.sizing import get_shuffle_partitions
from tailwake.runtime.workspace import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
)

# Iterations between convergence checks. Each check materializes the ranks.
_STEPS_PER_CHECK = 9
_LANES_PER_PARTITION = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each ``node`` with its ``out_weight``, ``in_weight`` and ``score``. Scores sum to 1.

    Expects one row per ``source`` and ``target``, both non-null, with a positive ``weight``.
    ``tolerance`` applies to each score's relative error, estimated for worst-case convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges)
    nodes, node_metrics = materialize_with_metrics(
        _nodes(edges, damping), n_nodes=F.count("*")
    )
    uniform_share = 1 / max(node_metrics["n_nodes"], 1)
    n_salt_buckets = _LANES_PER_PARTITION * get_shuffle_partitions(edges.sparkSession)
    salt = F.expr(f"if(node IS NULL, pmod(hash(target), {n_salt_buckets}), 0)")
    transitions = materialize(
        _moves(edges, nodes, uniform_share).withColumn("lane", salt)
    )
    drop_scratch_tables(edges)

    teleport_mass = nodes.agg(F.avg("jumping").alias("share"))
    ranks = nodes.withColumn("share", F.lit(uniform_share))
    ranks = ranks.unionByName(teleport_mass, allowMissingColumns=True)
    # Each iteration scales the error by at most the damping factor, so the latest change bounds it.
    contraction = damping**_STEPS_PER_CHECK
    while True:
        shares = _advance(ranks.select("node", "share"), transitions, n_salt_buckets)
        previous_ranks = ranks
        baseline = ranks.withColumn("before", F.col("share")).drop("share")
        ranks, metrics = materialize_with_metrics(
            join_per_group(baseline, shares, ["node"]),
            change=F.expr("coalesce(max(abs(share / before - 1)), 0)"),
            total=F.expr("sum(share / leaving)"),
        )
        drop_scratch_tables(previous_ranks, nodes)
        if metrics["change"] * contraction / (1 - contraction) <= tolerance:
            break

    drop_scratch_tables(transitions)
    score = (F.expr("share / leaving") / metrics["total"]).alias("score")
    return ranks.filter("node IS NOT NULL").select(
        "node", "out_weight", "in_weight", score
    )


def _nodes(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each node's weights and transition probabilities.

    A node is left either by teleporting (``jumping``) or along an edge (``following``). Self-loops
    only delay the random walk and slow convergence, so they are skipped. To compensate, each node's
    final share is divided by its probability of ``leaving``.
    """
    endpoints = "stack(2, source, true, target, false) AS (node, sends)"
    self_loop_ratio = (
        "try_divide(sum(if(sends AND loops, weight, 0)), sum(if(sends, weight, 0)))"
    )
    return (
        edges.selectExpr(endpoints, "weight", "source = target AS loops")
        .groupBy("node")
        .agg(
            F.expr("sum(if(sends, weight, 0)) AS out_weight"),
            F.expr("sum(if(sends, 0, weight)) AS in_weight"),
            F.expr(f"1 - {damping}D * coalesce({self_loop_ratio}, 0) AS leaving"),
        )
        .withColumn(
            "jumping", F.expr(f"if(out_weight > 0, {1 - damping}D / leaving, 1)")
        )
        .withColumn("following", F.expr(f"{damping}D / leaving"))
    )


def _moves(edges: DataFrame, nodes: DataFrame, uniform_share: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from each ``node`` to each ``target``."""
    edge_transitions = (
        edges.filter("source != target")
        .join(nodes, F.expr("source = node"))
        .selectExpr("node", "target", "weight / out_weight * following AS chance")
    )
    transitions = edge_transitions.union(
        nodes.selectExpr("null", "node", f"{uniform_share}D")
    )
    teleport_contributions = (
        transitions.join(nodes.selectExpr("node AS target", "jumping"), "target")
        .groupBy("node")
        .agg(F.lit(None), F.expr("sum(chance * jumping)"))
    )
    return transitions.union(teleport_contributions)


def _advance(
    shares: DataFrame, transitions: DataFrame, n_salt_buckets: int
) -> DataFrame:
    salts = F.expr(
        f"explode_outer(sequence(0, if(node IS NULL, {n_salt_buckets - 1}, 0)))"
    )
    for _ in range(_STEPS_PER_CHECK):
        shares = (
            join_per_group(
                transitions, shares.withColumn("lane", salts), ["node", "lane"]
            )
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("sum(share * chance) AS share"))
        )
    return shares
