"""Iterative graph algorithms built on joins and aggregations.

Each pass is materialized, so losing an executor requires recomputing only one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.operators.joins import join_lookup
from playshelf.sources.scratch import materialize, materialize_and_measure

STEPS_PER_PASS = 5


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(links, _min_neighbours(links, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(links, _min_neighbours(links, "high"), "high")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    ``edges`` holds undirected edges as two numeric columns. The minimum nodes themselves are omitted from the result.
    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond", whose
    number of passes grows logarithmically with path length.
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    # A pass only lowers endpoints or merges edges, so an unchanged edge count and endpoint sum imply convergence.
    metric_exprs = {
        "links": F.count("*"),
        "ends": F.sum(F.col("high").cast("decimal(20,0)") + F.col("low")),
    }
    links, metrics = materialize_and_measure(
        links.filter("high != low").distinct(), **metric_exprs
    )
    previous_metrics = None
    while metrics != previous_metrics:
        previous_metrics = metrics
        links, metrics = materialize_and_measure(
            _small_star(_large_star(links)), **metric_exprs
        )
    return links.toDF("node", "component")


def _shuffle_join(rows: DataFrame, node_values: DataFrame, on: str) -> DataFrame:
    """Shuffle-join per-node values, since a broadcast would send them all through the driver on every iteration."""
    return join_lookup(rows, node_values.hint("shuffle_hash"), on)


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (``share``) from each ``source`` to each adjacent ``node``.

    Zero-weight self-loops keep nodes without incoming edges in the result.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = damping * F.col("weight") / F.col("outgoing")
    transitions = _shuffle_join(edges, out_weights, "source").select(
        "source", "target", probability
    )
    return transitions.union(nodes.select("node", "node", F.lit(0.0))).toDF(
        "source", "node", "share"
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, base_score: float
) -> DataFrame:
    """Run ``STEPS_PER_PASS`` power iterations in one job, so that the edges are shuffled only once."""
    current = scores.select("node", "score")
    for _ in range(STEPS_PER_PASS):
        contribs = _shuffle_join(transitions, current.toDF("source", "score"), "source")
        current = contribs.groupBy("node").agg(
            (F.sum(F.col("share") * F.col("score")) + base_score).alias("score")
        )
    return (
        scores.withColumn("before", F.col("score"))
        .drop("score")
        .join(current.hint("shuffle_hash"), "node")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``source``, ``target`` and ``weight``.

    Iteration stops when the L1 change over a pass, relative to the total score, is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    transitions = materialize(_build_transitions(nodes, edges, damping))
    non_dangling = edges.select(
        F.col("source").alias("node"), F.lit(True).alias("has_exit")
    ).distinct()
    metric_exprs = {
        "size": F.count("*"),
        "total": F.sum("score"),
        "with_exit": F.sum(F.when(F.col("has_exit"), F.col("score")).otherwise(0)),
        "moved": F.sum(F.abs(F.col("score") - F.col("before"))),
    }
    initial_scores = _shuffle_join(nodes, non_dangling, "node").withColumns(
        {"score": F.lit(1.0), "before": F.lit(0.0)}
    )
    scores, metrics = materialize_and_measure(initial_scores, **metric_exprs)
    while metrics["size"] and metrics["moved"] > tolerance * metrics["total"]:
        # Redistribute the score from teleportation and dangling nodes uniformly.
        base_score = (metrics["total"] - damping * metrics["with_exit"]) / metrics[
            "size"
        ]
        scores, metrics = materialize_and_measure(
            _run_power_iterations(scores, transitions, base_score), **metric_exprs
        )
    return scores.select(
        *nodes.columns, (F.col("score") / (metrics["total"] or 1)).alias("score")
    )
