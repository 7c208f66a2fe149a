"""Graph algorithms implemented as iterative joins over ``source`` and ``target`` edge tables.

Each algorithm runs to convergence with no iteration limit, and checkpoints to the shared directory
to truncate its lineage. Only counts and a few other aggregates are collected to the driver.
"""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.operators.joins import broadcast_if_small, materialize_lookup, total_bytes
from docglean.operators.sets import union_all
from docglean.scratch import checkpoint, checkpoint_with_metric, materialize_to_parquet

_LEVELS_PER_CHECKPOINT = 3
_STEPS_PER_PASS = 8


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its ``depth`` and ``parent``.

    ``depth`` is the shortest distance from any start ``node``, and ``parent`` is the lowest
    predecessor in the previous level. Edges into visited nodes are pruned at each level, so the
    work shrinks as the search proceeds.
    """
    frontier = start_nodes.selectExpr(
        "node", "0 AS depth", "if(false, node, NULL) AS parent"
    ).distinct()
    remaining_edges = edges.select("source", "target")
    levels = []
    while True:
        frontier, size_bytes = checkpoint_with_metric(frontier, total_bytes(frontier))
        levels.append(frontier)
        if not size_bytes:
            return union_all(levels)
        frontier_nodes = broadcast_if_small(frontier.select("node"), size_bytes)
        remaining_edges = remaining_edges.join(
            frontier_nodes.toDF("target"), "target", "left_anti"
        )
        if len(levels) % _LEVELS_PER_CHECKPOINT == 1:
            remaining_edges = checkpoint(remaining_edges)
        frontier = (
            remaining_edges.join(frontier_nodes.toDF("source"), "source", "left_semi")
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(len(levels)).alias("depth"), F.min("source").alias("parent"))
        )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the component's representative ``node``.

    The first iteration merges every node into its lowest neighbour, which resolves cliques and
    stars centred on their lowest node. Later iterations merge into the neighbour with the lowest
    hash. The hash changes each iteration, so any graph, including a long chain, shrinks by a steady
    factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    for iteration in itertools.count():
        undirected_edges = edges.filter("source != target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        undirected_edges, edge_count = checkpoint_with_metric(
            undirected_edges.distinct(), F.count("*")
        )
        if not edge_count:
            break
        rank_expr = (f"xxhash64({iteration}, {{}})" if iteration else "{}").format
        lower_endpoint = (
            f"if({rank_expr('source')} < {rank_expr('target')}, source, target)"
        )
        mapping = materialize_to_parquet(
            undirected_edges.selectExpr(
                "explode(array(source, target)) AS node", f"{lower_endpoint} AS lower"
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(lower, {rank_expr('lower')}) AS component"))
        )
        mappings.append(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(undirected_edges, "source", mapping), "target", mapping
        )

    labelled = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled
    # Later iterations have fewer nodes, so compose the mappings in reverse order.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(
            mappings.pop(), "component", final_mapping
        ).select("node", "component")
    return _relabel_nodes(labelled, "component", final_mapping)


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = rows.join(mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(
        *rows.columns
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, scaled to a mean of 1. Edges must be distinct.

    Dangling nodes distribute their score across all nodes. This only scales the solution, so the
    loop drops that mass and rescales the result at the end. If no score has a residual (its change
    in one more step) above ``r``, each has a relative error of at most ``r / (1 - damping)``. The
    loop stops once this bound guarantees that every rescaled score is within ``tolerance``.

    Each pass runs several steps and restarts from their minimum-residual combination (reduced
    rank extrapolation), which needs about a third of the shuffles of plain power iteration.
    """
    residual_threshold = (1 - damping) * tolerance / (2 + tolerance)
    out_degrees = edges.groupBy("source").count()
    weighted_edges = edges.join(out_degrees, "source").selectExpr(
        "source AS node", "target", f"{damping}D / count AS share", "0D AS own"
    )
    # Self-loops carry each node's previous scores forward and keep the node in the result.
    self_loops = nodes.selectExpr("node", "node AS target", "0D AS share", "1D AS own")
    transitions = materialize_lookup(weighted_edges.unionByName(self_loops))

    steps = range(_STEPS_PER_PASS)
    residuals = [f"(x{step + 1} - x{step})" for step in steps]
    inner_products = ", ".join(
        f"sum({left} * {right})" for left in residuals for right in residuals
    )
    scores = nodes.selectExpr("node", "1D AS x0")
    min_residual_norm = math.inf
    while True:
        for step in steps:
            scores = _propagate_scores(scores, transitions, step, 1 - damping)
        scores, gram_entries = checkpoint_with_metric(
            scores, F.expr(f"array({inner_products})")
        )
        weights, residual_norm = _min_residual_weights(
            np.nan_to_num(np.array(gram_entries, dtype=float))
        )
        # Extrapolation can stall, so fall back to plain iteration, which always converges.
        if residual_norm > min_residual_norm / 2:
            weights = np.eye(_STEPS_PER_PASS)[-1]
        min_residual_norm = min(min_residual_norm, residual_norm)
        score = _weighted_sum(weights, [f"x{step + 1}" for step in steps])
        max_residual, mean_score = scores.agg(
            F.max(F.abs(_weighted_sum(weights, residuals))), F.avg(score)
        ).first()
        if max_residual is None or max_residual <= residual_threshold:
            return scores.select("node", (score / mean_score).alias("score"))
        scores = scores.select("node", score.alias("x0"))


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, step: int, reset_prob: float
) -> DataFrame:
    previous_scores = [F.expr(f"sum(own * x{i}) AS x{i}") for i in range(step + 1)]
    return (
        scores.join(transitions, "node")
        .groupBy(F.expr("target AS node"))
        .agg(
            *previous_scores,
            F.expr(f"{reset_prob}D + sum(share * x{step}) AS x{step + 1}"),
        )
    )


def _min_residual_weights(gram_entries: np.ndarray) -> tuple[np.ndarray, float]:
    """Return weights that sum to 1 and minimize the combined residual's norm, and that norm."""
    gram = gram_entries.reshape(_STEPS_PER_PASS, _STEPS_PER_PASS)
    ridge = 1e-12 * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(
        gram / (gram.trace() or 1.0) + ridge, np.ones(_STEPS_PER_PASS)
    )
    weights /= weights.sum()
    return weights, math.sqrt(abs(weights @ gram @ weights))


def _weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
    return F.expr(
        " + ".join(f"{weight}D * {term}" for weight, term in zip(weights, terms))
    )
