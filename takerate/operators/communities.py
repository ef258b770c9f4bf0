"""Louvain community detection (Blondel et al. 2008) on a weighted graph, using joins and aggregations."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.operators.graph import symmetrize_edges, compose_labels, relabel_endpoints
from takerate.scratch import (
    materialize,
    materialize_with_metrics,
    measure,
    release,
    materialize_and_release,
)

# Percentage of vertices that may move per iteration. If all could, neighbours would swap communities indefinitely.
MOVE_PERCENT = 70

FLOAT_TOLERANCE = 1e-9


class Communities(NamedTuple):
    """A community ``label`` per vertex ``id``, and the modularity of that assignment."""

    labels: DataFrame
    modularity: float


def _sweep(
    edges: DataFrame, state: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    volumes = materialize(
        state.groupBy(F.col("label").alias("option")).agg(
            F.sum("strength").alias("volume")
        )
    )
    labelled_edges = edges.join(
        state.select(F.col("id").alias("dst"), F.col("label").alias("option")), "dst"
    )
    candidates = labelled_edges.groupBy(F.col("src").alias("id"), "option").agg(
        F.sum(F.when(F.col("src") == F.col("dst"), 0).otherwise(F.col("weight"))).alias(
            "pull"
        ),
        F.sum("weight").alias("inside"),
    )
    is_current = F.col("option") == F.col("label")
    weight_fraction = F.col("strength") / total_weight
    gain = F.col("pull") - weight_fraction * (
        F.col("volume") - F.when(is_current, F.col("strength")).otherwise(0)
    )
    best_label = F.max(F.struct(gain, is_current, "option"))["option"]
    may_move = F.pmod(F.xxhash64(F.lit(seed), "id"), 100) < MOVE_PERCENT
    moves = (
        candidates.join(volumes, "option")
        .join(state, "id")
        .groupBy("id", "strength", "label")
        .agg(
            F.when(may_move, best_label).otherwise(F.col("label")).alias("next_label"),
            (best_label != F.col("label")).alias("restless"),
            (
                F.sum(
                    F.when(
                        is_current, F.col("inside") - weight_fraction * F.col("volume")
                    )
                )
                / total_weight
            ).alias("modularity"),
        )
    )
    return materialize_and_release(volumes, moves)


def _has_improved(before: float, after: float, min_gain: float) -> bool:
    return after - before > max(min_gain * abs(after), FLOAT_TOLERANCE)


def _move_vertices(
    edges: DataFrame, total_weight: float, min_gain: float, seed: int
) -> Communities:
    strengths = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    current_labels = best_labels = materialize(
        strengths.withColumn("next_label", F.col("id"))
    )
    modularity, n_stalls = -1.0, 0
    for iteration in count():
        state = current_labels.select(
            "id", "strength", F.col("next_label").alias("label")
        )
        next_labels = _sweep(edges, state, total_weight, seed + iteration)
        metrics = measure(
            next_labels,
            modularity=F.sum("modularity"),
            n_restless=F.count_if("restless"),
        )
        n_stalls = (
            0
            if _has_improved(modularity, metrics["modularity"], min_gain)
            else n_stalls + 1
        )
        stale_labels = current_labels
        if metrics["modularity"] > modularity:
            stale_labels = best_labels
            best_labels = current_labels
            modularity = metrics["modularity"]
        if stale_labels is not best_labels:
            release(stale_labels)
        if not metrics["n_restless"] or n_stalls == 2:
            release(next_labels)
            return Communities(
                best_labels.select("id", F.col("next_label").alias("label")), modularity
            )
        current_labels = next_labels


def louvain(
    edges: DataFrame, vertices: DataFrame, min_gain: float = 0.02, seed: int = 0
) -> Communities:
    """Assign vertices to communities by greedily maximising modularity.

    Vertices move to the neighbouring community with the highest modularity gain. When that stalls, each
    community is contracted into one vertex and the process repeats, until the relative modularity gain falls
    below ``min_gain``.
    """
    # A zero-weight self-loop ensures that each vertex's current community is among its candidates.
    self_loops = vertices.select(
        F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0).alias("weight")
    )
    level_edges, metrics = materialize_with_metrics(
        symmetrize_edges(edges).unionByName(self_loops), total=F.sum("weight")
    )
    communities = Communities(vertices.select("id", F.col("id").alias("label")), -1.0)
    if not metrics["total"]:
        return communities._replace(modularity=0.0)
    while True:
        level = _move_vertices(level_edges, metrics["total"], min_gain, seed)
        improved = _has_improved(communities.modularity, level.modularity, min_gain)
        communities = Communities(
            compose_labels(communities.labels, level.labels), level.modularity
        )
        if not improved:
            return communities
        grouped_edges = relabel_endpoints(level_edges, level.labels).groupBy(
            "src", "dst"
        )
        level_edges = materialize_and_release(
            level_edges, grouped_edges.agg(F.sum("weight").alias("weight"))
        )
