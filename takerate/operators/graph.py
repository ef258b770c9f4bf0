"""Graph algorithms on an edge list with ``src`` and ``dst`` columns.

Each iteration is a join and an aggregation, materialized to shared scratch storage so that executor loss
costs at most one iteration. Messages to a high-degree vertex are combined map-side before the shuffle, and
its edges are salted across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.operators.hot_keys import salt_bucket_count, tiled_join
from takerate.scratch import (
    materialize,
    materialize_with_metrics,
    measure,
    release,
    materialize_and_release,
)
from takerate.session import get_shuffle_partitions

DAMPING = 0.85

# Reusing the random priorities lets a vertex that has absorbed its neighbours absorb theirs in the next round.
CONTRACTIONS_PER_DRAW = 4


def distinct_memberships(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return the distinct (``group``, member ``id``) pairs, dropping any that contain a null."""
    return materialize(
        df.select(F.col(group_col).alias("group"), F.col(member_col).alias("id"))
        .dropna()
        .distinct()
    )


def co_occurrence_edges(memberships: DataFrame) -> DataFrame:
    """Build an edge ``src < dst`` for each pair of members sharing a group; ``weight`` counts the shared groups.

    Expects the output of ``distinct_memberships``. Every generated pair is an edge of the result. The
    self-join is salted to spread very large groups across tasks.
    """
    pairs = tiled_join(
        memberships.toDF("group", "src"), memberships.toDF("group", "dst"), "group"
    )
    return (
        pairs.filter(F.col("src") < F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def spanning_edges(memberships: DataFrame) -> DataFrame:
    """Link each group's minimum id to its other members, preserving components without generating all pairs."""
    group_stats = memberships.groupBy("group").agg(
        F.min("id").alias("src"), F.count("*").alias("size")
    )
    edges = memberships.join(
        materialize(group_stats.filter(F.col("size") > 1)), "group"
    ).withColumnRenamed("id", "dst")
    return edges.select("src", "dst").filter(F.col("src") < F.col("dst")).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree (``degree``) of every ``id`` that has an outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


class _PartitionedGraph(NamedTuple):
    """Edges partitioned once, so each iteration's join shuffles only vertices. High-degree vertices are salted."""

    edges: DataFrame
    degrees: DataFrame

    def send(self, vertices: DataFrame) -> DataFrame:
        """Emit each vertex's row per outgoing edge, with the destination as ``id``. Requires a ``degree`` column."""
        salts = F.sequence(
            F.lit(0), salt_bucket_count(vertices.sparkSession, F.col("degree")) - 1
        )
        senders = vertices.withColumn("piece", F.explode(salts)).withColumnRenamed(
            "id", "src"
        )
        # A broadcast join would collect all vertices on the driver in every iteration.
        return self.edges.join(
            senders.hint("merge"), ["src", "piece"]
        ).withColumnRenamed("dst", "id")


@contextmanager
def _partition_graph(edges: DataFrame) -> Iterator[_PartitionedGraph]:
    # Materialize the edges as well as caching them, so cached partitions are cheap to rebuild after executor loss.
    spark = edges.sparkSession
    edges = materialize(edges)
    degrees = materialize(out_degrees(edges))
    salt = F.pmod(F.hash("dst"), salt_bucket_count(spark, F.col("degree"))).alias(
        "piece"
    )
    salted_edges = edges.join(degrees.withColumnRenamed("id", "src"), "src").select(
        *edges.columns, salt
    )
    cached_edges = (
        salted_edges.repartition(get_shuffle_partitions(spark), "src", "piece")
        .sortWithinPartitions("src", "piece")
        .persist()
    )
    try:
        yield _PartitionedGraph(cached_edges, degrees)
    finally:
        cached_edges.unpersist()
        release(edges)


def _next_scores(graph: _PartitionedGraph, scores: DataFrame) -> DataFrame:
    contributions = graph.send(scores).select(
        "id", (F.col("score") / F.col("degree")).alias("inflow")
    )
    return (
        contributions.unionByName(scores, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            zero_if_null(F.max("degree")).alias("degree"),
            (1 - DAMPING + DAMPING * zero_if_null(F.sum("inflow"))).alias("score"),
            F.max("score").alias("previous"),
        )
    )


def pagerank(edges: DataFrame, iterations: int) -> DataFrame:
    """Return each vertex's ``degree`` and PageRank ``score`` after a fixed number of iterations. Scores start at 1."""
    with _partition_graph(edges) as graph:
        scores = graph.degrees.withColumn("score", F.lit(1.0))
        for _ in range(iterations):
            scores = materialize_and_release(
                scores, _next_scores(graph, scores).drop("previous")
            )
    return scores


def converged_pagerank(
    edges: DataFrame, vertices: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Run PageRank until the relative change in every vertex's ``score`` is at most ``tolerance``.

    The scores of dangling vertices are not redistributed. The sum of all scores converges slowest under plain
    iteration, so scores are rescaled before each iteration to match the total of a converged solution.
    """
    score = F.col("score")
    lost_mass = F.sum(
        F.when(F.col("degree") > 0, (1 - DAMPING) * score).otherwise(score)
    )
    scale = F.try_divide((1 - DAMPING) * F.count("*"), lost_mass)
    max_relative_change = F.max(F.abs(score - F.col("previous")) / score)
    with _partition_graph(edges) as graph:
        vertex_degrees = vertices.join(graph.degrees, "id", "left").select(
            "id", zero_if_null("degree").alias("degree")
        )
        scores, metrics = materialize_with_metrics(
            vertex_degrees.withColumn("score", F.lit(1.0)),
            scale=scale,
            movement=F.max(score),
        )
        while (metrics["movement"] or 0) > tolerance:
            scaled_scores = scores.select(
                "id", "degree", (score * metrics["scale"]).alias("score")
            )
            scores = materialize_and_release(scores, _next_scores(graph, scaled_scores))
            metrics = measure(scores, scale=scale, movement=max_relative_change)
    return scores.select("id", "score")


def relabel_endpoints(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their ``label``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.select(F.col("id").alias(endpoint), "label"), endpoint
        )
        edges = edges.withColumn(endpoint, F.col("label")).drop("label")
    return edges


def compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each vertex's ``label`` through ``next_labels``, leaving unmatched labels unchanged."""
    joined = labels.join(
        next_labels.select("id", "label").toDF("label", "next_label"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("next_label", "label")).select(
        *labels.columns
    )


def summarize_groups(labels: DataFrame) -> DataFrame:
    """Return each vertex with the ``smallest`` id and the ``size`` of the group that shares its label."""
    labels = materialize(labels)
    group_stats = materialize(
        labels.groupBy("label").agg(
            F.min("id").alias("smallest"), F.count("*").alias("size")
        )
    )
    return labels.join(group_stats, "label").select("id", "smallest", "size")


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``id`` with an edge a representative vertex of its component as ``label``; edges are undirected.

    Uses randomised contraction (Bögeholz et al. 2020): vertices that pick the same neighbour are merged. The
    graph shrinks by a constant factor per round, so a long chain takes a logarithmic number of rounds.
    """
    contractions: list[DataFrame] = []

    def random_priority(endpoint: str) -> Column:
        seed = F.lit(len(contractions) // CONTRACTIONS_PER_DRAW)
        return F.struct(
            F.xxhash64(seed, endpoint).alias("lot"), F.col(endpoint).alias("id")
        )

    edges = materialize(edges.select("src", "dst"))
    while not edges.isEmpty():
        candidates = symmetrize_edges(edges).select(
            "src",
            F.least(random_priority("src"), random_priority("dst")).alias("offer"),
        )
        contractions.append(
            materialize(
                candidates.groupBy("src")
                .agg(F.min_by("offer.id", "offer.lot"))
                .toDF("id", "label")
            )
        )
        contracted_edges = relabel_endpoints(edges, contractions[-1]).filter(
            F.col("src") != F.col("dst")
        )
        canonical_edges = contracted_edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges = materialize_and_release(edges, canonical_edges.distinct())
    # Compose backwards from the last (smallest) round, so each join is bounded by the size of its round.
    *earlier_contractions, labels = contractions or [edges.toDF("id", "label")]
    for contraction in reversed(earlier_contractions):
        labels = compose_labels(contraction, labels)
    return labels


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each vertex with the ``smallest`` id and the ``size`` of its component; edges are undirected."""
    return summarize_groups(
        compose_labels(
            vertices.select("id", F.col("id").alias("label")), component_labels(edges)
        )
    )


def _relax_edges(graph: _PartitionedGraph, best_paths: DataFrame) -> DataFrame:
    candidates = graph.send(best_paths.filter("improved")).select(
        "id",
        (F.col("distance") + F.col("length")).alias("new_distance"),
        (F.col("hops") + 1).alias("new_hops"),
    )
    distance, hops = (
        F.least(F.min(name), F.min(f"new_{name}")) for name in ("distance", "hops")
    )
    is_unchanged = distance.eqNullSafe(F.min("distance")) & hops.eqNullSafe(
        F.min("hops")
    )
    return (
        best_paths.unionByName(candidates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            zero_if_null(F.max("degree")).alias("degree"),
            distance.alias("distance"),
            hops.alias("hops"),
            (~is_unchanged).alias("improved"),
        )
    )


def shortest_paths(edges: DataFrame, source: int | None = None) -> DataFrame:
    """Compute the minimum total ``length`` (``distance``) and minimum ``hops`` from ``source`` to each vertex.

    ``source`` defaults to the vertex with the highest out-degree, with ties broken by lowest id. Unreachable
    vertices that have an outgoing edge get nulls. Each iteration relaxes only the edges of vertices that
    improved in the previous one. Edge lengths must be non-negative.
    """
    with _partition_graph(edges) as graph:
        if source is None:
            source = graph.degrees.agg(
                F.min(F.struct(-F.col("degree"), "id"))["id"]
            ).first()[0]
        is_source = F.col("id") == F.lit(source)
        initial_state = {
            "distance": F.when(is_source, 0.0),
            "hops": F.when(is_source, 0),
            "improved": is_source,
        }
        best_paths = graph.degrees.withColumns(initial_state)
        while not best_paths.filter("improved").isEmpty():
            best_paths = materialize_and_release(
                best_paths, _relax_edges(graph, best_paths)
            )
    return best_paths.select("id", "distance", "hops")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable (``src``, ``dst``) pair with its minimum ``hops``.

    Uses path doubling: each iteration extends the longest paths found so far by all known paths.
    """
    paths, metrics = materialize_with_metrics(
        edges.select("src", "dst", F.lit(1).alias("hops")), longest=F.max("hops")
    )
    max_hops = 1
    while metrics["longest"] == max_hops:
        frontier = paths.filter(F.col("hops") == max_hops).select(
            "src", F.col("dst").alias("via")
        )
        extended_paths = frontier.join(paths.withColumnRenamed("src", "via"), "via")
        candidates = paths.union(
            extended_paths.select("src", "dst", F.col("hops") + max_hops)
        )
        best_paths = candidates.groupBy("src", "dst").agg(F.min("hops").alias("hops"))
        paths = materialize_and_release(paths, best_paths)
        metrics = measure(paths, longest=F.max("hops"))
        max_hops *= 2
    return paths


def _open_triangles(adjacency: DataFrame) -> DataFrame:
    """List candidate triangles for each ``low`` vertex and each ``middle`` in its sorted adjacency list.

    Only the neighbours after ``middle`` (``highs``) can close a triangle.
    """
    exploded = adjacency.select("*", F.posexplode("above_low").alias("index", "middle"))
    n_remaining = F.size("above_low") - F.col("index") - 1
    candidates = F.slice("above_low", F.col("index") + 2, n_remaining).alias("highs")
    return exploded.filter(n_remaining > 0).select("low", "middle", candidates)


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``n_triangles`` of every vertex with an edge. Each edge must appear only once.

    Edges are oriented towards the higher-degree endpoint. This bounds out-degree by ``sqrt(2 * |E|)``, so
    adjacency lists stay short even for high-degree vertices, and each triangle is found exactly once.
    """
    degrees = materialize(out_degrees(symmetrize_edges(edges)))
    endpoints = [
        F.struct(
            F.col(f"{endpoint}_degree").alias("degree"), F.col(endpoint).alias("id")
        )
        for endpoint in ("src", "dst")
    ]
    adjacency = materialize(
        edges.join(degrees.toDF("src", "src_degree"), "src")
        .join(degrees.toDF("dst", "dst_degree"), "dst")
        .groupBy(F.least(*endpoints)["id"].alias("low"))
        .agg(
            F.sort_array(F.collect_list(F.greatest(*endpoints)))["id"].alias(
                "above_low"
            )
        )
    )
    # Use a shuffle hash join, because sorting would spill the many copies of each adjacency list.
    triangles = (
        _open_triangles(adjacency)
        .join(adjacency.toDF("middle", "above_middle").hint("shuffle_hash"), "middle")
        .select(
            "low",
            "middle",
            F.explode(F.array_intersect("highs", "above_middle")).alias("high"),
        )
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("low", "middle", "high")).alias("id")
    )
    counts = triangle_vertices.groupBy("id").agg(F.count("*").alias("n_triangles"))
    return degrees.join(counts, "id", "left").fillna(0, "n_triangles")
