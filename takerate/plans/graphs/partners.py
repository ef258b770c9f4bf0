"""Partner graphs built from shared orders and from customer transitions between partners."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import safe_divide
from takerate.operators import graph
from takerate.operators.communities import louvain
from takerate.operators.running import with_previous
from takerate.plans.orders.cleaning import orders_clean
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import read_table

log = logging.getLogger(__name__)


def _build_shared_order_graph(pedido: DataFrame) -> tuple[DataFrame, DataFrame]:
    memberships = graph.distinct_memberships(pedido, "id_pedido", "id_parceiro")
    return (
        materialize(graph.co_occurrence_edges(memberships)),
        memberships.select("id").distinct(),
    )


def clustering_coefficients(pedido: DataFrame) -> DataFrame:
    """Compute each partner's degree, triangle count and local clustering coefficient."""
    edges, vertices = _build_shared_order_graph(pedido)
    counts = (
        vertices.join(graph.triangle_counts(edges), "id", "left")
        .fillna(0)
        .withColumnRenamed("id", "id_parceiro")
    )
    return counts.withColumn(
        "clustering",
        safe_divide(2 * F.col("n_triangles"), F.col("degree") * (F.col("degree") - 1)),
    )


def detect_communities(pedido: DataFrame, seed: int = 0) -> DataFrame:
    """Assign partners to Louvain communities, labelled by smallest member id. Isolated partners form singletons."""
    result = louvain(*_build_shared_order_graph(pedido), seed=seed)
    log.info("partner communities have a modularity of %.3f", result.modularity)
    communities = graph.summarize_groups(result.labels).toDF(
        "id_parceiro", "community", "community_size"
    )
    return communities.withColumn("modularity", F.lit(result.modularity))


def customer_transition_edges(orders: DataFrame) -> DataFrame:
    """Return distinct directed edges between different partners that a customer bought from consecutively."""
    order_cols = ["dt_pedido", "id_pedido", "id_parceiro"]
    lagged = with_previous(
        orders.select("id_cliente", *order_cols), ["id_cliente"], order_cols, "previous"
    )
    transitions = lagged.select(
        F.col("previous.id_parceiro").alias("src"), F.col("id_parceiro").alias("dst")
    )
    return transitions.filter(F.col("src") != F.col("dst")).distinct()


def top_partners_by_pagerank(
    orders: DataFrame, parceiro: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` partners by PageRank on the transition subgraph of partners with a non-empty name."""
    vertices = parceiro.filter(F.col("nm_parceiro") != "").withColumnRenamed(
        "id_parceiro", "id"
    )
    edges = customer_transition_edges(orders)
    for endpoint in ("src", "dst"):
        edges = edges.join(vertices.select(F.col("id").alias(endpoint)), endpoint)
    scores = graph.converged_pagerank(edges, vertices)
    top_partners = (
        vertices.join(scores, "id")
        .orderBy(F.desc(F.round("score", 9)), "id")
        .limit(top)
    )
    return top_partners.withColumnRenamed("id", "id_parceiro")


@query
def partner_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's triangle count and clustering coefficient in the shared-order graph."""
    return clustering_coefficients(read_table(spark, data_dir, "pedido"))


@query
def partner_communities(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Detect partner communities in the graph weighted by shared order count."""
    return detect_communities(read_table(spark, data_dir, "pedido"), seed)


@query
def top_partners_in_subgraph(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the registered partners with the highest PageRank in the customer transition graph."""
    return top_partners_by_pagerank(
        orders_clean(spark, data_dir), read_table(spark, data_dir, "parceiro"), top
    )
