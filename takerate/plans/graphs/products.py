"""Product co-purchase graph: two products share an edge if they appear in the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import safe_divide
from takerate.operators import graph
from takerate.plans.orders.cleaning import parse_items
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import read_table


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct products in each order, ignoring quantities, prices and duplicate lines."""
    return graph.distinct_memberships(
        read_table(spark, data_dir, "item_pedido"), "id_pedido", "id_produto"
    )


def _neighbours(baskets: DataFrame) -> DataFrame:
    return graph.symmetrize_edges(graph.co_occurrence_edges(baskets))


def weighted_links(baskets: DataFrame) -> DataFrame:
    """Return co-purchased product pairs with their shared order count and the cosine similarity of their order sets."""
    order_counts = materialize(
        baskets.groupBy("id").agg(F.count("*").cast("double").alias("n"))
    )
    return (
        graph.co_occurrence_edges(baskets)
        .toDF("id_a", "id_b", "n_orders")
        .join(order_counts.toDF("id_a", "n_a"), "id_a")
        .join(order_counts.toDF("id_b", "n_b"), "id_b")
        .select(
            "id_a",
            "id_b",
            "n_orders",
            (F.col("n_orders") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("cosine"),
        )
    )


def shortest_paths_from(baskets: DataFrame, source: int | None = None) -> DataFrame:
    """Compute shortest-path distances and hop counts from ``source``, using inverse weight as edge length.

    ``source`` defaults to the most connected product.
    """
    edges = _neighbours(baskets).select(
        "src", "dst", (1 / F.col("weight")).alias("length")
    )
    return graph.shortest_paths(edges, source).withColumnRenamed("id", "id_produto")


def higher_priced_neighbour_stats(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the count and mean price of each product's higher-priced neighbours, using maximum unit prices."""
    max_prices = materialize(
        items.groupBy("id_produto").agg(F.max("vr_unitario").alias("price"))
    )
    priced_edges = (
        graph.co_occurrence_edges(baskets)
        .join(max_prices.toDF("src", "src_price"), "src")
        .join(max_prices.toDF("dst", "dst_price"), "dst")
        .filter(F.col("src_price") != F.col("dst_price"))
    )
    cheaper_id = F.when(
        F.col("src_price") < F.col("dst_price"), F.col("src")
    ).otherwise(F.col("dst"))
    return priced_edges.groupBy(
        cheaper_id.alias("id_produto"), F.least("src_price", "dst_price").alias("price")
    ).agg(
        F.count("*").alias("n_dearer"),
        safe_divide(F.sum(F.greatest("src_price", "dst_price")), F.count("*")).alias(
            "mean_dearer_price"
        ),
    )


def strongest_link_closure(baskets: DataFrame) -> DataFrame:
    """Compute the transitive closure of the graph formed by each product's highest-weight edge."""
    strongest_edges = (
        _neighbours(baskets)
        .groupBy("src")
        .agg(F.max(F.struct("weight", "dst"))["dst"].alias("dst"))
    )
    return graph.transitive_closure(strongest_edges).toDF("id_from", "id_to", "hops")


@query
def copurchase_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the co-purchase graph."""
    return weighted_links(read_baskets(spark, data_dir))


@query
def product_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute PageRank for each product with at least one co-purchase edge."""
    edges = _neighbours(read_baskets(spark, data_dir)).drop("weight")
    return graph.pagerank(edges, iterations).withColumnRenamed("id", "id_produto")


@query
def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-purchase graph, labelled by smallest product id."""
    baskets = read_baskets(spark, data_dir)
    components = graph.connected_components(
        graph.spanning_edges(baskets), baskets.select("id").distinct()
    )
    return components.toDF("id_produto", "component", "component_size")


@query
def product_shortest_paths(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Return the shortest distance from a source product to each non-isolated product, or null if unreachable."""
    return shortest_paths_from(read_baskets(spark, data_dir), source)


@query
def dearer_neighbour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's higher-priced co-purchases as upsell candidates."""
    return higher_priced_neighbour_stats(
        read_baskets(spark, data_dir),
        parse_items(read_table(spark, data_dir, "item_pedido")),
    )


@query
def companion_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the "most often bought with" relation between products."""
    return strongest_link_closure(read_baskets(spark, data_dir))
