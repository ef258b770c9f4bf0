"""Similarity search over catalog entries, by description terms or by embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.parsing import with_pushdown_barrier
from takerate.functions.text import terms
from takerate.operators.similarity import similar_sets
from takerate.operators.vectors import is_usable, nearest_neighbours
from takerate.queries import query
from takerate.sources.tables import read_table

# Descriptions with fewer distinct terms are too short for reliable duplicate detection.
MIN_TERMS = 3

EMBEDDING_DIMENSIONS = 64


def find_near_duplicates(products: DataFrame, max_distance: float = 0.6) -> DataFrame:
    """Return all product pairs whose term sets have a Jaccard distance below ``max_distance``."""
    tokens = with_pushdown_barrier(tokens=F.array_distinct(terms(F.col("ds_produto"))))
    token_sets = products.select(F.col("id_produto").alias("id"), tokens)
    return similar_sets(token_sets.filter(F.size("tokens") >= MIN_TERMS), max_distance)


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for embeddings with the expected dimension and only finite elements."""
    valid_embeddings = embeddings.filter(
        is_usable(F.col("embedding"), EMBEDDING_DIMENSIONS)
    )
    return valid_embeddings.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )


@query
def near_duplicate_products(
    spark: SparkSession, data_dir: str, max_distance: float = 0.6
) -> DataFrame:
    """Find products listed more than once with nearly identical descriptions."""
    return find_near_duplicates(read_table(spark, data_dir, "produto"), max_distance)


@query
def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 0
) -> DataFrame:
    """Find the approximate nearest neighbours of each valid embedding."""
    vectors = filter_valid_embeddings(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, EMBEDDING_DIMENSIONS, k, seed).withColumnRenamed(
        "id", "vec_id"
    )
