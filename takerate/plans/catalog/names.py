"""Customer name masking and fuzzy matching of partner names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.text import normalize_name
from takerate.operators.similarity import similar_texts
from takerate.plans.orders.dimensions import has_gold_flag
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import read_table


def mask_customer_names(customers: DataFrame) -> DataFrame:
    """Return one row per customer, replacing the name with its initials, length and SHA-256 digest.

    The digest is unsalted so that identical names can be matched; it doesn't protect against dictionary attacks.
    """
    name = F.col("name")
    return (
        customers.dropna(subset="id_cliente")
        .groupBy("id_cliente")
        .agg(
            F.min(F.nullif(normalize_name(F.col("nm_cliente")), F.lit("nan"))).alias(
                "name"
            ),
            F.bool_or(has_gold_flag()).alias("is_gold"),
        )
        .select(
            "id_cliente",
            F.array_join(
                F.transform(F.split(name, " "), lambda word: word.substr(1, 1)), ""
            ).alias("initials"),
            F.length(name).alias("name_length"),
            F.sha2(name, 256).alias("name_digest"),
            "is_gold",
        )
    )


def find_similar_names(partners: DataFrame) -> DataFrame:
    """Return all pairs of normalized partner names at edit distance 1 or 2, with the partner count for each name."""
    name_counts = materialize(
        partners.groupBy(normalize_name(F.col("nm_parceiro")).alias("text"))
        .count()
        .dropna()
    )
    return (
        similar_texts(name_counts)
        .toDF("name_a", "name_b", "distance")
        .join(name_counts.toDF("name_a", "n_partners_a"), "name_a")
        .join(name_counts.toDF("name_b", "n_partners_b"), "name_b")
        .select("name_a", "name_b", "distance", "n_partners_a", "n_partners_b")
    )


@query
def customer_directory_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer directory for analysts, with names masked."""
    return mask_customer_names(read_table(spark, data_dir, "cliente"))


@query
def similar_partner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner names that differ by a typo, which the exact uniqueness check misses."""
    return find_similar_names(read_table(spark, data_dir, "parceiro"))
