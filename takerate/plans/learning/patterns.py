"""Frequent pattern mining: product association rules and sequential category patterns."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.plans.graphs.products import read_baskets
from takerate.plans.orders.book import OrderBook, purchases
from takerate.plans.orders.dimensions import with_category
from takerate.queries import query
from takerate.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from takerate.session import get_shuffle_partitions
from takerate.sources.tables import folder_tables

# Patterns with fewer occurrences are treated as noise, regardless of their relative support.
MIN_OCCURRENCES = 5

# Bounds on maxLocalProjDBSize. PrefixSpan stays distributed until a prefix's projected database fits in one task.
MIN_TASK_ENTRIES = 100_000
MAX_TASK_ENTRIES = 32_000_000


def _min_count(min_support: float, n_total: int) -> int:
    return max(MIN_OCCURRENCES, math.ceil(Fraction(str(min_support)) * n_total))


def _as_support(min_count: int, n_rows: int) -> float:
    # FPGrowth and PrefixSpan use ceil(minSupport * n_rows); subtracting 0.5 makes that exactly min_count.
    return min(1.0, (min_count - 0.5) / max(n_rows, 1))


def mine_association_rules(
    baskets: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6
) -> DataFrame:
    """Mine association rules with a single-product consequent using FP-growth."""
    n_total = baskets.select("group").distinct().count()
    min_count = _min_count(min_support, n_total)
    # Infrequent products can't appear in a rule. Dropping them keeps item arrays small, even for very large baskets.
    frequent_items = materialize(
        baskets.groupBy("id").count().filter(F.col("count") >= min_count)
    )
    transactions, n_transactions = materialize_with_count(
        baskets.join(frequent_items, "id", "left_semi")
        .groupBy("group")
        .agg(F.collect_list("id").alias("items"))
    )
    raw_itemsets = (
        FPGrowth(minSupport=_as_support(min_count, n_transactions))
        .fit(transactions)
        .freqItemsets
    )
    itemsets = materialize(
        raw_itemsets.select(
            F.sort_array("items").alias("items"), F.col("freq").alias("n_baskets")
        )
    )

    n_baskets = F.col("n_baskets")
    confidence = F.col("n_baskets") / F.col("n_antecedent")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .select(
            F.array_remove("items", F.col("consequent")).alias("antecedent"),
            "consequent",
            "n_baskets",
        )
        .join(itemsets.toDF("antecedent", "n_antecedent"), "antecedent")
        .join(frequent_items.toDF("consequent", "n_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "n_baskets",
            (n_baskets / n_total).alias("support"),
            confidence.alias("confidence"),
            (confidence * n_total / F.col("n_consequent")).alias("lift"),
        )
    )


def mine_category_sequences(
    purchases_df: DataFrame, min_support: float = 0.02, max_length: int = 5
) -> DataFrame:
    """Mine frequent sequences of categories purchased on strictly increasing days using PrefixSpan."""
    # A customer's history has at most one entry per day and category, regardless of order volume.
    daily_categories = purchases_df.groupBy("id_cliente", "day").agg(
        F.collect_set("id_categoria").alias("categories")
    )
    history = F.sort_array(F.collect_list(F.struct("day", "categories")))["categories"]
    pattern = F.flatten("sequence")
    histories, metrics = materialize_with_metrics(
        daily_categories.groupBy("id_cliente").agg(history.alias("sequence")),
        n_customers=F.count("*"),
        n_entries=zero_if_null(F.sum(F.size(pattern) + F.size("sequence"))),
    )
    n_total = metrics["n_customers"]
    task_size = metrics["n_entries"] // get_shuffle_partitions(
        purchases_df.sparkSession
    )
    min_count = _min_count(min_support, n_total)
    prefix_span = PrefixSpan(
        minSupport=_as_support(min_count, n_total),
        maxPatternLength=max_length,
        maxLocalProjDBSize=min(max(task_size, MIN_TASK_ENTRIES), MAX_TASK_ENTRIES),
    )
    return (
        prefix_span.findFrequentSequentialPatterns(histories)
        .filter((F.size(pattern) == F.size("sequence")) & (F.col("freq") >= min_count))
        .select(pattern, "freq", F.col("freq") / n_total)
        .toDF("pattern", "n_customers", "support")
    )


@query
def basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.002,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return association rules for products frequently bought together."""
    return mine_association_rules(
        read_baskets(spark, data_dir), min_support, min_confidence
    )


@query
def purchase_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.02, max_length: int = 5
) -> DataFrame:
    """Return frequent product category sequences in customers' purchase histories."""
    tables = folder_tables(spark, data_dir)
    return mine_category_sequences(
        with_category(purchases(OrderBook.of(tables)), tables), min_support, max_length
    )
