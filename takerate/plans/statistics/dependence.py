"""Price-quantity correlation and a test of independence between category and customer tier."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null, safe_divide
from takerate.operators.distributions import mean_rank, rank_values
from takerate.operators.sizing import tasks_sized_for
from takerate.plans.orders.book import OrderBook, purchases
from takerate.plans.orders.cleaning import read_items
from takerate.plans.orders.dimensions import gold_customers, with_category, with_tier
from takerate.queries import query
from takerate.scratch import materialize, materialize_with_metrics
from takerate.sources.tables import folder_tables


def _quantity_ranks_and_means(pair_counts: DataFrame) -> DataFrame:
    # Quantities have at most four digits, so each category's distinct values fit in one window partition.
    category_window = Window.partitionBy("id_categoria")
    n_total = F.sum("n").over(category_window)
    return (
        pair_counts.groupBy("id_categoria", "quantity")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(F.col("weight") * F.col("price")).alias("prices"),
        )
        .withColumn(
            "n_before",
            F.sum("n").over(category_window.orderBy("quantity")) - F.col("n"),
        )
        .select(
            "id_categoria",
            "quantity",
            mean_rank().alias("quantity_rank"),
            ((n_total + 1) / 2).alias("middle_rank"),
            safe_divide(F.sum("prices").over(category_window), n_total).alias(
                "mean_price"
            ),
            safe_divide(
                F.sum(F.col("n") * F.col("quantity")).over(category_window), n_total
            ).alias("mean_quantity"),
        )
    )


def correlate_quantity_and_price(items: DataFrame) -> DataFrame:
    """Compute the covariance, correlations and linear regression of quantity on price per category.

    Refunds and free items are excluded. Identical (price, quantity) pairs are pre-aggregated and weighted by count.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    pair_counts = materialize(
        items.select(
            "id_categoria",
            F.col("vr_unitario").alias("price"),
            F.col("quantidade").alias("quantity"),
        )
        .filter((price > 0) & (quantity > 0))
        .groupBy("id_categoria", "price", "quantity")
        .agg(F.count("*").alias("weight"))
    )
    price_counts = pair_counts.groupBy("id_categoria", "price").agg(
        F.sum("weight").alias("n")
    )
    price_ranks = rank_values(price_counts, ["id_categoria"], "price").withColumn(
        "price_rank", mean_rank()
    )

    def comoment(first: Column, second: Column) -> Column:
        return F.sum(F.col("weight") * first * second)

    def correlation(first: Column, second: Column) -> Column:
        both_vary = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
        return F.when(
            both_vary,
            comoment(first, second)
            / F.sqrt(comoment(first, first) * comoment(second, second)),
        )

    x = price - F.col("mean_price")
    y = quantity - F.col("mean_quantity")
    x_rank, y_rank = (
        F.col(name) - F.col("middle_rank") for name in ("price_rank", "quantity_rank")
    )
    slope = F.when(F.min(price) < F.max(price), comoment(x, y) / comoment(x, x))
    return (
        pair_counts.join(price_ranks, ["id_categoria", "price"])
        .join(
            materialize(_quantity_ranks_and_means(pair_counts)),
            ["id_categoria", "quantity"],
        )
        .groupBy("id_categoria")
        .agg(
            F.sum("weight").alias("n"),
            safe_divide(comoment(x, y), F.sum("weight") - 1).alias("covariance"),
            correlation(x, y).alias("pearson"),
            correlation(x_rank, y_rank).alias("spearman"),
            slope.alias("slope"),
            (F.max("mean_quantity") - slope * F.max("mean_price")).alias("intercept"),
        )
    )


def chi_square_table(purchases_df: DataFrame) -> DataFrame:
    """Return observed and expected purchases per category and tier, with Pearson's chi-square over all cells."""
    tiers = {"gold": True, "regular": False}
    tier_counts = (
        F.count_if(F.col("is_gold") == is_gold).alias(tier)
        for tier, is_gold in tiers.items()
    )
    category_counts, metrics = materialize_with_metrics(
        purchases_df.groupBy("id_categoria").agg(F.count("*").alias("n"), *tier_counts),
        n_categories=F.count("*"),
        **{tier: zero_if_null(safe_divide(F.sum(tier), F.sum("n"))) for tier in tiers},
    )
    tier_cells = (
        F.struct(
            F.lit(is_gold).alias("is_gold"),
            F.col(tier).alias("observed"),
            (F.col("n") * metrics[tier]).alias("expected"),
        )
        for tier, is_gold in tiers.items()
    )
    cells = category_counts.select(
        "id_categoria", F.inline(F.array(*tier_cells))
    ).filter(F.col("expected") > 0)
    chi_square = cells.agg(
        F.sum(F.pow(F.col("observed") - F.col("expected"), 2) / F.col("expected"))
    ).scalar()
    dof = (metrics["n_categories"] - 1) * (sum(metrics[tier] > 0 for tier in tiers) - 1)
    return cells.withColumns(
        {"chi_square": chi_square, "degrees_of_freedom": F.lit(dof).cast("bigint")}
    )


@query
def price_quantity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between purchased quantity and unit price per category."""
    return correlate_quantity_and_price(
        with_category(read_items(spark, data_dir), folder_tables(spark, data_dir))
    )


@query
def gold_category_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between customer tier and product category."""
    tables = folder_tables(spark, data_dir)
    purchases_df = with_category(purchases(OrderBook.of(tables)).distinct(), tables)
    purchases_with_tier = with_tier(purchases_df, gold_customers(tables["cliente"]))
    with tasks_sized_for(tables["pedido"], tables["item_pedido"]):
        return chi_square_table(purchases_with_tier)
