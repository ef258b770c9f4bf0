"""Single-pass approximate aggregates from mergeable sketches, and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import money_sum
from takerate.plans.orders.cleaning import orders_clean, parse_orders
from takerate.queries import query
from takerate.sources.tables import read_table

# 2^12 HyperLogLog registers give a standard error of about 1.6 percent.
SKETCH_REGISTER_BITS = 12

PERCENTS = (25, 50, 75, 90, 99)

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000

# This many counters keep each product's count error below 0.04 percent of all order lines.
TRACKED_PRODUCTS = 10_000

# Audit sampling rates for orders with one, two, and three or more partners.
SAMPLE_RATES = (0.1, 0.6, 0.3)


def estimate_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per partner and month, merging those sketches for all subtotals."""
    sketches = orders.groupBy(
        "id_parceiro", month_label(F.col("dt_pedido")).alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("id_cliente", SKETCH_REGISTER_BITS).alias("sketch"),
    )
    return sketches.cube("id_parceiro", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )


def estimate_quantiles(
    orders: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of paid amounts per branch. Each result is an amount observed in that branch."""
    amounts = F.percentile_approx(
        "vr_total_pago", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    branch_quantiles = orders.groupBy("id_filial").agg(
        F.count("*").alias("n"), amounts.alias("amounts")
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "amounts")).alias(
        "percent", "amount"
    )
    return branch_quantiles.select("*", by_percent).select(
        "id_filial", "percent", "n", "amount"
    )


def heavy_hitters(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all products in more than ``share`` of order lines, and possibly some above ``0.75 * share``."""
    if not 0.002 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.002 to 1")
    cutoff = 0.75 * share
    top_k = F.call_function(
        "approx_top_k",
        F.col("id_produto"),
        F.lit(int(1 / cutoff) + 1),
        F.lit(TRACKED_PRODUCTS),
    )
    return (
        order_items.dropna(subset="id_produto")
        .agg(top_k.alias("top"), F.count("*").alias("n_total"))
        .select(F.inline("top").alias("id_produto", "approx_rows"), "n_total")
        .filter(F.col("approx_rows") > cutoff * F.col("n_total"))
    )


def sample_orders(
    orders: DataFrame, rates: Sequence[float] = SAMPLE_RATES, seed: int = 0
) -> DataFrame:
    """Sample orders, stratified by partner count. The last rate also applies to all higher counts.

    Sampling hashes the seed and order ID, so the result is unaffected by row order or task retries.
    """
    stratum = F.least(F.count("*"), F.lit(len(rates))).cast("int")
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "id_pedido"), 11)
        / 2.0**53
    )
    totals = orders.groupBy("id_pedido").agg(
        stratum.alias("stratum"), money_sum("vr_total_pago").alias("total_paid")
    )
    return totals.filter(
        hash_fraction
        < F.element_at(F.lit([float(rate) for rate in rates]), F.col("stratum"))
    )


@query
def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per partner and month, per partner, per month and overall."""
    return estimate_customers(parse_orders(read_table(spark, data_dir, "pedido")))


@query
def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of paid amounts for each branch."""
    return estimate_quantiles(
        parse_orders(read_table(spark, data_dir, "pedido")), percents
    )


@query
def frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the most frequent products in the order lines, with approximate counts."""
    return heavy_hitters(read_table(spark, data_dir, "item_pedido"), share)


@query
def stratified_order_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic audit sample of orders, stratified by partner count."""
    return sample_orders(orders_clean(spark, data_dir), seed=seed)
