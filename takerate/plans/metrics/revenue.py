"""Revenue by state, month, customer tier and order value."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import MONEY, money_sum, zero_if_null, safe_divide
from takerate.functions.text import null_if_empty
from takerate.operators.cubes import cube_count_distinct
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.orders.dimensions import gold_customers, with_tier
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import Tables, folder_tables

Limits = Sequence[Decimal | float]

CUBE_LABELS = ("state", "month", "tier")
BAND_LIMITS = (0, 50, 100, 250, 500, 1000, 5000, 50000)


def branch_states(tables: Tables) -> DataFrame:
    """Return each branch's normalized ``state`` code, taking the minimum if its city maps to multiple states."""
    return (
        tables["filial"]
        .join(tables["cidade"], "id_cidade")
        .join(tables["estado"], "id_estado")
        .groupBy("id_filial")
        .agg(F.min(null_if_empty(F.upper(F.trim("ds_estado")))).alias("state"))
    )


def cube(orders: DataFrame, tables: Tables) -> DataFrame:
    """Compute revenue and exact distinct order and customer counts for every grouping set of state, month and tier."""
    orders_with_state = orders.join(
        materialize(branch_states(tables)), "id_filial", "left"
    )
    facts = materialize(
        with_tier(orders_with_state, gold_customers(tables["cliente"])).select(
            F.coalesce("state", F.lit("unknown")).alias("state"),
            month_label(F.col("partition")).alias("month"),
            F.when(F.col("is_gold"), "gold").otherwise("regular").alias("tier"),
            "id_pedido",
            "id_cliente",
            "vr_total_pago",
        )
    )
    preaggregated_revenue = facts.groupBy(*CUBE_LABELS).agg(
        F.sum("vr_total_pago").alias("revenue")
    )
    return (
        preaggregated_revenue.cube(*CUBE_LABELS)
        .agg(money_sum("revenue").alias("revenue"))
        .unionByName(
            cube_count_distinct(facts, CUBE_LABELS, "id_pedido", "n_orders"),
            allowMissingColumns=True,
        )
        .unionByName(
            cube_count_distinct(facts, CUBE_LABELS, "id_cliente", "n_customers"),
            allowMissingColumns=True,
        )
        .groupBy(*CUBE_LABELS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("revenue", "n_orders", "n_customers")
            )
        )
    )


def value_bands(orders: DataFrame, limits: Limits = BAND_LIMITS) -> DataFrame:
    """Compute monthly row counts and revenue for each band defined by ascending ``limits``, including empty bands."""
    if any(lower >= upper for lower, upper in pairwise(limits)):
        raise ValueError("band limits must ascend")
    edges = [F.lit(limit).cast(MONEY) for limit in (None, *limits, None)]
    band = sum(
        ((F.col("vr_total_pago") >= edge).cast("int") for edge in edges[1:-1]), F.lit(0)
    )
    monthly_bands = (
        orders.withColumns({"month": month_label(F.col("partition")), "band": band})
        .groupBy("month", "band")
        .agg(
            F.struct(
                F.count("*").alias("n_rows"),
                money_sum("vr_total_pago").alias("revenue"),
            ).alias("totals")
        )
        .groupBy("month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "totals"))).alias(
                "bands"
            )
        )
    )
    all_bands = (
        F.struct(
            F.lit(index).alias("band"),
            lower.alias("lower_limit"),
            upper.alias("upper_limit"),
        )
        for index, (lower, upper) in enumerate(pairwise(edges))
    )
    totals = F.try_element_at("bands", "band")
    month_window = Window.partitionBy("month")
    share = safe_divide(
        F.sum("n_rows").over(month_window.orderBy("band")),
        F.sum("n_rows").over(month_window),
    )
    return (
        monthly_bands.select("month", "bands", F.inline(F.array(*all_bands)))
        .withColumns(
            {name: zero_if_null(totals[name]) for name in ("n_rows", "revenue")}
        )
        .withColumn("cumulative_share", share)
        .drop("bands")
    )


@query
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, order counts and customer counts by state, month and customer tier, with all subtotals."""
    return cube(orders_clean(spark, data_dir), folder_tables(spark, data_dir))


@query
def order_value_bands(
    spark: SparkSession, data_dir: str, limits: Limits = BAND_LIMITS
) -> DataFrame:
    """Build a histogram of paid amounts per month."""
    return value_bands(orders_clean(spark, data_dir), limits)
