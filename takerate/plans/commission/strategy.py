"""Pricing strategy analysis: what-if commission rates and revenue concentration across partners."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import month_number, month_number_label
from takerate.functions.money import (
    MONEY,
    RATE,
    net_of_bonus,
    line_commission,
    money_sum,
    zero_if_null,
    safe_divide,
)
from takerate.operators.running import with_running_aggregates
from takerate.plans.commission.category_rate import MONTH, PAYABLE, compute_report
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import ORDER_KEY
from takerate.plans.orders.dimensions import sold_lines
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import folder_tables

Tiers = Mapping[int, Decimal | float]

# Maps each tier's minimum prior-month item sales to its commission percentage.
PERFORMANCE_TIERS = {0: 4.5, 10_000: 3.5, 100_000: 3.0}

# Core partners are the smallest set that accounts for this percentage of a month's commission.
CORE_PERCENT = 80


def _tier_rate(prior_month_sales: Column, tiers: Tiers) -> Column:
    (_, base_rate), *higher_tiers = sorted(tiers.items())
    rate = F.lit(base_rate)
    for threshold, percent in higher_tiers:
        rate = F.when(prior_month_sales >= threshold, percent).otherwise(rate)
    return rate.cast(RATE)


def performance_rate_scenario(
    lines: DataFrame, tiers: Tiers = PERFORMANCE_TIERS
) -> DataFrame:
    """Compare each partner's monthly payable under current rates and a single rate tiered on prior-month sales.

    Partners with no sales or only refunds fall into the lowest tier. The bonus rule is unchanged.
    """
    prior_month_window = (
        Window.partitionBy("id_parceiro").orderBy("month_number").rangeBetween(-1, -1)
    )
    scenario_commission = line_commission(
        F.col("item_value"), F.col("scenario_rate")
    ).cast(MONEY)
    return (
        lines.groupBy(
            *ORDER_KEY, month_number(F.col("partition")).alias("month_number")
        )
        .agg(
            money_sum("line_total").alias("item_value"),
            money_sum("line_commission").alias("commission"),
        )
        .groupBy("id_parceiro", "month_number")
        .agg(
            money_sum("item_value").alias("item_value"),
            money_sum("commission").alias("commission"),
        )
        .withColumn(
            "scenario_rate",
            _tier_rate(
                zero_if_null(F.max("item_value").over(prior_month_window)), tiers
            ),
        )
        .select(
            "id_parceiro",
            month_number_label(F.col("month_number")).alias("month"),
            "item_value",
            "scenario_rate",
            net_of_bonus(F.col("commission")).alias("payable"),
            net_of_bonus(scenario_commission).alias("scenario_payable"),
        )
        .withColumn(
            "payable_change", (F.col("scenario_payable") - F.col("payable")).cast(MONEY)
        )
    )


def concentration(report: DataFrame) -> DataFrame:
    """Compute monthly concentration metrics across partners with a positive payable amount."""
    payable = F.col(PAYABLE)
    total = F.col("payable")
    n_partners = F.col("n_partners")
    payers = materialize(
        report.filter(payable > 0).select(F.col(MONTH).alias("month"), payable)
    )
    totals = payers.groupBy("month").agg(
        F.count("*").alias("n_partners"), money_sum(payable).alias("payable")
    )
    running_sums = {"n_above": F.lit(1), "paid_above": payable}
    share = safe_divide(payable, total)
    return (
        with_running_aggregates(
            payers,
            ["month"],
            [payable.desc()],
            sums=running_sums,
            include_current=False,
        )
        # Safe to broadcast: only one row per month.
        .join(F.broadcast(totals), "month")
        .groupBy(*totals.columns)
        .agg(
            F.max(share).alias("largest_share"),
            F.count_if(F.col("paid_above") * 100 < total * CORE_PERCENT).alias(
                "n_core_partners"
            ),
            F.sum(share * share).alias("herfindahl"),
            (F.sum(share * (n_partners - 1 - 2 * F.col("n_above"))) / n_partners).alias(
                "gini"
            ),
        )
    )


@query
def commission_rate_scenario(
    spark: SparkSession, data_dir: str, tiers: Tiers = PERFORMANCE_TIERS
) -> DataFrame:
    """Simulate each partner's monthly payable with rates based on sales tiers instead of product categories."""
    return performance_rate_scenario(sold_lines(spark, data_dir), tiers)


@query
def commission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly commission concentration to assess exposure to partner churn."""
    tables = folder_tables(spark, data_dir)
    return concentration(compute_report(OrderBook.of(tables), tables))
