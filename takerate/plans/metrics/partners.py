"""Partner sales metrics over time: inactivity, churn, ranking, market share and daily trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import month_number, month_number_label
from takerate.functions.money import MONEY, money_sum, safe_divide
from takerate.operators.distributions import rank_values
from takerate.operators.series import fill_missing_days, with_exponential_smoothing
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.orders.dimensions import sold_lines
from takerate.queries import query
from takerate.scratch import materialize, materialize_with_metrics
from takerate.sources.tables import read_table


def find_inactive(
    orders: DataFrame, parceiro: DataFrame, months: int = 3, days: int = 0
) -> DataFrame:
    """Return registered partners with no sales within ``months`` plus ``days`` of the latest order date."""
    last_sales, metrics = materialize_with_metrics(
        orders.groupBy("id_parceiro").agg(F.max("partition").alias("last_sale")),
        today=F.max("last_sale").cast("string"),
    )
    as_of_date = F.lit(metrics["today"]).cast("date")
    last_sale = F.col("last_sale")
    return (
        parceiro.join(last_sales, "id_parceiro", "left")
        .filter(
            last_sale.isNull()
            | (last_sale < F.date_sub(F.add_months(as_of_date, -months), days))
        )
        .select(
            "id_parceiro",
            "nm_parceiro",
            "last_sale",
            F.datediff(as_of_date, last_sale).alias("days_inactive"),
        )
    )


def find_unusually_inactive(
    orders: DataFrame, factor: int = 5, min_sale_days: int = 5
) -> DataFrame:
    """Return partners inactive for over ``factor`` times their mean gap between sale days, as of the latest order."""
    stats, metrics = materialize_with_metrics(
        orders.groupBy("id_parceiro").agg(
            F.count_distinct("partition").alias("n_sale_days"),
            F.max("partition").alias("last_sale"),
            F.datediff(F.max("partition"), F.min("partition")).alias("span"),
        ),
        today=F.unix_date(F.max("last_sale")),
    )
    idle_days = F.lit(metrics["today"]) - F.unix_date("last_sale")
    n_gaps = F.col("n_sale_days") - 1
    return stats.filter(
        (F.col("n_sale_days") >= min_sale_days)
        & (idle_days * n_gaps > factor * F.col("span"))
    ).select(
        "id_parceiro",
        "n_sale_days",
        "last_sale",
        idle_days.alias("days_silent"),
        safe_divide("span", n_gaps).alias("usual_gap_days"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by partner and ``month_number``. Months without sales are omitted."""
    by_partner_month = orders.groupBy(
        "id_parceiro", month_number(F.col("partition")).alias("month_number")
    )
    return by_partner_month.agg(money_sum("vr_total_pago").alias("revenue"))


def churn(orders: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned partners for every month from the first sale to the last."""
    month = F.col("month_number")
    month_gap = month - F.lag(month).over(
        Window.partitionBy("id_parceiro").orderBy(month)
    )
    active_counts = materialize(
        monthly_revenue(orders)
        .withColumn("pause", month_gap)
        .groupBy(month)
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.col("pause").isNull()).alias("n_new"),
            F.count_if(F.col("pause") == 1).alias("n_retained"),
            F.count_if(F.col("pause") > 1).alias("n_returned"),
        )
    )
    calendar = active_counts.select(
        F.explode(F.sequence(F.min(month), F.max(month))).alias("month_number")
    )
    previous_counts = active_counts.select(
        (month + 1).alias("month_number"), F.col("n_active").alias("n_before")
    )
    n_churned = F.col("n_before") - F.col("n_retained")
    return (
        calendar.join(active_counts, "month_number", "left")
        .join(previous_counts, "month_number", "left")
        .fillna(0)
        .select(
            month_number_label(month).alias("month"),
            *active_counts.drop("month_number").columns,
            n_churned.alias("n_lost"),
            safe_divide(n_churned, "n_before").alias("churn_rate"),
        )
    )


def rank_by_revenue(orders: DataFrame) -> DataFrame:
    """Rank partners by revenue within each month, with their previous rank and month-over-month revenue change."""
    revenue = materialize(monthly_revenue(orders))
    value_counts = revenue.groupBy("month_number", "revenue").agg(
        F.count("*").alias("n")
    )
    ranks = rank_values(value_counts, ["month_number"], F.desc("revenue"))
    # Safe to broadcast: there is only one row per month.
    partner_counts = F.broadcast(
        revenue.groupBy("month_number").agg(F.count("*").alias("n_partners"))
    )
    previous_month_window = (
        Window.partitionBy("id_parceiro").orderBy("month_number").rangeBetween(-1, -1)
    )
    rank = F.col("n_before") + 1
    return (
        revenue.join(ranks, ["month_number", "revenue"])
        .join(partner_counts, "month_number")
        .select(
            "id_parceiro",
            month_number_label(F.col("month_number")).alias("month"),
            "revenue",
            rank.alias("revenue_rank"),
            F.col("level").alias("revenue_level"),
            safe_divide(F.col("n_before") + F.col("n"), "n_partners").alias(
                "top_fraction"
            ),
            F.max(rank).over(previous_month_window).alias("previous_rank"),
            (F.col("revenue") - F.max("revenue").over(previous_month_window))
            .cast(MONEY)
            .alias("revenue_change"),
        )
    )


def market_shares(sales_lines: DataFrame) -> DataFrame:
    """Compute revenue share and price index per partner, category and quarter.

    The price index is the partner's mean unit price divided by the market's. Refunds and free items are excluded.
    """
    market_keys = ["id_categoria", "quarter"]
    partner_totals = materialize(
        sales_lines.filter((F.col("quantidade") > 0) & (F.col("vr_unitario") > 0))
        .groupBy(
            "id_parceiro",
            "id_categoria",
            F.trunc("partition", "quarter").alias("quarter"),
        )
        .agg(
            money_sum("line_total").alias("revenue"), F.sum("quantidade").alias("units")
        )
    )
    market_totals = partner_totals.groupBy(*market_keys).agg(
        F.count("*").alias("n_sellers"),
        F.sum("revenue").alias("all_revenue"),
        F.sum("units").alias("all_units"),
    )
    return partner_totals.join(materialize(market_totals), market_keys).select(
        "id_parceiro",
        "id_categoria",
        F.format_string("%d-Q%d", F.year("quarter"), F.quarter("quarter")).alias(
            "quarter"
        ),
        "revenue",
        "n_sellers",
        safe_divide("revenue", "all_revenue").alias("market_share"),
        (
            safe_divide("revenue", "units") / safe_divide("all_revenue", "all_units")
        ).alias("price_index"),
    )


def daily_trend(orders: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute gap-filled daily revenue per partner with a rolling 7-day sum, 28-day max and exponential smoothing."""
    grouped = orders.groupBy("id_parceiro", F.col("partition").alias("day"))
    series = fill_missing_days(
        grouped.agg(money_sum("vr_total_pago").alias("revenue")),
        ["id_parceiro"],
        "revenue",
    )
    partner_window = Window.partitionBy("id_parceiro").orderBy("day")
    rolling_cols = {
        "revenue_7d": F.sum("revenue")
        .over(partner_window.rowsBetween(-6, 0))
        .cast(MONEY),
        "peak_28d": F.max("revenue").over(partner_window.rowsBetween(-27, 0)),
    }
    return with_exponential_smoothing(
        series.withColumns(rolling_cols), ["id_parceiro"], "revenue", alpha
    )


@query
def inactive_partners(
    spark: SparkSession, data_dir: str, months: int = 3, days: int = 0
) -> DataFrame:
    """Return partners with no sales in the given lookback period, including those that never sold."""
    return find_inactive(
        orders_clean(spark, data_dir),
        read_table(spark, data_dir, "parceiro"),
        months,
        days,
    )


@query
def partner_silence_alerts(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """Return partners inactive far longer than usual for them: days for a large seller, months for a small one."""
    return find_unusually_inactive(orders_clean(spark, data_dir), factor)


@query
def partner_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly partner counts and the churn rate among the previous month's active partners."""
    return churn(orders_clean(spark, data_dir))


@query
def partner_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners' monthly revenue rankings with month-over-month changes."""
    return rank_by_revenue(orders_clean(spark, data_dir))


@query
def partner_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's market share and price index by category and quarter."""
    return market_shares(sold_lines(spark, data_dir))


@query
def partner_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's daily revenue with rolling and smoothed values, to detect declining sales."""
    return daily_trend(orders_clean(spark, data_dir))
