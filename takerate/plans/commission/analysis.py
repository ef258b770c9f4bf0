"""Commission analysis: statements, revenue shares, category rollups and flat-rate vs. category-rate reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import last_complete_month, month_label, month_number
from takerate.functions.money import (
    PRECISE_MONEY,
    MONEY,
    bonus,
    money_sum,
    zero_if_null,
    safe_divide,
)
from takerate.operators.running import with_running_aggregates
from takerate.plans.commission import flat_rate
from takerate.plans.commission.category_rate import (
    BONUS,
    COMMISSION,
    MONTH,
    PAYABLE,
    commission_per_order,
    compute_report,
    monthly_report,
)
from takerate.plans.metrics.partners import monthly_revenue
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.orders.dimensions import sold_lines
from takerate.queries import query
from takerate.scratch import materialize, materialize_with_metrics
from takerate.sources.tables import folder_tables, read_table


def _payable(report_name: str) -> Column:
    return zero_if_null(
        F.col(f"{report_name}_commission") - F.col(f"{report_name}_bonus")
    )


def join_reports(**reports: DataFrame) -> DataFrame:
    """Full outer join two monthly reports on partner and ``month``, as ``NAME_commission`` and ``NAME_bonus``."""
    left, right = (
        report.select(
            "id_parceiro",
            F.col(MONTH).alias("month"),
            F.col(COMMISSION).alias(f"{name}_commission"),
            F.col(BONUS).alias(f"{name}_bonus"),
        )
        for name, report in reports.items()
    )
    return left.join(right, ["id_parceiro", "month"], "full")


def payable_difference(report_name: str, baseline_name: str) -> Column:
    """Return a report's payable amount minus the baseline's after ``join_reports``; a missing side counts as 0."""
    return (_payable(report_name) - _payable(baseline_name)).cast(MONEY)


def build_partner_statements(commissions: DataFrame, partners: DataFrame) -> DataFrame:
    """Number each partner's orders within a month and add the running commission and accrued bonus."""
    lines = with_running_aggregates(
        commissions.withColumn("month", month_label(F.col("partition"))),
        by=["id_parceiro", "month"],
        order=["partition", "id_pedido"],
        sums={"line_number": F.lit(1), "running_commission": F.col("order_commission")},
    )
    return lines.join(partners, "id_parceiro", "left").select(
        "id_parceiro",
        "id_pedido",
        "nm_parceiro",
        "month",
        "partition",
        "line_number",
        "order_commission",
        F.col("running_commission").cast(MONEY),
        bonus(F.col("running_commission")).alias("bonus_so_far"),
    )


def commission_share_of_revenue(lines: DataFrame) -> DataFrame:
    """Compute commission as a share of attributed revenue per partner and month, before and after bonus."""
    orders = commission_per_order(lines, "vr_total_pago")
    return monthly_report(orders, money_sum("vr_total_pago").alias("revenue")).select(
        "id_parceiro",
        F.col(MONTH).alias("month"),
        "revenue",
        F.col(COMMISSION).alias("commission"),
        F.col(PAYABLE).alias("payable"),
        safe_divide(COMMISSION, "revenue").alias("commission_share"),
        safe_divide(PAYABLE, "revenue").alias("payable_share"),
    )


def churn_by_share(shares: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute churn (no sales the next month) over partner-months, bucketed by whole percent of revenue payable.

    A month is included only if its revenue is positive and the order data reaches the end of the next month.
    """
    daily_revenue = orders.groupBy("id_parceiro", "partition").agg(
        money_sum("vr_total_pago").alias("vr_total_pago")
    )
    daily_revenue, metrics = materialize_with_metrics(
        daily_revenue, latest=last_complete_month(F.max("partition"))
    )
    active_months = monthly_revenue(daily_revenue).drop("revenue")
    payable_percent = F.floor(F.col("payable") * 100 / F.col("revenue")).cast("bigint")
    n_churned = F.count_if(F.col("stayed").isNull())
    return (
        shares.withColumn("month_number", month_number(F.col("month").cast("date")) + 1)
        .filter(
            (F.col("revenue") > 0) & (F.col("month_number") <= F.lit(metrics["latest"]))
        )
        .join(
            active_months.withColumn("stayed", F.lit(True)),
            ["id_parceiro", "month_number"],
            "left",
        )
        .groupBy(payable_percent.alias("payable_percent"))
        .agg(F.count("*").alias("n_partner_months"), n_churned.alias("n_lost"))
        .withColumn("churn_rate", safe_divide("n_lost", "n_partner_months"))
    )


def category_commission_rollup(lines: DataFrame) -> DataFrame:
    """Roll up revenue and commission by month, category and subcategory, with subtotals and a grand total."""
    rollup_keys = ("month", "id_categoria", "id_subcategoria")
    subcategory_totals = (
        lines.withColumn("month", month_label(F.col("partition")))
        .groupBy(*rollup_keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("line_total").alias("revenue"),
            F.sum("line_commission").alias("commission"),
        )
    )
    totals = subcategory_totals.rollup(*rollup_keys).agg(
        F.sum("n_lines").alias("n_lines"),
        money_sum("revenue").alias("revenue"),
        F.sum("commission").cast(PRECISE_MONEY).alias("commission"),
    )
    level = (
        F.when(F.col("month").isNull(), "total")
        .when(F.col("id_categoria").isNull(), "month")
        .when(F.col("id_subcategoria").isNull(), "category")
        .otherwise("subcategory")
    )
    return totals.select(
        level.alias("level"),
        "*",
        safe_divide("commission", "revenue").alias("effective_rate"),
    )


@query
def commission_mode_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flat-rate (``written``) and category-rate (``documented``) commission per partner and month."""
    tables = folder_tables(spark, data_dir)
    flat_rate_report = (
        flat_rate.daily_totals(flat_rate.flat_commission(flat_rate.cross_match(tables)))
        .dropna()
        .groupBy("id_parceiro", month_label(F.col("partition")).alias(MONTH))
        .agg(money_sum(COMMISSION).alias(COMMISSION), F.sum(BONUS).alias(BONUS))
    )
    joined_reports = join_reports(
        written=flat_rate_report,
        documented=compute_report(OrderBook.of(tables), tables),
    )
    return joined_reports.withColumn(
        "payable_gap", payable_difference("written", "documented")
    )


@query
def partner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly statement: commission per order, running total and accrued bonus."""
    commissions = materialize(commission_per_order(sold_lines(spark, data_dir)))
    return build_partner_statements(
        commissions, read_table(spark, data_dir, "parceiro")
    )


@query
def commission_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission as a share of each partner's monthly revenue."""
    return commission_share_of_revenue(sold_lines(spark, data_dir))


@query
def churn_by_commission_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner churn rates by the share of revenue paid as commission."""
    return churn_by_share(
        commission_share(spark, data_dir), orders_clean(spark, data_dir)
    )


@query
def commission_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly commission per category and subcategory, with subtotals."""
    return category_commission_rollup(sold_lines(spark, data_dir))
