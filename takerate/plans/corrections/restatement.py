"""Propagate corrections through the curated tables to the monthly report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.operators.selection import KeySelection
from takerate.plans.commission import category_rate
from takerate.plans.commission.analysis import payable_difference, join_reports
from takerate.plans.commission.category_rate import MONTH, compute_report, report_table
from takerate.plans.commission.period import Months
from takerate.plans.corrections.deliveries import (
    parse_corrections,
    latest_delivery_per_day,
    filter_by_delivered_days,
)
from takerate.plans.corrections.reload import replace_delivered_days
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import get_latest_orders, parse_orders
from takerate.plans.orders.dimensions import build_sales_lines
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import Tables, folder_tables
from takerate.sources.warehouse import Warehouse


def _get_affected_months(orders: DataFrame, versions: DataFrame) -> list[str]:
    # The report may reflect any earlier delivery, so a row is unchanged only if it is in every version of its day.
    delivered = versions.drop("nr_remessa")
    row_counts = (
        filter_by_delivered_days(orders, delivered)
        .unionByName(delivered)
        .groupBy(*orders.columns)
        .count()
    )
    # Safe to broadcast: only one row per day.
    version_counts = F.broadcast(
        versions.groupBy("partition").agg(
            (F.count_distinct("nr_remessa") + 1).alias("n_versions")
        )
    )
    changed = row_counts.join(version_counts, "partition").filter(
        F.col("count") < F.col("n_versions")
    )
    # A changed row can make its order shared or untrackable, so every month the order appears in is affected.
    affected_rows = KeySelection.of("id_pedido", changed).pick(
        orders.unionByName(delivered)
    )
    return [
        month
        for (month,) in affected_rows.select(month_label(F.col("partition")))
        .distinct()
        .collect()
    ]


def restate(warehouse: Warehouse, tables: Tables, corrected: DataFrame) -> DataFrame:
    """Rebuild the months affected by the deliveries and return the report rows that changed.

    The orders and commission tables, if they exist, are rebuilt first to keep all three tables consistent.
    ``corrected`` contains all deliveries so far; each replaces the orders in ``tables`` for the days it covers.
    """
    orders = materialize(get_latest_orders(parse_orders(tables["pedido"])))
    versions = materialize(get_latest_orders(corrected, within=["nr_remessa"]))
    months = _get_affected_months(orders, versions)

    reloaded = replace_delivered_days(orders, latest_delivery_per_day(versions))
    affected_keys = KeySelection.of(
        "id_pedido", reloaded.filter(month_label(F.col("partition")).isin(months))
    )
    order_book = OrderBook.of_selection(
        affected_keys, affected_keys.pick(reloaded), tables["item_pedido"]
    )

    lines = materialize(
        build_sales_lines(order_book, tables).filter(
            month_label(F.col("partition")).isin(months)
        )
    )
    commissions = category_rate.commission_per_order(lines)
    upstream_outputs = (
        (
            category_rate.orders_table(warehouse),
            category_rate.with_item_maps(category_rate.normalize(lines)),
        ),
        (category_rate.commission_table(warehouse), commissions),
    )
    for table, df in upstream_outputs:
        if table.exists():
            table.replace_partitions(df, Months(months))

    report = report_table(warehouse)
    old_report = materialize(report.read().filter(F.col(MONTH).isin(months)))
    new_report = materialize(category_rate.monthly_report(commissions))
    report.replace_partitions(new_report, months)
    return (
        join_reports(old=old_report, new=new_report)
        .filter(~F.col("old_commission").eqNullSafe(F.col("new_commission")))
        .select(
            "id_parceiro",
            "month",
            "old_commission",
            "new_commission",
            "old_bonus",
            "new_bonus",
            payable_difference("new", "old").alias("payable_change"),
        )
    )


@query
def commission_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections to the stored report and return the partner-months whose commission changed."""
    tables = folder_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    report_table(warehouse).replace(compute_report(OrderBook.of(tables), tables))
    return restate(warehouse, tables, parse_corrections(tables["pedido_remessa"]))
