"""Attribution gaps: unattributed payments and mismatches between payment and item totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import MONEY, money_sum, zero_if_null, safe_divide
from takerate.operators.hot_keys import KeyStrategy
from takerate.plans.orders.attribution import (
    item_attribution,
    with_matches,
    with_order_flags,
)
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import ITEM_COLUMNS, ORDER_KEY
from takerate.plans.orders.dimensions import build_sales_lines
from takerate.queries import query
from takerate.sources.tables import Tables, folder_tables


def _unattributed_reason() -> Column:
    return (
        F.when(F.col("empty"), "no_items")
        .when(F.col("tied"), "tie")
        .when(~F.col("matched"), "no_match")
    )


def find_unattributed(book: OrderBook) -> DataFrame:
    """Return payments with no attributed items, with a ``reason`` of ``no_items``, ``tie`` or ``no_match``."""

    def select_unattributed_payments(
        strategy: KeyStrategy, entries: DataFrame
    ) -> DataFrame:
        candidates = with_order_flags(strategy, entries).filter(
            F.col("shared") | F.col("empty")
        )
        payments = with_matches(strategy, candidates).withColumn(
            "reason", _unattributed_reason()
        )
        return payments.select(
            *ORDER_KEY, "partition", "vr_total_pago", "reason"
        ).dropna()

    return book.by_entries(select_unattributed_payments)


def recover_multi_item_sales(book: OrderBook) -> DataFrame:
    """Attribute an order's unmatched items to its only unmatched partner if they sum to that partner's payment."""

    def attribute_unmatched_items(
        strategy: KeyStrategy, entries: DataFrame
    ) -> DataFrame:
        shared_entries = with_matches(
            strategy, with_order_flags(strategy, entries).filter("shared")
        )
        aggregations = {
            "n_claimants": F.count("id_parceiro"),
            "claimant": F.max("id_parceiro"),
            "claimed": F.max("vr_total_pago"),
            "worth": F.sum("line_total"),
        }
        return (
            strategy.with_totals(
                shared_entries.filter(~F.col("tied") & ~F.col("matched")), aggregations
            )
            .filter((F.col("n_claimants") == 1) & (F.col("worth") == F.col("claimed")))
            .select(*ITEM_COLUMNS, F.col("claimant").alias("id_parceiro"), "line_total")
            .dropna(subset="id_produto")
        )

    return book.by_entries(attribute_unmatched_items)


def reconcile(book: OrderBook) -> DataFrame:
    """Return orders whose payment total differs from their item total."""
    paid = F.col("paid")
    item_value = F.col("item_value")
    sums = (
        money_sum("vr_total_pago").alias("paid"),
        money_sum("line_total").alias("item_value"),
    )
    status = (
        F.when(item_value.isNull(), "no_items")
        .when(paid.isNull(), "no_order")
        .when(paid > item_value, "overpaid")
        .otherwise("underpaid")
    )
    return (
        book.by_entries(lambda _, entries: entries.groupBy("id_pedido").agg(*sums))
        .filter(~paid.eqNullSafe(item_value))
        .withColumns(
            {
                "difference": (zero_if_null(paid) - zero_if_null(item_value)).cast(
                    MONEY
                ),
                "status": status,
            }
        )
    )


def find_double_attribution(sales: DataFrame) -> DataFrame:
    """Return items attributed to multiple partners, with their double-counted value."""
    excess_value = (F.sum("line_total") - F.max("line_total")).cast(MONEY)
    items = sales.groupBy(*ITEM_COLUMNS).agg(
        F.count("*").alias("n_partners"), excess_value.alias("excess_value")
    )
    return items.filter(F.col("n_partners") > 1)


def commission_coverage(book: OrderBook, tables: Tables) -> DataFrame:
    """Aggregate payments by month and ``outcome``: ``charged``, or the reason no commission was charged."""
    is_charged = F.bool_or(F.col("rate").isNotNull() & F.col("id_estado").isNotNull())
    lines_by_payment = build_sales_lines(book, tables, "left").groupBy(
        *ORDER_KEY, "partition", "vr_total_pago"
    )
    return (
        lines_by_payment.agg(
            F.when(is_charged, "charged")
            .otherwise("unknown_category_or_place")
            .alias("outcome")
        )
        .unionByName(find_unattributed(book).withColumnRenamed("reason", "outcome"))
        .groupBy(month_label(F.col("partition")).alias("month"), "outcome")
        .agg(F.count("*").alias("n_rows"), money_sum("vr_total_pago").alias("paid"))
        .withColumn(
            "row_share",
            safe_divide("n_rows", F.sum("n_rows").over(Window.partitionBy("month"))),
        )
    )


@query
def unattributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid orders that have no attributed items and therefore no commission."""
    return find_unattributed(OrderBook.of(folder_tables(spark, data_dir)))


@query
def multi_item_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute multi-item sales in multi-partner orders, which matching on individual line totals misses."""
    return recover_multi_item_sales(OrderBook.of(folder_tables(spark, data_dir)))


@query
def order_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between each order's payment total and item total."""
    return reconcile(OrderBook.of(folder_tables(spark, data_dir)))


@query
def double_attributed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items on which multiple partners pay commission because each payment matches the line total."""
    return find_double_attribution(item_attribution(spark, data_dir))


@query
def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of monthly sales included in the commission report, and the reasons for exclusions."""
    tables = folder_tables(spark, data_dir)
    return commission_coverage(OrderBook.of(tables), tables)
