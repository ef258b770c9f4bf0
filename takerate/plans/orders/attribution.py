"""Attribute order items to the partners that sold them.

Order lines have no partner id. In a single-partner order, all items are attributed to that partner. In a
multi-partner order, an item is attributed to every partner whose payment equals its line total. If different
products match the same amount, attribution is ambiguous and the whole order is untrackable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import money_sum
from takerate.operators.hot_keys import HotKeys, KeyStrategy, tiled_join
from takerate.plans.orders.book import (
    OrderBook,
    union_orders_and_items,
    deduplicate_entries,
)
from takerate.plans.orders.cleaning import (
    ORDER_COLUMNS,
    get_latest_orders,
    deduplicate_items,
    parse_items,
    parse_orders,
)
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import Tables, folder_tables, read_table

ATTRIBUTION_COLUMNS = (
    "id_pedido",
    "id_parceiro",
    "id_produto",
    "quantidade",
    "vr_unitario",
    "id_cliente",
    "id_filial",
    "partition",
    "vr_total_pago",
    "line_total",
)


def concat_line_id() -> Column:
    """Concatenate order, product and partner ids; null if any is null. With no separator, line ids can collide."""
    return F.concat(
        *(
            F.col(name).cast("string")
            for name in ("id_pedido", "id_produto", "id_parceiro")
        )
    )


def with_tie_flag(
    strategy: KeyStrategy, df: DataFrame, is_match: Column, amount_column: str
) -> DataFrame:
    """Add per-order distinct counts over ``is_match`` rows, and set ``tied`` if ``n_amounts < n_products``."""
    exprs = {
        "n_amounts": F.when(is_match, F.col(amount_column)),
        "n_products": F.when(is_match, F.col("id_produto")),
    }
    return strategy.with_totals(df, distinct=exprs).withColumn(
        "tied", F.col("n_amounts") < F.col("n_products")
    )


def with_order_flags(strategy: KeyStrategy, entries: DataFrame) -> DataFrame:
    """Add the order-level flags ``shared`` (multiple partners) and ``empty`` (no items) to each entry."""
    with_counts = strategy.with_totals(
        entries,
        {"n_partners": F.count("id_parceiro"), "n_items": F.count("id_produto")},
    )
    return with_counts.withColumns(
        {"shared": F.col("n_partners") > 1, "empty": F.col("n_items") == 0}
    )


def with_matches(strategy: KeyStrategy, entries: DataFrame) -> DataFrame:
    """Add ``amount``, ``matched`` (the order has both a payment and an item of that amount) and ``tied``."""
    amounts = entries.withColumn("amount", F.coalesce("vr_total_pago", "line_total"))
    counts = {"n_paid": F.count("id_parceiro"), "n_charged": F.count("id_produto")}
    flagged = strategy.with_totals(amounts, counts, within=["amount"]).withColumn(
        "matched", F.least(*counts) > 0
    )
    return with_tie_flag(strategy, flagged, F.col("matched"), "amount")


def _match_non_skewed(
    strategy: KeyStrategy, orders: DataFrame, items: DataFrame, how: str
) -> DataFrame:
    is_shared = F.col("n_partners") > 1
    payments = strategy.with_totals(
        get_latest_orders(orders), {"n_partners": F.count("*")}
    )
    lines = (
        deduplicate_items(items)
        .withColumnRenamed("id_pedido", "of_order")
        .hint("merge")
    )
    condition = (F.col("id_pedido") == F.col("of_order")) & (
        ~is_shared | (F.col("line_total") == F.col("vr_total_pago"))
    )
    sales = payments.join(lines, condition, how).drop("of_order")
    return with_tie_flag(strategy, sales, is_shared, "line_total").select(
        *sales.drop("n_partners").columns, "tied"
    )


def _attribute_non_skewed(
    strategy: KeyStrategy, orders: DataFrame, items: DataFrame
) -> DataFrame:
    return (
        _match_non_skewed(strategy, orders, items, "inner")
        .filter(~F.col("tied"))
        .drop("tied")
    )


def _attribute_skewed(
    strategy: KeyStrategy, orders: DataFrame, items: DataFrame
) -> DataFrame:
    # For multi-partner orders, include the amount in the join key and drop ambiguous orders before the join.
    entries = with_matches(
        strategy,
        with_order_flags(
            strategy, deduplicate_entries(union_orders_and_items(orders, items))
        ),
    )
    join_key = F.struct(
        "id_pedido",
        F.when(F.col("shared"), F.col("amount")).otherwise(0).alias("amount"),
    )
    trackable = materialize(
        entries.filter(~(F.col("shared") & F.col("tied"))).withColumn(
            "meeting", join_key
        )
    )
    payments = trackable.dropna(subset="id_parceiro").select(
        "meeting", *ORDER_COLUMNS, "partition"
    )
    lines = trackable.dropna(subset="id_produto").select(
        "meeting", *items.drop("id_pedido").columns, "line_total"
    )
    return tiled_join(payments, lines, "meeting").drop("meeting")


def attribute_items(book: OrderBook) -> DataFrame:
    """Return one row per partner and attributed item, with all payment and item columns."""
    return book.by_order(_attribute_non_skewed, _attribute_skewed)


def attribute_payments(book: OrderBook) -> DataFrame:
    """Return the ``attribute_items`` rows, plus rows with a null ``line_total`` so that every payment is included."""

    def attribute_regular_orders(
        strategy: KeyStrategy, orders: DataFrame, items: DataFrame
    ) -> DataFrame:
        sales = _match_non_skewed(strategy, orders, items, "left")
        return sales.withColumn(
            "line_total", F.when(~F.col("tied"), F.col("line_total"))
        ).drop("tied")

    def attribute_hot_orders(
        strategy: KeyStrategy, orders: DataFrame, items: DataFrame
    ) -> DataFrame:
        return _attribute_skewed(strategy, orders, items).unionByName(
            get_latest_orders(orders), allowMissingColumns=True
        )

    return book.by_order(attribute_regular_orders, attribute_hot_orders)


def find_shared_orders(pedido: DataFrame) -> DataFrame:
    """Return multi-partner orders with their partner count, partner ids and total amount paid."""

    def aggregate_shared_orders(strategy: KeyStrategy, orders: DataFrame) -> DataFrame:
        return (
            strategy.with_totals(
                get_latest_orders(orders), {"n_partners": F.count("*")}
            )
            .filter(F.col("n_partners") > 1)
            .groupBy("id_pedido", "n_partners")
            .agg(
                F.sort_array(F.collect_list("id_parceiro")).alias("partners"),
                money_sum("vr_total_pago").alias("total_paid"),
            )
        )

    return HotKeys.find("id_pedido", pedido).route(
        [parse_orders(pedido)], aggregate_shared_orders
    )


def find_ambiguous_orders(book: OrderBook) -> DataFrame:
    """Return multi-partner orders whose matched items have fewer distinct amounts than distinct products."""

    def find_tied_orders(strategy: KeyStrategy, entries: DataFrame) -> DataFrame:
        shared_entries = with_matches(
            strategy, with_order_flags(strategy, entries).filter("shared")
        )
        return (
            shared_entries.filter("tied")
            .select("id_pedido", "n_amounts", "n_products")
            .distinct()
        )

    return book.by_entries(find_tied_orders)


def inspect_order_matches(tables: Tables, order_id: int | None) -> DataFrame:
    """Return all item-to-payment matches by amount for one multi-partner order, including ambiguous matches."""
    order_filter = F.col("id_pedido") == F.lit(order_id)
    payments = get_latest_orders(parse_orders(tables["pedido"].filter(order_filter)))
    items = deduplicate_items(parse_items(tables["item_pedido"].filter(order_filter)))
    shared = payments.join(
        payments.groupBy("id_pedido").count().filter(F.col("count") > 1),
        "id_pedido",
        "left_semi",
    )
    items_by_amount = items.drop("id_pedido").withColumnRenamed(
        "line_total", "vr_total_pago"
    )
    return tiled_join(shared, items_by_amount, "vr_total_pago").select(
        "id_parceiro",
        "id_produto",
        "quantidade",
        "vr_unitario",
        concat_line_id().alias("order_unique_id"),
        "id_pedido",
        "id_cliente",
        "id_filial",
        "vr_total_pago",
        "partition",
    )


@query
def multi_partner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-partner orders with their partners and total amount paid."""
    return find_shared_orders(read_table(spark, data_dir, "pedido"))


@query
def untrackable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-partner orders that can't be attributed because different products match the same amount."""
    return find_ambiguous_orders(OrderBook.of(folder_tables(spark, data_dir)))


@query
def item_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attributed item with the partner that sold it."""
    return attribute_items(OrderBook.of(folder_tables(spark, data_dir))).select(
        *ATTRIBUTION_COLUMNS
    )


@query
def order_match_probe(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Return item-to-partner matches for one multi-partner order, defaulting to the lowest untrackable order id."""
    tables = folder_tables(spark, data_dir)
    if order_id is None:
        order_id = (
            find_ambiguous_orders(OrderBook.of(tables))
            .agg(F.min("id_pedido"))
            .first()[0]
        )
    return inspect_order_matches(tables, order_id)
