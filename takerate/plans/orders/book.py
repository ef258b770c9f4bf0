"""Skew-aware, per-order processing of orders and their items.

An order consists of *payments* (the latest row for each partner) and deduplicated *items*. Some jobs
use the union of both, called *entries*, where columns specific to the other record type are null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from takerate.operators.hot_keys import HotKeys, KeyStrategy, Plan
from takerate.operators.selection import KeySelection
from takerate.plans.orders.cleaning import (
    ORDER_COLUMNS,
    get_latest_orders,
    parse_items,
    parse_orders,
    with_line_total,
)
from takerate.scratch import materialize
from takerate.sources.tables import Tables

# If a selection's key ranges hold at most this many lines per selected order, exact filtering isn't worth the shuffle.
MAX_UNSELECTED_LINES_PER_ORDER = 4


def union_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union parsed orders and items, keeping duplicates."""
    return orders.select(*ORDER_COLUMNS).unionByName(items, allowMissingColumns=True)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries to the latest payments and distinct items, adding order dates and line totals."""
    item_columns = [name for name in entries.columns if name not in ORDER_COLUMNS]
    return with_line_total(get_latest_orders(entries, within=item_columns))


@dataclass(frozen=True)
class OrderBook:
    """Parsed orders and items before deduplication, plus the hot keys of orders too large for a single task."""

    orders: DataFrame
    items: DataFrame
    hot_orders: HotKeys

    @classmethod
    def of(cls, tables: Tables) -> "OrderBook":
        """Build an order book from the source tables."""
        pedido = tables["pedido"]
        item_pedido = tables["item_pedido"]
        return cls(
            parse_orders(pedido),
            parse_items(item_pedido),
            HotKeys.find("id_pedido", pedido, item_pedido),
        )

    @classmethod
    def of_selection(
        cls,
        selection: KeySelection,
        orders: DataFrame,
        item_pedido: DataFrame,
        scan_once: bool = False,
    ) -> "OrderBook":
        """Build an order book for ``selection`` from all its parsed order rows and the full raw items table.

        Lines of unselected orders match no payment, so they are filtered out only if there may be many.
        With ``scan_once``, the selected lines are always filtered and materialized, which suits tables
        where the selection's key ranges don't allow file skipping.
        """
        if scan_once:
            lines = candidate_lines = materialize(selection.pick(item_pedido))
        else:
            candidate_lines = selection.in_range(item_pedido)
            is_within_limit = (
                candidate_lines.count()
                <= MAX_UNSELECTED_LINES_PER_ORDER * selection.values.count()
            )
            lines = candidate_lines if is_within_limit else selection.pick(item_pedido)
        return cls(
            orders,
            parse_items(lines),
            HotKeys.find("id_pedido", orders, candidate_lines),
        )

    def by_order(self, plan: Plan, hot_plan: Plan | None = None) -> DataFrame:
        """Run ``plan(strategy, orders, items)`` with a single shuffle of each input; see ``HotKeys.route``."""
        return self.hot_orders.route((self.orders, self.items), plan, hot_plan)

    def by_entries(self, plan: Plan) -> DataFrame:
        """Run ``plan(strategy, entries)`` on the deduplicated entries, with a single shuffle."""
        entries = union_orders_and_items(self.orders, self.items)
        return self.hot_orders.route(
            [entries], lambda strategy, df: plan(strategy, deduplicate_entries(df))
        )


def purchases(book: OrderBook) -> DataFrame:
    """Return the customer, product and ``day`` of each purchase, deduplicated per order across partners."""

    def join_order_products(
        strategy: KeyStrategy, orders: DataFrame, items: DataFrame
    ) -> DataFrame:
        customer_orders = (
            get_latest_orders(orders)
            .select("id_pedido", "id_cliente", "partition")
            .distinct()
        )
        return strategy.join(
            customer_orders, items.select("id_pedido", "id_produto").distinct()
        )

    return book.by_order(join_order_products).selectExpr(
        "id_cliente", "id_produto", "partition AS day"
    )


def distinct_order_product_links(tables: Tables, order_column: str) -> DataFrame:
    """Return distinct (order, ``order_column``, product) triples from raw rows, even if other columns are invalid."""
    inputs = (
        tables["pedido"].select("id_pedido", order_column).dropna(),
        tables["item_pedido"].select("id_pedido", "id_produto").dropna(),
    )
    hot_orders = HotKeys.find("id_pedido", *inputs)
    return hot_orders.route(
        inputs,
        lambda strategy, orders, items: strategy.join(
            orders.distinct(), items.distinct()
        ),
    )
