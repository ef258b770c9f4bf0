"""Legacy flat-rate commission tables, retained to reproduce historical statements.

This model intentionally differs from the category-rate model:

* every order row is joined to every product in its order, and no rows are dropped by cleaning;
* each joined row carries the partner's full amount, rounded to an integer;
* commission is six percent regardless of category;
* the report is labelled by month, but totals and bonuses are computed per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import MONEY, line_total, signed_bonus
from takerate.functions.parsing import read_amount, parse_date, read_quantity
from takerate.functions.text import null_if_empty
from takerate.operators.checks import Unique, validate
from takerate.operators.hot_keys import HotKeys, KeyStrategy
from takerate.operators.sizing import hashed_lookup, tasks_sized_for
from takerate.plans.commission.category_rate import (
    BONUS,
    COMMISSION,
    MONTH,
    PAYABLE,
    REPORT_COLUMNS,
    item_map,
)
from takerate.plans.orders.attribution import concat_line_id, with_tie_flag
from takerate.plans.orders.dimensions import with_category, with_subcategory
from takerate.queries import query
from takerate.sources.tables import Tables, folder_tables
from takerate.sources.warehouse import Table, Warehouse

FLAT_PERCENT = 6

ORDER_COLUMNS = (
    "order_unique_id",
    "id_pedido",
    "id_parceiro",
    "id_cliente",
    "id_filial",
    "id_cidade",
    "id_estado",
    "id_produto",
    "categoria",
    "subcategoria",
    "partition",
    "order_partner_items",
    "order_partner_value",
)


def orders_table(warehouse: Warehouse) -> Table:
    """Return the orders table: one row per order, partner and product, partitioned by day."""
    return warehouse.curated(
        "normalized_orders_flat_rate", partition_by="partition", compression="zstd"
    )


def commission_table(warehouse: Warehouse) -> Table:
    """Return the table of commissions per order row, partitioned by day."""
    return warehouse.curated(
        "orders_commission_flat_rate", partition_by="partition", compression="zstd"
    )


def report_table(warehouse: Warehouse) -> Table:
    """Return the report table: one row per partner and day, partitioned by month label."""
    return warehouse.curated(
        "partners_commissions_by_month_flat_rate", partition_by=MONTH
    )


def _count_duplicates(
    rows: DataFrame, copies: str, *columns: Column | str
) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count("*").alias(copies))


def _order_rows(pedido: DataFrame) -> DataFrame:
    day = parse_date(F.col("dt_pedido")).alias("partition")
    amount = read_amount(F.col("vr_total_pago")).alias("vr_total_pago")
    return pedido.dropna(subset="id_pedido").select(
        "id_pedido", "id_parceiro", "id_cliente", "id_filial", day, amount
    )


def _order_lines(item_pedido: DataFrame) -> DataFrame:
    raw_cols = (
        null_if_empty(F.col(name)).alias(name) for name in ("quantidade", "vr_unitario")
    )
    return item_pedido.dropna(subset="id_pedido").select(
        "id_pedido", "id_produto", *raw_cols
    )


def _match_within_orders(
    strategy: KeyStrategy, rows: DataFrame, lines: DataFrame
) -> DataFrame:
    distinct_rows = strategy.grouped(
        rows, rows.drop("id_pedido").columns, {"payment_copies": F.count("*")}
    )
    payments = strategy.with_totals(distinct_rows, {"n_rows": F.sum("payment_copies")})
    keys = ("id_produto", "id_subcategoria")
    raw_cols = ("quantidade", "vr_unitario")
    distinct_lines = strategy.grouped(
        lines, (*keys, *raw_cols), {"copies": F.count("*")}
    )
    total = line_total(
        read_quantity(F.col("quantidade")), read_amount(F.col("vr_unitario"))
    ).alias("line_total")
    grouped = strategy.grouped(
        distinct_lines,
        keys,
        {"lines": F.collect_list(F.struct(*raw_cols, total, "copies"))},
    )
    products = grouped.withColumn("lines", F.sort_array("lines"))
    amount_matches = (F.col("n_rows") > 1) & F.array_contains(
        "lines.line_total", F.col("vr_total_pago")
    )
    flagged = with_tie_flag(
        strategy, strategy.join(payments, products), amount_matches, "vr_total_pago"
    )
    return flagged.withColumn(
        "doubled_total", F.when(amount_matches & ~F.col("tied"), F.col("vr_total_pago"))
    )


def _join_all_locations(payments: DataFrame, tables: Tables) -> DataFrame:
    return (
        payments.join(tables["filial"].select("id_filial", "id_cidade"), "id_filial")
        .join(
            _count_duplicates(
                tables["cidade"], "city_copies", "id_cidade", "id_estado"
            ),
            "id_cidade",
        )
        .join(
            _count_duplicates(tables["estado"], "state_copies", "id_estado"),
            "id_estado",
        )
    )


def cross_match(tables: Tables) -> DataFrame:
    """Return one row per distinct order row and product in its order, with that product's ``lines``.

    Duplicate source rows are collapsed into counts before joining and only expanded in ``with_item_maps``.
    """
    pedido = tables["pedido"]
    item_pedido = tables["item_pedido"]
    join_inputs = (
        _order_rows(pedido),
        with_subcategory(_order_lines(item_pedido), tables),
    )
    matches = HotKeys.find("id_pedido", pedido, item_pedido).route(
        join_inputs, _match_within_orders
    )
    categorized = with_category(matches, tables).join(
        tables["categoria"], "id_categoria", "left_semi"
    )
    derived = {
        "order_unique_id": concat_line_id(),
        "categoria": F.col("id_categoria"),
        "subcategoria": F.col("id_subcategoria"),
        "order_partner_value": F.round("vr_total_pago").cast("double"),
        "row_copies": F.col("payment_copies")
        * F.col("city_copies")
        * F.col("state_copies"),
    }
    cols = [name for name in ORDER_COLUMNS if name != "order_partner_items"]
    return (
        _join_all_locations(categorized, tables)
        .withColumns(derived)
        .select(*cols, "lines", "row_copies", "doubled_total")
    )


def with_item_maps(matches: DataFrame, by_day: bool = False) -> DataFrame:
    """Add item maps to the ``cross_match`` output, one per matched combination of source rows.

    In a multi-row order with no price tie, a match with equal amounts is listed twice. If ``by_day`` is set, rows
    are rebalanced and sorted by day before the maps and the long ID are added, which keeps the shuffle small.
    """

    def with_copy_count(line: Column) -> Column:
        copies = (
            line.copies
            * F.col("row_copies")
            * F.when(line.line_total == F.col("doubled_total"), 2).otherwise(1)
        )
        return line.dropFields("line_total").withField("copies", copies.cast("int"))

    def to_item_maps(line: Column) -> Column:
        return F.array_repeat(
            item_map(F.col("id_produto"), line.quantidade, line.vr_unitario),
            line.copies,
        )

    df = matches.withColumn("lines", F.transform("lines", with_copy_count)).drop(
        "row_copies", "doubled_total"
    )
    if by_day:
        df = (
            df.drop("order_unique_id")
            .hint("rebalance", F.col("partition"))
            .sortWithinPartitions("partition")
        )
        df = df.withColumn("order_unique_id", concat_line_id())
    return df.withColumn(
        "order_partner_items", F.flatten(F.transform("lines", to_item_maps))
    ).select(*ORDER_COLUMNS)


def flat_commission(orders: DataFrame) -> DataFrame:
    """Compute the unrounded flat-rate commission for each order row."""
    commission = F.col("order_partner_value") * FLAT_PERCENT * 0.01
    return orders.select(
        "id_pedido", commission.alias("order_commission"), "id_parceiro", "partition"
    )


def daily_totals(commissions: DataFrame) -> DataFrame:
    """Compute the exact commission and the bonus per partner and day."""
    # An integer percentage of an integer amount is a whole number of cents, so the decimal cast is lossless
    # and makes the bonus independent of summation order.
    total = F.sum(F.col("order_commission").cast(MONEY))
    daily = commissions.groupBy("id_parceiro", "partition").agg(total.alias(COMMISSION))
    return daily.withColumn(BONUS, signed_bonus(F.col(COMMISSION)))


def daily_report(commissions: DataFrame) -> DataFrame:
    """Return the daily totals with an unpadded month label, such as ``2023-1``."""
    label = F.concat(
        F.year("partition").cast("string"),
        F.lit("-"),
        F.month("partition").cast("string"),
    )
    return daily_totals(commissions).select(
        "id_parceiro",
        label.alias(MONTH),
        F.col(COMMISSION).cast("double"),
        BONUS,
        (F.col(COMMISSION) - F.col(BONUS)).cast("double").alias(PAYABLE),
    )


def store_orders(warehouse: Warehouse, tables: Tables, strict: bool = True) -> None:
    """Stage 1: overwrite the orders table. If ``strict``, fail on duplicate IDs before overwriting."""

    def validate_unique_ids(df: DataFrame) -> None:
        with tasks_sized_for(df):
            validate(
                "normalized_orders_flat_rate",
                df,
                [Unique("order_unique_id")],
                fatal=strict,
            )

    table = orders_table(warehouse)
    # Staged writes are rebalanced by day after staging, so they skip the upfront rebalance.
    use_staging = strict or table.exists()
    with hashed_lookup(tables["item_pedido"], tables["produto"]):
        orders = with_item_maps(cross_match(tables), by_day=not use_staging)
        table.replace(
            orders, shuffle=use_staging, check=validate_unique_ids if strict else None
        )
    if not strict:
        validate_unique_ids(table.read())


def store_commission(warehouse: Warehouse) -> None:
    """Stage 2: rebuild the commission table from the stored orders."""
    commission_table(warehouse).replace(
        flat_commission(orders_table(warehouse).read()), shuffle=False
    )


def store_report(warehouse: Warehouse) -> None:
    """Stage 3: rebuild the report from the stored commissions."""
    commissions = commission_table(warehouse).read()
    with tasks_sized_for(commissions):
        report_table(warehouse).replace(daily_report(commissions))


@query
def flat_rate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat-rate orders table, including cross-joined shared orders and duplicated items."""
    warehouse = Warehouse.scratch(spark)
    store_orders(warehouse, folder_tables(spark, data_dir), strict=False)
    return orders_table(warehouse).read().select(*ORDER_COLUMNS)


@query
def flat_rate_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six percent commission for every row of the flat-rate orders table."""
    warehouse = Warehouse.scratch(spark)
    store_orders(warehouse, folder_tables(spark, data_dir), strict=False)
    store_commission(warehouse)
    return commission_table(warehouse).read()


@query
def flat_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat-rate report, labelled by month but with totals and bonuses computed per day."""
    warehouse = Warehouse.scratch(spark)
    store_orders(warehouse, folder_tables(spark, data_dir), strict=False)
    store_commission(warehouse)
    store_report(warehouse)
    return report_table(warehouse).read().select(*REPORT_COLUMNS)
