"""Category-rate commission tables: each item is charged its category's rate, and the bonus is computed monthly.

The pipeline has three stages. Each reads its upstream table and overwrites the partitions for the given period.
"""

from collections import ChainMap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import MONEY, net_of_bonus, bonus, money_sum
from takerate.functions.parsing import parse_date
from takerate.functions.text import concat_key
from takerate.operators.checks import Unique, validate
from takerate.operators.selection import KeySelection
from takerate.plans.commission.period import ALL_MONTHS, Period
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import ORDER_KEY, parse_orders, with_line_total
from takerate.plans.orders.dimensions import build_sales_lines, with_commission
from takerate.queries import query
from takerate.scratch import materialize
from takerate.session import setting
from takerate.sources.tables import Tables, folder_tables
from takerate.sources.warehouse import Table, Warehouse

MONTH = "commission_month_reference"
COMMISSION = "partner_commission_without_bonus"
BONUS = "partner_bonus"
PAYABLE = "partner_commission_with_bonus"
REPORT_COLUMNS = ("id_parceiro", MONTH, COMMISSION, BONUS, PAYABLE)

ORDER_DETAILS = ("id_cliente", "id_filial", "id_cidade", "id_estado", "partition")
PAYMENT_COLUMNS = (*ORDER_KEY, *ORDER_DETAILS, "vr_total_pago")
NORMALIZED_COLUMNS = (
    *ORDER_KEY,
    "order_unique_id",
    *ORDER_DETAILS,
    "order_partner_items",
    "order_partner_value",
)

# Lets Spark run collect_list over presorted rows in one pass. Otherwise it sorts and serializes them twice.
SORT_AGG_SETTING = "spark.sql.execution.replaceHashWithSortAgg"


def orders_table(warehouse: Warehouse) -> Table:
    """Return the normalized orders table: one row per order and partner, partitioned by day."""
    return warehouse.curated("normalized_orders", partition_by="partition")


def commission_table(warehouse: Warehouse) -> Table:
    """Return the commission table: one row per order and partner, partitioned by day."""
    return warehouse.curated("orders_commission", partition_by="partition")


def report_table(warehouse: Warehouse) -> Table:
    """Return the report table: commission, bonus and payable amount per partner, partitioned by month."""
    return warehouse.curated("partners_commissions_by_month", partition_by=MONTH)


def item_map(product_id: Column, quantity: Column, unit_price: Column) -> Column:
    """Encode an item in the order tables' storage format: a map with three string values."""
    entries = {"id_produto": product_id, "qtd": quantity, "vr_unitario": unit_price}
    return F.create_map(
        *(
            part
            for key, value in entries.items()
            for part in (F.lit(key), value.cast("string"))
        )
    )


def normalize(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines into one row per order and partner, with a sorted array of that partner's ``items``."""
    items = F.sort_array(
        F.collect_list(F.struct("id_produto", "quantidade", "vr_unitario"))
    )
    orders = lines.groupBy(*PAYMENT_COLUMNS).agg(items.alias("items"))
    return orders.withColumnRenamed("vr_total_pago", "order_partner_value")


def with_unique_id(orders: DataFrame) -> DataFrame:
    """Add ``order_unique_id``, a composite string key of the order and partner ids."""
    return orders.withColumn("order_unique_id", concat_key(*ORDER_KEY))


def with_item_maps(orders: DataFrame) -> DataFrame:
    """Convert normalized orders to the table schema. The maps are large, so they are built only at write time."""
    item_maps = F.transform(
        "items",
        lambda item: item_map(item.id_produto, item.quantidade, item.vr_unitario),
    )
    return (
        with_unique_id(orders)
        .withColumn("order_partner_items", item_maps)
        .select(*NORMALIZED_COLUMNS)
    )


def explode_items(normalized_orders: DataFrame) -> DataFrame:
    """Explode normalized orders into one typed row per item."""
    item = F.col("item")
    return with_line_total(
        normalized_orders.select(
            *ORDER_KEY, "partition", F.explode("order_partner_items").alias("item")
        ).select(
            *ORDER_KEY,
            "partition",
            item["id_produto"].cast("bigint").alias("id_produto"),
            item["qtd"].cast("int").alias("quantidade"),
            item["vr_unitario"].cast(MONEY).alias("vr_unitario"),
        )
    )


def commission_per_order(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Sum line commission per order and partner and round it to cents, keeping ``extra_columns``."""
    totals = lines.groupBy(*ORDER_KEY, "partition", *extra_columns).agg(
        money_sum("line_commission").alias("total")
    )
    return totals.select(
        *ORDER_KEY,
        F.col("total").alias("order_commission"),
        "partition",
        *extra_columns,
    )


def with_bonus(monthly_totals: DataFrame) -> DataFrame:
    """Add the bonus and payable amount to monthly commission totals."""
    return monthly_totals.withColumns(
        {BONUS: bonus(F.col(COMMISSION)), PAYABLE: net_of_bonus(F.col(COMMISSION))}
    )


def monthly_report(commissions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order commission into one row per partner and month, including any ``extra_aggs``."""
    grouped = commissions.groupBy(
        "id_parceiro", F.trunc("partition", "month").alias(MONTH)
    )
    totals = grouped.agg(money_sum("order_commission").alias(COMMISSION), *extra_aggs)
    return with_bonus(totals.withColumn(MONTH, month_label(F.col(MONTH))))


def compute_report(order_book: OrderBook, tables: Tables) -> DataFrame:
    """Compute the monthly report for an order book in a single plan, without writing intermediate tables."""
    return monthly_report(commission_per_order(build_sales_lines(order_book, tables)))


def _load_order_book(tables: Tables, period: Period) -> OrderBook:
    # Attribution needs all rows of an order, including those dated outside the period. For a backfill from
    # the beginning, prefiltering by order id would cost more than it saves.
    if period.first == ALL_MONTHS.first:
        return OrderBook.of(tables)
    raw_orders = tables["pedido"]
    order_date = (
        F.col("partition")
        if "partition" in raw_orders.columns
        else parse_date(F.col("dt_pedido"))
    )
    selected_keys = KeySelection.of(
        "id_pedido", raw_orders.filter(period.holds(order_date))
    )
    orders = materialize(parse_orders(selected_keys.pick(raw_orders)))
    # The raw zone stores ids as strings, so each id range would require a full scan of the order lines.
    return OrderBook.of_selection(
        selected_keys, orders, tables["item_pedido"], scan_once=True
    )


def store_orders(
    warehouse: Warehouse, tables: Tables, period: Period = ALL_MONTHS
) -> None:
    """Stage 1: build and write the period's normalized orders. Nothing is written if there are duplicate ids."""
    lines = build_sales_lines(_load_order_book(tables, period), tables).filter(
        period.holds(F.col("partition"))
    )
    with setting(lines.sparkSession, SORT_AGG_SETTING, "true"):
        orders = materialize(normalize(lines.sortWithinPartitions(*PAYMENT_COLUMNS)))
    validate("normalized_orders", with_unique_id(orders), [Unique("order_unique_id")])
    orders_table(warehouse).replace_partitions(orders, period, finish=with_item_maps)


def store_commission(
    warehouse: Warehouse, tables: Tables, period: Period = ALL_MONTHS
) -> None:
    """Stage 2: compute and write the commission for the period's stored orders."""
    orders = orders_table(warehouse).read().filter(period.holds(F.col("partition")))
    # The catalog has no size statistics for this small partitioned table, so Spark would shuffle all items to join it.
    lookups = ChainMap({"subcategoria": materialize(tables["subcategoria"])}, tables)
    commissions = commission_per_order(with_commission(explode_items(orders), lookups))
    commission_table(warehouse).replace_partitions(commissions, period)


def store_report(warehouse: Warehouse, period: Period = ALL_MONTHS) -> None:
    """Stage 3: aggregate the period's stored commission per partner and month and write the report."""
    commissions = (
        commission_table(warehouse).read().filter(period.holds(F.col("partition")))
    )
    report_table(warehouse).replace_partitions(monthly_report(commissions), period)


@query
def normalized_orders_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated orders: one row per order and partner, containing only that partner's items."""
    warehouse = Warehouse.scratch(spark)
    store_orders(warehouse, folder_tables(spark, data_dir))
    return orders_table(warehouse).read().select(*NORMALIZED_COLUMNS)


@query
def order_commission_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commission per order and partner, with each item charged at its category's rate."""
    warehouse = Warehouse.scratch(spark)
    tables = folder_tables(spark, data_dir)
    store_orders(warehouse, tables)
    store_commission(warehouse, tables)
    return commission_table(warehouse).read()


@query
def monthly_commission_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: each partner's monthly commission, bonus and payable amount."""
    warehouse = Warehouse.scratch(spark)
    tables = folder_tables(spark, data_dir)
    store_orders(warehouse, tables)
    store_commission(warehouse, tables)
    store_report(warehouse)
    return report_table(warehouse).read().select(*REPORT_COLUMNS)
