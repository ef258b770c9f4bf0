"""Parse, validate and deduplicate raw orders and items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import line_total
from takerate.functions.parsing import read_amount, read_quantity, read_time
from takerate.operators.quarantine import (
    ColumnParsers,
    quarantine,
    parse_columns,
    quarantine_invalid_rows,
)
from takerate.operators.running import top_k_per_group
from takerate.queries import query
from takerate.sources.tables import read_table

ORDER_READERS: ColumnParsers = {
    "id_pedido": None,
    "dt_pedido": read_time,
    "id_parceiro": None,
    "id_cliente": None,
    "id_filial": None,
    "vr_total_pago": read_amount,
}
ITEM_READERS: ColumnParsers = {
    "id_pedido": None,
    "id_produto": None,
    "quantidade": read_quantity,
    "vr_unitario": read_amount,
}
ORDER_COLUMNS = tuple(ORDER_READERS)
ITEM_COLUMNS = tuple(ITEM_READERS)

ORDER_KEY = ("id_pedido", "id_parceiro")
ORDER_VALUES = ("dt_pedido", "id_cliente", "id_filial", "vr_total_pago")

# The latest version of each (order, partner) key is the first row when sorted by these columns, descending.
VERSION_ORDER = ("dt_pedido", "vr_total_pago", "id_cliente", "id_filial")


def parse_orders(pedido: DataFrame) -> DataFrame:
    """Parse orders, dropping rows with a null id or an invalid timestamp or amount. Duplicates are kept."""
    return parse_columns(pedido, ORDER_READERS).dropna()


def parse_items(item_pedido: DataFrame) -> DataFrame:
    """Parse order lines, dropping rows with a null id or an invalid quantity or price. Duplicates are kept."""
    return parse_columns(item_pedido, ITEM_READERS).dropna()


def with_day(orders: DataFrame) -> DataFrame:
    """Add the order date as the ``partition`` column."""
    return orders.withColumn("partition", F.col("dt_pedido").cast("date"))


def with_line_total(items: DataFrame) -> DataFrame:
    """Add ``line_total``, quantity times unit price."""
    return items.withColumn(
        "line_total", line_total(F.col("quantidade"), F.col("vr_unitario"))
    )


def get_latest_orders(
    orders: DataFrame, within: Sequence[str] = (), first_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest parsed row for each order and partner, with its order date.

    ``within`` lists additional key columns; ``first_by`` lists sort columns that take precedence over the timestamp.
    """
    latest_first = [F.desc(name) for name in (*first_by, *VERSION_ORDER)]
    latest_orders = top_k_per_group(orders, [*ORDER_KEY, *within], latest_first, k=1)
    return with_day(latest_orders.select(*ORDER_KEY, *ORDER_VALUES, *first_by, *within))


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate parsed order lines and add their line totals."""
    return with_line_total(items.distinct())


@query
def orders_typed(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return parsed orders, quarantining invalid rows along with the columns that failed validation."""
    validation = quarantine_invalid_rows(
        read_table(spark, data_dir, "pedido"), ORDER_READERS
    )
    quarantine(validation.rejected, quarantine_dir)
    return validation.valid


@query
def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per order and partner, dropping duplicates and superseded versions."""
    return get_latest_orders(parse_orders(read_table(spark, data_dir, "pedido")))


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the valid order lines in ``data_dir``."""
    return deduplicate_items(parse_items(read_table(spark, data_dir, "item_pedido")))


@query
def order_items_clean(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return parsed, deduplicated order lines with exact totals, quarantining invalid rows."""
    validation = quarantine_invalid_rows(
        read_table(spark, data_dir, "item_pedido"), ITEM_READERS
    )
    quarantine(validation.rejected, quarantine_dir)
    return deduplicate_items(validation.valid)
