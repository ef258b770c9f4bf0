"""Product, location and customer dimension lookups.

Facts are joined to one source table at a time, without join hints. Spark knows each table's file size and
broadcasts it only if it is under the session's threshold; otherwise it shuffles and splits skewed partitions.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import line_commission, money_sum
from takerate.functions.parsing import parse_rate
from takerate.plans.orders.attribution import (
    ATTRIBUTION_COLUMNS,
    attribute_items,
    attribute_payments,
)
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import ORDER_COLUMNS
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import Tables, folder_tables

GOLD_FLAG = "1"


def with_subcategory(df: DataFrame, tables: Tables) -> DataFrame:
    """Add each product's ``id_subcategoria``, or null if there is none."""
    return df.join(
        tables["produto"].select("id_produto", "id_subcategoria"), "id_produto", "left"
    )


def with_category(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``id_categoria`` and, if missing, ``id_subcategoria``. An inner join drops rows without a category."""
    if "id_subcategoria" not in df.columns:
        df = with_subcategory(df, tables)
    return df.join(
        tables["subcategoria"].select("id_subcategoria", "id_categoria").dropna(),
        "id_subcategoria",
        how,
    )


def category_rates(categoria: DataFrame) -> DataFrame:
    """Return each category's commission ``rate`` as a percentage."""
    return categoria.select(
        "id_categoria", parse_rate(F.col("perc_parceiro")).alias("rate")
    )


def with_commission(items: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add category, ``rate`` and ``line_commission``. An inner join drops items without a known category."""
    items_with_rate = with_category(items, tables, how).join(
        category_rates(tables["categoria"]), "id_categoria", how
    )
    return items_with_rate.withColumn(
        "line_commission", line_commission(F.col("line_total"), F.col("rate"))
    )


def with_location(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add the branch's city and state. If a city maps to multiple known states, use the lowest state id."""
    cities = (
        tables["cidade"]
        .join(tables["estado"], "id_estado", "left_semi")
        .groupBy("id_cidade")
        .agg(F.min("id_estado").alias("id_estado"))
    )
    return df.join(
        tables["filial"].select("id_filial", "id_cidade"), "id_filial", how
    ).join(cities, "id_cidade", how)


def has_gold_flag() -> Column:
    """Check whether a customer row has the gold flag. A customer is gold if any of their rows has it."""
    return F.col("flag_ouro").eqNullSafe(GOLD_FLAG)


def gold_customers(cliente: DataFrame) -> DataFrame:
    """Return distinct gold customer ids, materialized so that downstream joins can split skewed partitions."""
    return materialize(cliente.filter(has_gold_flag()).select("id_cliente").distinct())


def with_tier(df: DataFrame, gold_customer_ids: DataFrame) -> DataFrame:
    """Add ``is_gold`` from ``gold_customers``; unknown customers are not gold."""
    flagged = df.join(
        gold_customer_ids.withColumn("is_gold", F.lit(True)), "id_cliente", "left"
    )
    return flagged.withColumn("is_gold", F.col("is_gold").isNotNull())


def _with_item_subcategories(book: OrderBook, tables: Tables) -> OrderBook:
    # The product catalog is the only lookup table that grows. Join it first so the lines stay partitioned by order.
    return replace(book, items=with_subcategory(book.items, tables))


def build_sales_lines(book: OrderBook, tables: Tables, how: str = "inner") -> DataFrame:
    """Enrich attributed items with category, location and commission. An inner join drops unmatched items."""
    lines = with_commission(
        with_location(
            attribute_items(_with_item_subcategories(book, tables)), tables, how
        ),
        tables,
        how,
    )
    enrichment_columns = (
        "id_subcategoria",
        "id_categoria",
        "id_cidade",
        "id_estado",
        "rate",
        "line_commission",
    )
    return lines.select(*ATTRIBUTION_COLUMNS, *enrichment_columns)


def payments_with_commission(book: OrderBook, tables: Tables) -> DataFrame:
    """Return every payment with its date and ``order_commission`` (null if it has no ``build_sales_lines`` row)."""
    lines_with_location = with_location(
        attribute_payments(_with_item_subcategories(book, tables)), tables, "left"
    )
    payments = with_commission(lines_with_location, tables, "left").groupBy(
        *ORDER_COLUMNS, "partition"
    )
    return payments.agg(
        money_sum(F.when(F.isnotnull("id_estado"), F.col("line_commission"))).alias(
            "order_commission"
        )
    )


@query
def sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table used by the reports: attributed items with category, location and commission."""
    tables = folder_tables(spark, data_dir)
    return build_sales_lines(OrderBook.of(tables), tables)
