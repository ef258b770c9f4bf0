"""Product and category metrics: revenue, repurchase intervals and gold customer acquisition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.functions.money import money_sum, safe_divide
from takerate.operators.hot_keys import KeyStrategy
from takerate.operators.series import day_gaps
from takerate.plans.metrics.customers import (
    PARTNER_CUSTOMER_KEY,
    gap_statistics,
    gold_statistics,
)
from takerate.plans.orders.attribution import attribute_items
from takerate.plans.orders.book import OrderBook, purchases
from takerate.plans.orders.cleaning import (
    ORDER_KEY,
    get_latest_orders,
    deduplicate_items,
    read_items,
)
from takerate.plans.orders.dimensions import gold_customers, with_category, with_tier
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import Tables, folder_tables


def product_repurchase_gaps(
    product_purchases: DataFrame, group_columns: Sequence[str] = ("id_produto",)
) -> DataFrame:
    """Compute the customer count and statistics on days between purchases per group (by default, per product)."""
    gaps = day_gaps(product_purchases, [*group_columns, "id_cliente"], "day")
    return gaps.groupBy(*group_columns).agg(
        F.count_if(F.col("nth") == 0).alias("n_customers"), *gap_statistics()
    )


def _gold_share(
    book: OrderBook, sales: DataFrame, cliente: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    orders_by_partner_customer = get_latest_orders(book.orders).groupBy(
        *PARTNER_CUSTOMER_KEY
    )
    acquisitions = orders_by_partner_customer.agg(
        F.min(F.struct("dt_pedido", "id_pedido"))["id_pedido"].alias("id_pedido"),
        (F.max("partition") > F.min("partition")).alias("returned"),
    )
    return (
        with_tier(acquisitions, gold_customers(cliente))
        .join(sales.select(*ORDER_KEY, "id_produto").distinct(), list(ORDER_KEY))
        .groupBy(*group_columns)
        .agg(
            *gold_statistics(),
            F.count_if(F.col("is_gold") & F.col("returned")).alias("n_gold_returned"),
        )
    )


def gold_share_by_first_product(book: OrderBook, cliente: DataFrame) -> DataFrame:
    """Compute gold customer acquisition and retention for each product in a customer's first order with a partner."""
    return _gold_share(book, attribute_items(book), cliente, ["id_produto"])


def catalog_report(book: OrderBook, cliente: DataFrame) -> DataFrame:
    """Report repurchase intervals and customer acquisition for each partner and product it sold.

    Purchases from other partners are excluded. Products with no acquisitions get zero counts and a null ``gold_share``.
    """
    keys = ["id_parceiro", "id_produto"]
    day = F.col("partition").alias("day")
    sales = materialize(
        attribute_items(book).select(*ORDER_KEY, "id_produto", "id_cliente", day)
    )
    report = product_repurchase_gaps(sales, keys).join(
        _gold_share(book, sales, cliente, keys), keys, "left"
    )
    return report.fillna(0, ["n_acquired", "n_gold", "n_gold_returned"])


def _with_order_date(
    strategy: KeyStrategy, orders: DataFrame, items: DataFrame
) -> DataFrame:
    order_dates = (
        get_latest_orders(orders)
        .groupBy("id_pedido")
        .agg(F.min("partition").alias("day"))
    )
    return strategy.join(deduplicate_items(items), order_dates)


def quarterly_revenue(book: OrderBook, tables: Tables) -> DataFrame:
    """Sum item revenue per category and year, pivoted by quarter, using each order's earliest date."""
    quarters = (
        money_sum(F.when(F.quarter("day") == n, F.col("line_total"))).alias(f"q{n}")
        for n in (1, 2, 3, 4)
    )
    return (
        with_category(book.by_order(_with_order_date), tables, "left")
        .groupBy("id_categoria", F.year("day").alias("year"))
        .agg(*quarters, money_sum("line_total").alias("total"))
    )


def best_sellers(items: DataFrame, tables: Tables, top: int = 10) -> DataFrame:
    """Return the ``top`` products by revenue in each category, including ties."""
    sales = items.groupBy("id_produto").agg(
        money_sum("line_total").alias("revenue"), F.sum("quantidade").alias("units")
    )
    products = materialize(
        with_category(sales, tables).select(
            "id_produto", "id_categoria", "revenue", "units"
        )
    )
    category_totals = products.groupBy("id_categoria").agg(
        F.sum("revenue").alias("total")
    )
    # Spark applies the rank limit within each task first, so only top-k candidates are shuffled to the window.
    rank = F.rank().over(Window.partitionBy("id_categoria").orderBy(F.desc("revenue")))
    top_products = products.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= top
    )
    share = safe_divide("revenue", "total").alias("revenue_share")
    return top_products.join(category_totals, "id_categoria").select(
        *top_products.columns, share
    )


@query
def product_repurchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchase frequency and intervals for each product."""
    return product_repurchase_gaps(
        purchases(OrderBook.of(folder_tables(spark, data_dir)))
    )


@query
def product_gold_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many gold customers partners acquire through each product, and how many become repeat buyers."""
    tables = folder_tables(spark, data_dir)
    return gold_share_by_first_product(OrderBook.of(tables), tables["cliente"])


@query
def category_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's yearly item revenue with one column per quarter."""
    tables = folder_tables(spark, data_dir)
    return quarterly_revenue(OrderBook.of(tables), tables)


@query
def top_products_by_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the best-selling products in each category, with their share of category revenue."""
    return best_sellers(
        read_items(spark, data_dir), folder_tables(spark, data_dir), top
    )


@query
def partner_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repurchase frequency, repurchase intervals and gold customer acquisition per partner and product."""
    tables = folder_tables(spark, data_dir)
    return catalog_report(OrderBook.of(tables), tables["cliente"])
