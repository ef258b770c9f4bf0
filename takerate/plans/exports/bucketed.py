"""Co-bucketed order and item tables for repeated joins without a shuffle."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import month_label
from takerate.functions.money import zero_if_null
from takerate.operators.hot_keys import HotKeys
from takerate.plans.orders.cleaning import orders_clean, read_items
from takerate.queries import query
from takerate.scratch import materialize
from takerate.session import run_concurrently, setting, get_shuffle_partitions
from takerate.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

BUCKET_COLUMN = "id_pedido"


def store_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the bucketed orders and items tables."""
    return warehouse.curated("orders_bucketed"), warehouse.curated(
        "order_items_bucketed"
    )


def _write_bucketed(table: Table, df: DataFrame, n_buckets: int) -> None:
    # Rebalancing by bucket writes one file per normal bucket and splits a skewed bucket across tasks.
    rebalanced = df.withColumn("bucket", F.pmod(F.hash(BUCKET_COLUMN), n_buckets)).hint(
        "rebalance", "bucket"
    )
    writer = (
        rebalanced.drop("bucket")
        .write.bucketBy(n_buckets, BUCKET_COLUMN)
        .sortBy(BUCKET_COLUMN)
    )
    writer.saveAsTable(table.name, format="parquet", mode="overwrite", path=table.path)


def write_bucketed_tables(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    n_buckets: int | None = None,
) -> None:
    """Overwrite both tables, bucketed and sorted by order ID. Defaults to one bucket per shuffle partition."""
    n_buckets = n_buckets or get_shuffle_partitions(warehouse.spark)
    df_by_table = dict(zip(store_tables(warehouse), (orders, items)))
    run_concurrently(
        warehouse.spark,
        lambda table: _write_bucketed(table, df_by_table[table], n_buckets),
        df_by_table,
    )
    for table in df_by_table:
        log.info(
            "stored %s in %d buckets: %s",
            table.name,
            n_buckets,
            warehouse.spark.catalog.listColumns(table.name),
        )


def branch_activity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders, items and units per branch and month. An order counts in full in each group it appears in."""
    branch_orders = orders.select(
        "id_pedido", "id_filial", month_label(F.col("partition")).alias("month")
    ).distinct()
    order_sizes = items.groupBy("id_pedido").agg(
        F.count("*").alias("n_items"), F.sum("quantidade").alias("units")
    )
    return (
        branch_orders.join(order_sizes.hint("merge"), "id_pedido", "left")
        .groupBy("id_filial", "month")
        .agg(
            F.count("*").alias("n_orders"),
            *(zero_if_null(F.sum(name)).alias(name) for name in ("n_items", "units"))
        )
    )


def branch_report(warehouse: Warehouse) -> DataFrame:
    """Compute ``branch_activity`` from the bucketed tables.

    Each bucket is read by a single task, so bucketed scans are disabled if any order ID is a hot key.
    """
    orders, items = (table.read() for table in store_tables(warehouse))
    report = branch_activity(orders, items)
    if HotKeys.find(BUCKET_COLUMN, orders, items).values is None:
        return report
    with setting(warehouse.spark, "spark.sql.sources.bucketing.enabled", "false"):
        return materialize(report)


@query
def bucketed_order_store(
    spark: SparkSession, data_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Write orders and items bucketed by order ID and return the branch report computed from those tables."""
    warehouse = Warehouse.scratch(spark)
    write_bucketed_tables(
        warehouse, orders_clean(spark, data_dir), read_items(spark, data_dir), n_buckets
    )
    return branch_report(warehouse)
