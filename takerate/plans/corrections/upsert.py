"""Apply corrections by upsert, keyed on order and partner.

A corrected row retains its delivery number and original values. An older delivery therefore can't overwrite a
newer one, and merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.plans.corrections.deliveries import parse_corrections
from takerate.plans.orders.cleaning import (
    ORDER_KEY,
    ORDER_VALUES,
    VERSION_ORDER,
    get_latest_orders,
    orders_clean,
    with_day,
)
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import read_table
from takerate.sources.warehouse import Table, Warehouse


def merged_table(warehouse: Warehouse) -> Table:
    """Return the orders table that corrections are merged into."""
    return warehouse.curated("orders_merged", partition_by="partition")


def store_original(table: Table, orders: DataFrame) -> None:
    """Initialize the table from the current orders, with no corrections applied."""
    schema = orders.select(*VERSION_ORDER).schema.toNullable()
    table.replace(
        orders.withColumns(
            {
                "nr_remessa": F.lit(None).cast("int"),
                "original": F.lit(None).cast(schema),
            }
        )
    )


def merge_corrections(table: Table, corrected: DataFrame) -> None:
    """Upsert the delivered rows, rewriting only their old and new daily partitions."""
    table.finish_rewrite()
    corrected, stored = (
        materialize(get_latest_orders(corrected, first_by=["nr_remessa"])),
        table.read(),
    )
    old_partitions = stored.join(corrected, list(ORDER_KEY), "left_semi").select(
        "partition"
    )
    affected_days = [
        day
        for (day,) in old_partitions.union(corrected.select("partition"))
        .distinct()
        .collect()
    ]

    original = F.when(F.col("nr_remessa").isNull(), F.struct(*VERSION_ORDER)).otherwise(
        F.col("original")
    )
    merged = (
        stored.filter(F.col("partition").isin(affected_days))
        .unionByName(corrected, allowMissingColumns=True)
        .groupBy(*ORDER_KEY)
        .agg(
            F.max(F.struct("nr_remessa", *VERSION_ORDER)).alias("winner"),
            F.max(original).alias("original"),
        )
        .select(*ORDER_KEY, "winner.*", "original")
    )
    table.rewrite_partitions(
        with_day(merged), [day.isoformat() for day in affected_days]
    )


def with_merge_action(stored: DataFrame) -> DataFrame:
    """Label each stored order with its net merge action: ``inserted``, ``updated`` or ``unchanged``."""
    action = (
        F.when(
            F.col("nr_remessa").isNull()
            | (F.col("original") == F.struct(*VERSION_ORDER)),
            "unchanged",
        )
        .when(F.col("original").isNull(), "inserted")
        .otherwise("updated")
    )
    return stored.select(
        *ORDER_KEY, *ORDER_VALUES, "partition", "nr_remessa", action.alias("action")
    )


@query
def order_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new rows and return the resulting orders table. No rows are deleted."""
    table = merged_table(Warehouse.scratch(spark))
    store_original(table, orders_clean(spark, data_dir))
    merge_corrections(
        table, parse_corrections(read_table(spark, data_dir, "pedido_remessa"))
    )
    return with_merge_action(table.read())
