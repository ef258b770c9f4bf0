"""Apply corrections by partition overwrite: a delivery fully replaces every day it has rows for."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.plans.corrections.deliveries import (
    parse_corrections,
    extract_raw_fields,
    latest_delivery_per_day,
    filter_by_delivered_days,
)
from takerate.plans.orders.cleaning import get_latest_orders, orders_clean, parse_orders
from takerate.plans.quality.raw_zone import export_source_files, load_file, load_folder
from takerate.queries import query
from takerate.scratch import materialize, new_folder
from takerate.sources.delimited import csv_options
from takerate.sources.files import list_folder
from takerate.sources.metadata import read_metadata
from takerate.sources.tables import Tables, folder_tables, read_table
from takerate.sources.warehouse import Table, Warehouse


def reloaded_table(warehouse: Warehouse) -> Table:
    """Return the orders table whose daily partitions are overwritten by deliveries."""
    return warehouse.curated("orders_reloaded", partition_by="partition")


def get_latest_delivered_rows(corrected: DataFrame) -> DataFrame:
    """Return the rows of each redelivered day after applying all deliveries in order."""
    return latest_delivery_per_day(get_latest_orders(corrected, within=["nr_remessa"]))


def replace_delivered_days(orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Replace the current orders on redelivered days with the rows from ``get_latest_delivered_rows``."""
    return filter_by_delivered_days(orders, delivered, "left_anti").unionByName(
        delivered.drop("nr_remessa")
    )


def apply_corrections(tables: Tables, corrected: DataFrame) -> Tables:
    """Return the source tables with the redelivered days replaced in ``pedido``."""
    orders = replace_delivered_days(
        get_latest_orders(parse_orders(tables["pedido"])),
        get_latest_delivered_rows(corrected),
    )
    string_casts = {
        name: F.col(name).cast("string") for name in ("dt_pedido", "vr_total_pago")
    }
    return ChainMap({"pedido": materialize(orders.withColumns(string_casts))}, tables)


def store_original(table: Table, orders: DataFrame) -> None:
    """Initialize the table from the current orders, with a null delivery number."""
    table.replace(orders.withColumn("nr_remessa", F.lit(None).cast("int")))


def reload_days(table: Table, corrected: DataFrame) -> None:
    """Overwrite the delivered partitions in one write, skipping those that already contain a later delivery."""
    delivered = get_latest_delivered_rows(corrected)
    stored_versions = (
        filter_by_delivered_days(table.read(), delivered)
        .groupBy("partition")
        .agg(F.max("nr_remessa").alias("stored"))
    )
    # Safe to broadcast: only one row per day.
    joined = delivered.join(
        F.broadcast(materialize(stored_versions)), "partition", "left"
    )
    table.replace_partitions(
        joined.filter(F.isnull("stored") | (F.col("nr_remessa") >= F.col("stored")))
    )


@query
def order_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the redelivered partitions and return the resulting orders table."""
    table = reloaded_table(Warehouse.scratch(spark))
    store_original(table, orders_clean(spark, data_dir))
    reload_days(table, parse_corrections(read_table(spark, data_dir, "pedido_remessa")))
    stored = table.read()
    return stored.select("partition", *stored.drop("partition").columns)


@query
def raw_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery as a file that overwrites only its own daily partitions, and return the raw orders table."""
    warehouse = Warehouse.scratch(spark)
    tables = folder_tables(spark, data_dir)
    source = read_metadata()["pedido"]
    source_dir = new_folder(spark, "files")
    delivery_dir = new_folder(spark, "files")
    export_source_files(tables, {source.name: source}, source_dir)
    load_folder(warehouse, source_dir, {source.name: source}, strict=False)
    writer = (
        extract_raw_fields(tables["pedido_remessa"])
        .hint("rebalance", "nr_remessa")
        .write.partitionBy("nr_remessa")
    )
    writer.options(**csv_options(source.delimiter)).csv(delivery_dir)
    for name in sorted(
        list_folder(spark, delivery_dir), key=lambda name: int(name.partition("=")[2])
    ):
        load_file(
            warehouse, f"{delivery_dir}/{name}", source, strict=False, by_day=True
        )
    return warehouse.raw(source.name).read()
