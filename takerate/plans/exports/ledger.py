"""Export all orders as a globally sorted ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import MONEY
from takerate.operators.running import with_running_aggregates
from takerate.plans.orders.cleaning import ORDER_KEY, orders_clean
from takerate.queries import query
from takerate.scratch import materialize, new_folder
from takerate.session import get_shuffle_partitions
from takerate.sources.delimited import csv_options, write_delimited

# Part file numbers are padded to five digits; beyond this limit, file names would no longer sort in order.
MAX_FILES = 100_000


def ledger(orders: DataFrame) -> DataFrame:
    """Assign consecutive line numbers and a running balance to the current orders, by timestamp and key."""
    lines = with_running_aggregates(
        orders.select(*ORDER_KEY, "dt_pedido", "vr_total_pago"),
        by=[],
        order=["dt_pedido", *ORDER_KEY],
        sums={"line_number": F.lit(1), "balance": F.col("vr_total_pago")},
    )
    return lines.select(
        *ORDER_KEY,
        "line_number",
        "dt_pedido",
        "vr_total_pago",
        F.col("balance").cast(MONEY),
    )


def write_ledger(lines: DataFrame, folder: str) -> None:
    """Write delimited files that are globally sorted by line number when read in file name order."""
    n_files = min(get_shuffle_partitions(lines.sparkSession), MAX_FILES)
    range_partitioned = materialize(lines).repartitionByRange(n_files, "line_number")
    write_delimited(range_partitioned.sortWithinPartitions("line_number"), folder)


@query
def order_ledger_sorted(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the ledger to a new folder and return the lines read back from it."""
    folder = folder or new_folder(spark, "ledger")
    lines = ledger(orders_clean(spark, data_dir))
    write_ledger(lines, folder)
    return (
        spark.read.schema(lines.schema)
        .options(**csv_options(multiline=False))
        .csv(folder)
    )
