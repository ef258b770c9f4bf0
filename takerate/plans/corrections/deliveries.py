"""Parse and audit the raw lines of redelivered order files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.parsing import with_pushdown_barrier, read_id
from takerate.operators.quarantine import null_column_names, quarantine
from takerate.plans.orders.cleaning import (
    ORDER_COLUMNS,
    ORDER_READERS,
    parse_orders,
    with_day,
)
from takerate.queries import query
from takerate.scratch import materialize
from takerate.sources.tables import read_table

HEADER = "|".join(ORDER_COLUMNS)


def _extract_field(position: int) -> Column:
    return F.regexp_replace(F.trim(F.get("fields", position)), r'(?s)\A"(.*)"\z', "$1")


def _split_fields(pedido_remessa: DataFrame) -> DataFrame:
    split_lines = pedido_remessa.withColumn(
        "fields", F.split("ds_linha", r"\|", len(ORDER_COLUMNS) + 1)
    )
    return split_lines.withColumns(
        {name: _extract_field(position) for position, name in enumerate(ORDER_COLUMNS)}
    )


def extract_raw_fields(pedido_remessa: DataFrame) -> DataFrame:
    """Return the unvalidated string fields of each non-header line with the expected field count."""
    is_order = (F.size("fields") == len(ORDER_COLUMNS)) & (F.col("ds_linha") != HEADER)
    return (
        _split_fields(pedido_remessa)
        .filter(is_order)
        .select(*ORDER_COLUMNS, "nr_remessa")
    )


def parse_lines(pedido_remessa: DataFrame) -> DataFrame:
    """Add each line's ``status``, its typed values if it is ``ok``, and a ``reason`` if it is ``rejected``.

    Lines are split individually rather than by a CSV reader, so an unbalanced quote can't consume the next line.
    """
    line = F.col("ds_linha")
    values = {
        name: (parser or read_id)(F.col(name)) for name, parser in ORDER_READERS.items()
    }
    parsed = _split_fields(pedido_remessa).select(
        *pedido_remessa.columns,
        with_pushdown_barrier(n_fields=F.size("fields"), **values),
    )

    invalid_cols = null_column_names({name: F.col(name) for name in ORDER_COLUMNS})
    rejection_reason = (
        F.when(F.col("n_fields") < len(ORDER_COLUMNS), "too few fields")
        .when(F.col("n_fields") > len(ORDER_COLUMNS), "too many fields")
        .otherwise(F.concat(F.lit("unreadable "), F.array_join(invalid_cols, ", ")))
    )
    is_complete = F.least(*(F.col(name).isNotNull() for name in ORDER_COLUMNS))
    status = (
        F.when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(line == HEADER, "header")
        .when((F.col("n_fields") == len(ORDER_COLUMNS)) & is_complete, "ok")
        .otherwise("rejected")
    )
    return parsed.withColumn("status", status).select(
        *pedido_remessa.columns,
        "status",
        *(
            F.when(F.col("status") == "ok", F.col(name)).alias(name)
            for name in ORDER_COLUMNS
        ),
        F.when(F.col("status") == "rejected", rejection_reason).alias("reason"),
    )


def parse_corrections(pedido_remessa: DataFrame) -> DataFrame:
    """Return the valid lines as typed order rows with their delivery number."""
    return (
        parse_lines(pedido_remessa)
        .filter(F.col("status") == "ok")
        .select(*ORDER_COLUMNS, "nr_remessa")
    )


def latest_delivery_per_day(delivered: DataFrame) -> DataFrame:
    """Keep only the rows from the latest delivery for each daily partition."""
    delivered = materialize(delivered)
    # Safe to broadcast: only one row per day.
    latest = F.broadcast(
        delivered.groupBy("partition").agg(F.max("nr_remessa").alias("nr_remessa"))
    )
    return delivered.join(latest, ["partition", "nr_remessa"], "left_semi")


def filter_by_delivered_days(
    orders: DataFrame, delivered: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the orders on days present in ``delivered``, or exclude them with ``left_anti``."""
    # Safe to broadcast: only one row per day.
    return orders.join(
        F.broadcast(delivered.select("partition").distinct()), "partition", how
    )


def compare_with_stored(orders: DataFrame, corrected: DataFrame) -> DataFrame:
    """Count the kept, removed and added occurrences of each distinct row on the redelivered days."""
    incoming = latest_delivery_per_day(with_day(corrected))
    existing = filter_by_delivered_days(with_day(orders), incoming)
    n_kept = F.least("n_old", "n_new")
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ORDER_COLUMNS)
        .agg(
            F.count_if(F.col("nr_remessa").isNull()).alias("n_old"),
            F.count("nr_remessa").alias("n_new"),
        )
        .select(
            *ORDER_COLUMNS,
            n_kept.alias("n_kept"),
            (F.col("n_old") - n_kept).alias("n_removed"),
            (F.col("n_new") - n_kept).alias("n_added"),
        )
    )


def quarantine_lines(pedido_remessa: DataFrame, folder: str | None = None) -> str:
    """Quarantine rejected lines with their file, line number, text and reason, and return the output folder."""
    rejected = parse_lines(pedido_remessa).filter(F.col("status") == "rejected")
    return quarantine(
        rejected.select("id_linha", "nm_arquivo", "nr_linha", "ds_linha", "reason"),
        folder,
    )


@query
def delivery_file_parse(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return every redelivered line with its status and typed values. Rejected lines are also quarantined."""
    pedido_remessa = read_table(spark, data_dir, "pedido_remessa")
    quarantine_lines(pedido_remessa, quarantine_dir)
    return parse_lines(pedido_remessa).select(
        "id_linha", "nr_remessa", "status", *ORDER_COLUMNS
    )


@query
def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the redeliveries against the existing orders so changes can be audited before they are applied."""
    orders = parse_orders(read_table(spark, data_dir, "pedido"))
    return compare_with_stored(
        orders, parse_corrections(read_table(spark, data_dir, "pedido_remessa"))
    )
