"""Exactly-once streaming ingestion of order files and incremental updates to the commission report."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from takerate.functions.dates import month_label
from takerate.functions.money import money_sum
from takerate.functions.parsing import parse_date
from takerate.operators.quarantine import quarantine_invalid_rows
from takerate.operators.selection import KeySelection, get_sorted_copy
from takerate.plans.commission.category_rate import (
    COMMISSION,
    MONTH,
    REPORT_COLUMNS,
    with_bonus,
)
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import (
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_READERS,
    parse_orders,
    with_day,
)
from takerate.plans.orders.dimensions import payments_with_commission
from takerate.queries import query
from takerate.scratch import materialize, materialize_with_metrics, new_folder
from takerate.session import create_literal_df
from takerate.sources.files import list_folder
from takerate.sources.tables import Tables, folder_tables, read_table
from takerate.sources.warehouse import Table, Warehouse
from takerate.streaming.changelog import ChangeLog
from takerate.streaming.job import StreamJob, cut_in_order, replay

TYPED_ORDER_SCHEMA = (
    "id_pedido bigint, dt_pedido timestamp_ntz, id_parceiro bigint, id_cliente bigint, id_filial bigint, "
    "vr_total_pago decimal(18,2), partition date"
)
PARTNER_MONTH_KEY = ["id_parceiro", MONTH]


@dataclass(frozen=True)
class OrderIngest(StreamJob):
    """Appends deduplicated valid orders to ``folder/orders`` by day and invalid rows to ``folder/quarantine``.

    Duplicates can arrive arbitrarily late, so deduplicating in streaming state would make it grow without bound.
    Instead, each batch is anti-joined against the output table, reading only the day partitions in that batch.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.batchwise(stream_df, self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Output is partitioned by batch id, so a replay overwrites its own files."""
        valid_df, rejected_df = quarantine_invalid_rows(batch_df, ORDER_READERS)
        rejected_df.write.mode("overwrite").parquet(
            f"{self.folder}/quarantine/batch={batch_id}"
        )
        (days,) = batch_df.agg(F.collect_set(parse_date(F.col("dt_pedido")))).first()
        existing_df = self._stored({f"partition={day}" for day in days}).filter(
            F.col("batch") < batch_id
        )
        new_df = (
            valid_df.distinct()
            .join(existing_df, list(ORDER_COLUMNS), "left_anti")
            .withColumn("batch", F.lit(batch_id))
        )
        writer = (
            with_day(new_df)
            .hint("rebalance", "partition")
            .write.partitionBy("partition", "batch")
        )
        writer.save(
            f"{self.folder}/orders",
            format="parquet",
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def result(self) -> DataFrame:
        return self._stored().drop("batch")

    def _stored(self, partition_dirs: set[str] | None = None) -> DataFrame:
        table_path = f"{self.folder}/orders"
        schema = f"{TYPED_ORDER_SCHEMA}, batch bigint"
        names = [
            name
            for name in list_folder(self.spark, table_path)
            if partition_dirs is None or name in partition_dirs
        ]
        if not names:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*(f"{table_path}/{name}" for name in names))
        )


def live_report_table(warehouse: Warehouse) -> Table:
    """Return the streaming report table, which is separate from the one written by the monthly close."""
    return warehouse.curated("partners_commissions_by_month_live", partition_by=MONTH)


@dataclass(frozen=True)
class LiveCommission(StreamJob):
    """Incrementally maintains the monthly ``report`` over all orders received; the other ``tables`` are static.

    A late row can supersede an earlier one or make its order shared or untrackable. Each batch therefore
    recomputes attribution for the affected orders, retracts their previous commissions and adds the new ones.
    Items and previous orders are stored sorted by order id, so a batch reads only the affected key ranges.
    """

    tables: Tables
    report: Table

    @cached_property
    def _items(self) -> DataFrame:
        return get_sorted_copy(
            self.tables["item_pedido"], "id_pedido", f"{self.folder}/items"
        )

    @property
    def _orders(self) -> ChangeLog:
        schema = f"{TYPED_ORDER_SCHEMA}, order_commission decimal(18,2)"
        return ChangeLog(self.spark, f"{self.folder}/orders", ORDER_KEY, schema)

    @property
    def _totals(self) -> ChangeLog:
        schema = f"id_parceiro bigint, {MONTH} string, {COMMISSION} decimal(18,2), n_orders bigint"
        return ChangeLog(
            self.spark, f"{self.folder}/totals", tuple(PARTNER_MONTH_KEY), schema
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self.report.create(self._report_rows(self._totals.read(before=0)))
        return self.batchwise(parse_orders(stream_df), self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of parsed orders. Uses only prior state, so replays are idempotent."""
        affected_keys = KeySelection.of("id_pedido", batch_df)
        previous_df = materialize(self._orders.read(batch_id, affected_keys.pick))
        order_book = OrderBook.of_selection(
            affected_keys,
            batch_df.unionByName(previous_df.select(*ORDER_COLUMNS)),
            self._items,
        )
        self._orders.upsert(payments_with_commission(order_book, self.tables), batch_id)
        self._publish(
            _signed_commissions(self._orders.given(batch_id), 1).union(
                _signed_commissions(previous_df, -1)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.report.read().select(*REPORT_COLUMNS)

    def _publish(self, commissions_df: DataFrame, batch_id: int) -> None:
        has_changed = (F.col(COMMISSION) != 0) | (F.col("n_orders") != 0)
        deltas_df, month_metrics = materialize_with_metrics(
            _sum_by_partner_month(commissions_df).filter(has_changed),
            changed=F.collect_set(MONTH),
            grown=F.collect_set(F.when(F.col("n_orders") > 0, F.col(MONTH))),
        )
        previous_totals_df = self._totals.read(
            batch_id, lambda df: df.join(deltas_df, PARTNER_MONTH_KEY, "left_semi")
        )
        self._totals.upsert(
            _sum_by_partner_month(previous_totals_df.unionByName(deltas_df)), batch_id
        )
        totals_df = self._totals.read(
            only=lambda df: df.filter(F.col(MONTH).isin(month_metrics["changed"]))
        )
        possibly_empty_months = set(month_metrics["changed"]) - set(
            month_metrics["grown"]
        )
        self.report.replace_partitions(
            self._report_rows(totals_df), possibly_empty_months
        )

    @staticmethod
    def _report_rows(totals_df: DataFrame) -> DataFrame:
        return with_bonus(totals_df.filter(F.col("n_orders") > 0)).select(
            *REPORT_COLUMNS
        )


def _signed_commissions(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.dropna(subset="order_commission").select(
        "id_parceiro",
        month_label(F.col("partition")).alias(MONTH),
        (F.col("order_commission") * sign).alias(COMMISSION),
        F.lit(sign).alias("n_orders"),
    )


def _sum_by_partner_month(commissions_df: DataFrame) -> DataFrame:
    grouped = commissions_df.groupBy(*PARTNER_MONTH_KEY)
    return grouped.agg(
        money_sum(COMMISSION).alias(COMMISSION), F.sum("n_orders").alias("n_orders")
    )


def _order_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return cut_in_order(
        read_table(spark, data_dir, "pedido"),
        F.unix_date(F.col("dt_pedido").try_cast("date")),
    )


@query
def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders in as delimited files and return the resulting day-partitioned table."""
    job = OrderIngest(spark, new_folder(spark, "order-ingest"))
    return replay(job, _order_batches(spark, data_dir), file_format="csv")


@query
def stream_monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders in and return the monthly commission report, updated after each micro-batch."""
    report = live_report_table(Warehouse.scratch(spark))
    job = LiveCommission(
        spark,
        new_folder(spark, "live-commission"),
        folder_tables(spark, data_dir),
        report,
    )
    return replay(job, _order_batches(spark, data_dir))
