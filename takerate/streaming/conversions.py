"""Streaming jobs that match view events to subsequent purchases."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from takerate.functions.dates import add_seconds, to_event_time, to_instant
from takerate.operators.running import with_running_aggregates
from takerate.queries import query
from takerate.scratch import materialize_with_metrics, new_folder
from takerate.sources.files import make_folder
from takerate.sources.tables import read_table
from takerate.streaming.changelog import ChangeLog
from takerate.streaming.job import StreamJob, cut_in_order, replay

log = logging.getLogger(__name__)

PAIR_SCHEMA = "user_id bigint, view_id bigint, view_ts timestamp_ntz, purchase_id bigint, purchase_ts timestamp_ntz"
CONVERSION_SCHEMA = (
    "user_id bigint, view_id bigint, view_ts timestamp_ntz, converted boolean, purchase_id bigint, "
    "purchase_ts timestamp_ntz"
)
EVENT_COLUMNS = ("user_id", "event_id", "ts", "event_type")


@dataclass(frozen=True)
class ViewPurchaseJoin(StreamJob):
    """Joins each view to the same user's purchases up to ``within_seconds`` later and appends the pairs.

    ``lateness`` is the watermark delay for out-of-order events; events that can no longer match are evicted from
    state. To reduce skew, a user's views are salted into ``spread`` buckets and their purchases replicated to each.
    """

    within_seconds: int = 3600
    lateness: str = "1 minute"
    spread: int = 8

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Include a time bucket in the join key so that only events close in time are compared. Each view is
        # replicated to its own bucket and the next.
        view_bucket = self._slot("view_time")
        views_df = self._side(stream_df, "view").withColumn(
            "view_slot", F.explode(F.array(view_bucket, view_bucket + 1))
        )
        purchases_df = self._side(stream_df, "purchase").withColumn(
            "purchase_slot", self._slot("purchase_time")
        )
        views_df = views_df.withColumn(
            "view_piece", F.pmod(F.hash("view_id", "view_ts"), F.lit(self.spread))
        )
        purchases_df = purchases_df.withColumn(
            "purchase_piece", F.explode(F.lit(list(range(self.spread))))
        )
        window_end = F.col("view_time") + F.expr(
            f"INTERVAL {self.within_seconds:d} SECONDS"
        )
        pairs_df = views_df.join(
            purchases_df,
            (F.col("view_user") == F.col("purchase_user"))
            & (F.col("view_slot") == F.col("purchase_slot"))
            & (F.col("view_piece") == F.col("purchase_piece"))
            & F.col("purchase_time").between(F.col("view_time"), window_end),
        ).select(
            F.col("view_user").alias("user_id"),
            "view_id",
            "view_ts",
            "purchase_id",
            "purchase_ts",
        )
        return (
            pairs_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{self.folder}/pairs")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(PAIR_SCHEMA).parquet(f"{self.folder}/pairs")

    def _slot(self, time_col: str) -> Column:
        return F.floor(F.unix_seconds(time_col) / self.within_seconds)

    def _side(self, events_df: DataFrame, event_type: str) -> DataFrame:
        return (
            events_df.filter(F.col("event_type") == event_type)
            .dropna(subset=["user_id", "ts"])
            .select("user_id", "event_id", "ts", to_event_time(F.col("ts")))
            .toDF(
                f"{event_type}_user",
                f"{event_type}_id",
                f"{event_type}_ts",
                f"{event_type}_time",
            )
            .withWatermark(f"{event_type}_time", self.lateness)
            .dropDuplicates()
        )


def _microseconds() -> Column:
    return F.unix_micros(to_instant(F.col("ts")))


def first_purchases(events_df: DataFrame, within_seconds: int) -> DataFrame:
    """Match each view to the user's first purchase up to ``within_seconds`` later, breaking ties by lowest id.

    Each user's events are scanned once in reverse time order, so a view is compared with at most one purchase.
    """
    is_view = F.col("event_type") == "view"
    inverted_sort_key = F.struct(
        (-_microseconds()).alias("time"),
        F.bitwise_not("event_id").alias("id"),
        "event_id",
        "ts",
    )
    order_cols = [F.desc("ts"), is_view, "event_id"]
    next_purchase_df = with_running_aggregates(
        events_df,
        ["user_id"],
        order_cols,
        maxima={"next": F.when(~is_view, inverted_sort_key)},
    )
    purchase = F.when(
        F.col("next.ts") <= add_seconds(F.col("ts"), within_seconds), F.col("next")
    )
    return next_purchase_df.filter(is_view).select(
        "user_id",
        F.col("event_id").alias("view_id"),
        F.col("ts").alias("view_ts"),
        purchase.isNotNull().alias("converted"),
        purchase["event_id"].alias("purchase_id"),
        purchase["ts"].alias("purchase_ts"),
    )


@dataclass(frozen=True)
class ViewConversion(StreamJob):
    """Appends each view once, as converted or abandoned, when event time is more than ``within_seconds`` past it.

    Events may arrive up to ``lateness_seconds`` out of order, which delays finalization by the same amount. Only
    events at or after the finalization cutoff are kept in state; late events before the cutoff are dropped.
    """

    within_seconds: int = 3600
    lateness_seconds: int = 0

    @property
    def open_events(self) -> ChangeLog:
        """The change log of pending views and the purchases that could still convert one."""
        schema = "user_id bigint, event_id bigint, ts timestamp_ntz, event_type string"
        return ChangeLog(
            self.spark, f"{self.folder}/open", EVENT_COLUMNS, schema, snapshot_every=10
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        make_folder(self.spark, f"{self.folder}/views")
        events_df = stream_df.filter(
            F.col("event_type").isin("view", "purchase")
        ).dropna(subset=["user_id", "ts"])
        return self.batchwise(events_df.select(*EVENT_COLUMNS), self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Finalize views whose window this micro-batch closes. Uses only prior state, so replays are idempotent."""
        pending_df, previous_metrics = materialize_with_metrics(
            self.open_events.read(batch_id), latest=F.max(_microseconds())
        )
        batch_df = batch_df.filter(
            ~self._is_past(previous_metrics["latest"])
        ).distinct()
        events_df, current_metrics = materialize_with_metrics(
            pending_df.union(batch_df).distinct(), latest=F.max(_microseconds())
        )
        is_expired = self._is_past(current_metrics["latest"])
        finalized_df = first_purchases(
            events_df.filter(is_expired | (F.col("event_type") != "view")),
            self.within_seconds,
        )
        finalized_df.write.mode("overwrite").parquet(
            f"{self.folder}/views/batch={batch_id}"
        )
        self.open_events.upsert(
            batch_df.filter(~is_expired),
            batch_id,
            removed_keys=pending_df.filter(is_expired),
        )

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(CONVERSION_SCHEMA)
            .parquet(f"{self.folder}/views")
            .drop("batch")
        )

    def conversion_rate(self) -> float | None:
        """Return the fraction of finalized views that converted, or None if no views are finalized yet."""
        return self.result().agg(F.avg(F.col("converted").cast("double"))).first()[0]

    def _is_past(self, max_event_micros: int | None) -> Column:
        delay_micros = 10**6 * (self.within_seconds + self.lateness_seconds)
        return (
            F.lit(False)
            if max_event_micros is None
            else _microseconds() < max_event_micros - delay_micros
        )


def _event_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    events_df = read_table(spark, data_dir, "events").select(
        "event_id", "user_id", "ts", "event_type"
    )
    return cut_in_order(events_df, F.unix_millis(to_instant(F.col("ts"))))


@query
def stream_view_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to every purchase that the same user made within the following hour."""
    return replay(
        ViewPurchaseJoin(spark, new_folder(spark, "view-purchase")),
        _event_batches(spark, data_dir),
    )


@query
def stream_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view whose one-hour conversion window has closed, with its first matching purchase, if any."""
    job = ViewConversion(spark, new_folder(spark, "view-conversion"))
    finalized_df = replay(job, _event_batches(spark, data_dir))
    log.info("share of the settled views that converted: %s", job.conversion_rate())
    return finalized_df
