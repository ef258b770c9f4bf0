"""Windowed aggregations over the access log stream."""

from abc import abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from takerate.functions.dates import from_event_time, to_event_time, to_instant
from takerate.functions.money import MONEY, safe_divide
from takerate.operators.running import top_k_per_group
from takerate.plans.orders.dimensions import category_rates, gold_customers, with_tier
from takerate.plans.traffic.access_log import parse_valid_requests
from takerate.queries import query
from takerate.scratch import new_folder
from takerate.sources.tables import read_table
from takerate.streaming.changelog import ChangeLog
from takerate.streaming.job import StreamJob, cut_in_order, replay

OK_STATUS = 200
ALERT_ABOVE_PERCENT = 5


def requests_with_event_time(acesso_log: DataFrame, lateness: str | None) -> DataFrame:
    """Parse valid requests and add ``event_time``, with a watermark if ``lateness`` is set."""
    requests = parse_valid_requests(acesso_log).withColumn(
        "event_time", to_event_time(F.col("ts"))
    )
    return requests.withWatermark("event_time", lateness) if lateness else requests


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests by ID and event time, returning those keys and ``columns``."""
    return requests.select("id_acesso", "event_time", *columns).dropDuplicates(
        ["id_acesso", "event_time"]
    )


def _window_start() -> Column:
    return from_event_time(F.col("window.start")).alias("window_start")


@dataclass(frozen=True)
class WindowedCounts(StreamJob):
    """Base class for jobs that upsert windowed aggregates into a table.

    By default there is no watermark: all late requests are counted and state is kept for every window and record.
    Setting ``lateness`` (e.g. ``"4 hours"``) bounds the state, but requests later than that may be dropped.
    """

    key: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]

    lateness: str | None = field(default=None, kw_only=True)

    @property
    def table(self) -> ChangeLog:
        """The changelog table that stores the aggregates."""
        schema = f"window_start timestamp_ntz, {self.schema}"
        return ChangeLog(
            self.spark, f"{self.folder}/windows", ("window_start", *self.key), schema
        )

    @abstractmethod
    def aggregate(self, requests: DataFrame) -> DataFrame:
        """Aggregate the output of ``requests_with_event_time`` by window."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        aggregates = self.aggregate(requests_with_event_time(stream, self.lateness))
        return aggregates.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )

    def result(self) -> DataFrame:
        return self.table.read()


class PageCounts(WindowedCounts):
    """Counts views per path in 10-second windows sliding every 2 seconds."""

    key = ("path",)
    schema = "path string, n_views bigint"

    def aggregate(self, requests: DataFrame) -> DataFrame:
        views = deduplicate_requests(requests.dropna(subset="path"), "path")
        counts = views.groupBy(
            F.window("event_time", "10 seconds", "2 seconds"), "path"
        ).count()
        return counts.select(_window_start(), "path", F.col("count").alias("n_views"))


class ErrorRates(WindowedCounts):
    """Computes the error rate per postal zone in 30-second windows sliding every 2 seconds."""

    key = ("cep",)
    schema = "cep string, n_requests bigint, n_errors bigint, error_rate double, alert boolean"

    def aggregate(self, requests: DataFrame) -> DataFrame:
        return (
            deduplicate_requests(requests, "cep", "status")
            .groupBy(F.window("event_time", "30 seconds", "2 seconds"), "cep")
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(F.col("status") != OK_STATUS).alias("n_errors"),
            )
            .select(
                _window_start(),
                "cep",
                "n_requests",
                "n_errors",
                safe_divide("n_errors", "n_requests").alias("error_rate"),
                (
                    100 * F.col("n_errors") > ALERT_ABOVE_PERCENT * F.col("n_requests")
                ).alias("alert"),
            )
        )


@dataclass(frozen=True)
class ActiveCustomers(WindowedCounts):
    """Computes exact distinct counts of active and gold customers in 15-second windows sliding every 2 seconds."""

    key = ()
    schema = "n_active bigint, n_gold bigint"

    cliente: DataFrame

    def aggregate(self, requests: DataFrame) -> DataFrame:
        active_customers = (
            requests.dropna(subset="id_cliente")
            .select(F.window("event_time", "15 seconds", "2 seconds"), "id_cliente")
            .dropDuplicates(["window", "id_cliente"])
        )
        return (
            with_tier(active_customers, gold_customers(self.cliente))
            .groupBy("window")
            .agg(F.count("*").alias("n_active"), F.count_if("is_gold").alias("n_gold"))
            .select(_window_start(), "n_active", "n_gold")
        )


@dataclass(frozen=True)
class TopCategories(WindowedCounts):
    """Ranks the ``top`` categories by views times commission rate in 5-second tumbling windows."""

    key = ("position",)
    schema = "position int, id_categoria bigint, n_views bigint, score decimal(18,2)"

    categoria: DataFrame
    top: int = 5

    def aggregate(self, requests: DataFrame) -> DataFrame:
        pages = category_rates(self.categoria).withColumn(
            "path", F.format_string("/categoria/%d", "id_categoria")
        )
        score = (F.count("*") * F.max("rate")).cast(MONEY)
        return (
            deduplicate_requests(requests.join(pages, "path"), "id_categoria", "rate")
            .groupBy(F.window("event_time", "5 seconds"), "id_categoria")
            .agg(F.count("*").alias("n_views"), score.alias("score"))
            .select(_window_start(), "id_categoria", "n_views", "score")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.batchwise(
            self.aggregate(requests_with_event_time(stream, self.lateness)), self.absorb
        ).outputMode("update")

    def absorb(self, updates: DataFrame, batch_id: int) -> None:
        """Re-rank updated windows. Scores only increase, so the stored top k and the updated categories suffice."""
        stored_top_k = self.table.read(
            batch_id, lambda df: df.join(updates, "window_start", "left_semi")
        )
        candidates = (
            updates.unionByName(stored_top_k.drop("position"))
            .groupBy("window_start", "id_categoria")
            .agg(F.max("n_views").alias("n_views"), F.max("score").alias("score"))
        )
        ranking = top_k_per_group(
            candidates, ["window_start"], [F.desc("score"), "id_categoria"], self.top
        )
        self.table.upsert(ranking, batch_id)


@dataclass(frozen=True)
class MinuteTraffic(StreamJob):
    """Appends each minute's request and byte totals once, ``lateness`` after it ends, then evicts its state."""

    lateness: str = "10 minutes"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        minute_totals = (
            deduplicate_requests(
                requests_with_event_time(stream, self.lateness), "bytes"
            )
            .groupBy(F.window("event_time", "1 minute"))
            .agg(F.count("*").alias("n_requests"), F.sum("bytes").alias("bytes"))
            .select(_window_start(), "n_requests", "bytes")
        )
        return (
            minute_totals.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{self.folder}/minutes")
        )

    def result(self) -> DataFrame:
        schema = "window_start timestamp_ntz, n_requests bigint, bytes bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/minutes")


def log_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the access log into batches ordered by arrival time."""
    return cut_in_order(
        read_table(spark, data_dir, "acesso_log"),
        F.unix_millis(to_instant(F.col("dt_recebido"))),
    )


@query
def stream_sliding_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in 10-second sliding windows."""
    return replay(
        PageCounts(spark, new_folder(spark, "page-counts")),
        log_batches(spark, data_dir),
    )


@query
def stream_error_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per postal zone in sliding windows, flagging rates above 5%."""
    return replay(
        ErrorRates(spark, new_folder(spark, "error-rates")),
        log_batches(spark, data_dir),
    )


@query
def stream_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active customers and active gold customers in sliding windows."""
    job = ActiveCustomers(
        spark,
        new_folder(spark, "active-customers"),
        read_table(spark, data_dir, "cliente"),
    )
    return replay(job, log_batches(spark, data_dir))


@query
def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top categories by commission-weighted views in 5-second tumbling windows."""
    job = TopCategories(
        spark,
        new_folder(spark, "top-categories"),
        read_table(spark, data_dir, "categoria"),
    )
    return replay(job, log_batches(spark, data_dir))


@query
def stream_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's final traffic totals once, using a 10-minute watermark for late requests."""
    return replay(
        MinuteTraffic(spark, new_folder(spark, "minute-traffic")),
        log_batches(spark, data_dir),
    )
