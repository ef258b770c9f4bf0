"""Customer sessionization that handles arbitrarily late requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from takerate.functions.dates import EVENT_TIME_LEAD_SECONDS, to_utc_time
from takerate.queries import query
from takerate.scratch import materialize_with_metrics, new_folder
from takerate.streaming.changelog import ChangeLog
from takerate.streaming.job import StreamJob, replay
from takerate.streaming.requests import (
    deduplicate_requests,
    log_batches,
    requests_with_event_time,
)


@dataclass(frozen=True)
class CustomerSessions(StreamJob):
    """Groups each customer's requests into sessions that end after more than ``gap_seconds`` of inactivity.

    Spark's session windows either drop late requests or rewrite all sessions on every batch. This job
    merges each batch only with nearby stored sessions, which it may extend or combine. Setting ``lateness``
    bounds the deduplication state; without it, late requests are never dropped.
    """

    gap_seconds: int = 10
    lateness: str | None = None

    @property
    def _sessions(self) -> ChangeLog:
        schema = "id_cliente bigint, first_second bigint, last_second bigint, n_requests bigint"
        return ChangeLog(
            self.spark,
            f"{self.folder}/sessions",
            ("id_cliente", "first_second", "last_second"),
            schema,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = deduplicate_requests(
            requests_with_event_time(stream, self.lateness).dropna(subset="id_cliente"),
            "id_cliente",
        )
        epoch_seconds = F.unix_seconds("event_time") - EVENT_TIME_LEAD_SECONDS
        return self.batchwise(
            requests.select("id_cliente", epoch_seconds.alias("second")), self.absorb
        )

    def absorb(self, requests: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of requests into the sessions stored by earlier batches."""
        # A customer's requests in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits even the busiest customer to one row per bucket in the batch's time range.
        partial_sessions, metrics = materialize_with_metrics(
            requests.groupBy(
                "id_cliente", F.floor(F.col("second") / self.gap_seconds).alias("slot")
            ).agg(
                F.min("second").alias("first_second"),
                F.max("second").alias("last_second"),
                F.count("*").alias("n_requests"),
            ),
            earliest=F.min("first_second") - self.gap_seconds,
        )

        def filter_merge_candidates(sessions: DataFrame) -> DataFrame:
            recent = sessions.filter(F.col("last_second") >= F.lit(metrics["earliest"]))
            return recent.join(
                partial_sessions.select("id_cliente").distinct(),
                "id_cliente",
                "left_semi",
            )

        stored = self._sessions.read(batch_id, filter_merge_candidates)
        self._sessions.upsert(
            self._merged(stored.unionByName(partial_sessions.drop("slot"))),
            batch_id,
            removed_keys=stored,
        )

    def result(self) -> DataFrame:
        return self._sessions.read().select(
            "id_cliente",
            to_utc_time(F.timestamp_seconds("first_second")).alias("session_start"),
            to_utc_time(F.timestamp_seconds("last_second")).alias("session_end"),
            ((F.col("last_second") - F.col("first_second")) * 1000).alias(
                "duration_ms"
            ),
            "n_requests",
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        customer_window = Window.partitionBy("id_cliente").orderBy(
            "first_second", "last_second"
        )
        max_previous_end = F.max("last_second").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens", F.col("first_second") - max_previous_end > self.gap_seconds
            )
            .withColumn("session", F.count_if("opens").over(customer_window))
            .groupBy("id_cliente", "session")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("n_requests").alias("n_requests"),
            )
            .drop("session")
        )


@query
def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions, including open ones, using a 10-second inactivity gap."""
    return replay(
        CustomerSessions(spark, new_folder(spark, "sessions")),
        log_batches(spark, data_dir),
    )
