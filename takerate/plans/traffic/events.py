"""User event analysis: pre-purchase activity and JSON property summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import add_seconds
from takerate.functions.money import zero_if_null
from takerate.functions.parsing import parse_json_int
from takerate.operators.running import with_running_aggregates
from takerate.queries import query
from takerate.sources.tables import read_table

EVENT_KEY = ("event_id", "user_id", "ts")
LOOKBACK_SECONDS = 3600


def purchase_context(
    events: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return each purchase with the user's latest view as of that time and the error count in its lookback window.

    To avoid a self-join, a single pass over each user's timeline tracks the latest view and a running error
    count. A purchase's error count is the increase in that count from the start of its window to the purchase.
    """
    event_type = F.col("event_type")
    relevant_events = events.dropna(subset=["user_id", "ts"]).filter(
        event_type.isin("view", "error", "purchase")
    )
    # Break timestamp ties in this order: window start, views and errors, then the purchase (window end).
    start, within, end = -1, 0, 1
    steps = F.when(event_type == "purchase", F.lit([start, end])).otherwise(
        F.lit([within])
    )
    timeline = (
        relevant_events.select(*EVENT_KEY, event_type)
        .distinct()
        .withColumn("step", F.explode(steps))
        .withColumn(
            "time",
            add_seconds(
                F.col("ts"),
                F.when(F.col("step") == start, -lookback_seconds).otherwise(0),
            ),
        )
    )
    # Invert the ID's bits so that max() picks the smallest ID when timestamps tie.
    view = F.when(
        event_type == "view",
        F.struct("ts", F.bitwise_not("event_id").alias("inverted_id")),
    )
    cumulative = with_running_aggregates(
        timeline,
        ["user_id"],
        ["time", "step"],
        sums={"errors": (event_type == "error").cast("int")},
        maxima={"view": view},
    )
    return (
        cumulative.filter(event_type == "purchase")
        .groupBy(*EVENT_KEY)
        .agg(
            F.bitwise_not(F.max("view")["inverted_id"]).alias("view_id"),
            F.max("view")["ts"].alias("view_ts"),
            (F.max("errors") - F.min("errors")).alias("n_errors"),
        )
    )


def property_summary(events: DataFrame, json_key: str = "k") -> DataFrame:
    """Return the count, sum and distinct values of an integer field in ``props`` per event type and day."""
    k, n = F.col("k"), F.col("count")
    value_counts = events.groupBy(
        "event_type",
        F.col("ts").cast("date").alias("day"),
        parse_json_int(F.col("props"), json_key).alias("k"),
    ).count()
    return value_counts.groupBy("event_type", "day").agg(
        F.sum(n).alias("n_events"),
        zero_if_null(F.sum(F.when(k.isNull(), n))).alias("n_missing"),
        F.sum(n * k).alias("sum_k"),
        F.sort_array(F.collect_list(k)).alias("k_values"),
    )


@query
def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each purchase to the user's latest preceding view and count the errors in the hour before it."""
    return purchase_context(read_table(spark, data_dir, "events"))


@query
def event_property_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the JSON property ``k`` per event type and day, treating malformed JSON as missing."""
    return property_summary(read_table(spark, data_dir, "events"))
