"""Parse and aggregate web access logs in the combined log format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.dates import add_seconds
from takerate.functions.money import zero_if_null
from takerate.functions.parsing import with_pushdown_barrier
from takerate.operators.quarantine import quarantine
from takerate.queries import query
from takerate.sources.tables import read_table

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# IP IDENT LOGIN [29/Jun/2024:21:14:28 -0300] "REQUEST" STATUS BYTES "REFERER" "AGENT"; trailing text is ignored.
LINE_PATTERN = (
    r"\A[\d.]+ [^ ]+ [^ ]+ "
    r"\[\d\d/[A-Za-z]{3}/(?:19|20)\d\d:\d\d:\d\d:[0-5]\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\] "
    r'"[^"]+" \d{3} (?:\d{1,12}|-) "[^"]+" "[^"]+"'
)
GUEST_LOGIN = '"-"'
RECORD_COLUMNS = ("id_acesso", "dt_recebido", "id_cliente", "cep")
REQUEST_COLUMNS = ("ip", "login", "ts", "request", "path", "status", "bytes")


def _parse_utc_timestamp(ts: Column, utc_offset: Column) -> Column:
    def extract_int(text: Column, start: int, length: int = 2) -> Column:
        return text.substr(start, length).cast("int")

    month = F.array_position(F.lit(list(MONTHS)), ts.substr(5, 3)).cast("int")
    local_ts = F.try_make_timestamp_ntz(
        extract_int(ts, 9, 4),
        month,
        extract_int(ts, 2),
        extract_int(ts, 14),
        extract_int(ts, 17),
        extract_int(ts, 20),
    )
    offset_seconds = extract_int(utc_offset, 2) * 3600 + extract_int(utc_offset, 4) * 60
    return add_seconds(
        local_ts,
        F.when(utc_offset.startswith("-"), offset_seconds).otherwise(-offset_seconds),
    )


def parse_records(log_df: DataFrame) -> DataFrame:
    """Add the parsed fields of each log line. ``ts`` is null if and only if the line is malformed."""
    # Validate the format with a single regex match, then extract fields by splitting on spaces and quotes.
    line = F.col("ds_linha")
    head = F.col("head")
    tail = F.col("tail")
    response_fields = F.split(F.col("tail")[2], " ")
    return (
        log_df.withColumn(
            "head", F.when(line.rlike(LINE_PATTERN), F.split(line, " ", 6))
        )
        .withColumn("tail", F.split(head[5], '"', 4))
        .select(
            *log_df.columns,
            with_pushdown_barrier(ts=_parse_utc_timestamp(head[3], head[4])),
            head[0].alias("ip"),
            head[2].alias("login"),
            tail[1].alias("request"),
            F.get(F.split(tail[1], " ", 3), 1).alias("path"),
            response_fields[1].cast("int").alias("status"),
            zero_if_null(response_fields[2].try_cast("bigint")).alias("bytes"),
        )
    )


def parse_valid_requests(log_df: DataFrame) -> DataFrame:
    """Return well-formed records with typed columns. Supports streaming input and does not deduplicate."""
    return (
        parse_records(log_df)
        .dropna(subset="ts")
        .select(*RECORD_COLUMNS, *REQUEST_COLUMNS)
    )


def usage(log_df: DataFrame) -> DataFrame:
    """Count requests and bytes per IP, login and request. Guests and malformed lines are grouped under null keys."""
    is_valid = F.col("ts").isNotNull()
    is_authenticated = is_valid & (F.col("login") != GUEST_LOGIN)
    group_cols = ("ip", "login", "request")
    records = parse_records(log_df).select(
        "id_acesso",
        *(F.when(is_authenticated, F.col(name)).alias(name) for name in group_cols),
        F.when(is_valid, F.col("bytes")).otherwise(0).alias("bytes"),
    )
    return (
        records.distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_requests"), F.sum("bytes").alias("bytes"))
    )


@query
def access_log_parse(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return parsed, deduplicated requests and quarantine malformed lines."""
    log_df = read_table(spark, data_dir, "acesso_log")
    malformed_df = (
        parse_records(log_df).filter(F.col("ts").isNull()).select(*log_df.columns)
    )
    quarantine(malformed_df.distinct(), quarantine_dir)
    return parse_valid_requests(log_df).distinct()


@query
def access_log_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and bytes per IP address, user and request."""
    return usage(read_table(spark, data_dir, "acesso_log"))
