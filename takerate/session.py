"""Default Spark configuration for the jobs, and SparkSession helpers."""

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A key with a third of the rows must count as skewed; Spark's default factor of 5 needs many partitions for that.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Many stages expand their input, so even a small shuffle benefits from using every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming state outgrows the heap when late data is accepted indefinitely.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These take effect only when a session is created.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeatedly run the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setting_locks: WeakKeyDictionary = WeakKeyDictionary()


def get_or_create_session(
    app_name: str, metastore: bool = False, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. With ``metastore``, tables persist in the Hive metastore."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if metastore else builder).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the jobs' default settings without overriding values already set on the session."""
    n_cores = str(spark.sparkContext.defaultParallelism)
    defaults = {
        **DEFAULT_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores,
    }
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = n_cores
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block, holding a per-session lock."""
    with _setting_locks.setdefault(spark, threading.RLock()):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the whole application runs on one machine."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run inside the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` before expensive per-row work if it has fewer partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < n_cores else df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as check results.

    Unlike ``createDataFrame``, this embeds the rows in the plan, so no Python worker is started to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    records_array = F.from_json(F.lit(json.dumps(records)), ArrayType(struct_type))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(records_array))
        .limit(len(records))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
