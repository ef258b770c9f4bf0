"""Materialize intermediate results to shared storage so that they survive executor loss.

Results are written as Parquet tables. This truncates the lineage, enables column pruning downstream and
gives the planner accurate file sizes, so it only broadcasts results that are actually small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.session import is_local, setting, get_shuffle_partitions
from takerate.sources.files import remove_at_exit, remove_now

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            root = spark.conf.get(CHECKPOINT_SETTING, None)
            if root is None and not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="takerate-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the block on exit, so that streaming jobs don't accumulate files."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            remove_now(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    This suits jobs that materialize every step. Collecting a DataFrame twice would repeat its shuffle.
    """
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are kept until released or the application exits.

    The result is read with ``spark``, which defaults to the input's session.
    """
    spark = spark or rows.sparkSession
    folder = new_folder(spark, "intermediate")
    rows.write.parquet(folder)
    return _register_folder(spark.read.schema(rows.schema).parquet(folder), folder)


def materialize_bucketed(
    rows: DataFrame, key: str, n_buckets: int | None = None
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key`` to avoid join shuffles. Defaults to one bucket per shuffle partition."""
    spark = rows.sparkSession
    folder = new_folder(spark, "bucketed")
    name = f"bucketed_{uuid.uuid4().hex}"
    rows.write.bucketBy(n_buckets or get_shuffle_partitions(spark), key).saveAsTable(
        name, format="parquet", path=folder
    )
    materialized_df = spark.table(name)
    # Bucketing requires a catalog table. Dropping it keeps both the files and the loaded DataFrame's bucket spec.
    spark.sql(f"DROP TABLE {name}")
    return _register_folder(materialized_df, folder)


def _register_folder(materialized_df: DataFrame, folder: str) -> DataFrame:
    if (scoped_folders := _scoped_folders.get()) is None:
        remove_at_exit(materialized_df.sparkSession, folder)
    else:
        scoped_folders.append(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            remove_now(df.sparkSession, folder)


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then release ``previous_df``."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def measure(df: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Evaluate aggregates over the whole DataFrame and return their values by name."""
    (metrics_row,) = df.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).collect()
    return metrics_row.asDict()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate aggregates on the result, scanning only the required columns."""
    # An Observation would avoid this scan, but in Spark 4.1 it makes the session unserializable, along
    # with every ML model that holds a training summary.
    materialized_df = materialize(rows)
    return materialized_df, measure(materialized_df, **metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]
