"""Scale task counts with the input size to keep the data per task bounded.

Adaptive query execution only coalesces partitions, based on their compressed size. That is too coarse for a
stage that sorts its rows several times or fans them out.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from takerate.session import setting, get_shuffle_partitions
from takerate.sources.files import file_size

TASK_ROWS_SETTING = "spark.takerate.taskRows"
DEFAULT_TASK_ROWS = 500_000

TASK_BYTES_SETTING = "spark.takerate.taskFileBytes"
DEFAULT_TASK_BYTES = 6_000_000

# Table size is estimated from a sample of about this many files.
MAX_SAMPLED_FILES = 32


def get_task_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` narrow rows."""
    return math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def get_task_count_for_files(*dfs: DataFrame) -> int:
    """Estimate the number of tasks needed from the total size of the DataFrames' input files."""
    spark, n_bytes = dfs[0].sparkSession, 0.0
    for files in filter(None, (sorted(df.inputFiles()) for df in dfs)):
        sampled_files = files[:: math.ceil(len(files) / MAX_SAMPLED_FILES)]
        n_bytes += (
            sum(file_size(spark, uri) for uri in sampled_files)
            * len(files)
            / len(sampled_files)
        )
    return math.ceil(
        n_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )


def repartition_for_tasks(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions. At one task per core or fewer, Spark picks the count."""
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(n_tasks, *keys)


@contextmanager
def tasks_sized_for(*dfs: DataFrame) -> Iterator[None]:
    """Scale scan and shuffle parallelism within the context to the size of the DataFrames' input files.

    Unlike ``repartition_for_tasks``, this allows map-side partial aggregation of hot keys before the shuffle.
    """
    spark = dfs[0].sparkSession
    n_tasks = get_task_count_for_files(*dfs)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with (
        setting(spark, "spark.sql.files.minPartitionNum", str(n_tasks)),
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(max(n_tasks, get_shuffle_partitions(spark))),
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@contextmanager
def hashed_lookup(df: DataFrame, lookup: DataFrame) -> Iterator[None]:
    """Allow a shuffled hash join against ``lookup`` within the context, to avoid sorting ``df``.

    The partition count scales with the input files, and Spark checks sizes at runtime: it still broadcasts a
    small table, and falls back to a sort-merge join if a partition is too large.
    """
    spark = df.sparkSession
    max_partition_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    with (
        tasks_sized_for(df, lookup),
        setting(
            spark,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
            max_partition_size,
        ),
    ):
        yield
