"""Data skew handling: detect keys with too many rows for one task and distribute their processing.

A per-key job is written once, against ``KeyStrategy``. ``HotKeys.route`` runs it on regular keys after a
single shuffle, and on hot keys with operations that never move all rows of a key into one partition.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.operators.sizing import repartition_for_tasks, get_task_count_for_files
from takerate.scratch import materialize
from takerate.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.takerate.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000

# Expected number of sampled rows for a key exactly at the threshold. A key at three times the threshold
# is then missed less than once in a billion, and a miss affects only performance, not correctness.
SAMPLED_ROWS_AT_THRESHOLD = 20

NamedColumns = Mapping[str, Column]
Plan = Callable[..., DataFrame]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def salt_bucket_count(spark: SparkSession, n_rows: Column) -> Column:
    """Return the number of salt buckets for a key with ``n_rows`` rows, from 1 up to the shuffle partition count."""
    return F.least(
        F.floor(n_rows / hot_key_rows(spark)) + 1, F.lit(get_shuffle_partitions(spark))
    ).cast("int")


def _detect_hot_keys(key: str, dfs: Sequence[DataFrame]) -> DataFrame | None:
    # Estimate from a sample of the key column. ``_pieces`` holds the salt bucket count for each DataFrame.
    spark = dfs[0].sparkSession
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / hot_key_rows(spark))
    samples = (
        df.select(key).sample(fraction, seed=side) for side, df in enumerate(dfs)
    )
    tagged_samples = (
        sample.withColumn("_side", F.lit(side)) for side, sample in enumerate(samples)
    )
    bucket_counts = (
        salt_bucket_count(spark, F.count_if(F.col("_side") == side) / fraction)
        for side in range(len(dfs))
    )
    hot_keys = (
        reduce(DataFrame.union, tagged_samples)
        .dropna()
        .groupBy(key)
        .agg(
            F.array(*bucket_counts).alias("_pieces"),
            (F.count("*") / fraction).alias("_size"),
        )
        .filter(F.col("_size") >= hot_key_rows(spark))
    )
    hot_keys = materialize(hot_keys.drop("_size"))
    return None if hot_keys.isEmpty() else hot_keys


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, key: str, side: int
) -> DataFrame:
    n_buckets, n_other_buckets = (
        F.coalesce(F.col("_pieces")[index], F.lit(1)) for index in (side, 1 - side)
    )
    return df.join(hot_keys, key, "left").select(
        *df.columns,
        F.pmod(F.hash(*df.columns), n_buckets).alias(f"_piece_{side}"),
        F.explode(F.sequence(F.lit(0), n_other_buckets - 1)).alias(
            f"_piece_{1 - side}"
        ),
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames when the join key may be skewed on either side or both.

    Each side of a hot key is salted according to its own row count, and each pair of left and right buckets
    is joined separately. Each side is replicated only once per salt bucket of the other side.
    """
    salt_cols = []
    if (hot_keys := _detect_hot_keys(key, (left, right))) is not None:
        left, right, salt_cols = (
            _salt_and_replicate(left, hot_keys, key, 0),
            _salt_and_replicate(right, hot_keys, key, 1),
            ["_piece_0", "_piece_1"],
        )
    # Use a fixed partition count, because AQE would size the tasks by their input rather than their output.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), key, *salt_cols)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), [key, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class KeyStrategy(ABC):
    """Interface for operations that would normally shuffle all rows of a ``key`` into one task."""

    key: str

    @abstractmethod
    def with_totals(
        self,
        df: DataFrame,
        aggregates: NamedColumns | None = None,
        distinct: NamedColumns | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add per-key ``aggregates`` and counts of ``distinct`` values to each row.

        ``within`` lists additional grouping columns, which must be non-null.
        """

    @abstractmethod
    def grouped(
        self, df: DataFrame, by: Sequence[str], aggregates: NamedColumns
    ) -> DataFrame:
        """Group by the key and ``by``, returning one row of ``aggregates`` per group. Nulls in ``by`` group together."""

    @abstractmethod
    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join ``left`` and ``right`` on the key."""


class _PartitionedStrategy(KeyStrategy):
    """Strategy for data already partitioned by the key: windows and sort-merge joins, with no further shuffle."""

    def with_totals(
        self,
        df: DataFrame,
        aggregates: NamedColumns | None = None,
        distinct: NamedColumns | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        window = Window.partitionBy(self.key, *within)
        return df.withColumns(
            {name: agg.over(window) for name, agg in (aggregates or {}).items()}
            | {
                name: F.size(F.collect_set(column).over(window)).cast("bigint")
                for name, column in (distinct or {}).items()
            }
        )

    def grouped(
        self, df: DataFrame, by: Sequence[str], aggregates: NamedColumns
    ) -> DataFrame:
        # A window buffers one group at a time, and coarser groupings and the join reuse its sort. A groupBy
        # would load the partition's rows into two hash tables, and the join would still have to sort them.
        window = Window.partitionBy(self.key, *by)
        row_number = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        agg_cols = (agg.over(window).alias(name) for name, agg in aggregates.items())
        numbered = df.select(self.key, *by, *agg_cols, row_number.alias("_position"))
        return numbered.filter(F.col("_position") == 1).drop("_position")

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.hint("merge"), self.key)


class _SkewedStrategy(KeyStrategy):
    """Strategy for hot keys: partial aggregation with the results joined back, and salted joins."""

    def with_totals(
        self,
        df: DataFrame,
        aggregates: NamedColumns | None = None,
        distinct: NamedColumns | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        df = materialize(df)
        group_cols = [self.key, *within]
        aggregated = df.groupBy(*group_cols).agg(
            *(agg.alias(name) for name, agg in (aggregates or {}).items()),
            *(
                F.count_distinct(column).alias(name)
                for name, column in (distinct or {}).items()
            ),
        )
        return df.join(materialize(aggregated), group_cols)

    def grouped(
        self, df: DataFrame, by: Sequence[str], aggregates: NamedColumns
    ) -> DataFrame:
        return df.groupBy(self.key, *by).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return tiled_join(materialize(left), materialize(right), self.key)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys detected in column ``key``; ``values`` is None if there are none."""

    key: str
    values: DataFrame | None

    @classmethod
    def find(cls, key: str, *dfs: DataFrame) -> "HotKeys":
        """Detect hot keys from their estimated row counts across all ``dfs`` combined."""
        return cls(key, _detect_hot_keys(key, dfs))

    def route(
        self, dfs: Sequence[DataFrame], plan: Plan, hot_plan: Plan | None = None
    ) -> DataFrame:
        """Run the per-key transformation ``plan(strategy, *dfs)`` on regular and hot keys and union the results.

        Rows with regular keys are partitioned by the key first, so grouping on it needs no further shuffle.
        Rows with hot keys are not repartitioned, and are passed to ``hot_plan`` instead if one is given.
        """
        n_tasks = get_task_count_for_files(*dfs)
        if self.values is None:
            return plan(
                _PartitionedStrategy(self.key),
                *(repartition_for_tasks(df, n_tasks, self.key) for df in dfs),
            )
        regular_dfs = (
            repartition_for_tasks(
                df.join(self.values, self.key, "left_anti"), n_tasks, self.key
            )
            for df in dfs
        )
        hot_dfs = (df.join(self.values, self.key, "left_semi") for df in dfs)
        return plan(_PartitionedStrategy(self.key), *regular_dfs).unionByName(
            (hot_plan or plan)(_SkewedStrategy(self.key), *hot_dfs)
        )
