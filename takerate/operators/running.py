"""Running sums, row numbers and lags over groups that may be too large for one task.

A window function sorts a whole group in one task. These operators instead split the rows into evenly
sized range partitions, regardless of group boundaries. Each partition is scanned independently, and a
group that spans partitions carries over its aggregate from the preceding ones.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.scratch import materialize
from takerate.session import get_shuffle_partitions

Order = Sequence[Column | str]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` within each ``by`` group, sorted by ``order``.

    Ties in ``order`` are broken arbitrarily. Null keys form their own group.
    """
    sums, maxima = sums or {}, maxima or {}
    value_cols = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in value_cols}
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries come from a sample. Materializing keeps them stable across both passes and any retries.
    partitioned = materialize(
        df.repartitionByRange(n_partitions, *by, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = ["_range", *by]

    # This window has one row per range partition and group, so it stays small even when ``by`` is empty.
    carryover_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(*keys)
        .agg(
            *(
                agg_funcs[name](column).alias(name)
                for name, column in value_cols.items()
            )
        )
        .select(
            *(F.col(key).alias(f"_carried_{key}") for key in keys),
            *(
                agg_funcs[name](name).over(carryover_window).alias(f"_carried_{name}")
                for name in value_cols
            ),
            F.count("*").over(carryover_window).alias("_n_earlier"),
        )
        .filter(F.col("_n_earlier") > 0)
    )

    frame_end = Window.currentRow if include_current else -1
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_aggregates = partitioned.repartitionById(n_partitions, "_range").withColumns(
        {
            f"_own_{name}": agg_funcs[name](column).over(local_window)
            for name, column in value_cols.items()
        }
    )
    join_condition = reduce(
        operator.and_, (F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in keys)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    return local_aggregates.join(F.broadcast(carryover), join_condition, "left").select(
        *df.columns,
        *(
            (zero_if_null(f"_own_{name}") + zero_if_null(f"_carried_{name}")).alias(
                name
            )
            for name in sums
        ),
        *(
            F.greatest(f"_own_{name}", f"_carried_{name}").alias(name)
            for name in maxima
        ),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return with_running_aggregates(df, by, order, sums={output_col: F.lit(1)})


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's ``order`` columns within each group, null for the first row."""
    return with_running_aggregates(
        df, by, order, maxima={output_col: F.struct(*order)}, include_current=False
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", row_number).filter(F.col("position") <= k)
