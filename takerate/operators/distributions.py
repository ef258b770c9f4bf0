"""Exact ranks and quantiles computed from value counts, to avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.operators.running import with_running_aggregates


def rank_values(
    value_counts: DataFrame, by: Sequence[str], order: Column | str
) -> DataFrame:
    """Rank distinct values, given each value's row count in column ``n``.

    Adds ``n_before``, the number of rows with a preceding value, and ``level``, the 1-based dense rank.
    """
    ranked = with_running_aggregates(
        value_counts,
        by,
        [order],
        sums={"n_before": F.col("n"), "level": F.lit(1)},
        include_current=False,
    )
    return ranked.withColumn("level", F.col("level") + 1)


def mean_rank() -> Column:
    """Return the 1-based average rank of the rows tied on a ranked value."""
    return F.col("n_before") + (F.col("n") + 1) / 2


def quantile(value: Column, total_count: Column, probability: float) -> Column:
    """Aggregate a group's ranked values to a quantile, interpolating between the two nearest rows."""
    position = probability * (total_count - 1)
    first_index = F.col("n_before")
    last_index = F.col("n_before") + F.col("n") - 1
    distance = F.greatest(first_index - position, position - last_index, F.lit(0.0))
    return F.sum(F.when(distance < 1, (1 - distance) * value))
