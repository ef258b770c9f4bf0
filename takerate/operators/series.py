"""Daily time series operators. A series has at most one row per day, so it fits in one task regardless of skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.operators.sizing import repartition_for_tasks, get_task_count_for_rows
from takerate.scratch import materialize, measure

# Orders of magnitude spanned by the weights within a block, well inside the range of a double.
BLOCK_DECADES = 200


def fill_missing_days(
    daily_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add the missing rows between each series' first and last ``day``, with ``value_col`` set to zero.

    The result is partitioned by ``by``, with the partition count sized for the row count after filling.
    """
    daily_df = materialize(daily_df)
    series_lengths = daily_df.groupBy(*by).agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("n_days")
    )
    n_tasks = get_task_count_for_rows(
        daily_df.sparkSession,
        measure(series_lengths, n_days=F.sum("n_days"))["n_days"] or 0,
    )
    daily_df = repartition_for_tasks(daily_df, n_tasks, *by) if by else daily_df
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy(*by).orderBy("day")), "day"
    )
    spans = daily_df.withColumn("span", F.coalesce(days_to_next, F.lit(1)))
    return spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *by,
        F.date_add("day", "offset").alias("day"),
        F.when(F.col("offset") == 0, F.col(value_col)).otherwise(0).alias(value_col),
    )


def with_exponential_smoothing(
    daily_df: DataFrame, by: Sequence[str], value_col: str, alpha: float
) -> DataFrame:
    """Add ``smoothed`` to a series with no missing days: ``s[t] = alpha * x[t] + (1 - alpha) * s[t - 1]``.

    The recurrence unrolls to a running sum whose weights grow by a factor of ``1 / (1 - alpha)`` per day.
    The weights reset in each block of days to avoid overflow. A block carries over only the previous
    block's sum; anything older has decayed by 200 orders of magnitude.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_days = int(-BLOCK_DECADES / math.log10(decay))
    series_window = Window.partitionBy(*by)
    block_window = Window.partitionBy(*by, "block")
    scale = F.pow(F.lit(decay), F.col("age") % block_days)
    weighted = daily_df.withColumn(
        "age", F.row_number().over(series_window.orderBy("day")) - 1
    ).withColumns(
        {
            "block": F.floor(F.col("age") / block_days),
            "weighted": F.when(F.col("age") == 0, 1.0).otherwise(alpha)
            * F.col(value_col).cast("double")
            / scale,
        }
    )
    carryover = (
        F.sum("weighted").over(series_window.orderBy("block").rangeBetween(-1, -1))
        * decay**block_days
    )
    running_sum = F.sum("weighted").over(
        block_window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return weighted.select(
        *daily_df.columns,
        ((F.coalesce(carryover, F.lit(0.0)) + running_sum) * scale).alias("smoothed"),
    )


def day_gaps(df: DataFrame, by: Sequence[str], date_col: str) -> DataFrame:
    """Return the ``gap`` in days before each distinct date in a group (null for the first) and its 0-based ``nth``."""
    sorted_days = df.groupBy(*by).agg(
        F.sort_array(F.collect_set(date_col)).alias("days")
    )
    gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    return sorted_days.select(*by, F.posexplode(gaps).alias("nth", "gap"))
