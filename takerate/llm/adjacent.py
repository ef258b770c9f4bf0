"""Lag and lead over a global ordering, using one full-row shuffle and no single-partition window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takerate.llm.frames import unique_column_name
from takerate.session import get_shuffle_partitions

_RANGE_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct([("range", pa.int32()), ("own", pa.bool_())])
)


def with_adjacent(
    df: DataFrame, key_col: str, value_col: str, circular: bool = False
) -> DataFrame:
    """Add ``preceding`` and ``following`` columns with the lag and lead of ``value_col``, ordered by ``key_col``.

    The sort key must be a non-null number or string; ties are broken by a hash of the value. The first row's
    lag and the last row's lead are null, unless ``circular`` is set, in which case the ordering wraps around.

    A key-only pass computes equal-sized ranges. Each range's boundary rows are then replicated to the
    adjacent range, so every partition can be processed independently.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    keys_by_range = (
        df.select(key_col)
        .repartitionByRange(n_partitions, key_col)
        .groupBy(F.spark_partition_id())
    )
    bounds = sorted(
        (lower, upper)
        for _, lower, upper in keys_by_range.agg(
            F.min(key_col), F.max(key_col)
        ).collect()
    )
    lower_bounds = np.array([lower for lower, _ in bounds], object)
    n_ranges = len(bounds)

    @F.arrow_udf("array<struct<range: int, own: boolean>>")
    def assign_ranges(keys: pa.Array) -> pa.Array:
        keys = np.array(keys.to_pylist(), object)
        assignments = []
        for key, range_id in zip(
            keys, (np.searchsorted(lower_bounds, keys, "right") - 1).tolist()
        ):
            adjacent_ids = [
                range_id + step
                for bound, step in zip(bounds[range_id], (-1, 1))
                if key == bound
            ]
            assignments.append(
                [
                    (range_id, True),
                    *(
                        (i, False)
                        for i in adjacent_ids
                        if circular or 0 <= i < n_ranges
                    ),
                ]
            )
        return pa.array(assignments, _RANGE_ASSIGNMENTS_TYPE)

    range_col = unique_column_name(df, "place")
    part_col = unique_column_name(df, "part")
    assigned_df = df.withColumn(range_col, F.explode_outer(assign_ranges(key_col)))
    assigned_df = assigned_df.withColumn(
        part_col, F.pmod(F.col(range_col)["range"], F.lit(max(n_ranges, 1)))
    )
    # Wraparound replicas must sort before or after the partition's own rows, regardless of their key.
    window = Window.partitionBy(part_col).orderBy(
        F.col(part_col) - F.col(range_col)["range"], key_col, F.xxhash64(value_col)
    )
    adjacent_cols = {
        "preceding": F.lag(value_col).over(window),
        "following": F.lead(value_col).over(window),
    }
    windowed_df = assigned_df.repartitionById(max(n_ranges, 1), part_col).withColumns(
        adjacent_cols
    )
    return windowed_df.filter(F.col(range_col)["own"]).drop(range_col, part_col)
