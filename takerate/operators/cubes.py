"""Exact distinct counts for every cell of a cube."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_count_distinct(
    df: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count distinct ``value_col`` values for every grouping set of ``dimensions``. Rolled-up dimensions are null.

    A cube with a distinct count shuffles every row once per grouping set. Here each value is shuffled once,
    with the set of dimension combinations it occurs in (``footprint``). Values with the same set fall into
    the same cells and are counted together. Dimensions must be non-null and have low combined cardinality.
    """
    grouping_sets = [
        grouping_set
        for size in range(len(dimensions) + 1)
        for grouping_set in combinations(dimensions, size)
    ]

    def expand_to_cells(combination: Column) -> Column:
        # Encode cells as JSON, because array_distinct takes linear time on strings but quadratic time on structs.
        def encode_cell(grouping_set: Sequence[str]) -> Column:
            return F.to_json(
                F.struct(
                    *(
                        combination[dimension].alias(dimension)
                        for dimension in grouping_set
                    )
                )
            )

        return F.array(*map(encode_cell, grouping_sets))

    combinations_by_value = df.groupBy(value_col).agg(
        F.sort_array(F.collect_set(F.struct(*dimensions))).alias("footprint")
    )
    return (
        combinations_by_value.groupBy("footprint")
        .agg(F.count("*").alias(output_col))
        .select(
            F.explode(
                F.array_distinct(F.flatten(F.transform("footprint", expand_to_cells)))
            ).alias("cell"),
            output_col,
        )
        .groupBy("cell")
        .agg(F.sum(output_col).alias(output_col))
        .select(
            F.from_json("cell", df.select(*dimensions).schema).alias("cell"), output_col
        )
        .select("cell.*", output_col)
    )
