"""Filter large tables down to a subset of keys, using data skipping."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.scratch import materialize_with_metrics
from takerate.sources.files import exists

MAX_KEY_RANGES = 32

# Each range adds a per-row predicate, so only split at gaps larger than this fraction of the span the keys cover.
MIN_GAP_SHARE = 0.01


@dataclass(frozen=True)
class KeySelection:
    """Selected ``values`` of the numeric column ``key``, and a few key ranges (``bands``) that cover them all.

    The range predicates let a scan skip unrelated files, even when the selection contains outliers. The values
    are materialized, so Spark can broadcast them if they are few and otherwise split a skewed join key.
    """

    key: str
    values: DataFrame
    bands: list[tuple[int, int]]

    @classmethod
    def of(cls, key: str, df: DataFrame) -> "KeySelection":
        """Build a selection from the distinct non-null keys in ``df``."""
        distinct_keys, metrics = materialize_with_metrics(
            df.select(key).dropna().distinct(), middle=F.percentile_approx(key, 0.5)
        )
        # Log-scale buckets widen with distance from the median, so about a thousand cover all 64-bit keys.
        offset = F.col(key).cast("double") - float(metrics["middle"] or 0)
        bucket_id = F.signum(offset) * F.ceil(8 * F.log2(F.abs(offset) + 1))
        bucket_bounds = sorted(
            row[1:]
            for row in distinct_keys.groupBy(bucket_id)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        gaps = {
            index: bucket_bounds[index][0] - bucket_bounds[index - 1][1]
            for index in range(1, len(bucket_bounds))
        }
        min_gap = max(
            1, MIN_GAP_SHARE * sum(upper - lower for lower, upper in bucket_bounds)
        )
        split_candidates = sorted(
            (index for index in gaps if gaps[index] > min_gap),
            key=gaps.get,
            reverse=True,
        )
        splits = (
            [0, *sorted(split_candidates[: MAX_KEY_RANGES - 1]), len(bucket_bounds)]
            if bucket_bounds
            else []
        )
        return cls(
            key,
            distinct_keys,
            [
                (bucket_bounds[start][0], bucket_bounds[end - 1][1])
                for start, end in zip(splits, splits[1:])
            ],
        )

    def in_range(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key falls in any of the key ranges, including keys that are not selected."""
        return df.filter(
            reduce(
                operator.or_,
                (F.col(self.key).between(*key_range) for key_range in self.bands),
                F.lit(False),
            )
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Return all rows that match the selected keys."""
        return self.in_range(df).join(self.values, self.key, "left_semi")


def get_sorted_copy(df: DataFrame, key: str, base_path: str) -> DataFrame:
    """Return a copy of a file-backed table under ``base_path``, sorted so a key range spans few files and pages.

    A new copy is written only when the source files have changed; old copies are not cleaned up automatically.
    A DataFrame with no input files is returned unchanged.
    """
    spark = df.sparkSession
    if not (input_paths := df.inputFiles()):
        return df
    files = spark.read.format("binaryFile").load(input_paths)
    fingerprint = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    copy_path = f"{base_path}/version_{fingerprint}"
    if not exists(spark, f"{copy_path}/_SUCCESS"):
        df.orderBy(key).write.mode("overwrite").parquet(copy_path)
    return spark.read.schema(df.schema).parquet(copy_path)
