"""Select labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id`` in ``docs``, dropping other values and conflicting labels."""
    return (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )


def sample_labels(labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` rows per class from the output of ``get_valid_labels``, by hash of the id."""
    negative, positive = (
        labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for value in (0, 1)
    )
    return negative.union(positive)


def join_texts(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Join the minimum ``text`` per id onto ``selected_ids``, which must be small enough to broadcast."""
    texts = docs.select("doc_id", "text").join(F.broadcast(selected_ids), "doc_id")
    return texts.groupBy(*selected_ids.columns).agg(
        F.coalesce(F.min("text"), F.lit("")).alias("text")
    )
