"""Exact deduplication using three-stage salted aggregation to avoid skew from texts with millions of duplicates.

Each task first aggregates its own duplicates. The partial results are aggregated by digest and salt, then
globally, with at most one row per salt for each text. The full text is part of the grouping key at all
three stages, so a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.frames import (
    select_one_per_key,
    normalize_whitespace,
    materialize_and_clean_shuffle,
    whole_text,
)

N_SALTS = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


def _normalized_text() -> Column:
    return normalize_whitespace(whole_text())


def group_exact_duplicates(
    docs: DataFrame, digest: Digest = sha256, n_salts: int = N_SALTS
) -> DataFrame:
    """Return one row per distinct ``content``, with its ``digest``, minimum id (``keep_id``) and ``group_size``."""
    # The salt is constant within a partition, so partial aggregation emits one row per partition and text.
    salted = docs.select(
        "doc_id",
        _normalized_text().alias("content"),
        (F.spark_partition_id() % n_salts).alias("salt"),
    )
    return (
        salted.groupBy(digest(F.col("content")).alias("digest"), "salt", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def _materialize_groups(
    docs: DataFrame, digest: Digest, n_salts: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the materialized groups and their join key: the digest, plus the content if any digests collide."""
    groups_with_content = group_exact_duplicates(docs, digest, n_salts).withColumn(
        "group", F.monotonically_increasing_id()
    )
    groups = materialize_and_clean_shuffle(groups_with_content.drop("content"))
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        return groups, {"digest": digest(_normalized_text())}
    return materialize_and_clean_shuffle(groups_with_content), {
        "digest": digest(_normalized_text()),
        "content": _normalized_text(),
    }


def find_exact_duplicates(
    docs: DataFrame, digest: Digest = sha256, n_salts: int = N_SALTS
) -> DataFrame:
    """Return each row's ``doc_id``, canonical id (``keep_id``), ``group_size``, ``kept`` flag and ``digest``.

    Texts are compared after collapsing each whitespace run to one space, and null is treated as empty.
    The minimum id is canonical; a null id is used only if the group has no other. Exactly one row per group is
    flagged ``kept``, even if that row is duplicated. Other columns are ignored.
    """
    groups, join_key = _materialize_groups(docs, digest, n_salts)
    keyed_docs = docs.select(
        "doc_id", *(expr.alias(name) for name, expr in join_key.items())
    )
    members = materialize_and_clean_shuffle(
        keyed_docs.join(groups, list(join_key))
        .drop("content")
        .withColumn("row", F.monotonically_increasing_id())
    )
    candidates = members.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    canonical_rows = (
        candidates.groupBy("group")
        .agg(F.min("row").alias("row"), F.lit(True).alias("kept"))
        .drop("group")
    )
    flagged_docs = members.join(canonical_rows, "row", "left").fillna(False, "kept")
    return flagged_docs.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    docs: DataFrame, digest: Digest = sha256, n_salts: int = N_SALTS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as ``kept``, with all columns unchanged."""
    groups, join_key = _materialize_groups(docs, digest, n_salts)
    doc_key = F.struct(
        F.col("doc_id").alias("keep_id"),
        *(expr.alias(name) for name, expr in join_key.items())
    )
    return select_one_per_key(
        docs, doc_key, groups.select(F.struct("keep_id", *join_key))
    )
