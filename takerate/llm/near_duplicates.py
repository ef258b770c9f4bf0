"""Near-duplicate detection with ProbMinHash: weighted shingles, LSH, exact verification and connected components.

Finds all connections within each LSH bucket without enumerating its pairs:

1. Collapse documents with identical shingles into one node, so exact duplicates add no further work.
2. Verify each node against the leader (smallest id) of each of its buckets. This takes linear time and merges
   even a very large group of near duplicates into one cluster.
3. If a bucket's other members (followers) still span multiple clusters, use an exact prefix filter to find
   edges between those clusters. Documents that only share boilerplate are pruned before pairing, and members
   of a large cluster are never compared with each other.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takerate.llm.arrays import lengths_to_offsets, python_values
from takerate.llm.frames import (
    select_one_per_key,
    apply_batched_udf,
    row_key,
    materialize_and_clean_shuffle,
    whole_text,
)
from takerate.llm.probminhash import (
    band_keys,
    parity_sketch,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from takerate.operators.graph import component_labels, compose_labels, relabel_endpoints
from takerate.operators.hot_keys import tiled_join
from takerate.scratch import release

BATCH_BYTES = 1 << 18
BATCH_DOCUMENTS = 256
PARITY_WORDS = [f"parity_{i}" for i in range(32)]

# Broadcast up to this many 24-byte keys to look up their texts. Above this limit, all texts are shuffled once.
MAX_BROADCAST_KEYS = 1_000_000

PROFILE_SCHEMA = (
    "shares array<struct<shingle: bigint, share: double>>, "
    f"outline struct<weight: double, {', '.join(f'{word}: bigint' for word in PARITY_WORDS)}>"
)

# Prevents rounding errors from rejecting a similarity exactly at the threshold.
FLOAT_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Near-duplicate matching settings. With the defaults, LSH misses 1 in 17,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 6


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute a weighted-shingle digest and band keys per row. The ``row`` struct sorts by retention priority."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        documents = [
            weighted_shingles(text, likeness.shingle_words)
            for text in python_values(texts)
        ]
        digests = [
            xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes())
            for hashes, weights in documents
        ]
        bands = []
        for start in range(0, len(documents), BATCH_DOCUMENTS):
            chunk = documents[start : start + BATCH_DOCUMENTS]
            bands.extend(
                band_keys(
                    compute_signatures(
                        chunk, likeness.n_bands * likeness.band_registers
                    ),
                    likeness.n_bands,
                )
            )
        return pa.StructArray.from_arrays(
            [pa.array(digests), pa.array(bands)], ["digest", "bands"]
        )

    sketch = apply_batched_udf(
        sketch_batch, "digest binary, bands array<bigint>", whole_text(), BATCH_BYTES
    )
    row = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        row_key().alias("key"),
        F.monotonically_increasing_id().alias("number"),
    )
    return materialize_and_clean_shuffle(
        docs.select(row.alias("row"), sketch.alias("sketch")).select("row", "sketch.*")
    )


def _bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``buckets`` in which it is a follower and their distinct ``leaders``."""
    members = nodes.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    followers = members.join(
        materialize_and_clean_shuffle(buckets.filter("size > 1").drop("size")).hint(
            "merge"
        ),
        "bucket",
    ).filter("id != leader")
    agg_exprs = F.collect_list("bucket").alias("buckets"), F.collect_set(
        "leader"
    ).alias("leaders")
    return materialize_and_clean_shuffle(followers.groupBy("id").agg(*agg_exprs))


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, followers: DataFrame
) -> DataFrame:
    """Look up the ``text`` of each ``id`` that shares a bucket with another node."""
    candidate_ids = followers.select(
        F.explode(F.array_append("leaders", F.col("id"))).alias("id")
    ).distinct()
    candidate_keys = materialize_and_clean_shuffle(
        nodes.join(candidate_ids, "id").select("id", "row.key")
    )
    join_keys = (
        F.broadcast(candidate_keys)
        if candidate_keys.count() <= MAX_BROADCAST_KEYS
        else candidate_keys
    )
    keyed_texts = docs.select(row_key().alias("key"), whole_text().alias("text"))
    return materialize_and_clean_shuffle(
        keyed_texts.join(join_keys, "key").select("id", "text").dropDuplicates(["id"])
    )


def _verified(
    followers: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges from each ``id`` to its ``leaders`` where the exact similarity meets the threshold."""

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = python_values(left), python_values(right)
        shingles = {
            text: weighted_shingles(text, likeness.shingle_words)
            for text in {*left, *right}
        }
        return pa.array(
            [probability_jaccard(shingles[a], shingles[b]) for a, b in zip(left, right)]
        )

    # Join the leader's text last so that skewed partitions split by adaptive query execution stay split.
    pairs = followers.join(texts, "id").select(
        F.col("id").alias("src"), "text", F.explode("leaders").alias("dst")
    )
    text_pairs = pairs.join(texts.toDF("dst", "leader_text"), "dst")
    return text_pairs.filter(
        similarity("text", "leader_text") >= likeness.threshold - FLOAT_TOLERANCE
    ).select("src", "dst")


def _unresolved_followers(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``id`` and ``label`` of followers in buckets whose followers span multiple clusters."""
    members = followers.join(labels, "id").select(
        "id", "label", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_mixed")
    )
    return materialize_and_clean_shuffle(
        members.join(
            materialize_and_clean_shuffle(buckets.filter("is_mixed")), "bucket"
        )
        .select("id", "label")
        .distinct()
    )


def _build_profiles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each labelled text's normalised shingle weights and an ``outline`` sketch that bounds similarity."""

    def profile_batch(batch: pa.Array) -> pa.Array:
        documents = [
            weighted_shingles(text, likeness.shingle_words)
            for text in python_values(batch)
        ]
        sizes = [len(doc.hashes) for doc in documents]
        totals = [doc.weights.sum() for doc in documents]
        hashes, weights = map(np.concatenate, zip(*documents))
        shares = pa.record_batch(
            {
                "shingle": hashes.view(np.int64),
                "share": weights / np.repeat(totals, sizes),
            }
        )
        parities = np.column_stack(
            [parity_sketch(doc, len(PARITY_WORDS)) for doc in documents]
        )
        sketches = pa.StructArray.from_arrays(
            [totals, *parities], ["weight", *PARITY_WORDS]
        )
        share_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), shares.to_struct_array()
        )
        return pa.StructArray.from_arrays(
            [share_lists, sketches], ["shares", "outline"]
        )

    profile = apply_batched_udf(
        profile_batch, PROFILE_SCHEMA, F.col("text"), BATCH_BYTES
    ).alias("profile")
    return materialize_and_clean_shuffle(
        texts.select("id", "label", profile).select("id", "label", "profile.*")
    )


def _max_excess(likeness: SimilarityConfig) -> float:
    return 1 / (likeness.threshold - 2 * FLOAT_TOLERANCE) - 1


def _rare_shingles(profiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a text shares with a near duplicate in another cluster.

    This is the prefix filter. A text's ``excess`` is the ratio of its unshared weight to its shared weight, and
    the similarity of two texts is at most 1 / (1 + the sum of their excesses). If a shingle is the rarest shared
    one, all rarer shingles are unshared.
    """
    entries = profiles.select("id", "label", F.inline("shares"))
    doc_frequencies = entries.groupBy("shingle").agg(
        F.count("*").alias("n_texts"),
        (F.min("label") != F.max("label")).alias("is_mixed"),
    )
    frequency_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("n_texts"), "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    excess = (1 / F.sum("share").over(frequency_window) - 1).alias("excess")
    ranked = entries.join(
        materialize_and_clean_shuffle(doc_frequencies.filter("is_mixed")), "shingle"
    ).select("shingle", "id", "label", excess)
    return materialize_and_clean_shuffle(
        ranked.filter(F.col("excess") <= _max_excess(likeness))
    )


def _passes_similarity_bound(one: Column, other: Column, max_excess: float) -> Column:
    """Check whether two ``outline`` sketches are consistent with a combined excess of at most ``max_excess``.

    Shingle weights are at least 1, so d unshared shingles and total weights up to w give at least d / (w - d / 2).
    """
    hamming_distance = sum(
        F.bit_count(one[word].bitwiseXOR(other[word])) for word in PARITY_WORDS
    )
    return hamming_distance <= F.greatest(one.weight, other.weight) * max_excess / (
        1 + max_excess / 2
    )


def _cross_cluster_candidates(
    profiles: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return cross-cluster pairs that pass the exact bounds, as an ``id`` and a one-element ``leaders`` array."""
    max_excess = _max_excess(likeness)
    entries = _rare_shingles(profiles, likeness)
    cluster_stats = entries.groupBy("shingle", "label").agg(
        F.count("*").alias("size"), F.min("excess").alias("least")
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max_by("label", "size").alias("largest"),
        F.min("least").alias("least"),
        F.count("*").alias("n_classes"),
    )
    eligible = entries.join(
        materialize_and_clean_shuffle(shingle_stats.filter("n_classes > 1")), "shingle"
    ).filter(F.expr("excess + least") <= max_excess)
    entry = F.struct("id", "label", "excess", "outline")
    outside_largest = F.expr("label != largest AS is_outsider")
    with_sketches = eligible.join(profiles.select("id", "outline"), "id")
    candidates = materialize_and_clean_shuffle(
        with_sketches.select("shingle", entry.alias("one"), outside_largest)
    )
    minority_candidates = candidates.filter("is_outsider").select(
        "shingle", F.col("one").alias("other")
    )
    return (
        tiled_join(candidates, minority_candidates, "shingle")
        .filter(
            F.expr("one.label != other.label")
            & (F.expr("one.excess + other.excess") <= max_excess)
        )
        .filter(
            _passes_similarity_bound(
                F.col("one.outline"), F.col("other.outline"), max_excess
            )
        )
        .select(
            F.greatest("one.id", "other.id").alias("id"),
            F.array(F.least("one.id", "other.id")).alias("leaders"),
        )
        .distinct()
    )


def _cluster_documents(
    docs: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``digest``, and each digest's first ``row``, ``n_rows`` and cluster ``label``."""
    sketches = _compute_sketches(docs, likeness)
    deduplicated = sketches.groupBy("digest").agg(
        F.min("row").alias("row"),
        F.count("*").alias("n_rows"),
        F.first("bands").alias("bands"),
    )
    nodes = materialize_and_clean_shuffle(
        deduplicated.withColumn("id", F.col("row.number"))
    )
    followers = _bucket_followers(nodes)
    texts = _candidate_texts(docs, nodes, followers)
    components = component_labels(_verified(followers, texts, likeness))
    labels = materialize_and_clean_shuffle(
        compose_labels(texts.select("id", F.col("id").alias("label")), components)
    )
    unresolved = _unresolved_followers(followers, labels)
    if not unresolved.isEmpty():
        pairs = materialize_and_clean_shuffle(
            _cross_cluster_candidates(
                _build_profiles(texts.join(unresolved, "id"), likeness), likeness
            )
        )
        merged = component_labels(
            relabel_endpoints(_verified(pairs, texts, likeness), labels)
        )
        labels = materialize_and_clean_shuffle(compose_labels(labels, merged))
    release(followers, texts, unresolved)
    labelled = nodes.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    return sketches.select("row", "digest"), labelled.select(
        "digest", "row", "n_rows", "label"
    )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag per row.

    Two texts match if the probability Jaccard similarity of their count-weighted shingles meets the threshold.
    Each cluster is a connected component of matches, identified by its smallest id, which is the one kept.
    Exactly one row per cluster is kept, even if that row is duplicated, and a null id is kept only if the
    cluster has no other id. Texts shorter than a shingle match only if their words are equal, so null, empty
    and blank texts form one cluster. Other columns are ignored.
    """
    rows, nodes = _cluster_documents(docs, likeness)
    nodes = materialize_and_clean_shuffle(nodes)
    clusters = nodes.groupBy("label").agg(
        F.min("row").alias("first"), F.sum("n_rows").alias("class_size")
    )
    return rows.join(
        nodes.select("digest", "label").join(clusters, "label"), "digest"
    ).select(
        "row.key.doc_id",
        F.col("first.key.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    _, nodes = _cluster_documents(docs, likeness)
    canonical_keys = materialize_and_clean_shuffle(
        nodes.groupBy("label").agg(F.min("row").alias("first")).select("first.key")
    )
    return select_one_per_key(docs, row_key(), canonical_keys)
