"""Exact similarity joins that avoid an all-pairs comparison.

Each value emits a few signatures, chosen so that similar values always share one while dissimilar
values rarely do. Only values that share a signature are compared. Large sets of frequent tokens are the
exception: their signatures are not selective, so their overlaps are counted in tiles of bounded size.
"""

from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.parsing import with_pushdown_barrier
from takerate.operators.hot_keys import tiled_join
from takerate.scratch import materialize, materialize_with_metrics
from takerate.session import get_shuffle_partitions

# Sets up to this size use token pairs as signatures. Larger sets would generate too many pairs.
MAX_PAIR_SIGNATURE_SET_SIZE = 32

# A large set is hot ("crowded") if its candidate pair count exceeds this fraction of the number of large sets.
PAIRS_PER_LARGE_SET = 1 / 16

# Hot sets are hash-partitioned into groups of about this many tokens. Each pair of groups forms a tile.
GROUP_TOKENS = 1_000_000

SKETCH_COLUMNS = ("sketch_0", "sketch_1")

TEXT_SEGMENTS = 6

# Possible offsets of the substring between two edits, indexed by the length difference of the texts.
TEXT_SHIFTS = [[-1, 0, 1], [0, 1], [1]]

# A signature is hot ("crowded") if it would generate more than this many candidate pairs per text that has it.
PAIRS_PER_TEXT = 16


def _sketch_word(word_index: int) -> Column:
    """Compute 64 bits of a set's sketch. Each token flips one bit, so Hamming distance <= symmetric difference size."""

    def flip_bit(bits: Column, token_hash: Column) -> Column:
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(token_hash, F.lit(64))
        )
        return F.when(
            F.pmod(F.shiftright(token_hash, 6), F.lit(len(SKETCH_COLUMNS)))
            == word_index,
            bits.bitwiseXOR(mask),
        ).otherwise(bits)

    # A token that is unique to one set may flip any bit.
    unshared_hashes = F.transform(
        F.array_repeat("id", F.col("size") - F.size("shared")),
        lambda set_id, i: F.hash(set_id, i),
    )
    token_hashes = F.concat(
        F.transform("shared", lambda token: F.hash(token)), unshared_hashes
    )
    return F.aggregate(token_hashes, F.lit(0).cast("bigint"), flip_bit)


def _shared_tokens_by_rarity(sets: DataFrame) -> DataFrame:
    tokens = sets.select(
        "id", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    token_counts = materialize(
        tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    sorted_sets = (
        tokens.join(token_counts, "token")
        .groupBy("id", "size")
        .agg(rarest_first.alias("shared"))
    )
    return materialize(
        sorted_sets.withColumns(
            {name: _sketch_word(i) for i, name in enumerate(SKETCH_COLUMNS)}
        )
    )


def _set_signatures(
    sets: DataFrame, min_overlap: Column, use_pairs: Column, use_singles: Column
) -> DataFrame:
    def get_prefix(n_common: int) -> Column:
        return F.slice(
            "shared",
            1,
            F.greatest(F.size("shared") - min_overlap + n_common, F.lit(0)).cast("int"),
        )

    base_columns = sets.drop("shared").columns
    singles = sets.filter(use_singles).select(
        *base_columns, F.explode(get_prefix(1)).alias("token")
    )
    pairs = (
        sets.filter(use_pairs)
        .select(*base_columns, get_prefix(2).alias("prefix"))
        .select("*", F.posexplode("prefix").alias("index", "token"))
        .select(
            *base_columns,
            "token",
            F.explode(F.slice("prefix", 1, F.col("index"))).alias("rarer_token"),
        )
    )
    signature_tokens = singles.unionByName(pairs, allowMissingColumns=True)
    return signature_tokens.select(
        *base_columns, F.xxhash64("token", "rarer_token").alias("signature")
    )


def _flag_crowded_sets(large_sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Add a ``crowded`` flag marking the large sets that would generate too many candidate pairs."""
    signatures = _set_signatures(large_sets, min_overlap, F.lit(False), F.lit(True))
    is_hot = F.sum(F.col("count") - 1) > PAIRS_PER_LARGE_SET * large_sets.count()
    with_counts = signatures.join(signatures.groupBy("signature").count(), "signature")
    hot_flags = with_counts.groupBy("id").agg(is_hot.alias("crowded"))
    return large_sets.join(hot_flags, "id", "left").fillna(False, "crowded")


def _tiled_similarity_join(
    sets: DataFrame, n_tokens: int, threshold: Fraction
) -> DataFrame:
    """Find similar pairs among sets with ``n_tokens`` tokens in total, shuffling each set per tile, not per pair."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["group"], group)).combine_chunks()
            for group in key
        )
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(left) and len(right):
            tokens = (
                pc.list_flatten(right["shared"]).combine_chunks().dictionary_encode()
            )
            right_codes = tokens.indices.to_numpy()
            right_rows = pc.list_parent_indices(right["shared"]).to_numpy()
            postings = np.split(
                right_rows[right_codes.argsort()], np.bincount(right_codes).cumsum()
            )
            left_sizes, right_sizes = (
                side["size"].to_numpy().astype(np.int64) for side in (left, right)
            )
            left_codes = (
                pc.index_in(
                    pc.list_flatten(left["shared"]), value_set=tokens.dictionary
                )
                .fill_null(-1)
                .to_numpy()
            )
            for row, row_codes in enumerate(
                np.split(
                    left_codes,
                    pc.list_value_length(left["shared"]).to_numpy().cumsum()[:-1],
                )
            ):
                # Tokens missing from the right side have code -1, which selects the empty last posting list.
                n_common = np.bincount(
                    np.concatenate([postings[code] for code in row_codes.tolist()]),
                    minlength=len(right),
                )
                union_size = left_sizes[row] + right_sizes - n_common
                matches = np.flatnonzero(
                    n_common * threshold.denominator > union_size * threshold.numerator
                )
                matches = matches[matches > row] if key[0] == key[1] else matches
                results.append(
                    (
                        np.full(len(matches), row),
                        matches,
                        (union_size[matches] - n_common[matches]) / union_size[matches],
                    )
                )
        a, b, distances = map(np.concatenate, zip(*results))
        return pa.table(
            {"a": left["id"].take(a), "b": right["id"].take(b), "distance": distances}
        )

    n_groups = n_tokens // GROUP_TOKENS + 1
    id_type = dict(sets.dtypes)["id"]
    return (
        sets.select(
            "id", "size", "shared", F.pmod(F.hash("id"), F.lit(n_groups)).alias("group")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
        .withColumns(
            {"left": F.least("group", "other"), "right": F.greatest("group", "other")}
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(compare_tile, f"a {id_type}, b {id_type}, distance double")
    )


def _similar_distinct_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    # Prefix filtering (Chaudhuri et al. 2006; Wang et al. 2012 for pairs): under a global token ordering,
    # two sets that overlap in n tokens have their first k common tokens before their last n - k tokens.
    def min_count_above(fraction: Fraction, size: Column) -> Column:
        return (
            F.floor(size.cast("bigint") * fraction.numerator / fraction.denominator) + 1
        )

    size = F.col("size")
    sorted_sets = _shared_tokens_by_rarity(sets)
    overlap_as_smaller = min_count_above(2 * threshold / (1 + threshold), size)
    overlap_as_larger = min_count_above(threshold, size)
    use_pairs = (size <= MAX_PAIR_SIGNATURE_SET_SIZE) & (overlap_as_smaller > 1)
    is_large = size > MAX_PAIR_SIGNATURE_SET_SIZE
    large_sets, metrics = materialize_with_metrics(
        _flag_crowded_sets(sorted_sets.filter(is_large), overlap_as_larger),
        n_tokens=F.sum(F.when(F.col("crowded"), F.size("shared"))),
    )
    hot_sets = large_sets.filter("crowded").select(*sorted_sets.columns)
    regular_sets = sorted_sets.filter(~is_large).union(
        large_sets.filter("NOT crowded").select(*sorted_sets.columns)
    )
    smaller = _set_signatures(regular_sets, overlap_as_smaller, use_pairs, ~use_pairs)
    larger = _set_signatures(
        sorted_sets,
        overlap_as_larger,
        overlap_as_larger <= MAX_PAIR_SIGNATURE_SET_SIZE,
        is_large | (overlap_as_larger == 1),
    )
    if metrics["n_tokens"]:
        # Bitwise-inverted signatures act as separate join keys, matching hot sets only to larger sets that aren't hot.
        inverted = {"signature": F.bitwise_not("signature")}
        smaller = smaller.union(
            _set_signatures(
                hot_sets, overlap_as_smaller, F.lit(False), is_large
            ).withColumns(inverted)
        )
        larger = larger.union(
            _set_signatures(
                regular_sets, overlap_as_larger, F.lit(False), is_large
            ).withColumns(inverted)
        )
    smaller, larger = (
        signatures.toDF(
            side, *(f"{name}_{side}" for name in ("size", *SKETCH_COLUMNS)), "signature"
        )
        for signatures, side in ((smaller, "a"), (larger, "b"))
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b")))
        for name in SKETCH_COLUMNS
    )
    total_size = size_a.cast("bigint") + size_b
    candidates = (
        tiled_join(smaller, larger, "signature")
        .filter(
            (total_size - hamming_distance) * threshold.denominator
            > (total_size + hamming_distance) * threshold.numerator
        )
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(size_a >= min_count_above(threshold, size_b))
        .select("a", "b")
        .distinct()
    )
    union_size = size_a + size_b - F.col("n_common")
    similar_pairs = (
        candidates.join(
            sorted_sets.drop(*SKETCH_COLUMNS).toDF("a", "size_a", "shared_a"), "a"
        )
        .join(sorted_sets.drop(*SKETCH_COLUMNS).toDF("b", "size_b", "shared_b"), "b")
        .select(
            "a",
            "b",
            size_a,
            size_b,
            with_pushdown_barrier(
                n_common=F.size(F.array_intersect("shared_a", "shared_b"))
            ),
        )
        .filter(F.col("n_common") >= min_count_above(threshold, union_size))
        .select(
            "a", "b", ((union_size - F.col("n_common")) / union_size).alias("distance")
        )
    )
    return (
        similar_pairs.union(
            _tiled_similarity_join(hot_sets, metrics["n_tokens"], threshold)
        )
        if metrics["n_tokens"]
        else similar_pairs
    )


def similar_sets(sets: DataFrame, max_distance: float) -> DataFrame:
    """Return all pairs ``id_a < id_b`` whose ``tokens`` have a Jaccard ``distance`` below ``max_distance``.

    Identical sets are deduplicated before the search and expanded back to their ids in the result.
    """
    if not 0 < max_distance < 1:
        raise ValueError("the distance must lie strictly between 0 and 1")
    canonical = sets.filter(F.size("tokens") > 0).select(
        "id", F.sort_array(F.array_distinct("tokens")).alias("tokens")
    )
    canonical = materialize(canonical.hint("rebalance"))
    distinct_sets = materialize(
        canonical.groupBy("tokens").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    representatives = distinct_sets.select("tokens", F.col("id").alias("first"))
    members = materialize(
        canonical.join(representatives, "tokens").select("id", "first")
    )

    similar_pairs = _similar_distinct_sets(
        distinct_sets, 1 - Fraction(max_distance).limit_denominator(10_000)
    )
    edges = materialize(
        similar_pairs.union(
            distinct_sets.filter(F.col("copies") > 1).select("id", "id", F.lit(0.0))
        )
    )
    left_expanded = materialize(tiled_join(edges, members.toDF("member_a", "a"), "a"))
    pair_columns = ("member_a", "member_b")
    return (
        tiled_join(left_expanded, members.toDF("member_b", "b"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("member_a") < F.col("member_b")))
        .select(
            F.least(*pair_columns).alias("id_a"),
            F.greatest(*pair_columns).alias("id_b"),
            "distance",
        )
    )


def _extend_signatures(entries: DataFrame) -> DataFrame:
    """Extend each ``signature`` with four of the six segments of ``rest``; the other two become the new ``rest``."""
    alignments = F.when(F.col("is_shorter"), F.lit([0])).otherwise(
        F.get(F.lit(TEXT_SHIFTS), "growth")
    )
    first_omitted = F.col("left_out")[0]
    second_omitted = F.col("left_out")[1]
    shift = F.col("shift")
    length_diff = F.when(F.col("is_shorter"), 0).otherwise(F.col("growth"))
    shorter_length = F.length("rest") - length_diff

    def boundary(segment: Column, offset: Column | int) -> Column:
        return F.floor(segment * shorter_length / TEXT_SEGMENTS).cast("int") + offset

    boundaries = (
        F.lit(0),
        boundary(first_omitted, 0),
        boundary(first_omitted + 1, shift),
        boundary(second_omitted, shift),
        boundary(second_omitted + 1, length_diff),
    )
    parts = [
        F.col("rest").substr(start + 1, end - start)
        for start, end in pairwise((*boundaries, F.length("rest")))
    ]
    signature = F.xxhash64(
        "signature", shorter_length, first_omitted, second_omitted, *parts[::2]
    )
    return (
        entries.filter(shorter_length >= 0)
        .withColumn("shift", F.explode(alignments))
        .withColumn(
            "left_out",
            F.explode(
                F.lit([list(pair) for pair in combinations(range(TEXT_SEGMENTS), 2)])
            ),
        )
        .select(
            "text",
            "is_shorter",
            "growth",
            signature.alias("signature"),
            F.concat(*parts[1::2]).alias("rest"),
        )
    )


def text_candidates(texts: DataFrame) -> DataFrame:
    """Return ``shorter``/``longer`` candidate pairs, with duplicates, covering every pair within edit distance 2.

    The shorter text is split into six segments. Two edits affect at most two of them, so the other four
    appear in the longer text at a small offset (after Li et al. 2011). Each text has 105 signatures,
    regardless of length. Texts that share a long substring turn some of these into hot keys. Texts with
    such a signature can differ only in its two omitted segments, so the same scheme is applied to those
    segments until no signature is hot.
    """
    roles = [
        (True, 0),
        *((False, length_diff) for length_diff in range(len(TEXT_SHIFTS))),
    ]
    role_array = F.array(
        *(
            F.struct(
                F.lit(is_shorter).alias("is_shorter"),
                F.lit(length_diff).alias("growth"),
            )
            for is_shorter, length_diff in roles
        )
    )
    entries = texts.select(
        "text",
        F.inline(role_array),
        F.lit(0).alias("signature"),
        F.col("text").alias("rest"),
    )
    n_shorter = F.count_if("is_shorter")
    n_longer = F.count_if(~F.col("is_shorter"))
    # Stop splitting at two characters: such remainders are barely more than two edits apart anyway.
    can_split = F.bool_or(F.col("is_shorter") & (F.length("rest") > 2))
    is_hot = can_split & (n_shorter / F.count("*") * n_longer > PAIRS_PER_TEXT)
    regular_signature_dfs = []
    while True:
        signatures = _extend_signatures(entries)
        hot_signatures = materialize(
            signatures.groupBy("signature")
            .agg(is_hot.alias("crowded"))
            .filter("crowded")
        )
        regular_signature_dfs.append(
            signatures.join(hot_signatures, "signature", "left_anti")
        )
        if hot_signatures.isEmpty():
            break
        entries = materialize(
            signatures.join(hot_signatures, "signature", "left_semi").distinct()
        )
    signatures = reduce(DataFrame.union, regular_signature_dfs)
    shorter = signatures.filter("is_shorter").select(
        F.col("text").alias("shorter"), "signature"
    )
    longer = signatures.filter(~F.col("is_shorter")).select(
        F.col("text").alias("longer"), "signature"
    )
    return (
        tiled_join(shorter, longer, "signature")
        .filter(F.col("shorter") != F.col("longer"))
        .drop("signature")
    )


def similar_texts(texts: DataFrame) -> DataFrame:
    """Return all pairs ``text_a < text_b`` of distinct ``text`` values with an edit ``distance`` of 1 or 2."""
    pair_columns = ("shorter", "longer")
    return (
        text_candidates(texts)
        .select(
            "*",
            with_pushdown_barrier(distance=F.levenshtein(*pair_columns, threshold=2)),
        )
        .filter(F.col("distance") > 0)
        .select(
            F.least(*pair_columns).alias("text_a"),
            F.greatest(*pair_columns).alias("text_b"),
            "distance",
        )
        .distinct()
    )
