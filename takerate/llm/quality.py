"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of features of its full text. The probability that one document is
preferred to another is the logistic function of their strength difference, so the weights are fitted with a
logistic loss on the feature differences of preference pairs. Pairs only define a relative ranking, so the
quality threshold is set separately, as a quantile of the strengths across the corpus.
"""

import math
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.llm.arrays import python_values, sigmoid
from takerate.llm.frames import (
    BATCH_BYTES,
    apply_batched_udf,
    unique_column_name,
    materialize_and_clean_shuffle,
    whole_text,
)
from takerate.llm.labels import sample_labels, join_texts, get_valid_labels

# Byte categories whose relative frequencies in a text are used as features.
BYTE_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "separators": b"|\t",
    "symbols": b"#$%&*^~",
    "brackets": b"()<>[]{}",
    "connectors": b"+-/=@\\_",
    "quotes": b"\"'`",
    "line_breaks": b"\n",
}
FEATURES = (
    *BYTE_KINDS,
    "stutter",
    "repeated_words",
    "repeated_lines",
    "word_length",
    "length",
)

_KIND_OF_BYTE = np.array(
    [[byte in kind for kind in BYTE_KINDS.values()] for byte in range(256)], float
)

# Bin width and clipping limit for strengths. Together they bound the size of the quantile histogram.
STRENGTH_STEP, STRENGTH_LIMIT = 1 / 64, 256


def text_features(text: bytes) -> np.ndarray:
    """Compute a text's ``FEATURES``. Byte frequencies are square-rooted to amplify small amounts of noise."""
    words, lines = text.split(), text.splitlines()
    n_words = max(len(words), 1)
    category_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND_OF_BYTE
    )
    repetition_rates = (
        sum(map(eq, words, words[1:])) / (n_words + 4),
        (len(words) - len(set(words))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    )
    log_lengths = math.log1p(len(text) / n_words), math.log1p(len(words))
    return np.concatenate(
        [np.sqrt(category_counts / max(len(text), 1)), repetition_rates, log_lengths]
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [text_features(text) for text in python_values(texts.cast(pa.large_binary()))]
    )


class Ranker(NamedTuple):
    """A Bradley-Terry model with one weight per feature in ``FEATURES``."""

    weights: np.ndarray

    def strength(self) -> Column:
        """Return the strength of each row's text. Strength differences are the log-odds of a preference."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (_feature_matrix(texts) * self.weights)
                .sum(axis=1)
                .clip(-STRENGTH_LIMIT, STRENGTH_LIMIT)
            )

        return apply_batched_udf(score_batch, "double", whole_text(), BATCH_BYTES)


def fit_weights(differences: np.ndarray, l2_penalty: float = 1e-4) -> np.ndarray:
    """Minimise the mean logistic loss of better-minus-worse feature differences using Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    for _ in range(50):
        error_prob = sigmoid(-differences @ weights)
        gradient = l2_penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / n_pairs + l2_penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def preferences_from_labels(
    labels: DataFrame, max_per_label: int = 4000, pairs_per_doc: int = 16
) -> DataFrame:
    """Build (``better``, ``worse``) id pairs from the output of ``get_valid_labels``.

    Samples at most ``max_per_label`` documents per class and pairs each majority-class document with up to
    ``pairs_per_doc`` minority-class documents.
    """
    sampled = (
        sample_labels(labels, max_per_label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .collect()
    )
    worse, better = (
        np.array([doc_id for doc_id, label in sampled if label == value], np.int64)
        for value in (0, 1)
    )
    n_minority, n_majority = sorted((len(worse), len(better)))
    offset, majority_idx = np.divmod(
        np.arange(n_majority * min(pairs_per_doc, n_minority)), max(n_majority, 1)
    )
    minority_idx = (majority_idx + offset) % max(n_minority, 1)
    better_idx, worse_idx = (
        (majority_idx, minority_idx)
        if len(better) == n_majority
        else (minority_idx, majority_idx)
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"better": better[better_idx], "worse": worse[worse_idx]})
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 64_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``better``, ``worse``) id pairs, sampled by hash.

    The sampled documents' features are collected to the driver, not their texts. Pairs with an unknown or null
    id are skipped. If no pairs remain, all documents get the same strength.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_matrix(texts)))

    sort_keys = F.xxhash64("better", "worse"), "better", "worse"
    pairs = materialize_and_clean_shuffle(
        preferences.select("better", "worse").orderBy(*sort_keys).limit(max_pairs)
    )
    texts = join_texts(
        docs,
        pairs.select(F.explode(F.array("better", "worse")).alias("doc_id")).distinct(),
    )
    features_by_id = dict(
        texts.select(
            "doc_id",
            apply_batched_udf(
                extract_features, "array<double>", whole_text(), BATCH_BYTES
            ),
        ).collect()
    )
    valid_pairs = sorted(
        pair
        for pair in pairs.collect()
        if pair.better in features_by_id and pair.worse in features_by_id
    )
    differences = np.array(
        [
            np.subtract(features_by_id[better], features_by_id[worse])
            for better, worse in valid_pairs
        ]
    )
    return Ranker(fit_weights(differences.reshape(-1, len(FEATURES))))


def fit_threshold(
    strengths: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> float:
    """Return the strength threshold that rejects ``reject_fraction`` of rows, or fewer to avoid splitting ties.

    If no fraction is given, choose the quantile with the fewest errors on ``labels`` (from ``get_valid_labels``),
    breaking ties by the widest gap between strengths. In that case, nothing is rejected unless both classes occur.
    """
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy(F.floor(F.col("strength") / STRENGTH_STEP))
        .agg(
            F.count("*"),
            F.count_if(F.col("label") == 1),
            F.count_if(F.col("label") == 0),
        )
        .collect()
    )
    if not histogram:
        return 0.0
    bins, *counts = np.array(sorted(histogram)).T
    n_below, positives_below, negatives_below = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    gap_starts = np.concatenate([[bins[0] - 1], bins + 1]) * STRENGTH_STEP
    gap_ends = np.concatenate([bins, [bins[-1] + 2]]) * STRENGTH_STEP
    cdf = n_below / n_below[-1]
    if reject_fraction is None:
        best_idx = np.lexsort(
            (gap_starts - gap_ends, positives_below - negatives_below)
        )[0]
        reject_fraction = (
            cdf[best_idx] if positives_below[-1] and negatives_below[-1] else 0
        )
    gap_idx = np.searchsorted(cdf, reject_fraction, "right") - 1
    return float(gap_starts[gap_idx] + gap_ends[gap_idx]) / 2


def _fit_and_score(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None
) -> tuple[Ranker, DataFrame, float]:
    labels = materialize_and_clean_shuffle(get_valid_labels(docs, labels))
    ranker = fit_ranker(docs, preferences_from_labels(labels))
    strengths = materialize_and_clean_shuffle(
        docs.select("doc_id", ranker.strength().alias("strength"))
    )
    return ranker, strengths, fit_threshold(strengths, labels, reject_fraction)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id``, ``strength`` and ``score``.

    The score ranges from 0 to 1 and equals ``pass_mark`` at the strength returned by ``fit_threshold``. It depends
    only on the text, so identical texts score the same, null is scored as empty text, and null or duplicate ids
    have no effect. Other columns are ignored.
    """
    _, strengths, threshold = _fit_and_score(docs, labels, reject_fraction)
    odds_against = (1 - pass_mark) / pass_mark * F.exp(threshold - F.col("strength"))
    return strengths.withColumn("score", 1 / (1 + odds_against))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all columns. Texts are re-read to avoid shuffling them."""
    ranker, _, threshold = _fit_and_score(docs, labels, reject_fraction)
    strength_col = unique_column_name(docs, "strength")
    return (
        docs.withColumn(strength_col, ranker.strength())
        .filter(F.col(strength_col) >= threshold)
        .drop(strength_col)
    )
