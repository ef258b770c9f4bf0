"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl 2020)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from takerate.llm.arrays import GOLDEN_GAMMA, hash_bytes, mix, window_hashes


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, n_words: int) -> Shingles:
    """Return the weighted ``n_words``-word shingles of a text. A shorter or empty text yields a single shingle.

    As in BM25, weights start at 1 and saturate towards 2 with term frequency, so a frequently repeated line
    cannot outweigh the rest of the text.
    """
    word_hashes = hash_bytes(text.encode().split())
    hashes, counts = np.unique(
        window_hashes(word_hashes, min(n_words, len(word_hashes))), return_counts=True
    )
    return Shingles(hashes, 2 * counts / (counts + 1))


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    With shingles sorted by x / y, the maximum is the first term for j >= i and the second for j < i. If no
    shingle is repeated, this equals the standard Jaccard similarity.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    x_suffix_sums = left.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sums = right.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def parity_sketch(shingles: Shingles, n_words: int) -> np.ndarray:
    """Build a sketch of ``n_words`` 64-bit words in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of unshared shingles.
    """
    counts = np.bincount(
        (shingles.hashes % (64 * n_words)).astype(np.intp), minlength=64 * n_words
    )
    return np.packbits(counts % 2).view(np.int64)


def compute_signatures(documents: Sequence[Shingles], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature per document. Each register holds the hash of its first-arriving shingle.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate; each arrival goes to a
    random register. The probability that two documents agree on a register is their probability Jaccard
    similarity. Sampling stops for a shingle once its time exceeds the maximum register time, usually after
    one arrival.
    """
    hashes, weights = (np.concatenate(parts) for parts in zip(*documents))
    doc_indices = np.repeat(
        np.arange(len(documents)), [len(document.hashes) for document in documents]
    )
    min_times = np.full(len(documents) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_arrivals, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short documents need many arrivals per shingle, so draw increasingly large batches for active shingles.
        draws = np.arange(n_drawn + 1, n_drawn + n_drawn // 2 + 2, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix(hashes + draws * GOLDEN_GAMMA)
        arrivals = last_arrivals - np.cumsum(
            np.log(((random_bits >> 24) + 0.5) * 2.0**-40), axis=0
        )
        registers = doc_indices * n_registers + (
            ((random_bits & 0xFFFFFF) * n_registers) >> 24
        ).astype(np.int64)
        times = arrivals / weights
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = hashes[min_indices % len(hashes)]
        active = times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[doc_indices]
        hashes = hashes[active]
        weights = weights[active]
        doc_indices = doc_indices[active]
        last_arrivals = arrivals[-1][active]
        n_drawn += len(draws)
    return signatures.reshape(-1, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit key per signature and LSH band, hashed from the band's index and registers."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for register in range(bands.shape[2]):
        keys = mix(keys * GOLDEN_GAMMA + bands[:, :, register])
    return keys.view(np.int64)
