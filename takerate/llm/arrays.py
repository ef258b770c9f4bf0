"""Vectorized NumPy and Arrow helpers for processing text batches without allocating a Python object per word."""

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

# Splitting needs ten times the input size in working memory, so text is split in batches of this size.
SPLIT_BATCH_BYTES = 2 << 20


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks. ``slots[bounds[i]:bounds[i + 1]]`` are text ``i``'s ``vocabulary`` indices."""

    vocabulary: pa.Array
    slots: np.ndarray
    bounds: np.ndarray

    def spell(self, replacements: pa.Array) -> pa.Array:
        """Rebuild each text as bytes, mapping every vocabulary entry to its value in ``replacements``."""
        data, offsets = raw_bytes(replacements.take(self.slots))
        return binary_array(data, offsets[self.bounds])

    def portions(self, n_chunks: int = 1 << 18) -> Iterator[tuple[slice, "Chunks"]]:
        """Yield ``(row slice, batch)`` for consecutive batches of whole texts, about ``n_chunks`` chunks each."""
        for start, end in pairwise(
            [*run_starts(self.bounds[:-1] // n_chunks), len(self.bounds) - 1]
        ):
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), Chunks(
                self.vocabulary, self.slots[bounds[0] : bounds[-1]], bounds - bounds[0]
            )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def raw_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``values`` split at ``offsets``, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_int_lists(int_lists: Iterable[list[int]], dtype: np.dtype) -> pa.Array:
    """Encode each list of integers below 2**32 as bytes, holding only one Python list at a time."""
    values, offsets = array("I"), array("q", [0])
    for int_list in int_lists:
        values.fromlist(int_list)
        offsets.append(len(values))
    return binary_array(np.array(values).astype(dtype), np.array(offsets))


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def portions(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, each exceeding ``batch_bytes`` by at most one text."""
    starts = run_starts(raw_bytes(texts)[1][:-1] // batch_bytes)
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def _split_batch(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> Chunks:
    data, offsets = raw_bytes(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, chunk_offsets).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Chunks(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)
    )


def merge_chunks(parts: Sequence[Chunks]) -> Chunks:
    """Concatenate the texts of all parts, remapping their indices to a shared vocabulary."""
    if len(parts) == 1:
        return parts[0]
    merged = (
        pa.chunked_array([part.vocabulary for part in parts])
        .dictionary_encode()
        .combine_chunks()
    )
    index_maps = np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(part.vocabulary) for part in parts])[1:-1],
    )
    indices = np.concatenate(
        [index_map[part.slots] for index_map, part in zip(index_maps, parts)]
    )
    return Chunks(
        merged.dictionary,
        indices,
        lengths_to_offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
    )


def split_texts(
    texts: pa.Array, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> Chunks:
    """Split texts into chunks, starting a new chunk at each UTF-8 byte flagged by ``boundary_fn``."""
    return merge_chunks(
        [
            _split_batch(batch, boundary_fn)
            for batch in [*portions(texts, SPLIT_BATCH_BYTES)] or [texts]
        ]
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.roll(is_whitespace, 1) & ~is_whitespace


def cut_words(texts: pa.Array) -> Chunks:
    """Split texts into words, keeping each word's trailing whitespace."""
    return split_texts(pc.ascii_ltrim_whitespace(texts), _word_starts)


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return hash_bytes(python_values(strings.cast(pa.large_binary())))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix(combined)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result
