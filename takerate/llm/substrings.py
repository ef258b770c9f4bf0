"""Substring deduplication: remove passages that occur in an earlier document, by level-wise window doubling.

A window can only be a duplicate if both its halves are. The first level checks all short windows. Each later
level doubles the length and checks only windows whose halves were found in multiple documents, until
no candidates remain or the target length is reached; longer duplicates cover no additional words.

Each level is one exchange. Every block of documents shuffles the hashes of its distinct candidates into hash
buckets, which return those received more than once. This limits skew: even a passage in a third of the corpus
is emitted at most twice per block. Responses are materialised, so a lost executor costs at most one level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from takerate.llm.arrays import (
    Chunks,
    binary_array,
    cut_words,
    hash_strings,
    mix,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
    window_hashes,
)
from takerate.llm.blocks import (
    block_responses,
    block_chunks,
    block_doc_ids,
    block_vocabulary,
    bucket_count,
    group_by_target,
    map_blocks,
    store_blocks,
    total,
    with_responses,
)
from takerate.llm.frames import materialize_and_clean_shuffle
from takerate.scratch import release

BLOCK_BYTES = 14 << 20
BUCKET_WINDOWS = 1 << 20

# A hash collision at a pruning level only adds a false-positive candidate, so a 32-bit key is enough there.
PRUNING_CANDIDATE_DTYPE = np.dtype([("key", "<u4")])
FINAL_CANDIDATE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8")])

CANDIDATE_SCHEMA = "bucket bigint, block bigint, offers binary"
RESPONSE_SCHEMA = "block bigint, answer binary, n_repeats bigint"
RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint"


class _Level(NamedTuple):
    length: int
    offer: np.dtype


class _BlockWords:
    """The words of a block, with each word's hash and document id."""

    def __init__(self, block: pa.Table) -> None:
        self.chunks = block_chunks(block, block_vocabulary(block))
        self.hashes = hash_strings(pc.ascii_rtrim_whitespace(self.chunks.vocabulary))[
            self.chunks.slots
        ]
        self.doc_ids = self._per_word(
            block_doc_ids(block).fill_null(np.iinfo(np.int64).max).to_numpy()
        )

    def _per_word(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, np.diff(self.chunks.bounds))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all windows of ``length`` words that fit within their document."""
        return np.flatnonzero(
            np.arange(len(self.hashes)) + length
            <= self._per_word(self.chunks.bounds[1:])
        )

    def find(self, level: _Level, responses: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the windows listed in ``responses``, and the matching entry for each."""
        duplicates = raw_bytes(responses)[0].view(level.offer)
        starts = self.window_starts(level.length)
        keys = window_hashes(self.hashes, level.length)[starts].astype(
            level.offer["key"]
        )
        match_indices = (
            pc.index_in(keys, pa.array(duplicates["key"])).fill_null(-1).to_numpy()
        )
        return starts[match_indices >= 0], duplicates[match_indices[match_indices >= 0]]

    def extend(
        self, duplicate_starts: np.ndarray, prev_length: int, length: int
    ) -> np.ndarray:
        """Return the starts of ``length``-word windows whose ``prev_length``-word prefix and suffix are duplicates."""
        is_duplicate = np.zeros(len(self.hashes), bool)
        is_duplicate[duplicate_starts] = True
        starts = self.window_starts(length)
        return starts[
            is_duplicate[starts] & is_duplicate[starts + length - prev_length]
        ]


def _levels(first_length: int, window: int) -> Iterator[_Level]:
    length = first_length
    while length < window:
        yield _Level(length, PRUNING_CANDIDATE_DTYPE)
        length *= 2
    yield _Level(window, FINAL_CANDIDATE_DTYPE)


def _emit_candidates(
    block: pa.Table,
    words: _BlockWords,
    starts: np.ndarray,
    level: _Level,
    n_buckets: int,
) -> pa.Table:
    """Emit each distinct window for its lowest document id in the block, and again for its highest if different."""
    keys = window_hashes(words.hashes, level.length)
    starts = starts[np.argsort(keys[starts])]
    runs = run_starts(keys[starts])
    doc_ids = words.doc_ids[starts]
    min_ids = np.minimum.reduceat(doc_ids, runs)
    max_ids = np.maximum.reduceat(doc_ids, runs)
    starts = starts[np.concatenate([runs, runs[min_ids < max_ids]])]
    candidates = np.empty(len(starts), level.offer)
    candidates["key"] = keys[starts]
    if level.offer == FINAL_CANDIDATE_DTYPE:
        candidates["doc_id"] = np.concatenate([min_ids, max_ids[min_ids < max_ids]])
    order, buckets, offsets = group_by_target(
        window_hashes(mix(words.hashes), level.length)[starts] % n_buckets
    )
    payloads = binary_array(candidates[order], offsets).cast(pa.binary())
    return pa.table(
        {
            "bucket": buckets,
            "block": pa.repeat(block["block"][0], len(buckets)),
            "offers": payloads,
        }
    )


def _initial_candidates(blocks: DataFrame, level: _Level, n_buckets: int) -> DataFrame:
    def emit_all_windows(block: pa.Table) -> Iterator[pa.Table]:
        words = _BlockWords(block)
        yield _emit_candidates(
            block, words, words.window_starts(level.length), level, n_buckets
        )

    return map_blocks(blocks, emit_all_windows, CANDIDATE_SCHEMA)


def _doubled_offers(
    blocks: DataFrame,
    responses: DataFrame,
    prev_level: _Level,
    level: _Level,
    n_buckets: int,
) -> DataFrame:
    def emit_extended_windows(block: pa.Table) -> Iterator[pa.Table]:
        words = _BlockWords(block)
        starts = words.extend(
            words.find(prev_level, block_responses(block))[0],
            prev_level.length,
            level.length,
        )
        yield _emit_candidates(block, words, starts, level, n_buckets)

    return map_blocks(
        with_responses(blocks, responses), emit_extended_windows, CANDIDATE_SCHEMA
    )


def _find_repeats(offers: DataFrame, level: _Level) -> DataFrame:
    """Return the candidates that also occur in another document.

    The final level returns only those that occur in an earlier document, tagged with the earliest document's id.
    """

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        data, offsets = raw_bytes(bucket["offers"])
        entries = data.view(level.offer).copy()
        _, key_indices, counts = np.unique(
            entries["key"], return_inverse=True, return_counts=True
        )
        if level.offer == FINAL_CANDIDATE_DTYPE:
            min_ids = np.full(len(counts), np.iinfo(np.int64).max)
            np.minimum.at(min_ids, key_indices, entries["doc_id"])
            is_duplicate = entries["doc_id"] > min_ids[key_indices]
            entries["doc_id"] = min_ids[key_indices]
        else:
            is_duplicate = counts[key_indices] > 1
        bounds = lengths_to_offsets(is_duplicate)[offsets // level.offer.itemsize]
        payloads = binary_array(entries[is_duplicate], bounds).cast(pa.binary())
        responses = pa.table(
            {"block": bucket["block"], "answer": payloads, "n_repeats": np.diff(bounds)}
        )
        return responses.filter(np.diff(bounds) > 0)

    return offers.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, RESPONSE_SCHEMA
    )


def _remove_repeats(
    blocks: DataFrame, responses: DataFrame, level: _Level
) -> DataFrame:
    def deduplicate_block(block: pa.Table) -> Iterator[pa.Table]:
        words = _BlockWords(block)
        vocabulary, vocab_indices, bounds = words.chunks
        starts, matches = words.find(level, block_responses(block))
        starts = starts[matches["doc_id"] < words.doc_ids[starts]]
        coverage_deltas = np.zeros(len(vocab_indices) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + level.length] -= 1
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        retained_chunks = Chunks(
            vocabulary, vocab_indices[keep_mask], lengths_to_offsets(keep_mask)[bounds]
        )
        yield pa.table(
            {
                "doc_id": block_doc_ids(block),
                "text": retained_chunks.spell(vocabulary).cast(pa.string()),
                "n_words": np.diff(bounds),
                "n_removed": np.diff(bounds - retained_chunks.bounds),
            }
        )

    return map_blocks(
        with_responses(blocks, responses), deduplicate_block, RESULT_SCHEMA
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, first_length: int = 4
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed``. Other columns
    are ignored. Retained words keep their trailing whitespace; whitespace before the first word is dropped.

    Windows are matched against the original input. Duplicates within a document or between rows with the same id
    are kept. Null ids sort last. Texts shorter than a window keep all their words, and null text becomes empty.
    Windows are compared by a 64-bit hash within a bounded-size bucket chosen by a second hash, so the
    false-positive probability per window is below 1e-12 at any corpus size.
    """
    if window < 1 or first_length < 1:
        raise ValueError("a window has at least one word")
    blocks = store_blocks(docs, cut_words, BLOCK_BYTES)
    level, *remaining_levels = _levels(first_length, window)
    n_buckets = bucket_count(
        docs.sparkSession, total(blocks, "n_chunks"), BUCKET_WINDOWS
    )
    responses = materialize_and_clean_shuffle(
        _find_repeats(_initial_candidates(blocks, level, n_buckets), level)
    )
    for next_level in remaining_levels:
        if not total(responses, "n_repeats"):
            break
        next_responses = materialize_and_clean_shuffle(
            _find_repeats(
                _doubled_offers(blocks, responses, level, next_level, n_buckets),
                next_level,
            )
        )
        release(responses)
        level, responses = next_level, next_responses
    return _remove_repeats(blocks, responses, _Level(window, FINAL_CANDIDATE_DTYPE))
