"""Compressed document blocks for operators that shuffle word-level data.

One row per word would make each shuffle many times larger than the corpus. Each block dictionary-encodes a few
megabytes of text as distinct chunks plus one index per occurrence, so a frequent word is shuffled once per block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.arrays import (
    Chunks,
    binary_array,
    merge_chunks,
    lengths_to_offsets,
    raw_bytes,
    run_starts,
)
from takerate.llm.frames import whole_text
from takerate.scratch import materialize_bucketed
from takerate.session import get_shuffle_partitions

BLOCK_SCHEMA = "doc_ids array<bigint>, bounds array<bigint>, slots binary, vocabulary binary, n_chunks bigint, n_distinct bigint"

# Sentinel codes in a block's first stream: the chunk occurs only once, or its index is in the second stream.
SINGLE, ESCAPE = 254, 255


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers, one byte plane at a time."""
    widths = [(int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays]
    stream = zstandard.ZstdCompressor(level=3).compressobj(
        8 + sum(16 + w * len(a) for w, a in zip(widths, arrays))
    )
    parts = [
        stream.compress(
            np.array([len(arrays), *widths, *map(len, arrays)], "<u8").tobytes()
        )
    ]
    for array, width in zip(arrays, widths):
        for byte_index in range(width):
            parts.append(
                stream.compress((array >> 8 * byte_index).astype(np.uint8).tobytes())
            )
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack_arrays``, using the narrowest unsigned dtype for each array."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    cursor = 8 + 16 * int(data[0])
    arrays = []
    for width, length in data[8:cursor].view("<u8").reshape(2, -1).T.tolist():
        array = np.zeros(length, np.min_scalar_type(256**width - 1))
        for byte_index in range(width):
            array |= (
                data[cursor : cursor + length].astype(array.dtype) << 8 * byte_index
            )
            cursor += length
        arrays.append(array)
    return arrays


def pack_strings(values: pa.Array, *int_arrays: np.ndarray) -> bytes:
    """Compress string or binary values together with integer arrays."""
    data, offsets = raw_bytes(values)
    return pack_arrays(data, np.diff(offsets), *int_arrays)


def unpack_strings(packed: bytes) -> tuple:
    """Decompress the output of ``pack_strings`` into a binary array followed by the integer arrays."""
    data, lengths, *int_arrays = unpack_arrays(packed)
    return binary_array(data, lengths_to_offsets(lengths)), *int_arrays


def _build_block(doc_ids: pa.Array, chunks: Chunks) -> pa.RecordBatch:
    counts = np.bincount(chunks.slots, minlength=len(chunks.vocabulary))
    frequency_order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(frequency_order).astype(np.uint32)
    # Chunks that occur once sort last, in text order, so their indices do not need to be stored.
    codes = np.where(
        counts == 1, SINGLE, np.where(ranks < SINGLE, ranks, ESCAPE)
    ).astype(np.uint8)[chunks.slots]
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "bounds": pa.array([chunks.bounds]),
            "slots": [pack_arrays(codes, ranks[chunks.slots[codes == ESCAPE]])],
            "vocabulary": [pack_strings(chunks.vocabulary.take(frequency_order))],
            "n_chunks": [len(chunks.slots)],
            "n_distinct": [len(counts)],
        }
    )


def block_doc_ids(block: pa.Table) -> pa.Array:
    """Return a block's document ids."""
    return block["doc_ids"][0].values


def block_vocabulary(block: pa.Table) -> pa.Array:
    """Return a block's distinct chunks, indexed by slot."""
    return unpack_strings(block["vocabulary"][0].as_py())[0].view(pa.large_string())


def block_chunks(block: pa.Table, vocabulary: pa.Array) -> Chunks:
    """Decode a block's documents as indices into ``vocabulary``, which must have one entry per distinct chunk."""
    codes, escaped_slots = unpack_arrays(block["slots"][0].as_py())
    slots = codes.astype(np.int32)
    slots[codes == ESCAPE] = escaped_slots
    singleton_positions = np.flatnonzero(codes == SINGLE)
    slots[singleton_positions] = np.arange(
        len(vocabulary) - len(singleton_positions), len(vocabulary)
    )
    return Chunks(vocabulary, slots, block["bounds"][0].values.to_numpy())


def store_blocks(
    docs: DataFrame, split_func: Callable[[pa.Array], Chunks], block_bytes: int
) -> DataFrame:
    """Split texts into chunks and materialize them as numbered blocks of about ``block_bytes`` of text.

    Block membership depends on input order and batching, so materializing keeps it stable for downstream stages
    and their retries. The output is bucketed by block id, so joins shuffle only the responses, never the blocks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, parts, n_bytes = [], [], 0
        for batch in chain(batches, [None]):
            if parts and (batch is None or n_bytes + batch.nbytes // 2 > block_bytes):
                yield _build_block(pa.array(doc_ids, pa.int64()), merge_chunks(parts))
                doc_ids, parts, n_bytes = [], [], 0
                pa.default_memory_pool().release_unused()
            if batch is not None:
                doc_ids += batch["doc_id"].to_pylist()
                parts.append(split_func(batch["text"]))
                n_bytes += batch.nbytes

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text")
    )
    blocks = texts.mapInArrow(build_blocks, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return materialize_bucketed(blocks, "block")


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block, passed as a single-row Arrow table."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                for result in func(pa.table(batch.slice(row_index, 1))):
                    yield from result.to_batches()
                pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(process_partition, schema)


def with_responses(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each block's responses as an ``answers`` array, whose size is bounded by that of the block's requests."""
    responses_by_block = responses.groupBy("block").agg(
        F.collect_list("answer").alias("answers")
    )
    return blocks.join(responses_by_block, "block", "left").withColumn(
        "answers", F.coalesce("answers", F.array())
    )


def block_responses(block: pa.Table) -> pa.Array:
    """Return the responses joined to a block."""
    return block["answers"][0].values


def total(df: DataFrame, column: str) -> int:
    """Return the sum of a column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def bucket_count(spark: SparkSession, n_entries: int, bucket_entries: int) -> int:
    """Choose enough hash buckets to stay within ``bucket_entries`` each and, given enough data, use every core."""
    return max(
        -(-n_entries // bucket_entries),
        min(get_shuffle_partitions(spark), 1 + 64 * n_entries // bucket_entries),
    )


def group_by_target(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices of ``targets``, the distinct targets, and the group offsets in sorted order."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    sorted_targets = targets[order]
    starts = run_starts(sorted_targets)
    return order, sorted_targets[starts].astype(np.int64), np.append(starts, len(order))
