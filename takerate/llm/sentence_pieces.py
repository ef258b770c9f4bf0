"""SentencePiece encoding via a lookup table of the corpus's distinct words, and decoding.

If no piece spans a word boundary, a text's token ids are the concatenated ids of its words. A word here
is a run of space markers plus everything up to the next marker. Each block of documents shuffles its distinct
words into hash buckets, where each word of the corpus is tokenised exactly once. The ids are joined back to
the requesting blocks and reassembled in word order. Even the most frequent word is shuffled only once per block.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from takerate.llm.arrays import (
    Chunks,
    split_texts,
    hash_strings,
    encode_int_lists,
    lengths_to_offsets,
    python_values,
    raw_bytes,
)
from takerate.llm.blocks import (
    block_responses,
    block_chunks,
    block_doc_ids,
    block_vocabulary,
    bucket_count,
    group_by_target,
    map_blocks,
    pack_strings,
    store_blocks,
    total,
    unpack_strings,
    with_responses,
)
from takerate.llm.frames import whole_text

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 16 << 20
BUCKET_WORDS = 1 << 19


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Load the model on the driver and broadcast it. Its size depends on the vocabulary, not the corpus."""
    return spark.sparkContext.broadcast(
        SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    )


def _require_separable(model: SentencePieceProcessor) -> None:
    if any(
        WORD_BOUNDARY_MARKER in model.id_to_piece(piece_id).lstrip(WORD_BOUNDARY_MARKER)
        for piece_id in range(len(model))
    ):
        raise ValueError("the model has pieces that reach across words")
    probe = " A  ﬁ\t"
    if model.normalize(probe) != f" {probe}".replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(
            "the model must put a marker before the text and otherwise leave it as it is"
        )


def _split_words(texts: pa.Array) -> Chunks:
    """Split texts into words with leading spaces, which represent the boundary markers."""
    return split_texts(texts, lambda data: (data == 0x20) & np.roll(data != 0x20, 1))


def _encode_words(
    model: SentencePieceProcessor, words: pa.Array, id_dtype: np.dtype
) -> pa.Array:
    """Return each word's token ids as bytes. The model restores the first marker unless its input is empty."""
    marker_ids = [model.piece_to_id(WORD_BOUNDARY_MARKER)]
    return encode_int_lists(
        (model.encode(word[1:]) or marker_ids for word in python_values(words)),
        id_dtype,
    )


def _build_requests(blocks: DataFrame, n_buckets: int) -> DataFrame:
    def partition_words(block: pa.Table) -> Iterator[pa.Table]:
        words = block_vocabulary(block)
        order, buckets, offsets = group_by_target(hash_strings(words) % n_buckets)
        payloads = [
            pack_strings(words.take(order[start:end]), order[start:end])
            for start, end in pairwise(offsets)
        ]
        block_ids = pa.repeat(block["block"][0], len(buckets))
        yield pa.table(
            {
                "bucket": buckets,
                "block": block_ids,
                "words": pa.array(payloads, pa.binary()),
            }
        )

    return map_blocks(
        blocks.select("block", "vocabulary"),
        partition_words,
        "bucket bigint, block bigint, words binary",
    )


def _encode_requests(
    requests: DataFrame, model: Broadcast, id_dtype: np.dtype
) -> DataFrame:
    def encode_bucket(bucket: pa.Table) -> pa.Table:
        words, vocab_indices = zip(*map(unpack_strings, bucket["words"].to_pylist()))
        dict_encoded = (
            pa.concat_arrays(words).view(pa.large_string()).dictionary_encode()
        )
        ids = _encode_words(model.value, dict_encoded.dictionary, id_dtype).take(
            dict_encoded.indices
        )
        spans = pairwise(lengths_to_offsets([*map(len, vocab_indices)]))
        payloads = [
            pack_strings(ids[start:end], indices)
            for (start, end), indices in zip(spans, vocab_indices)
        ]
        return pa.table({"block": bucket["block"], "answer": payloads})

    return requests.groupBy("bucket").applyInArrow(
        encode_bucket, "block bigint, answer binary"
    )


def _assemble_token_ids(
    blocks: DataFrame, responses: DataFrame, id_dtype: np.dtype
) -> DataFrame:
    def assemble_block(block: pa.Table) -> Iterator[pa.Table]:
        encoded_words = pa.array([], pa.large_binary())
        if payloads := block_responses(block).to_pylist():
            ids, vocab_indices = zip(*map(unpack_strings, payloads))
            encoded_words = pa.concat_arrays(ids).take(
                np.argsort(np.concatenate(vocab_indices))
            )
        for rows, chunks in block_chunks(block, encoded_words).portions():
            data, offsets = raw_bytes(chunks.spell(encoded_words))
            id_lists = pa.ListArray.from_arrays(
                offsets // id_dtype.itemsize, data.view(id_dtype).astype(np.int32)
            )
            yield pa.table({"doc_id": block_doc_ids(block)[rows], "ids": id_lists})

    return map_blocks(
        with_responses(blocks.drop("vocabulary"), responses),
        assemble_block,
        "doc_id bigint, ids array<int>",
    )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its text, without BOS or EOS tokens.

    Null or empty text yields no tokens. Null or duplicate document ids and duplicate rows are preserved; other
    columns are ignored. Raises ``ValueError`` if the model normalises the text or has pieces that span words.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    _require_separable(model.value)
    id_dtype = np.min_scalar_type(len(model.value) - 1)
    prefixed_text = F.when(
        whole_text() != "",
        F.concat(
            F.lit(" "), F.replace("text", F.lit(WORD_BOUNDARY_MARKER), F.lit(" "))
        ),
    )
    blocks = store_blocks(
        docs.select("doc_id", prefixed_text.alias("text")), _split_words, BLOCK_BYTES
    )
    n_buckets = bucket_count(
        docs.sparkSession, total(blocks, "n_distinct"), BUCKET_WORDS
    )
    return _assemble_token_ids(
        blocks,
        _encode_requests(_build_requests(blocks, n_buckets), model, id_dtype),
        id_dtype,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``text``, decoded from each row's ``ids``. Null ids are skipped; rows without ids get empty text."""
    model = _broadcast_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        values, offsets = id_lists.flatten(), lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = values.drop_null().to_numpy()
        return pa.array(
            [
                model.value.decode(ids[start:end].tolist())
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    return encoded.withColumn("text", decode("ids"))
