"""Batch tokenization using a ``tokenizers`` file, several times faster than the library alone.

Plain byte-level BPE never merges across the space before a word, so each batch is split at those spaces and each
distinct chunk is encoded once. Short chunks in common scripts use tiktoken with the same merges, and the rest
fall back to ``tokenizers``. Other tokenizer types encode each text without splitting.
"""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from takerate.llm.arrays import (
    binary_array,
    split_texts,
    lengths_to_offsets,
    python_values,
)

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest are remapped starting at U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Characters that the two libraries may classify differently, depending on their Unicode versions.
UNCOMMON = r"[^\x00-\x{04FF}\x{2000}-\x{206F}]"
MAX_COMMON_BYTES = 256

# UTF-8 leading bytes of ASCII alphanumerics and of U+00C0 to U+0FFF, none of which are whitespace.
_IS_WORD_START_BYTE = np.array(
    [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 for byte in range(256)]
)


def _merge_ranks(description: dict) -> dict[bytes, int] | None:
    """Return tiktoken merge ranks for a plain byte-level BPE whose ids follow merge order, otherwise None."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    extra_steps = (description[key] for key in ("normalizer", "truncation", "padding"))
    options = (
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(extra_steps)
        or any(options)
    ):
        return None
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return None
    added_tokens = description["added_tokens"]
    if any(
        token["content"][0] != "<" or " " in token["content"] or token["rstrip"]
        for token in added_tokens
    ):
        return None
    remapped_bytes = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    byte_decoder = {byte: byte for byte in VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if any(token not in vocab for token in tokens) or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


class BatchEncoder:
    """Batch encoder that matches ``tokenizers`` output without adding special tokens. Pickled as its JSON config."""

    def __init__(self, description: str) -> None:
        self._description = description
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ranks = _merge_ranks(json.loads(description))
        self._quick = ranks and tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @classmethod
    def from_file(cls, path: str) -> "BatchEncoder":
        """Load an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._description,)

    def _by_library(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian uint32 bytes."""
        if not self._quick:
            return _ids_to_binary(
                [self._by_library(text) for text in python_values(texts)]
            )
        chunks = split_texts(
            texts, lambda data: (data == 0x20) & np.roll(_IS_WORD_START_BYTE[data], -1)
        )
        fallback_mask = pc.or_(
            pc.match_substring_regex(chunks.vocabulary, f"<|{UNCOMMON}"),
            pc.greater(pc.binary_length(chunks.vocabulary), MAX_COMMON_BYTES),
        )
        flagged_chunks = zip(
            python_values(chunks.vocabulary), python_values(fallback_mask)
        )
        fast_encode = self._quick.encode_ordinary
        return chunks.spell(
            _ids_to_binary(
                [
                    self._by_library(chunk) if needs_fallback else fast_encode(chunk)
                    for chunk, needs_fallback in flagged_chunks
                ]
            )
        )


def _ids_to_binary(ids: list[list[int]]) -> pa.Array:
    return binary_array(
        np.fromiter(chain.from_iterable(ids), "<u4"),
        lengths_to_offsets([*map(len, ids)]),
    )
