"""Tests for sequence packing against exhaustive search, and for token IDs against the tokenizers library."""

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from takerate.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from takerate.llm.byte_pairs import BatchEncoder
from takerate.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from takerate.llm.queries import BYTE_PAIR_FILE, packed_pieces, get_tokenizer_path
from tests.llm.corpus import edge_case_rows
from tests.support import assert_rows_equal, run_sql

pytestmark = pytest.mark.usefixtures("tokenizer_files")


def optimal_bin_count(sizes, capacity):
    @cache
    def min_bins(remaining, free_space):
        options = (
            (size, remaining[:i] + remaining[i + 1 :])
            for i, size in enumerate(remaining)
        )
        counts = (
            (
                min_bins(rest, free_space - size)
                if size <= free_space
                else 1 + min_bins(rest, capacity - size)
            )
            for size, rest in options
        )
        return min(counts, default=0)

    return min_bins(tuple(sorted(sizes)), 0)


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def assert_gapless(packed, capacity=2048):
    sequence_lengths = Counter()
    for row in packed.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_even_when_best_fit_is_not(rng):
    n_improved = 0
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice((1, 8)), rng.choice((20, 20, 40)))
            for _ in range(rng.randint(0, 9))
        ]
        bins = pack_sizes(sizes, 40, max_fillings=10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            sum(contents) <= 40 for contents in bins
        )
        assert (
            bin_count_lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sizes, 40)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 40))
    assert n_improved


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert pack_sizes(sizes, 10, max_fillings=0) == [[5, 4], [4, 3, 2], [2]]
    assert pack_sizes(sizes, 10, max_fillings=100) == [[5, 3, 2], [4, 4, 2]]


@pytest.fixture(scope="module", params=[BYTE_PAIR_FILE, "word_bpe_49k.json"])
def encoders(request):
    return BatchEncoder.from_file(
        get_tokenizer_path(request.param)
    ), Tokenizer.from_file(get_tokenizer_path(request.param))


FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85  　", "  ", "it", "'s", "é", "42", "<|endoftext|>", "!?"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join), min_size=1
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_report_packs_all_pieces_into_minimum_number_of_sequences(spark, medium_dir):
    expected = list(
        expected_pieces(run_sql("SELECT doc_id, text FROM documents", medium_dir)[1])
    )
    packed = packed_pieces(spark, medium_dir)
    assert_rows_equal(
        packed.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert assert_gapless(packed) == bin_count_lower_bound(
        [row[3] for row in expected], 2048
    )


def test_small_shards_pack_optimally_when_input_is_grouped_by_length(frame):
    pieces = frame(
        [(length, "extra") for length in (70, 30, 50) for _ in range(200)],
        "length bigint, row string",
    )
    packed = pack_pieces(pieces, capacity=100, shard_pieces=60)
    assert (
        assert_gapless(packed, 100) == 300
        and packed.filter("row = 'extra'").count() == 600
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(
    odd_documents, no_documents
):
    packed = pack_pieces(
        tokenize_and_split(odd_documents, get_tokenizer_path(BYTE_PAIR_FILE))
    )
    assert_gapless(packed)
    joined = packed.drop("ids").join(
        assemble_sequences(packed).select("sequence_id", "ids"), "sequence_id"
    )
    ids = F.col("ids").substr(4 * F.col("offset") + 1, 4 * F.col("length"))
    assert_rows_equal(
        joined.select("doc_id", "piece", "start", "length", ids),
        expected_pieces(edge_case_rows()),
    )
    assert pack_pieces(
        tokenize_and_split(no_documents, get_tokenizer_path(BYTE_PAIR_FILE))
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="length from 1"):
        pack_pieces(frame([(length,)], "length bigint"))


def test_leftover_pieces_are_repacked_across_shards(frame):
    packed = pack_pieces(
        frame([(10,)] * 40, "length bigint"), capacity=400, shard_pieces=4
    ).collect()
    assert len({row.sequence_id for row in packed}) == 1
    assert sorted(row.offset for row in packed) == list(range(0, 400, 10))
