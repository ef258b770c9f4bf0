"""Test passage deduplication against reference SQL and a brute-force sliding-window implementation."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from takerate.llm import substrings
from takerate.llm.blocks import pack_arrays, unpack_arrays
from takerate.llm.queries import repeated_passages
from takerate.llm.substrings import remove_repeated_passages
from takerate.statements import statement
from tests.llm.corpus import edge_case_rows, random_text
from tests.support import assert_matches_sql, assert_rows_equal


def assert_equals_brute_force(result_df, rows, window_size):
    tokenized = [
        (doc_id, np.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in sorted(tokenized, key=lambda row: row[1]):
        for start in range(len(words) - window_size + 1):
            first_seen.setdefault(tuple(words[start : start + window_size]), sort_key)
    expected = []
    for doc_id, sort_key, words in tokenized:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if first_seen[tuple(words[i : i + window_size])] < sort_key
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, retained_words, len(words), len(removed_indices)))
    actual = [
        (doc_id, text.encode().split(), *counts)
        for doc_id, text, *counts in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_report_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        repeated_passages(spark, small_dir), statement("repeated_passages"), small_dir
    )


@pytest.mark.parametrize(("window", "first_length"), [(13, 4), (9, 1), (8, 2), (3, 4)])
def test_matches_brute_force_on_two_word_vocabulary(
    documents, rng, monkeypatch, window, first_length
):
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 500)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 80))))
        for doc_id in rng.sample(range(500), 90)
    ]
    assert_equals_brute_force(
        remove_repeated_passages(documents(rows), window, first_length), rows, window
    )


def test_keeps_frequent_passage_only_in_first_document(documents, rng):
    passage = random_text(rng, 60)
    rows = [
        (
            doc_id,
            f"{random_text(rng, 20)} {passage * (doc_id % 3 == 1)} {random_text(rng, 20)}",
        )
        for doc_id in range(300)
    ]
    assert_equals_brute_force(remove_repeated_passages(documents(rows)), rows, 13)


def test_retained_text_preserves_whitespace_and_within_document_repeats(documents):
    docs_df = documents(
        [(1, "a b c a b c"), (2, " x\n\ny a  b\tc z\n"), (3, "b c"), (4, "a")]
    )
    expected = [
        (1, "a b c a b c", 6, 0),
        (2, "x\n\ny z\n", 6, 3),
        (3, "b c", 2, 0),
        (4, "a", 1, 0),
    ]
    assert_rows_equal(
        remove_repeated_passages(docs_df, window=3, first_length=1), expected
    )


def test_window_doubling_stops_when_no_candidates_remain(documents, rng, monkeypatch):
    monkeypatch.delattr(substrings, "_doubled_offers")
    rows = [(doc_id, random_text(rng, 30)) for doc_id in range(5)]
    assert_equals_brute_force(remove_repeated_passages(documents(rows)), rows, 13)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert_equals_brute_force(
        remove_repeated_passages(odd_documents), edge_case_rows(), 13
    )
    assert_rows_equal(
        remove_repeated_passages(odd_documents.filter("doc_id = 1")), [(1, "", 0, 0)]
    )
    assert remove_repeated_passages(no_documents).isEmpty()


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)), max_size=4))
def test_pack_arrays_round_trip(lists):
    unpacked = unpack_arrays(
        pack_arrays(*(np.array(values, np.uint64) for values in lists))
    )
    assert [array.tolist() for array in unpacked] == lists
