"""Tests for Merkle fingerprints: root hash equality and locating edits by comparing subtrees."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takerate.llm.merkle import (
    build_tree,
    compare_trees,
    compare_versions,
    with_merkle_trees,
)
from tests.llm.corpus import edge_case_rows, random_text

TEXTS = st.text("ab. \r\n😀", max_size=12)


@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_are_equal(left, right):
    assert (build_tree(left).fingerprint == build_tree(right).fingerprint) == (
        left == right
    )
    similarity, removed, added = compare_trees(build_tree(left), build_tree(right))
    assert 0 <= similarity <= 1 and compare_trees(
        build_tree(right), build_tree(left)
    ) == (similarity, added, removed)


@given(st.text("ab.!? \r\n😀"))
def test_leaves_cover_text_without_gaps(text):
    paragraphs = [
        paragraph
        for section in build_tree(text).sections
        for paragraph in section.children
    ]
    assert (
        "".join(
            text[leaf.start : leaf.end]
            for paragraph in paragraphs
            for leaf in paragraph.children
        )
        == text
    )


def test_diff_locates_edits_and_other_sections_keep_their_digests(rng):
    lines = [f"{random_text(rng, 8)}. {random_text(rng, 8)}.\n" for _ in range(200)]
    old = "".join([*lines[:150], "Same. Old 😀 words. Same.\n", *lines[150:]])
    new = "".join(
        [
            *lines[:20],
            "Inserted.\n",
            *lines[20:150],
            "Same. New words. Same.\n",
            *lines[150:],
        ]
    )
    similarity, removed, added = compare_trees(build_tree(old), build_tree(new))
    assert [old[start:end] for start, end in removed] == ["Old 😀 words. "]
    assert [new[start:end] for start, end in added] == ["Inserted.\n", "New words. "]
    assert similarity == pytest.approx(1 - (13 + 10 + 11) / len(old + new))
    old_digests, new_digests = (
        {section.digest for section in build_tree(text).sections} for text in (old, new)
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 3


def test_blank_line_ends_section():
    assert [
        (section.start, section.end)
        for section in build_tree("one\r\n\r\ntwo").sections
    ] == [(0, 7), (7, 10)]


def test_adds_merkle_trees_to_edge_case_rows(odd_documents, no_documents):
    trees = with_merkle_trees(odd_documents.withColumn("fingerprint", F.lit(0)))
    rows = trees.collect()
    assert trees.columns == [*odd_documents.columns, "fingerprint", "sections"] and len(
        rows
    ) == len(edge_case_rows())
    assert all(
        (row.fingerprint, row.sections) == build_tree(row.text or "")
        and row.fields == "extra"
        for row in rows
    )
    assert (
        with_merkle_trees(no_documents).isEmpty()
        and compare_versions(no_documents, ["text"]).isEmpty()
    )


def test_text_matches_itself_and_null_is_treated_as_empty(odd_documents):
    for row in compare_versions(
        odd_documents.withColumn("none", F.lit(None)), ["text", "none"]
    ).collect():
        self_diff, null_diff = row.versions
        assert self_diff == (row.fingerprint, 1.0, [], [])
        assert (null_diff.likeness, null_diff.removed) == (
            (0.0, [(0, len(row.text))]) if row.text else (1.0, [])
        )
