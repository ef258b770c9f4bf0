"""Tests for exact deduplication against reference SQL and hand-computed groups."""

from pyspark.sql import functions as F

from takerate.llm.exact_duplicates import (
    group_exact_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from takerate.llm.queries import exact_copies
from takerate.statements import statement
from tests.llm.corpus import edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


def test_report_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        exact_copies(spark, medium_dir), statement("exact_copies"), medium_dir
    )


def test_normalization_only_collapses_ascii_whitespace(documents):
    docs = documents(
        [(5, "a  b"), (3, "a\t\r\nb"), (4, " a b"), (6, "a b"), (7, "A b")]
    )
    expected = [
        (3, 3, 2, True),
        (5, 3, 2, False),
        (4, 4, 1, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    assert_rows_equal(find_exact_duplicates(docs).drop("digest"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    docs = documents((i, f"text {i % 3}") for i in range(300))
    actual = find_exact_duplicates(docs, digest=F.length, n_salts=2)
    assert_rows_equal(
        actual.drop("digest"), [(i, i % 3, 100, i < 3) for i in range(300)]
    )
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, digest=F.length), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_duplicates_are_preaggregated_by_salt_before_final_shuffle(documents):
    exchanges = [
        line
        for line in get_physical_plan(
            group_exact_duplicates(documents([(1, "a")]))
        ).splitlines()
        if "Exchange" in line
    ]
    assert ["salt" in line for line in exchanges] == [False, True] and all(
        "content" in line for line in exchanges
    )


def test_edge_case_rows_deduplicate_to_one_per_group(odd_documents):
    actual = find_exact_duplicates(odd_documents).drop("digest")
    empty_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    same_text_rows = [(5, 5, 3, True), (6, 5, 3, False)]
    assert_rows_equal(
        actual.filter("group_size > 1"),
        [
            *empty_rows,
            *same_text_rows,
            (None, 5, 3, False),
            (4, 4, 2, True),
            (4, 4, 2, False),
        ],
    )
    assert (
        actual.count() == len(edge_case_rows())
        and actual.filter("group_size = 1 AND NOT kept").isEmpty()
    )
    deduplicated = drop_exact_duplicates(odd_documents)
    assert (
        deduplicated.columns == odd_documents.columns
        and deduplicated.exceptAll(odd_documents).isEmpty()
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == collect_sorted_rows(
        actual.filter("kept"), "doc_id"
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_exact_duplicates(no_documents).isEmpty()
        and drop_exact_duplicates(no_documents).isEmpty()
    )
