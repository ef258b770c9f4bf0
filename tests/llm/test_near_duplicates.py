"""Tests for ProbMinHash against its definition, and for near-duplicate clusters against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from takerate.llm import near_duplicates
from takerate.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from takerate.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from takerate.llm.queries import near_duplicate_classes
from tests.llm.corpus import edge_case_rows, random_text
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


def reference_probability_jaccard(left, right):
    x, y = (
        Counter({word: 2 * n / (n + 1) for word, n in Counter(text.split()).items()})
        for text in (left, right)
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def brute_force_clusters(rows):
    shingles = {doc_id: weighted_shingles(text, 5) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if (
            right not in clusters[left]
            and probability_jaccard(shingles[left], shingles[right]) >= 0.8 - 1e-9
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def mutate_words(rng, text, n_changes):
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture
def families(rng):
    """Return variants above and below the similarity threshold, plus a transitive chain with dissimilar ends."""
    base_texts = [random_text(rng, n_words) for n_words in (60, 120, 200)]
    texts = [
        mutate_words(rng, base, rng.randint(1, 4))
        for base in base_texts
        for _ in range(50)
    ]
    for _ in range(25):
        texts.append(mutate_words(rng, texts[-1], 3))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_similarity_and_signature_estimate_match_reference(rng):
    for n_words in (1, 3, 40, 5000):
        left, right = (
            " ".join(str(int(rng.expovariate(8 / n_words))) for _ in range(n_words))
            for _ in range(2)
        )
        shingles = [weighted_shingles(text, 1) for text in (left, right)]
        assert probability_jaccard(*shingles) == pytest.approx(
            reference_probability_jaccard(left, right)
        )
        assert np.equal(*compute_signatures(shingles, 2048)).mean() == pytest.approx(
            reference_probability_jaccard(left, right), abs=0.04
        )


def test_signature_is_independent_of_batch_and_weight_scale(rng):
    shingles = weighted_shingles(random_text(rng, 300), 1)
    other_shingles = weighted_shingles("short", 1)
    signatures = compute_signatures(
        [other_shingles, shingles, shingles._replace(weights=4 * shingles.weights)], 64
    )
    assert (signatures[1:] == compute_signatures([shingles], 64)).all()


def test_report_matches_brute_force(spark, small_dir):
    rows = run_sql("SELECT doc_id, text FROM documents", small_dir)[1]
    assert_rows_equal(
        near_duplicate_classes(spark, small_dir), brute_force_clusters(rows)
    )


def test_variants_and_transitive_chains_match_brute_force(documents, families):
    assert_rows_equal(
        find_near_duplicates(documents(families)), brute_force_clusters(families)
    )


def test_single_lsh_bucket_matches_brute_force(documents, families, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda rows, n_bands: np.zeros((len(rows), 1), np.int64),
    )
    assert_rows_equal(
        find_near_duplicates(documents(families)), brute_force_clusters(families)
    )


def test_similarity_threshold_is_inclusive(documents):
    words = [f"word{i}" for i in range(24)]
    docs = documents(
        [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[5:]))]
    )
    assert collect_sorted_rows(find_near_duplicates(docs), "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_comparisons_are_bounded_for_boilerplate_and_large_clusters(
    documents, rng, monkeypatch
):
    original_verify = near_duplicates._verified
    comparison_counts = []

    def count_and_verify(candidates, *args):
        comparison_counts.append(candidates.selectExpr("explode(leaders)").count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    boilerplate = random_text(rng, 100)
    base_text = random_text(rng, 200)
    texts = [f"{boilerplate} {random_text(rng, 25)}" for _ in range(1000)]
    texts += [mutate_words(rng, base_text, 1) for _ in range(1000)]
    actual = find_near_duplicates(documents(enumerate(texts)))
    assert_rows_equal(
        actual.select("doc_id", "class_id"), [(i, min(i, 1000)) for i in range(2000)]
    )
    assert sum(comparison_counts) < 20 * len(texts)


def test_edge_case_rows_deduplicate_to_one_per_cluster(odd_documents):
    actual = find_near_duplicates(odd_documents)
    blank_rows = [(doc_id, 1, 4, doc_id == 1) for doc_id in (1, 2, 3, None)]
    same_text_rows = [(doc_id, 5, 3, doc_id == 5) for doc_id in (5, 6, None)]
    assert_rows_equal(
        actual.filter("class_size > 1"),
        [*blank_rows, *same_text_rows, (4, 4, 2, True), (4, 4, 2, False)],
    )
    deduplicated = drop_near_duplicates(odd_documents)
    assert (
        actual.count() == len(edge_case_rows())
        and deduplicated.exceptAll(odd_documents).isEmpty()
    )
    assert collect_sorted_rows(deduplicated, "doc_id") == collect_sorted_rows(
        actual.filter("kept"), "doc_id"
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
