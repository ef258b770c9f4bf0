"""Test similarity joins against brute-force pairwise comparison."""

from itertools import combinations

import duckdb
import pytest

from takerate.operators import similarity
from takerate.operators.similarity import similar_sets, similar_texts, text_candidates
from takerate.plans.catalog.names import similar_partner_names
from tests.support import assert_rows_equal


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [0.25, 0.6])
def test_similar_sets_matches_brute_force_across_set_sizes(frame, rng, max_distance):
    sets = [set(), {1}, {1}, {1, 2}]
    for size in (2, 3, 5, 12, 30, 33, 70, 150):
        base = rng.sample(range(200), size)
        sets += [
            {
                *rng.sample(base, rng.randint(size // 3, size)),
                *rng.sample(range(20), n % 3),
            }
            for n in range(16)
        ]
    sets += [sets[60]] * 20
    distances = (
        (a, b, len(x ^ y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x and y
    )
    result_df = similar_sets(
        frame(enumerate(map(list, sets)), "id bigint, tokens array<int>"), max_distance
    )
    assert_rows_equal(result_df, [pair for pair in distances if pair[2] < max_distance])


def test_large_sets_of_frequent_tokens_bypass_signature_join(frame, rng, monkeypatch):
    original_join = similarity.tiled_join
    pair_counts = {}

    def join_spy(left, right, key):
        joined_df = original_join(left, right, key)
        pair_counts[key] = joined_df.count()
        return joined_df

    monkeypatch.setattr(similarity, "tiled_join", join_spy)
    monkeypatch.setattr(similarity, "GROUP_TOKENS", 10_000)
    sets = [set(rng.sample(range(300), rng.randint(100, 170))) for _ in range(200)]
    # Unique tokens keep candidate counts low for these sets, but each is similar to a smaller set with many candidates.
    sets += [
        base | {*range(1000 * n, 1000 * n + len(base) * 3 // 2 - 1)}
        for n, base in enumerate(sets[:5], 1)
    ]
    for n in range(5):
        sets[n] |= {-n - 1, -n - 11}
        sets[200 + n] |= {-n - 1, -n - 11}
    distances = (
        (a, b, len(x ^ y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    )
    result_df = similar_sets(
        frame(enumerate(map(list, sets)), "id bigint, tokens array<int>"), 0.6
    )
    assert_rows_equal(result_df, [pair for pair in distances if pair[2] < 0.6])
    assert 0 < pair_counts["signature"] < 1000


@pytest.mark.parametrize("pairs_per_text", [similarity.PAIRS_PER_TEXT, 1])
def test_similar_texts_matches_brute_force_across_edit_positions(
    frame, rng, monkeypatch, pairs_per_text
):
    monkeypatch.setattr(similarity, "PAIRS_PER_TEXT", pairs_per_text)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"aéã😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abcé ", k=length))
        for length in (1, 2, 4, 5, 6, 7, 11, 13, 30)
    ]
    texts = sorted({apply_random_edits(base) for base in base_texts for _ in range(60)})
    pairs = [
        (a, b, edit_distance(a, b))
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2
    ]
    assert_rows_equal(
        similar_texts(frame(zip(texts), "text string")),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_candidate_pairs_stay_bounded_for_names_with_long_common_suffix(frame, rng):
    names = sorted(
        {
            "".join(rng.choices("abcdefghijklmnop", k=8)) + " comercio e servicos ltda"
            for _ in range(4000)
        }
    )
    half_df, full_df = (
        frame(zip(subset), "text string") for subset in (names[::2], names)
    )
    assert (
        text_candidates(half_df).count() < 20 * 2000
        and text_candidates(full_df).count() < 20 * 4000
    )
    brute_force_sql = """
        SELECT a, b, levenshtein(a[:8], b[:8])::INT AS distance FROM unnest($1) AS one(a), unnest($1) AS other(b)
        WHERE a < b AND distance <= 2
    """
    expected = duckdb.execute(brute_force_sql, [names]).fetchall()
    assert expected
    assert_rows_equal(similar_texts(full_df), expected)


def test_partner_names_are_normalized_before_comparison(spark, awkward_dir):
    stall_pairs = [
        (f"banca {a}", f"banca {b}", 1, 1, 1) for a, b in combinations(range(20, 24), 2)
    ]
    shop_pairs = [
        ("loja azuis", "loja azul", 2, 1, 3),
        ("loja azul", "roja azul", 1, 3, 1),
    ]
    assert_rows_equal(
        similar_partner_names(spark, awkward_dir), stall_pairs + shop_pairs
    )
