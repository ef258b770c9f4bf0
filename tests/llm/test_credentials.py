"""Tests for secret scanning against reference regexes, and for learned formats on unseen tokens.

Every credential in this file is fake test data.
"""

import hashlib
import itertools
import math
import re
import string

import pytest

from takerate.llm.automata import infer_automaton
from takerate.llm.credentials import (
    find_secrets,
    label_tokens,
    learn_formats,
    redact_secrets,
    score_candidates,
)
from takerate.llm.queries import secret_spans
from tests.llm.corpus import edge_case_rows, random_text
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def no_formats(no_documents):
    return learn_formats(label_tokens(no_documents))


def test_report_matches_reference_regexes_and_ignores_prose(spark, medium_dir):
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", medium_dir)[1]:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in pattern_spans(text)
        )
        counts = (serialized_spans.count(kind) for kind, *_ in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    report = secret_spans(spark, medium_dir)
    assert_rows_equal(report.drop("n_candidates", "max_log_odds"), expected)
    unscored = "n_candidates < n_assign + n_access + n_hex OR (max_log_odds IS NULL) != (n_candidates = 0)"
    assert report.filter(unscored).isEmpty()


def test_spans_match_reference_regexes_on_random_fragments(documents, rng, no_formats):
    fragments = [
        "Token",
        "ſecret",
        "API_KEY",
        "passwd=",
        *"=: \"'😀.",
        "AKIA",
        "X9" * 4,
        "0a1b2c3d",
        "abcde",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 12 + [4, 4, 2], k=40)) for _ in range(600)
    ]
    actual = find_secrets(documents(enumerate(texts)), no_formats)
    assert {span[0] for text in texts for span in pattern_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    assert_rows_equal(
        actual.select("doc_id", "secrets"), enumerate(map(pattern_spans, texts))
    )


def test_learned_format_detects_key_without_keyword(documents, rng):
    def random_key():
        return "zz_demo_" + "".join(
            rng.choices(string.ascii_letters + string.digits, k=24)
        )

    def random_benign_text():
        long_word = random_text(rng, 9).replace(" ", "")
        path = random_text(rng, 5).replace(" ", "-")
        return f"{long_word} {rng.randrange(10**15, 10**16)} docs/{path}"

    train_docs = documents(
        (i, f"{random_benign_text()} api_key = {random_key()}") for i in range(150)
    )
    test_docs = documents(
        (i, f"{random_key()}. {random_benign_text()} EXTRAORDINARILYLOUD")
        for i in range(100)
    )
    actual = find_secrets(test_docs, learn_formats(label_tokens(train_docs)))
    assert_rows_equal(
        actual.select("doc_id", "secrets"),
        [(i, [("format", 0, 32)]) for i in range(100)],
    )


def test_regex_matches_are_scored_and_reported_even_with_low_log_odds(documents, rng):
    def random_assignment():
        return "token = zz_" + "".join(
            rng.choices(string.ascii_uppercase + string.digits, k=20)
        )

    formats = learn_formats(
        label_tokens(documents((i, random_assignment()) for i in range(100)))
    )
    docs = documents(
        [(1, random_assignment()), (2, "token = changeme"), (3, "internationalization")]
    )
    scored = dict(
        score_candidates(docs, formats)
        .selectExpr("doc_id", "explode(candidates)")
        .collect()
    )
    assert [scored[doc_id].kind for doc_id in (1, 2, 3)] == [
        "assign",
        "assign",
        "format",
    ]
    assert scored[1].log_odds > 10 and max(scored[2].log_odds, scored[3].log_odds) < 0
    expected = [(1, [("assign", 0, 31)]), (2, [("assign", 0, 16)]), (3, [])]
    assert_rows_equal(find_secrets(docs, formats).select("doc_id", "secrets"), expected)


def test_automaton_generalizes_to_longer_strings_and_forms_a_distribution(rng):
    automaton = infer_automaton(
        ("ab" * (1 + int(rng.expovariate(1))) for _ in range(2000)), "ab"
    )
    assert len(automaton.moves) <= 5
    assert automaton.log_likelihood("ab" * 30) == pytest.approx(
        math.log(1 - 1 / math.e) - 29, rel=0.1
    )
    assert automaton.log_likelihood("abab") > automaton.log_likelihood("abba") + 8
    strings = (
        "".join(symbols)
        for length in range(13)
        for symbols in itertools.product("ab", repeat=length)
    )
    assert 0.99 < sum(math.exp(automaton.log_likelihood(text)) for text in strings) <= 1


def test_overlapping_secrets_are_redacted_once(documents, no_formats):
    docs = documents(
        [
            (1, f'é token = "{"0a" * 16}" and AKIA{"Z9" * 8}.'),
            (2, "password: short"),
            (3, None),
        ]
    )
    expected = [(1, 'é [REDACTED]" and [REDACTED].'), (2, "password: short"), (3, None)]
    assert_rows_equal(
        redact_secrets(docs, no_formats).select("doc_id", "text"), expected
    )


def test_edge_case_rows_have_no_secrets_and_are_not_redacted(
    odd_documents, no_documents
):
    formats = learn_formats(label_tokens(odd_documents))
    assert_rows_equal(
        find_secrets(odd_documents, formats).select("doc_id", "secrets"),
        [(row[0], []) for row in edge_case_rows()],
    )
    assert collect_sorted_rows(
        redact_secrets(odd_documents, formats)
    ) == collect_sorted_rows(odd_documents)
    assert (
        find_secrets(no_documents, formats).isEmpty()
        and redact_secrets(no_documents, formats).isEmpty()
    )
