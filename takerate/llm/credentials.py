"""Secret detection using regex patterns and token formats learned from labelled credentials.

A token's format is its sequence of character classes, so raw credentials are never collected or stored in a model.
One probabilistic automaton is inferred per credential kind, plus one for ordinary long tokens. Every regex
match and long token is then scored. A token is reported if its format is far more likely under a credential
automaton than under the ordinary one, which detects keys even without a prefix such as ``password=``.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from takerate.llm.arrays import python_values
from takerate.llm.automata import Automaton, infer_automaton
from takerate.llm.frames import (
    BATCH_BYTES,
    apply_batched_udf,
    materialize_and_clean_shuffle,
    whole_text,
)

# Secret kinds detected by regex, and their patterns: assignments, cloud access key ids, and long hex strings.
PATTERN_KINDS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE,
)
MIN_ASSIGNED_LENGTH = 6
BARE_PATTERNS = {
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
}

INFERRED, ORDINARY = "format", "ordinary"
KINDS = (*PATTERN_KINDS, INFERRED)
REDACTION = "[REDACTED]"

# Valid token characters, keyed by character class symbol.
CHARACTER_CLASSES = {
    "0": string.digits,
    "a": string.ascii_lowercase[:6],
    "z": string.ascii_lowercase[6:],
    "A": string.ascii_uppercase[:6],
    "Z": string.ascii_uppercase[6:],
    **{char: char for char in "+/_.=-"},
}
TOKEN_CHARACTERS = "".join(CHARACTER_CLASSES.values())
TOKEN_CLASSES = "".join(
    symbol * len(members) for symbol, members in CHARACTER_CLASSES.items()
)

MIN_TOKEN_LENGTH = 16

_TO_CLASS = bytes.maketrans(TOKEN_CHARACTERS.encode(), TOKEN_CLASSES.encode())
# Searching a mask for a literal is many times faster than searching the text for a repeated character class.
_TO_MASK = bytes(
    ord("x" if chr(byte) in TOKEN_CHARACTERS else " ") for byte in range(256)
)
_LONG_RUN = re.compile(b"x" * MIN_TOKEN_LENGTH + b"x*")


class _Token(NamedTuple):
    kind: str
    start: int
    end: int
    value: bytes


class CredentialFormats(NamedTuple):
    """Learned automata for each credential kind and for ordinary tokens."""

    credentials: dict[str, Automaton]
    ordinary: Automaton

    def log_odds(self, token_format: str) -> float:
        """Return the log-likelihood ratio of the best credential kind to the best baseline (ordinary or uniform)."""
        best_score = max(
            (
                automaton.log_likelihood(token_format)
                for automaton in self.credentials.values()
            ),
            default=-math.inf,
        )
        uniform_score = -(len(token_format) + 1) * math.log(len(CHARACTER_CLASSES) + 1)
        return best_score - max(
            self.ordinary.log_likelihood(token_format), uniform_score
        )


def _extract_tokens(text: str) -> Iterator[_Token]:
    """Yield regex matches, plus any long tokens they do not fully cover, labelled as ordinary."""
    # Encode one byte per code point to preserve character offsets.
    data = text.encode("ascii", "replace")
    covered = bytearray(len(data))
    for match in ASSIGNMENT.finditer(data) if b"=" in data or b":" in data else ():
        if len(match[2]) >= MIN_ASSIGNED_LENGTH:
            covered[match.start() : match.end()] = match[0]
            yield _Token("assign", *match.span(), match[2])
    for run in _LONG_RUN.finditer(data.translate(_TO_MASK)):
        for kind, pattern in BARE_PATTERNS.items():
            for match in pattern.finditer(data, *run.span()):
                covered[match.start() : match.end()] = match[0]
                yield _Token(kind, *match.span(), match[0])
        value = data[run.start() : run.end()].rstrip(b".")
        end = run.start() + len(value)
        if len(value) >= MIN_TOKEN_LENGTH and 0 in covered[run.start() : end]:
            yield _Token(ORDINARY, run.start(), end, value)


def _apply_text_udf(
    func_factory: Callable[[], Callable[[str], object]], return_type: pa.DataType
) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([*map(func_factory(), python_values(texts))], return_type)

    return apply_batched_udf(
        process_batch,
        from_arrow_type(return_type).simpleString(),
        whole_text(),
        BATCH_BYTES,
    )


def label_tokens(docs: DataFrame) -> DataFrame:
    """Extract ``kind`` and ``value`` training examples from regex matches, labelling other long tokens as ordinary."""

    def extract_examples(text: str) -> list[tuple[str, str]]:
        return [(token.kind, token.value.decode()) for token in _extract_tokens(text)]

    return_type = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
    return docs.select(
        _apply_text_udf(lambda: extract_examples, return_type).alias("examples")
    ).select(F.inline("examples"))


def learn_formats(
    examples: DataFrame, max_per_kind: int = 2000, max_length: int = 256
) -> CredentialFormats:
    """Infer one automaton per ``kind``, a low-cardinality label where ``ordinary`` marks non-secret tokens.

    Each is trained on a hash-based sample of at most ``max_per_kind`` distinct values of up to ``max_length``
    token characters. Rows with a null kind or value are skipped.
    """
    valid_examples = examples.filter(
        F.col("kind").isNotNull() & F.col("value").rlike(rf"\A[{TOKEN_CHARACTERS}]+\z")
    )
    token_format = F.translate("value", TOKEN_CHARACTERS, TOKEN_CLASSES).alias(
        "classes"
    )
    features = valid_examples.filter(F.length("value") <= max_length).select(
        "kind", F.xxhash64("value").alias("lot"), token_format
    )
    deduplicated = materialize_and_clean_shuffle(features.distinct())
    automata = {ORDINARY: infer_automaton([], "".join(CHARACTER_CLASSES))}
    for (kind,) in deduplicated.select("kind").distinct().collect():
        sample = (
            deduplicated.filter(F.col("kind") == kind)
            .orderBy("lot", "classes")
            .limit(max_per_kind)
        )
        automata[kind] = infer_automaton(
            (row.classes for row in sample.collect()), "".join(CHARACTER_CLASSES)
        )
    return CredentialFormats(ordinary=automata.pop(ORDINARY), credentials=automata)


def _make_scorer(
    formats: CredentialFormats,
) -> Callable[[str], list[tuple[str, int, int, float]]]:
    log_odds = cache(formats.log_odds)

    def score(text: str) -> list[tuple[str, int, int, float]]:
        candidates = [
            (
                INFERRED if kind == ORDINARY else kind,
                start,
                end,
                log_odds(value.translate(_TO_CLASS).decode()),
            )
            for kind, start, end, value in _extract_tokens(text)
        ]
        return sorted(
            candidates, key=lambda candidate: (candidate[1], KINDS.index(candidate[0]))
        )

    return score


def score_candidates(docs: DataFrame, formats: CredentialFormats) -> DataFrame:
    """Add or replace ``candidates``: structs of ``kind``, ``start``, ``end``, ``log_odds``, sorted by start and kind.

    A candidate is a full regex match or any other long token, which gets the kind ``format``. Log odds are based
    on the value's format, so they also distinguish a real key from ``password = changeme``. They are negative
    infinity if no credential formats were learned. Offsets are in code points with exclusive ends, and candidates
    of different kinds may overlap. Results depend only on the text, so ids and duplicate rows have no effect.
    Null or empty text has no candidates.
    """
    fields = [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("log_odds", pa.float64()),
    ]
    return docs.withColumn(
        "candidates",
        _apply_text_udf(lambda: _make_scorer(formats), pa.list_(pa.struct(fields))),
    )


def find_secrets(
    docs: DataFrame, formats: CredentialFormats, min_log_odds: float = 5.0
) -> DataFrame:
    """Add or replace the ``candidates`` (see ``score_candidates``) and ``secrets`` columns.

    ``secrets`` holds the ``kind``, ``start`` and ``end`` of every regex match, regardless of score, and of any
    other candidate that scores at least ``min_log_odds``.
    """
    secrets = F.filter(
        "candidates",
        lambda candidate: (candidate.kind != INFERRED)
        | (candidate.log_odds >= min_log_odds),
    )
    spans = F.transform(secrets, lambda secret: secret.dropFields("log_odds"))
    return score_candidates(docs, formats).withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, formats: CredentialFormats, min_log_odds: float = 5.0
) -> DataFrame:
    """Replace spans detected by ``find_secrets`` with a placeholder, merging overlaps. Null text stays null."""

    def make_redactor() -> Callable[[str], str]:
        score = _make_scorer(formats)

        def redact(text: str) -> str:
            segments, position = [], 0
            for kind, start, end, log_odds in score(text):
                if kind == INFERRED and log_odds < min_log_odds:
                    continue
                if start >= position:
                    segments.append(text[position:start])
                position = max(position, end)
            return REDACTION.join([*segments, text[position:]])

        return redact

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), _apply_text_udf(make_redactor, pa.string())),
    )
