"""Merkle tree document fingerprints: equal root hashes mean equal texts, and differing subtrees locate edits.

The root hashes sections, and each section hashes paragraphs (a line plus its trailing line breaks). A section
ends at a blank line or at a content-defined boundary based on the paragraph hash, so an insertion does not shift
all later sections. Each paragraph hashes its sentences, so edits can be located even in single-line text.
Rows are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from takerate.llm.arrays import python_values
from takerate.llm.frames import whole_text, with_struct_fields

PARAGRAPH = re.compile(r"[^\n]*\n[\r\n]*|[^\n]+")
SENTENCE = re.compile(r"[^.!?。]*[.!?。]+\s*|[^.!?。]+")
MEAN_SECTION_PARAGRAPHS = 8

_SPAN = [("start", pa.int64()), ("end", pa.int64())]
_LEAF = [("digest", pa.binary()), *_SPAN]
_PARAGRAPH = pa.struct([*_LEAF, ("sentences", pa.list_(pa.struct(_LEAF)))])
_SECTION = pa.struct([*_LEAF, ("paragraphs", pa.list_(_PARAGRAPH))])
_SPANS = pa.list_(pa.struct(_SPAN))
_VERSION = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("likeness", pa.float64()),
        ("removed", _SPANS),
        ("added", _SPANS),
    ]
)
TREE_TYPE = pa.struct([("fingerprint", pa.string()), ("sections", pa.list_(_SECTION))])
COMPARISON_TYPE = pa.struct(
    [("fingerprint", pa.string()), ("versions", pa.list_(_VERSION))]
)

Span = tuple[int, int]


class Leaf(NamedTuple):
    """Leaf node representing a sentence."""

    digest: bytes
    start: int
    end: int


class Branch(NamedTuple):
    """Internal node representing a paragraph or a section."""

    digest: bytes
    start: int
    end: int
    children: list


class Tree(NamedTuple):
    """Merkle tree of a text: the hex root hash and the section nodes."""

    fingerprint: str
    sections: list[Branch]


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(content, digest_size=16, person=level).digest()


def _build_branch(level: bytes, children: list) -> Branch:
    digest = _digest(level, b"".join([child.digest for child in children]))
    return Branch(digest, children[0].start, children[-1].end, children)


def build_tree(text: str) -> Tree:
    """Build the Merkle tree of a text. Offsets are in code points with exclusive ends."""
    sections, paragraphs = [], []
    for line in PARAGRAPH.finditer(text):
        sentences = SENTENCE.finditer(text, *line.span())
        paragraph = _build_branch(
            b"paragraph",
            [
                Leaf(_digest(b"leaf", match[0].encode()), *match.span())
                for match in sentences
            ],
        )
        paragraphs.append(paragraph)
        if (
            paragraph.digest[0] % MEAN_SECTION_PARAGRAPHS == 0
            or line[0].count("\n") > 1
            or line.end() == len(text)
        ):
            sections.append(_build_branch(b"section", paragraphs))
            paragraphs = []
    return Tree(
        _digest(b"root", b"".join(section.digest for section in sections)).hex(),
        sections,
    )


def _unmatched_nodes(
    nodes: Sequence[Leaf | Branch], other_nodes: Sequence[Leaf | Branch]
) -> list:
    """Return the multiset difference ``nodes - other_nodes``, comparing by digest."""
    remaining_counts = Counter(node.digest for node in other_nodes)
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _spans(leaves: Sequence[Leaf]) -> list[Span]:
    spans: list[Span] = []
    for _, start, end in leaves:
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
        )
    return spans


def compare_trees(old: Tree, new: Tree) -> tuple[float, list[Span], list[Span]]:
    """Return the similarity of two texts, the spans removed from ``old``, and the spans added in ``new``.

    Only differing subtrees are traversed. Similarity is the fraction of both texts covered by matching nodes,
    so moving a paragraph changes the root hash but does not count as an edit.
    """
    if old.fingerprint == new.fingerprint:
        return 1.0, [], []
    old_nodes, new_nodes = old.sections, new.sections
    for _ in ("sections", "paragraphs"):
        old_nodes, new_nodes = [
            [
                child
                for branch in _unmatched_nodes(nodes, other_nodes)
                for child in branch.children
            ]
            for nodes, other_nodes in ((old_nodes, new_nodes), (new_nodes, old_nodes))
        ]
    removed = _spans(_unmatched_nodes(old_nodes, new_nodes))
    added = _spans(_unmatched_nodes(new_nodes, old_nodes))
    total_length = sum(tree.sections[-1].end for tree in (old, new) if tree.sections)
    return (
        1 - sum(end - start for start, end in removed + added) / total_length,
        removed,
        added,
    )


def with_merkle_trees(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` (hex root hash) and ``sections`` (subtrees) columns.

    Both depend only on the text. Null is treated as an empty string, which has no sections.
    """

    @F.arrow_udf(from_arrow_type(TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array([build_tree(text) for text in python_values(texts)], TREE_TYPE)

    return with_struct_fields(docs, build_trees(whole_text()))


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the versions stored in ``version_cols``.

    Adds or replaces the text's ``fingerprint`` and a ``versions`` array holding each version's ``fingerprint``,
    similarity from 0 to 1 (``likeness``), and the spans ``removed`` from the text and ``added`` in the version.
    Null is treated as an empty string, which has similarity 1 to itself and 0 to any other text. No rows are dropped.
    """

    @F.arrow_udf(from_arrow_type(COMPARISON_TYPE))
    def compare_batch(*columns: pa.Array) -> pa.Array:
        # Cache recent trees: in a revision history, one row's version is the next row's text.
        build_tree_cached = lru_cache(2 * len(columns))(build_tree)
        rows = []
        for texts in zip(*map(python_values, columns)):
            base_tree, *version_trees = map(build_tree_cached, texts)
            rows.append(
                (
                    base_tree.fingerprint,
                    [
                        (tree.fingerprint, *compare_trees(base_tree, tree))
                        for tree in version_trees
                    ],
                )
            )
        return pa.array(rows, COMPARISON_TYPE)

    return with_struct_fields(
        docs, compare_batch(whole_text(), *map(whole_text, version_cols))
    )
