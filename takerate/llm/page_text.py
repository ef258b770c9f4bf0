"""Extract the main text of web pages by diffing each against adjacent pages from the same site.

Pages with similar URLs share a template. Pages are sorted by host and path, each is aligned with the previous
and next page by the longest common subsequence (LCS) of their lines, and shared lines are removed.
Pages are range-partitioned evenly regardless of host, so a very large site is spread over many tasks.

Diffing cannot detect ads that vary between pages or distinguish a template from a paragraph that two
articles share. The result is therefore checked against the markup, which takes precedence when it marks a
block as boilerplate or article prose.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from takerate.llm.adjacent import with_adjacent
from takerate.llm.arrays import python_values
from takerate.llm.frames import whole_text
from takerate.llm.html_lines import ARTICLE, parse_lines

PAGE_TYPE = pa.struct(
    {
        "host": pa.string(),
        "title": pa.string(),
        "lines": pa.string(),
        "standings": pa.binary(),
    }
)
RESULT_TYPE = pa.struct([("text", pa.string()), ("n_template_lines", pa.int64())])

# Line labels based on markup alone: not article content, content unless shared, or always content.
OUTSIDE, DOUBTFUL, VOUCHED = range(3)

# A page with the same title and at least this much text overlap is a version of the article, not a template.
VERSION_SHARE = 0.8


class _Page(NamedTuple):
    host: str
    title: str
    lines: list[str]
    standings: bytes


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths


def _align(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the items of ``left`` in an LCS with ``right``, using linear space (Hirschberg 1975)."""
    if len(left) <= 1 or not len(right) or np.array_equal(left, right[: len(left)]):
        return np.isin(left, right)
    head, tail = np.array_split(left, 2)
    split_idx = np.argmax(
        _lcs_lengths(head, right) + _lcs_lengths(tail[::-1], right[::-1])[::-1]
    )
    return np.concatenate(
        [_align(head, right[:split_idx]), _align(tail, right[split_idx:])]
    )


def shared_line_indices(lines: Sequence[str], other_lines: Sequence[str]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    if not codes:
        return []
    indices = np.array([i for i, line in enumerate(lines) if line in codes])
    left, right = (
        np.array([codes[line] for line in side if line in codes])
        for side in (lines, other_lines)
    )
    return indices[_align(left, right)].tolist()


def _parse_page(host: str, html: str) -> tuple[str, str, str, bytes]:
    title, lines = parse_lines(html)
    best_zone = max((line.zone for line in lines if line.zone <= ARTICLE), default=None)
    line_labels = bytearray()
    for line in lines:
        if line.zone == ARTICLE and line.is_prose:
            line_labels.append(DOUBTFUL if line.is_links else VOUCHED)
        else:
            line_labels.append(
                DOUBTFUL if line.zone == best_zone and not line.is_links else OUTSIDE
            )
    return host, title, "\n".join(line.text for line in lines), bytes(line_labels)


def _find_template_lines(page: _Page, neighbour: _Page | None) -> list[int]:
    """Return indices of template lines shared with ``neighbour``; empty if it is a duplicate or on another host."""
    if neighbour is None or not page.host or neighbour.host != page.host:
        return []
    shared_indices = shared_line_indices(page.lines, neighbour.lines)
    lengths = [
        len(line) * (label != OUTSIDE)
        for line, label in zip(page.lines, page.standings)
    ]
    overlap_threshold = (
        VERSION_SHARE if page.title and page.title == neighbour.title else 1
    )
    return (
        shared_indices
        if sum(lengths[i] for i in shared_indices) < overlap_threshold * sum(lengths)
        else []
    )


def _main_text(page: _Page, *neighbours: _Page | None) -> tuple[str, int]:
    shared_indices = {
        i for neighbour in neighbours for i in _find_template_lines(page, neighbour)
    }
    template_indices = {i for i in shared_indices if page.standings[i] != VOUCHED}
    content_indices = (i for i, label in enumerate(page.standings) if label != OUTSIDE)
    return "\n".join(
        page.lines[i] for i in content_indices if i not in template_indices
    ), len(template_indices)


def _to_pages(parsed: pa.Array) -> list[_Page | None]:
    fields = zip(*map(python_values, parsed.flatten()))
    return [
        (
            None
            if line_labels is None
            else _Page(host, title, lines.split("\n")[: len(line_labels)], line_labels)
        )
        for host, title, lines, line_labels in fields
    ]


def _host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = (
        r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
    )
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each row's main ``text`` from ``html``, along with ``page_id``, ``url`` and ``n_template_lines``.

    The text has one line per article block; ``n_template_lines`` counts the lines removed by diffing. Null or
    empty HTML yields empty text. Extraction uses markup alone for a page that has no URL, is the only one on
    its host, or is adjacent only to its own duplicates. Pages with the same URL are ordered by id, duplicate
    rows are preserved, and other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(PAGE_TYPE))
    def parse(hosts: pa.Array, documents: pa.Array) -> pa.Array:
        return pa.array(
            [*map(_parse_page, python_values(hosts), python_values(documents))],
            PAGE_TYPE,
        )

    @F.arrow_udf(from_arrow_type(RESULT_TYPE))
    def remove_boilerplate(
        current: pa.Array, preceding: pa.Array, following: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                *map(
                    _main_text,
                    _to_pages(current),
                    _to_pages(preceding),
                    _to_pages(following),
                )
            ],
            RESULT_TYPE,
        )

    host, path = _host_and_path(whole_text("url"))
    sort_key = F.concat_ws(
        "\t", host, path, F.lpad(F.col("page_id").cast("string"), 20, "0")
    )
    parsed = pages.select(
        "page_id",
        "url",
        sort_key.alias("address"),
        parse(host, whole_text("html")).alias("page"),
    )
    result = remove_boilerplate("page", "preceding", "following").alias("result")
    extracted = with_adjacent(parsed, "address", "page").select(
        "page_id", "url", result
    )
    return extracted.select("page_id", "url", "result.*")
