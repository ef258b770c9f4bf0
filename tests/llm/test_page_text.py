"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takerate.llm.page_text import extract_main_text, shared_line_indices
from takerate.llm.queries import page_main_text
from tests.llm.corpus import CLASHING_NAMES, random_text
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def extract(frame):
    def run(rows):
        pages = frame(rows, "page_id bigint, url string, html string")
        return extract_main_text(
            pages.withColumns(dict.fromkeys([*CLASHING_NAMES, "text"], F.lit("extra")))
        )

    return run


def unmarked_page(section, paragraphs):
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<title>{paragraphs[0]}</title><div>Welcome to {section}</div>{body}<div>Imprint of {section}</div>"


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(lines, other_lines):
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        diagonal = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(diagonal, lcs_length(left[1:], right), lcs_length(left, right[1:]))

    indices = shared_line_indices(lines, other_lines)
    remaining = iter(other_lines)
    assert len(indices) == lcs_length(lines, other_lines) and all(
        lines[i] in remaining for i in indices
    )


def test_report_contains_text_blocks_of_each_article(spark, medium_dir):
    expected = []
    for page_id, url, page in run_sql(
        "SELECT page_id, url, html FROM pages", medium_dir
    )[1]:
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(
        page_main_text(spark, medium_dir).drop("n_template_lines"), expected
    )


def test_page_diff_removes_section_templates_without_semantic_markup(extract, rng):
    articles = [
        (i, f"part{i % 5}", [random_text(rng, 12) for _ in range(3)])
        for i in range(120)
    ]
    rows = [
        (i, f"https://site.example/{section}/{i}", unmarked_page(section, lines))
        for i, section, lines in articles
    ]
    assert_rows_equal(
        extract(rows).drop("url"),
        [(i, "\n".join(lines), 2) for i, _, lines in articles],
    )


def test_template_detection_ignores_duplicates_revisions_and_other_hosts(extract, rng):
    article = [random_text(rng, 30) for _ in range(10)]
    other = [random_text(rng, 30)]
    updated = [*article, "Update"]
    contents = {
        "a/1": other,
        "a/2": article,
        "a/2#top": article,
        "a/3": updated,
        "a/4": other,
        "b/1": other,
    }
    rows = [
        (i, f"http://{url}", unmarked_page("news", lines))
        for i, (url, lines) in enumerate(contents.items())
    ]
    for unmatched_url in ("a/2#top", "b/1"):
        contents[unmatched_url] = [
            "Welcome to news",
            *contents[unmatched_url],
            "Imprint of news",
        ]
    assert_rows_equal(
        extract(rows).select("page_id", "text"),
        enumerate(map("\n".join, contents.values())),
    )


MARKED_PAGES = {
    "<p>a &amp;&#32;&lt;b&gt;\n\t <i>c</i>d<p>e<br>f": "a & <b> cd\ne\nf",
    '<script>x = "</p>"</script><style>p {}</style><!-- note --><p>text<span hidden>unseen</span>': "text",
    "<header>Site</header><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer>": "Title\nBody",
    '<main><p>Body</p><div class="ad">Buy</div><form>Name</form><div id="comments"><article><p>Me': "Body",
    '<div class="sidebar-left"><aside>Links</aside>stray<article><h2 id="comments">On comments': "On comments",
    '<article class="has-comments"><p>Body</article><div class="sidebar"><article><p>Teaser': "Body",
    '<ul><li><a href="/">Home</a><li><a href="/b">News</a></ul><p class="cookie-notice">OK?<p>Story': "Story",
    '<article><pre>x <span class="comment"># why</span></pre></div></b></article><div>After</div>': "x # why",
}


def test_page_without_neighbours_is_extracted_from_markup(extract):
    actual = extract(
        (i, f"http://host{i}.example/", page) for i, page in enumerate(MARKED_PAGES)
    )
    assert_rows_equal(
        actual.select("page_id", "text"), enumerate(MARKED_PAGES.values())
    )


def test_keeps_shared_paragraph_and_removes_shared_widget_inside_article(extract):
    page = "<article><p>Story {}</p><p>Free to reuse.</p><div>Print this page</div></article>"
    actual = extract((i, f"http://site.example/{i}", page.format(i)) for i in range(2))
    assert_rows_equal(
        actual.drop("url"), [(i, f"Story {i}\nFree to reuse.", 1) for i in range(2)]
    )


def test_handles_edge_case_rows_and_empty_input(extract):
    many_lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "http://a/", None, ""),
        (2, "http://a/", "", ""),
        (None, None, "<p>no address", "no address"),
        (3, "not a url", "<div>" * 5000 + "deep", "deep"),
        *[(4, "http://b/", "<p>".join(many_lines), "\n".join(many_lines))] * 2,
        (5, "", "<<![x]><p a='", "<"),
        (6, "", f"&#{'1' * 5000};" + "<a " * 50_000, "\N{REPLACEMENT CHARACTER}"),
    ]
    assert_rows_equal(
        extract(row[:3] for row in rows).drop("n_template_lines"),
        [(*row[:2], row[3]) for row in rows],
    )
    assert extract([]).isEmpty()
