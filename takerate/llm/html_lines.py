"""Parse possibly malformed HTML into text lines annotated with metadata from the markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches a comment, declaration, or tag (capturing slash, name and attributes), even if truncated at end of input.
MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A decimal character reference that is too long to parse as an integer.
OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
# End tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}

# Elements that begin and end a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain prose.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Elements whose content is not rendered as page text.
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements, ARIA roles, and class or id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "comment comments disqus recommended related replies".split()
)
# Keywords that indicate boilerplate on their own, but may also be part of a page wrapper's name, e.g. "sidebar-left".
LAYOUT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Classes and ids that identify the article, and prefixes of modifier classes that only describe it.
ARTICLE_NAME = re.compile("(article|entry|post|story)[-_]?(body|content|text)|article")
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Page zones a line can belong to, in increasing order of precedence when nested.
UNMARKED, MAIN, ARTICLE, LAYOUT, FURNITURE, UNSEEN = range(6)


class Line(NamedTuple):
    """A block's text and zone, with flags for whether it is prose and whether it is mostly link text."""

    text: str
    zone: int
    is_prose: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str
    block: str
    zone: int
    is_prose: bool
    is_link: bool


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    role = attributes.get("role")
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if tag in HIDDEN_TAGS or is_hidden:
        return UNSEEN
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    words = {
        word
        for name in names
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
        or LAYOUT_WORDS.intersection(names)
    ):
        return FURNITURE
    if tag == "article" or role == "article" or any(map(ARTICLE_NAME.fullmatch, names)):
        return ARTICLE
    if tag == "main" or role == "main":
        return MAIN
    is_page_header = (tag == "header" or "header" in words) and parent_zone not in (
        MAIN,
        ARTICLE,
    )
    return (
        LAYOUT if tag == "form" or is_page_header or words & LAYOUT_WORDS else UNMARKED
    )


class _LineParser:
    def __init__(self) -> None:
        self.title, self.lines = "", []
        self._open = [_Element("", "", UNMARKED, False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[tuple[str, _Element]] = []

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.close(self._open[-1].block)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(attribute_text)
        }
        if parent.block == "pre":
            attributes.pop("class", None)
        if tag in PROSE_TAGS and tag != "p":
            attributes.pop("id", None)
        element_zone = _classify_zone(tag, attributes, parent.zone)
        zone = (
            element_zone
            if parent.zone == LAYOUT and element_zone != UNMARKED
            else max(element_zone, parent.zone)
        )
        block = tag if tag in BLOCK_TAGS else parent.block
        self._open.append(
            _Element(
                tag,
                block,
                zone,
                parent.is_prose or tag in PROSE_TAGS,
                parent.is_link or tag == "a",
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        initial_depth = self._n_open[tag]
        while initial_depth and self._n_open[tag] == initial_depth:
            self._n_open[self._open.pop().tag] -= 1

    def add_text(self, data: str) -> None:
        if "&" in data:
            data = unescape(
                OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", data)
            )
        if self._open[-1].tag == "title":
            self.title = self.title or data
        self._parts.append((data, self._open[-1]))

    def end_line(self) -> None:
        if not self._parts:
            return
        # Exclude inline boilerplate, such as a share link, from lines that have content.
        has_content = any(
            element.zone < LAYOUT and data.strip() for data, element in self._parts
        )
        parts = [
            (data, element)
            for data, element in self._parts
            if element.zone < (LAYOUT if has_content else UNSEEN)
        ]
        self._parts.clear()
        if text := " ".join("".join(data for data, _ in parts).split()):
            element = next(element for data, element in parts if data.strip())
            n_link_chars = sum(
                len(data) for data, part_element in parts if part_element.is_link
            )
            self.lines.append(
                Line(text, element.zone, element.is_prose, 2 * n_link_chars > len(text))
            )


def parse_lines(html: str) -> tuple[str, list[Line]]:
    """Extract the page title and the visible text of each block.

    Character references are decoded, and whitespace within a block is collapsed. Classes inside ``pre`` and
    heading ids describe code and sections rather than page layout, so zone classification ignores them.
    """
    parser, position = _LineParser(), 0
    while markup := MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        slash, tag, attribute_text = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if tag and not slash:
            parser.open(tag, attribute_text)
        if (
            slash
            or attribute_text == "/"
            or attribute_text.endswith((" /", '"/', "'/"))
        ):
            parser.close(tag)
        elif tag in RAW_TEXT_ENDS:
            position = RAW_TEXT_ENDS[tag].search(html, position).start()
            parser.add_text(html[markup.end() : position])
    parser.add_text(html[position:])
    parser.end_line()
    return parser.title, parser.lines
