"""Main-content extraction from web pages by scoring each page's DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. A
container's score is discounted by its link density. The top-scoring container is kept, along with
any siblings that appear to be part of the same content.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.frames import with_small_arrow_batches, null_to_empty

# HTML tags, grouped by their role in text extraction.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "address article aside blockquote body center details dialog div dl fieldset figure footer "
    "form header hgroup hr html main menu nav ol section table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
# Closing one of these closes all open descendants, and no tag inside one closes an outer paragraph.
_SCOPE_TAGS = _BLOCK_TAGS | _BOILERPLATE_TAGS
# Elements that a start tag implicitly closes, innermost first. Any block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Tokens in a class, id or role that indicate boilerplate or main content, respectively.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_CONTENT_NAMES = set("article content entry main post story".split())
# A boilerplate token with a position prefix or layout suffix, such as "topnav" or "cookiebar".
_COMPOUND_NAME = re.compile(
    f"(?:bottom|left|main|page|right|side|site|sub|top)?({'|'.join(sorted(_BOILERPLATE_NAMES))})"
    "(?:area|bar|block|box|list|section|slot|unit|wrap|wrapper)?"
)
# A modifier or topic class, such as "has-sidebar", which does not describe the element's own role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*")

_CONTENT_BONUS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, without markup or boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Malformed or truncated markup is parsed on a best-effort
    basis. A null or empty page, or one with no main content, yields an empty string. All rows are
    preserved, including duplicates, and any existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array([_main_text(page.as_py()) for page in html_batch], pa.string())

    return with_small_arrow_batches(pages).withColumn(
        "text", main_text_udf(null_to_empty("html"))
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    dropped: bool = False
    suspect: bool = False
    named_content: bool = False
    in_link: bool = False
    points: float = 0
    chars: int = 0
    link_chars: int = 0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        bonus = _CONTENT_BONUS if self.named_content and self.points else 0
        return (self.points + bonus) * (1 - self.link_density())


class _Block(NamedTuple):
    owner: _Element
    text: str
    link_chars: int


class _Page(HTMLParser):
    """Parses a page into elements (parents first) and text blocks (in document order)."""

    def __init__(self, markup: str):
        super().__init__()
        self._current = root = _Element("root")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open = Counter()
        self._text = []
        self._link_chars = 0
        # Truncate overlong numeric character references, as int() rejects thousands of digits.
        self.feed(re.sub(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*", r"&#\1", markup))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag == implied_tag:
                    self.handle_endtag(implied_tag)
            if not self._current.dropped:
                self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._current = self._describe(tag, dict(attrs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        # Closing an inline element does not close a block that was opened inside it.
        while tag in _SCOPE_TAGS or self._current is not self._current.block:
            if self._current.tag in _BLOCK_TAGS and not self._current.dropped:
                self._end_block()
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] = max(self._open[closed_tag] - 1, 0)
            if closed_tag == tag:
                return
        self._open[tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._current.dropped:
            self._text.append(data)
            if self._current.in_link and self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start, report)

    def _describe(self, tag: str, attrs: dict) -> _Element:
        parent = self._current
        is_hidden = False
        tokens = {tag}
        if attrs:
            style = (attrs.get("style") or "").replace(" ", "").lower()
            is_hidden = "hidden" in attrs or "display:none" in style
            attr_text = " ".join(
                attrs.get(name) or "" for name in ("class", "id", "role")
            )
            tokens |= _attribute_tokens(attr_text)
        if parent.article:
            tokens.discard("header")
        element = _Element(
            tag, parent, dropped=parent.dropped or is_hidden or tag in _BOILERPLATE_TAGS
        )
        element.block = element if tag in _SCOPE_TAGS else parent.block
        element.in_link = "href" in attrs if tag == "a" else parent.in_link
        element.article = element if tag == "article" else parent.article
        element.named_content = not tokens.isdisjoint(_CONTENT_NAMES)
        if tag == "form" or (
            tokens & _BOILERPLATE_NAMES and tag not in ("html", "body")
        ):
            element.suspect = tag in _BLOCK_TAGS
            element.dropped |= tag not in _BLOCK_TAGS and parent.block.tag != "pre"
        return element

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(_Block(self._current.block, text, link_chars))
            self._text, self._link_chars = [], 0


@lru_cache(maxsize=256)
def _attribute_tokens(naming: str) -> frozenset[str]:
    """Split class, id and role values into normalized tokens, ignoring qualifier classes."""
    tokens = map(
        str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", _QUALIFIER.sub("", naming))
    )
    return frozenset(
        match[1] if (match := _COMPOUND_NAME.fullmatch(token)) else token
        for token in tokens
    )


def _main_text(markup: str) -> str:
    page = _Page(markup)
    _drop_unlikely_candidates(page.elements)
    blocks = [block for block in page.blocks if not block.owner.dropped]
    _propagate_scores(blocks, page.elements)
    top_candidate = max(page.elements, key=_Element.score)
    selected = (
        _with_siblings(top_candidate, page.elements) if top_candidate.score() else set()
    )
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    return "\n\n".join(
        block.text
        for block in blocks
        if block.owner in selected and not _is_link_heavy(block)
    )


def _drop_unlikely_candidates(elements: list[_Element]) -> None:
    """Drop forms and what is named like furniture, unless it wraps the headline or main part."""
    wrappers = set()
    for element in reversed(elements[1:]):
        if element in wrappers or (
            element.tag in ("h1", "main") and not element.dropped
        ):
            wrappers.update(
                [element, element.parent] if element.tag != "header" else []
            )
    for element in elements[1:]:
        element.dropped |= element.parent.dropped or (
            element.suspect and element not in wrappers
        )


def _propagate_scores(blocks: list[_Block], elements: list[_Element]) -> None:
    for owner, text, link_chars in blocks:
        owner.chars += len(text)
        owner.link_chars += link_chars
        block_score = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        ancestor = owner.parent if owner.tag in _PARAGRAPH_TAGS else owner
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * block_score
                ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _with_siblings(candidate: _Element, elements: list[_Element]) -> set[_Element]:
    """Return the top candidate, or its enclosing article, plus siblings that look like content."""
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * candidate.score())
    in_article, candidate = (
        candidate.article is not None,
        candidate.article or candidate,
    )
    while (
        candidate.parent
        and candidate.parent.chars == candidate.chars
        and not in_article
    ):
        candidate = candidate.parent

    def is_content(sibling: _Element) -> bool:
        if sibling.tag in _PARAGRAPH_TAGS and not in_article:
            return sibling.link_density() < _PROSE_LINK_DENSITY
        return sibling.score() >= min_score

    return {
        candidate,
        *(
            element
            for element in elements
            if element.parent is candidate.parent and is_content(element)
        ),
    }


def _is_link_heavy(block: _Block) -> bool:
    """Return whether a block is mostly links and is not marked up as prose."""
    is_prose = (
        block.owner.article
        or block.owner.tag == "p"
        or block.owner.tag in _HEADING_TAGS
    )
    return not is_prose and block.link_chars > _MENU_LINK_DENSITY * len(block.text)
