"""Parse an HTML page into blocks of visible text, each annotated with features of its enclosing markup."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from typing import NamedTuple

# Elements grouped by their effect on text flow. All other elements are inline.
_CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section".split()
)
_PARAGRAPHS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements whose id indicates their purpose. A heading's id only repeats its text.
_NAMED_BY_ID = _CONTAINERS | {"ol", "p", "table", "td", "ul"}

# Elements and class, id or role keywords that mark page chrome (text that is not part of the article).
_PAGE_CHROME_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg template video".split()
)
_PAGE_CHROME_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr newsletter notice "
    "pager pagination popup promo related replies reply share social sponsor sponsored subscribe".split()
)
# The page chrome keywords that indicate user comments.
_DISCUSSION_WORDS = frozenset({"comment", "comments", "replies", "reply"})
# Elements and keywords that mark layout regions. These rarely contain the article, but wrappers use the same names.
_LAYOUT_ELEMENTS = frozenset({"form", "header"})
_LAYOUT_WORDS = frozenset(
    "banner header masthead menu menubar modal nav navbar navigation sidebar toolbar topbar widget".split()
)
# A class name made up of only these keywords marks the element as content, regardless of its other names.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | [!?][^>]*+>?
           | (script|style|textarea|title|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy classes, which describe an element's features or topic rather than its purpose.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

OUTSIDE, IN_MAIN, IN_ARTICLE = range(3)
BODY = 0


@dataclass(slots=True)
class _MarkedRegion:
    """The span of an element marked as layout or page chrome. Defaults to the whole page."""

    start: int = 0
    end: float = math.inf
    depth: int = 0
    is_furniture: bool = False
    is_content: bool = False


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    name: str
    mark: _MarkedRegion
    # The tag of the nearest block element and the ID of the nearest container.
    block: str = "body"
    container: int = BODY
    scope: int = OUTSIDE
    in_link: bool = False
    in_code: bool = False
    article: int = 0


class Block(NamedTuple):
    """A text block with its ``tag``, container ID, scope, and whether it is mostly link text.

    Containers with the same tag and class share an ID. Declared articles are numbered from 1, and ``article`` is
    the number of the innermost enclosing one, or 0 if there is none.
    """

    text: str
    tag: str
    container: int
    scope: int
    is_links: bool
    article: int
    # The span of the innermost enclosing marked region, the number of such regions, and whether any is page chrome.
    mark_start: int
    mark_end: float
    n_marks: int
    is_furniture: bool
    # Whether every enclosing chrome element also has a content class, as in class="entry-content comments-open".
    is_content: bool

    @property
    def n_words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def names_furniture(self) -> bool:
        return not _PAGE_CHROME_WORDS.isdisjoint(_tokenize_names(self.text))

    @property
    def names_discussion(self) -> bool:
        return not _DISCUSSION_WORDS.isdisjoint(_tokenize_names(self.text))


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Malformed HTML is handled much as in a browser: end tags may be omitted, and unmatched ones are ignored.
    """
    parser, offset = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.add_text(page[offset : match.start()])
        offset = match.end()
        closing, tag, attributes = match.group("closing", "name", "attributes")
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, offset)
    parser.add_text(page[offset:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._open = [_Element("", _MarkedRegion())]
        self._n_open = Counter()
        self._containers: dict[tuple[str, str], int] = {}
        self._last_start = self._n_articles = 0
        self._texts: list[tuple[str, _Element, bool]] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(
            html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
        )
        if self._open[-1].in_link:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str, offset: int) -> None:
        is_block = tag in _PARAGRAPHS or tag in _CONTAINERS
        if is_block:
            self._end_block()
            self._close_implied(tag)
        if tag == "br":
            self._pieces.append(" ")
        if (
            tag in _VOID
            or tag in ("html", "head", "body")
            or not is_block
            and tag != "a"
            and attributes[-1:] == "/"
        ):
            return
        parent, self._last_start = self._open[-1], offset
        role, classes, is_layout, is_chrome = _classify_element(tag, attributes, parent)
        region, container = parent.mark, parent.container
        if is_layout or is_chrome:
            self._end_block()
            region = replace(region, start=offset, end=math.inf, depth=region.depth + 1)
        if is_chrome:
            region.is_content = _has_content_class(classes) and (
                region.is_content or not region.is_furniture
            )
            region.is_furniture = True
        self._n_articles += role == "article"
        if tag in _CONTAINERS:
            container = (
                self._containers.setdefault((tag, classes), offset)
                if classes
                else offset
            )
        self._n_open[tag] += 1
        self._open.append(
            _Element(
                tag,
                region,
                tag if is_block else parent.block,
                container,
                IN_ARTICLE if role == "article" else max(parent.scope, role == "main"),
                parent.in_link or tag == "a",
                parent.in_code or tag in ("pre", "code"),
                self._n_articles if role == "article" else parent.article,
            )
        )

    def close(self, tag: str) -> None:
        while self._n_open[tag]:
            element = self._open[-1]
            if is_marked := element.mark is not self._open[-2].mark:
                element.mark.end = self._last_start
            if is_marked or element.name == element.block:
                self._end_block()
            self._n_open[self._open.pop().name] -= 1
            if element.name == tag:
                return
        if tag in ("p", "br"):
            self._pieces.append(" ")

    def finish(self) -> list[Block]:
        self._end_block()
        blocks = []
        for text, element, is_links in self._texts:
            region = element.mark
            context = (element.block, element.container, element.scope)
            region_fields = (
                region.start,
                region.end,
                region.depth,
                region.is_furniture,
                region.is_content,
            )
            blocks.append(
                Block(text, *context, is_links, element.article, *region_fields)
            )
        return blocks

    def _close_implied(self, tag: str) -> None:
        while (
            block := self._open[-1].block
        ) == "p" or block in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.close(block)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._texts.append(
                    (text, self._open[-1], 2 * self._link_chars > len(text))
                )
            self._pieces, self._link_chars = [], 0


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(names)}


def _has_content_class(classes: str) -> bool:
    return any(
        words and words <= _CONTENT_WORDS
        for words in map(_tokenize_names, classes.split())
    )


def _classify_element(
    tag: str, attributes: str, parent: _Element
) -> tuple[str, str, bool, bool]:
    """Return an element's role (its tag by default), its classes, and flags for layout and for chrome or hidden."""
    # A header inside an article contains the article's title, so it does not count as layout.
    exempt = {"header"} if parent.scope else set()
    is_layout = tag in _LAYOUT_ELEMENTS and tag not in exempt
    is_chrome = tag in _PAGE_CHROME_ELEMENTS
    # Inside code, classes are only used for syntax highlighting.
    if not attributes or parent.in_code:
        return tag, "", is_layout, is_chrome
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    name_attrs = ("class", "role", "id") if tag in _NAMED_BY_ID else ("class", "role")
    names = _DESCRIPTIVE_NAME.sub(
        "", " ".join(attr_values.get(key, "") for key in name_attrs)
    )
    words = _tokenize_names(names) - exempt
    is_hidden = "hidden" in attr_values or bool(
        _INVISIBLE_STYLE.search(attr_values.get("style", ""))
    )
    return (
        attr_values.get("role", tag),
        attr_values.get("class", ""),
        is_layout or not words.isdisjoint(_LAYOUT_WORDS),
        is_chrome or is_hidden or not words.isdisjoint(_PAGE_CHROME_WORDS),
    )
