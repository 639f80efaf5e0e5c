"""Parse the visible text of an HTML page into lines, one per block, annotated with structural metadata."""

import html
import re
from collections import Counter
from collections.abc import Hashable
from dataclasses import dataclass, field
from typing import NamedTuple

# Matches a comment, a non-rendered raw text element, a tag or a declaration. Any of these may be truncated.
_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by category.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    table tbody tfoot thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset html main section summary td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th".split())

# Keywords in class names, ids and roles that commonly indicate boilerplate.
_COMMENT_KEYWORDS = frozenset("comment comments disqus replies reply respond".split())
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo
    cookie cookies dialog foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Class names with these prefixes describe an element's features or topic, not its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Container id for content directly under the body.
ROOT_CONTAINER_ID = 0


class Line(NamedTuple):
    """One block of text.

    `slot` is a hash of its tag path, and `container` is the id of the nearest enclosing element that is not plain
    prose markup. `is_furniture` is true if the markup identifies the line as boilerplate rather than article content.
    """

    text: str
    slot: int
    container: int
    is_furniture: bool
    in_article: bool
    directly_in_article: bool
    in_main: bool


@dataclass(slots=True)
class _Element:
    """An open element and the state that its descendants inherit."""

    tag: str = ""
    slot: int = 0
    container: int = ROOT_CONTAINER_ID
    article: int | None = None
    in_main: bool = False
    is_furniture: bool = False
    is_article_header: bool = False
    is_link: bool = False
    is_hidden: bool = False


def parse_html_lines(page: str) -> list[Line]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Tolerates malformed markup and runs in linear time. If the page has an article, or failing that a main section,
    everything outside it is flagged as boilerplate.
    """
    parser, position = _LineParser(), 0
    for token in _TOKEN_PATTERN.finditer(page):
        parser.add_text(page[position : token.start()])
        position = token.end()
        _, is_closing, tag, attributes = token.groups()
        if is_closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_line()

    content_lines = [line for line in parser.lines if not line.is_furniture]
    if any(line.in_article for line in content_lines):
        return [
            line if line.in_article else line._replace(is_furniture=True)
            for line in parser.lines
        ]
    if any(line.in_main for line in content_lines):
        return [
            line if line.in_main else line._replace(is_furniture=True)
            for line in parser.lines
        ]
    return parser.lines


@dataclass
class _LineParser:
    """Tracks open elements, implicitly closes those with optional end tags, and accumulates text into lines."""

    lines: list[Line] = field(default_factory=list)
    _stack: list[_Element] = field(default_factory=lambda: [_Element()])
    _open_tags: Counter = field(default_factory=Counter)
    _pieces: list[str] = field(default_factory=list)
    _has_unlinked_words: bool = False
    _containers: dict[Hashable, int] = field(default_factory=dict)

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            self._pieces.append(text := html.unescape(raw_text))
            self._has_unlinked_words |= not self._stack[-1].is_link and any(
                map(str.isalnum, text)
            )

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            elem = self._stack[-1]
            in_article = elem.article is not None
            is_menu_entry = not (self._has_unlinked_words or in_article) and any(
                map(str.isalnum, text)
            )
            is_boilerplate = elem.is_furniture or is_menu_entry
            self.lines.append(
                Line(
                    text,
                    elem.slot,
                    elem.container,
                    is_boilerplate,
                    in_article,
                    elem.container == elem.article,
                    elem.in_main,
                )
            )
        self._pieces, self._has_unlinked_words = [], False

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag not in _VOID_TAGS:
                self._pop_through("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self._pop_through(tag)
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                self._describe(tag, _parse_attributes(attributes) if attributes else {})
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        # An inline element's end tag does not close a block opened inside it.
        if (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            self._pop_through(tag)

    def _pop_through(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._stack.pop().tag] -= 1

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        element = _Element(
            tag,
            parent.slot,
            parent.container,
            parent.article,
            parent.in_main,
            parent.is_furniture,
            parent.is_article_header,
            parent.is_link or (tag == "a" and "href" in attributes),
            parent.is_hidden or tag in _HIDDEN_TAGS or _is_hidden(attributes),
        )
        if tag not in _BLOCK_TAGS or tag in ("html", "body"):
            return element

        words = _extract_name_words(attributes)
        element.slot = hash((parent.slot, tag))
        if tag not in _PROSE_TAGS or "class" in attributes:
            # Siblings with the same tag and class, such as an article's paragraphs, share one container.
            container_key = (
                (parent.container, tag, attributes["class"])
                if "class" in attributes
                else object()
            )
            element.container = self._containers.setdefault(
                container_key, len(self._containers) + 1
            )
        if tag == "main" or attributes.get("role") == "main":
            element.in_main, element.is_furniture = True, False
        elif tag == "article":
            # Following the HTML spec, treat a nested article as a comment on the outer one.
            element.is_furniture |= parent.article is not None or not words.isdisjoint(
                _COMMENT_KEYWORDS
            )
            element.article = element.container
        elif tag == "h1" and parent.is_article_header:
            element.is_furniture, element.container = False, parent.article
        elif not parent.is_furniture and (
            tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        ):
            element.is_furniture = True
            element.is_article_header = parent.article is not None and "header" in {
                tag,
                *words,
            }
        return element


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = (
        name
        for key in attributes.keys() & {"class", "id", "role"}
        for name in attributes[key].split()
    )
    non_modifiers = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return {
        word.lower()
        for name in non_modifiers
        for word in _NAME_WORD_PATTERN.findall(name)
    }
