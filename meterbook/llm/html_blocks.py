"""Parse HTML into text blocks annotated with features from their ancestor elements."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import regex

# Page zones inferred from the markup, from least to most article-like. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = ZONES = range(4)

# HTML tag categories: void (no content), non-rendered, and block-level.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "iframe noscript object script style svg template title".split()
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Tags and class, id or role keywords that conventionally identify each zone.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_MAIN_WORDS = {"content", "main"}

# Classes like "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER_PATTERN = regex.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with|without)[-_][\w-]*"
)

# Paths are truncated to this many of the nearest names, regardless of nesting depth.
_MAX_PATH_NAMES = 48

# Unterminated markup consumes the rest of the page, so no input is scanned twice.
_MARKUP_PATTERN = regex.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?][^>]*+>?
      | <(?P<unshown>{"|".join(_NON_RENDERED_TAGS)})(?:\s[^>]*+)?(?<!/)>
            .*?(?:</(?P=unshown)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    regex.IGNORECASE | regex.DOTALL | regex.VERBOSE,
)
_ATTRIBUTE_PATTERN = regex.compile(r"""([^\s=/]+)\s*+(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = regex.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = regex.compile("&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A structural HTML element.

    Attributes:
        words: Keywords from its class, id and role attributes.
        chars: The number of non-link text characters it contains, including descendants.
        titled: Whether it is or contains an ``<h1>``.
        path: Tags and keywords of the element and its ancestors, nearest first.
        heading_zone: The zone for its headings; differs from ``zone`` inside an article header.
    """

    tag: str
    parent: Element | None = None
    words: frozenset[str] = frozenset()
    chars: int = 0
    titled: bool = False
    path: tuple[str, ...] = ()
    zone: int = UNMARKED
    heading_zone: int = UNMARKED
    open_block: Block | None = None


@dataclass(eq=False)
class Block:
    """A run of text uninterrupted by block-level elements or line breaks."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def extract_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[pos : match.start()])
        (end_slash, tag, attributes), pos = (
            match.group("end", "tag", "rest"),
            match.end(),
        )
        if end_slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(html[pos:])
    for block in parser.blocks:
        block.text = " ".join("".join(block.pieces).split())
        block.link_chars = min(block.link_chars, len(block.text))
        block.element.chars += len(block.text) - block.link_chars
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.chars += element.chars
        element.parent.titled |= element.titled
    for element in elements:
        _assign_path_and_zone(element, root.chars)
    return parser.blocks


class _BlockParser:
    """Parser that tolerates missing or unmatched end tags and skips non-boilerplate inline tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._top = self.elements[0]
        self._open: Counter[str] = Counter()
        self._link_in: Element | None = None

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._link_in = self._top
        if tag in _BLOCK_TAGS:
            while self._open["p"] or self._top.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_top()
        if tag in _BLOCK_TAGS or tag == "br":
            self._top.open_block = None
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in _BLOCK_TAGS and attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        element = Element(
            tag, self._top, _extract_name_words(tag, attributes), titled=tag == "h1"
        )
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
        is_boilerplate = _has_boilerplate_name(element) and not self._open["pre"]
        if tag in _BLOCK_TAGS or is_boilerplate or self._open[tag]:
            self.elements.append(element)
            self._top = element
            self._open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_in = None
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            self._close_top()

    def text(self, data: str) -> None:
        top = self._top
        if "&" in data:
            data = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", data))
        if top.open_block is None and not data.strip():
            return
        if top.open_block is None:
            top.open_block = Block(top)
            self.blocks.append(top.open_block)
        top.open_block.pieces.append(data)
        top.open_block.link_chars += len(data.strip()) * (self._link_in is not None)

    def _close_top(self) -> None:
        if self._link_in is self._top:
            self._link_in = None
        self._open[self._top.tag] -= 1
        self._top.open_block = None
        self._top = self._top.parent


def _extract_name_words(tag: str, attributes: str) -> frozenset[str]:
    words = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "id" and tag in _HEADING_TAGS:
            # Use only the first word; the rest of a heading id is usually a slug of its text.
            words += _NAME_WORD_PATTERN.findall(value)[:1]
        elif name in ("class", "id", "role", "itemprop"):
            words += _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", value))
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.append("[hidden]")
    return frozenset(map(str.lower, words))


def _has_boilerplate_name(element: Element) -> bool:
    has_keyword = "[hidden]" in element.words or not _BOILERPLATE_WORDS.isdisjoint(
        element.words
    )
    return has_keyword or element.tag in _BOILERPLATE_TAGS


def _assign_path_and_zone(element: Element, page_chars: int) -> None:
    """Derive an element's path and zone from its parent. Descendants inherit the boilerplate zone.

    An element with an ``<h1>`` and most of the page's text is not boilerplate, regardless of its
    name: classes such as "sidebar-left" describe layout, and some sites wrap every page in a form.
    A header inside an article or main element is boilerplate except for its headings.
    """
    parent = element.parent
    tag = element.tag
    words = element.words
    is_boilerplate = _has_boilerplate_name(element)
    if is_boilerplate and element.titled and 2 * element.chars > page_chars:
        is_boilerplate = False
        words = words - _BOILERPLATE_WORDS
        tag = "div" if tag in _BOILERPLATE_TAGS else tag
    element.path = (f"<{tag}", *sorted(words), *parent.path)[:_MAX_PATH_NAMES]
    if tag != "main" and (is_boilerplate or parent.zone == FURNITURE):
        element.zone = FURNITURE
    elif tag == "article" or words & _ARTICLE_WORDS:
        element.zone = ARTICLE
    else:
        element.zone = max(
            MAIN if tag == "main" or words & _MAIN_WORDS else UNMARKED, parent.zone
        )
    element.heading_zone = element.zone
    in_article = parent.heading_zone == ARTICLE or "<main" in parent.path
    if (
        element.zone == FURNITURE
        and in_article
        and (not is_boilerplate or _is_header_only_boilerplate(element))
    ):
        element.heading_zone = parent.heading_zone
    if tag in _HEADING_TAGS:
        element.zone = element.heading_zone


def _is_header_only_boilerplate(element: Element) -> bool:
    """Check whether a "header" tag or keyword is the element's only boilerplate signal."""
    tag = "div" if element.tag == "header" else element.tag
    return not _has_boilerplate_name(Element(tag, words=element.words - {"header"}))
