"""Parse an HTML page's visible text into blocks linked to their position in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = (
    "ad ads adsbygoogle adv advert advertisement adverts alert banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus foot footer gdpr header masthead menu modal nav navigation newsletter notice pager "
    "pagination popup promo related replies reply respond share sharing side signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# A keyword with an optional position prefix or container suffix, e.g. "topnav" or "commentlist".
_BOILERPLATE_NAME = re.compile(
    f"(?:bottom|left|main|page|reader|right|site|sub|top|user)?(?:{'|'.join(_BOILERPLATE_WORDS)})"
    "(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
_MAIN_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_PAGE_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# An invalid numeric character reference that may exceed Python's integer conversion limit.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning blocks ``first:end``, with state inherited from its ancestors.

    ``box`` is the nearest block-level element, ``article`` the nearest ``<article>``, and
    ``furniture`` the nearest boilerplate element; each may be the element itself. A class or id can
    set ``in_main``, but ``in_declared_main`` requires a tag or role. Tags inside ``embedded``
    content, such as graphics or form controls, never start or end a block.
    """

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    first: int = 0
    end: int = 0
    hidden: bool = False
    embedded: bool = False
    in_link: bool = False
    in_main: bool = False
    in_declared_main: bool = False
    article: "Element | None" = None
    furniture: "Element | None" = None
    box: "Element | None" = None


@dataclass(frozen=True, slots=True)
class Block:
    """Contiguous text between block-level tags, with whitespace collapsed."""

    text: str
    link_share: float
    box: Element
    furniture: Element | None

    @property
    def plain_chars(self) -> float:
        """The length of the text outside links."""
        return len(self.text) * (1 - self.link_share)


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into text blocks in document order, tolerating malformed or truncated markup."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("&#65533", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("")
        self._current.box = self._current
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pending: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        is_block_level = not (
            tag in _INLINE_TAGS or tag in _EMBEDDED_TAGS or self._current.embedded
        )
        if is_block_level:
            while (
                container := self._current.box
            ).tag == "p" or container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(container)
            if not self._current.hidden:
                self._end_block()
        self._current = self._child(tag, dict(attrs), is_block_level)
        self._open[tag].append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        # A misnested inline end tag must not close the enclosing block.
        if tag not in _INLINE_TAGS or element.box is self._current.box:
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pending.append((data, self._current))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard an unterminated trailing tag or comment so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._current.parent:
            self._close(self._current)
        self._end_block()
        self._current.end = len(self.blocks)

    def _child(
        self, tag: str, attrs: dict[str, str | None], is_block_level: bool
    ) -> Element:
        parent = self._current
        is_boilerplate = is_main = is_hidden = False
        if attrs and tag not in ("html", "body"):
            names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
            is_boilerplate, is_main = _classify_names(names)
            is_hidden = "hidden" in attrs or bool(
                _HIDING_STYLE.search(attrs.get("style") or "")
            )
        child = Element(
            tag,
            parent,
            depth=parent.depth + 1,
            first=len(self.blocks),
            hidden=parent.hidden or is_hidden or tag in _EMBEDDED_TAGS,
            embedded=parent.embedded or tag in _EMBEDDED_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            in_main=parent.in_main or is_main or tag == "main",
            in_declared_main=parent.in_declared_main
            or "main" in (tag, attrs.get("role")),
        )
        is_boilerplate = is_boilerplate or tag in _BOILERPLATE_TAGS or tag == "form"
        child.furniture = child if is_boilerplate else parent.furniture
        child.article = child if tag == "article" else parent.article
        child.box = child if is_block_level else parent.box
        return child

    def _close(self, element: Element) -> None:
        """Close an open element and all of its open descendants."""
        while self._current is not element.parent:
            node = self._current
            if node.box is node and not node.hidden:
                self._end_block()
            node.end = len(self.blocks)
            self._open[node.tag].pop()
            self._current = node.parent

    def _end_block(self) -> None:
        if not self._pending:
            return
        pending, self._pending = self._pending, []
        if text := " ".join("".join(data for data, _ in pending).split()):
            fragments = [
                (len(data), element) for data, element in pending if data.strip()
            ]
            link_chars = sum(length for length, element in fragments if element.in_link)
            all_boilerplate = all(element.furniture for _, element in fragments)
            boilerplate = fragments[0][1].furniture if all_boilerplate else None
            link_density = link_chars / sum(length for length, _ in fragments)
            self.blocks.append(
                Block(text, link_density, self._current.box, boilerplate)
            )


def is_landmark(element: Element) -> bool:
    """Return whether the element is boilerplate by tag, ignoring less reliable attribute hints."""
    return element.tag in _BOILERPLATE_TAGS


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_main)`` based on an element's class, id and role values."""
    words = {
        word.lower() for word in _NAME_WORD.findall(_PAGE_MODIFIER_CLASS.sub("", names))
    }
    return any(map(_BOILERPLATE_NAME.fullmatch, words)), not words.isdisjoint(
        _MAIN_CONTENT_WORDS
    )
