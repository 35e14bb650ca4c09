"""Parse possibly malformed HTML into block elements and the text blocks they contain."""

import re
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their role in a page.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
# ARIA roles that mark an element as boilerplate.
BOILERPLATE_ROLES = "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar"
# Words in a class or id that mark an element as boilerplate, and layout words that override them, as in "has-sidebar".
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe topbar
    widget""".split()
)
LAYOUT_WORDS = frozenset("has no with without".split())
# Words that distinguish an article header, such as "entry-header", from a site header.
ARTICLE_WORDS = frozenset("article entry post story".split())
SITE_HEADER_WORDS = frozenset("global header main site top".split())
# Suspected boilerplate may wrap the article if it contains the headline and at least this many characters of prose.
MIN_WRAPPED_PROSE = 100
# The open elements that a start tag implicitly closes, up to the nearest enclosing container.
_IMPLIED_END_TAGS = {
    tag: siblings
    for siblings in (("li",), ("dt", "dd"), ("td", "th"), ("tr",))
    for tag in siblings
}
_CONTAINER_TAGS = frozenset("ul ol menu dl table".split())

_ATTRIBUTES_PATTERN = r"""(?:[^<>=]|=\s*"[^"]*"|=\s*'[^']*'|=(?!\s*["']))*"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |(?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
          |(?P<slash>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[\s/]{_ATTRIBUTES_PATTERN})?|[\s/][^<>]*)(?:>|\Z)
          |[!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CLASS_ID_ROLE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none|\saria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_BOILERPLATE_ROLE_RE = re.compile(
    rf"""\srole\s*=\s*["']?(?:{"|".join(BOILERPLATE_ROLES.split())})\b""", re.IGNORECASE
)
_WORD_CHARACTER_RE = re.compile(r"\w")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Elements of a page with the same name and ancestors are merged into one with a ``count``.

    ``blocks_before`` is the number of text blocks that precede the most recent occurrence.
    """

    tag: str
    name: str
    parent: "Element | None"
    count: int = 0
    blocks_before: int = 0
    children: "dict[str, Element]" = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed.

    ``prose`` is the number of characters outside links, or 0 if those characters only separate links.
    """

    text: str
    prose: int
    element: Element


@dataclass(eq=False, slots=True)
class _Furniture:
    """A skipped boilerplate element, identified by its tag's ``position``. Its stats exclude nested boilerplate."""

    position: int
    certain: bool
    outer: "_Furniture | None"
    prose: int = 0
    has_main: bool = False
    has_headline: bool = False


def parse_page(html: str | None) -> "Page":
    """Parse a page, and parse it again if the article was inside suspected boilerplate, such as a page-wide form."""
    page = Page(html)
    wrappers = page.wrappers()
    return Page(html, wrappers) if wrappers else page


class Page:
    """A parsed page: its ``elements``, parents before children, and its text ``blocks`` in document order.

    Scripts, styles, comments, hidden elements and anything the markup identifies as boilerplate are skipped, except
    for elements whose tag positions are listed in ``wrappers``.
    """

    def __init__(self, html: str | None, wrappers: Container[int] = ()) -> None:
        self.elements = [Element("", "", None, 1)]
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._doubtful: list[_Furniture] = []
        self._has_headline = False
        # Stack of open tags: (tag name, nearest block element, nearest boilerplate element, whether inside a link).
        self._open: list[tuple[str, Element, _Furniture | None, bool]] = [
            ("", self.elements[0], None, False)
        ]
        self._depths: dict[str, list[int]] = {}
        self._block_depths = [0]
        self._pieces: list[str] = []
        self._unlinked: list[str] = []

        html, position = html or "", 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["slash"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(html[position:])
        self._finish_block()

    def wrappers(self) -> set[int]:
        """Return the tag positions of suspected boilerplate elements that wrap the article.

        A wrapper contains either ``main``, or the only headline and at least as much prose as was retained.
        """

        def contains_article(candidate: _Furniture) -> bool:
            return candidate.has_main or (
                candidate.has_headline
                and not self._has_headline
                and candidate.prose >= min_prose_chars
            )

        min_prose_chars = max(
            sum(block.prose for block in self.blocks), MIN_WRAPPED_PROSE
        )
        wrapper = max(
            filter(contains_article, self._doubtful),
            key=lambda candidate: (candidate.has_main, candidate.prose),
            default=None,
        )
        positions = set()
        while wrapper:
            positions.add(wrapper.position)
            wrapper = wrapper.outer
        return positions

    def _add_text(self, text: str) -> None:
        _, _, boilerplate, in_link = self._open[-1]
        if boilerplate:
            boilerplate.prose += 0 if in_link else len(text.strip())
            return
        self._pieces.append(unescape(text))
        if not in_link:
            self._unlinked.append(self._pieces[-1])

    def _finish_block(self) -> None:
        if not self._pieces:
            return
        if text := _collapse_whitespace(self._pieces):
            prose_chars = len(text)
            if len(self._unlinked) < len(self._pieces):
                non_link_text = _collapse_whitespace(self._unlinked)
                prose_chars = (
                    len(non_link_text)
                    if _WORD_CHARACTER_RE.search(non_link_text)
                    else 0
                )
            self.blocks.append(Block(text, prose_chars, self._open[-1][1]))
        self._pieces, self._unlinked = [], []

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._finish_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if tag in BLOCK_TAGS:
            self._close(self._innermost(("p",)))
            if tag in _IMPLIED_END_TAGS and self._innermost(
                _IMPLIED_END_TAGS[tag]
            ) > self._innermost(_CONTAINER_TAGS):
                self._close(self._innermost(_IMPLIED_END_TAGS[tag]))

        _, element, boilerplate, in_link = self._open[-1]
        if not (boilerplate and boilerplate.certain):
            words = [
                word.lower()
                for name in _CLASS_ID_ROLE_RE.findall(attributes)
                for word in _NAME_WORD_RE.findall(name)
            ]
            if self._is_furniture(tag, attributes, words):
                boilerplate = _Furniture(position, True, boilerplate)
            elif (
                self._looks_like_furniture(tag, words)
                and position not in self._wrappers
            ):
                boilerplate = _Furniture(position, False, boilerplate)
                self._doubtful.append(boilerplate)

            if boilerplate:
                boilerplate.has_main |= tag == "main"
                boilerplate.has_headline |= tag == "h1"
            elif tag in BLOCK_TAGS:
                element = self._child(element, tag, words)
                self._has_headline |= tag == "h1"
        self._depths.setdefault(tag, []).append(len(self._open))
        self._block_depths.append(
            len(self._open) if tag in BLOCK_TAGS else self._block_depths[-1]
        )
        self._open.append((tag, element, boilerplate, in_link or tag == "a"))

    def _child(self, parent: Element, tag: str, words: list[str]) -> Element:
        name = ".".join([tag, *words])
        if name not in parent.children:
            parent.children[name] = Element(tag, name, parent)
            self.elements.append(parent.children[name])
        child = parent.children[name]
        child.count += 1
        child.blocks_before = len(self.blocks)
        return child

    def _is_furniture(self, tag: str, attributes: str, words: list[str]) -> bool:
        """Return whether the markup explicitly identifies the element as boilerplate."""
        if tag in BOILERPLATE_TAGS or (
            attributes
            and (
                _HIDDEN_RE.search(attributes) or _BOILERPLATE_ROLE_RE.search(attributes)
            )
        ):
            return True
        is_header = tag == "header" or (
            tag == "div" and "header" in words and SITE_HEADER_WORDS.issuperset(words)
        )
        return (
            is_header
            and ARTICLE_WORDS.isdisjoint(words)
            and not self._innermost(("article", "main"))
        )

    def _looks_like_furniture(self, tag: str, words: list[str]) -> bool:
        """Return whether the element is a form, is named like boilerplate, or is a nested article (e.g. a comment)."""
        has_boilerplate_name = (
            not BOILERPLATE_WORDS.isdisjoint(words)
            and LAYOUT_WORDS.isdisjoint(words)
            and tag != "main"
        )
        return (
            has_boilerplate_name
            or tag == "form"
            or (tag == "article" and self._has_headline and self._in_written_article())
        )

    def _in_written_article(self) -> bool:
        """Return whether the parser is inside an ``article`` element that already contains text."""
        depth = self._innermost(("article",))
        return depth > 0 and len(self.blocks) > self._open[depth][1].blocks_before

    def _end(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if tag in BLOCK_TAGS:
            self._finish_block()
        # An inline element's end tag does not close block elements opened inside it.
        if tag in BLOCK_TAGS or depth > self._block_depths[-1]:
            self._close(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()
            self._block_depths.pop()


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())
