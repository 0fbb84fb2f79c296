"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements nested beyond this depth become siblings, as in browsers. No text is lost.
MAX_DEPTH = 100

TEXT_TAG = "#text"

# Elements that do not start a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Rules for optional end tags: (open tags that a start tag closes, tags that bound the search).
_CELL_CLOSE_RULE = ({"td", "th"}, {"table"})
_DEFINITION_CLOSE_RULE = ({"dd", "dt"}, {"dl"})
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    "td": _CELL_CLOSE_RULE,
    "th": _CELL_CLOSE_RULE,
    "dd": _DEFINITION_CLOSE_RULE,
    "dt": _DEFINITION_CLOSE_RULE,
}

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe".split()
)
# Class names that describe the content or the layout, such as `tag-social` or `has-sidebar`.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Node:
    """A block element, or a text node (tag `TEXT_TAG`) between two block boundaries.

    Two nodes can be aligned only if they have the same `label`. `size` is the number of characters
    in the subtree, and `linked` is true for a text node that is mostly link text.
    """

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    is_furniture: bool = False
    text: str = ""
    size: int = 0
    linked: bool = False

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def blocks(self) -> list[Node]:
        """Return the text nodes of this subtree in document order."""
        return [node for node in self.walk() if node.text]


def parse_page(html: str) -> Node:
    """Parse HTML into a tree of readable text, dropping elements marked as boilerplate.

    Character references are decoded and whitespace is collapsed to single spaces. Always returns
    a tree, which may be just an empty root.
    """
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and on overlong numeric character references.
    html = _OVERLONG_REFERENCE.sub(
        r"&#\1", html.removeprefix("\ufeff").replace("<![", "<! [")
    )
    builder.feed(html)
    builder.close()
    _prune(builder.root, builder.root.size, in_article=False)
    return builder.root


def _prune(node: Node, page_size: int, in_article: bool) -> None:
    def should_keep(child: Node) -> bool:
        if child.is_furniture or (child.tag == "header" and not in_article):
            return _wraps_content(child, page_size)
        return child.size > 0

    node.children = list(filter(should_keep, node.children))
    for child in node.children:
        if child.children:
            _prune(child, page_size, in_article or child.tag in ("article", "main"))


def _wraps_content(node: Node, page_size: int) -> bool:
    """Return whether apparent boilerplate, such as a form or unclosed menu, wraps the article."""
    tags = {descendant.tag for descendant in node.walk()}
    has_body = "article" in tags or (node.tag != "header" and 2 * node.size > page_size)
    return "main" in tags or ("h1" in tags and has_body)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        self.open = [self.root]
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        # The tag of the element being skipped, if any, and counts of the tags open inside it.
        self.unread_tag = None
        self.open_unread = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread_tag:
            self.open_unread[tag] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self._end_text()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            label, is_boilerplate = _classify_element(tag, dict(attrs))
            # In a code block, a class such as `comment` is only syntax highlighting.
            if tag in SKIPPED_TAGS or (
                tag in INLINE_TAGS and is_boilerplate and self.open[-1].tag != "pre"
            ):
                self.unread_tag, self.open_unread = tag, Counter()
            elif tag in INLINE_TAGS:
                self.in_link |= tag == "a"
            else:
                self._start_block(Node(tag, label, is_furniture=is_boilerplate))

    def handle_endtag(self, tag: str) -> None:
        if self.unread_tag and self.open_unread[tag]:
            self.open_unread[tag] -= 1
        elif tag == self.unread_tag:
            self.unread_tag = None
        elif tag in INLINE_TAGS:
            self.in_link &= tag != "a"
        elif self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag}):
            # Closing a block also closes any unclosed elements inside it.
            self.unread_tag, self.in_link = None, False

    def handle_data(self, data: str) -> None:
        if not self.unread_tag:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.in_link else 0

    def close(self) -> None:
        # Drop a tag or comment truncated by the end of the input, as browsers do. HTMLParser
        # would convert it to text, in quadratic time.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_from(1)

    def _start_block(self, node: Node) -> None:
        if node.tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[node.tag])
        closes_parent = self.open[-1].tag == "p" or len(self.open) > MAX_DEPTH
        self._end_from(len(self.open) - closes_parent)
        self.open[-1].children.append(node)
        self.open.append(node)

    def _end(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> bool:
        """Close the innermost open element matching `tags` and return whether one was found."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in boundary_tags:
                break
            if self.open[depth].tag in tags:
                self._end_from(depth)
                return True
        return False

    def _end_from(self, depth: int) -> None:
        self._end_text()
        while len(self.open) > depth:
            size = self.open.pop().size
            self.open[-1].size += size

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            parent = self.open[-1]
            is_link_text = 2 * self.link_chars > len(text)
            parent.children.append(
                Node(TEXT_TAG, TEXT_TAG, text=text, size=len(text), linked=is_link_text)
            )
            parent.size += len(text)
        self.pieces, self.link_chars = [], 0


def _classify_element(tag: str, attributes: dict[str, str | None]) -> tuple[str, bool]:
    """Return an element's label and whether it is hidden or marked as boilerplate."""
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    if not names:
        return tag, is_hidden or tag in BOILERPLATE_TAGS
    # Check only the class of a heading, since its id is usually generated from its text.
    names_to_check = attributes.get("class") or "" if tag in HEADING_TAGS else names
    words = map(
        str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names_to_check))
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
        words
    )
    # Later classes and numbers tend to differ from page to page, as in `post post-17 featured`.
    return (
        " ".join([tag, *_DIGITS.sub("", names).split()[:1]]),
        is_hidden or is_boilerplate,
    )
