"""Wrapper induction: learn where a site's main content is from a few sample pages.

The DOM trees are aligned by simple tree matching (Yang, 1991) and merged into one tree of slots,
as in partial tree alignment (Zhai and Liu, 2005). Text that appears in the same slot on nearly
every page is template text, and slots that vary are content. Ads, teasers and comments also vary,
so the article is extracted from around the slot with the most variable text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile, product, takewhile
from statistics import fmean

from namesift.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Template text must appear on at least this fraction of the pages that populate its slot.
TEMPLATE_FREQUENCY_THRESHOLD = 0.8

# Articles can share sentences by chance, so text within variable content must appear on at least
# this many pages to count as template text.
MIN_PAGES_FOR_INLINE_TEMPLATE = 4

# A page that shares this fraction of its text with an earlier page is a near-duplicate and is
# excluded from template frequency counts, unless the remaining text is a separate article.
DUPLICATE_OVERLAP_THRESHOLD = 0.8

# Minimum length for text to be treated as prose rather than a date, counter or slogan.
PROSE_CHARS = 100

# Weight of text in repeated records, such as teasers and comments, relative to article text.
RECORD_WEIGHT = 0.2

# Elements that structure text within an article and therefore never contain the whole article.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)


@dataclass(eq=False)
class Slot:
    """A position in the site's layout, with its DOM nodes keyed by page index."""

    label: str
    children: list[Slot]
    nodes: dict[int, list[Node]]

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()


@dataclass
class _Container:
    """A candidate element for the article body, with its ancestor containers (root first) and the
    weighted size of its non-template, non-link text."""

    node: Node
    ancestors: list[Node]
    weight: float = 0


def extract_main_texts(pages: Sequence[Node]) -> list[str]:
    """Return the article text of each page, with blocks separated by blank lines.

    No template can be detected from a single page or its duplicates, so extraction then relies on
    the page structure alone.
    """
    wrapper = induce_wrapper(pages)
    template = find_template_blocks(pages, wrapper)
    containers = [_find_candidate_containers(page, template) for page in pages]
    weights = {c.node: c.weight for candidates in containers for c in candidates}
    # Rank by the slot's mean weight to find an article even if it is shorter than an ad on its page.
    mean_weights = {}
    for slot in wrapper.walk():
        if slot_nodes := [
            node for nodes in slot.nodes.values() for node in nodes if node in weights
        ]:
            mean_weights |= dict.fromkeys(
                slot_nodes, fmean(map(weights.get, slot_nodes))
            )

    bodies = (
        max(candidates, key=lambda c: (mean_weights[c.node], c.weight))
        for candidates in containers
    )
    return [
        "\n\n".join(block.text for block in _extract_article_blocks(body, template))
        for body in bodies
    ]


def find_template_blocks(pages: Sequence[Node], wrapper: Slot) -> set[Node]:
    """Return the text nodes that belong to the site's template."""
    page_indices = distinct_page_indices(pages)
    article_blocks = {
        block
        for page in pages
        for node in _find_article_nodes(page)
        for block in node.blocks()
    }
    template = set()
    for slot in wrapper.walk():
        if slot.label != TEXT_TAG:
            continue
        page_texts = [
            {node.text for node in slot.nodes[i]}
            for i in page_indices
            if i in slot.nodes
        ]
        counts = Counter(text for texts in page_texts for text in texts)
        is_constant = all(count == len(page_texts) for count in counts.values())
        for block in (node for nodes in slot.nodes.values() for node in nodes):
            min_pages = MIN_PAGES_FOR_INLINE_TEMPLATE
            if is_constant and block not in article_blocks:
                min_pages = min(min_pages, max(2, len(page_indices)))
            if counts[block.text] >= max(
                min_pages, TEMPLATE_FREQUENCY_THRESHOLD * len(page_texts)
            ):
                template.add(block)
    return template


def induce_wrapper(pages: Sequence[Node]) -> Slot:
    """Build the wrapper by aligning each page in turn, adding slots for unmatched nodes."""
    wrapper = Slot("body", [], {})
    for page_index, page in enumerate(pages):
        _merge_into_wrapper(wrapper, _collapse_nodes([page], page_index, {}), {})
    return wrapper


def simple_tree_matching(
    a: Slot, b: Slot, cache: dict
) -> tuple[int, list[tuple[int, int]]]:
    """Return the size of the maximum matching of two trees and the matched child index pairs.
    The matching preserves labels, parents and sibling order. Results are memoized in `cache`.
    """
    if a.label != b.label:
        return 0, []
    if (a, b) in cache:
        return cache[a, b]
    # Skip children whose label is on one side only: they cannot match and would enlarge the DP table.
    labels = {x.label for x in a.children} & {y.label for y in b.children}
    if not labels:
        return 1, []
    xs, ys = (
        [idx for idx, c in enumerate(tree.children) if c.label in labels]
        for tree in (a, b)
    )
    scores = [
        [simple_tree_matching(a.children[x], b.children[y], cache)[0] for y in ys]
        for x in xs
    ]
    dp = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, j in product(reversed(range(len(xs))), reversed(range(len(ys)))):
        dp[i][j] = max(scores[i][j] + dp[i + 1][j + 1], dp[i + 1][j], dp[i][j + 1])

    pairs, i, j = [], 0, 0
    while dp[i][j]:
        if scores[i][j] and dp[i][j] == scores[i][j] + dp[i + 1][j + 1]:
            pairs.append((xs[i], ys[j]))
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    cache[a, b] = 1 + dp[0][0], pairs
    return cache[a, b]


def _merge_into_wrapper(wrapper: Slot, page: Slot, cache: dict) -> None:
    _, pairs = simple_tree_matching(wrapper, page, cache)
    wrapper.nodes.update(page.nodes)
    children, next_i, next_j = [], 0, 0
    for i, j in pairs:
        _merge_into_wrapper(wrapper.children[i], page.children[j], cache)
        children += [
            *wrapper.children[next_i:i],
            *page.children[next_j:j],
            wrapper.children[i],
        ]
        next_i, next_j = i + 1, j + 1
    wrapper.children = children + wrapper.children[next_i:] + page.children[next_j:]


def _collapse_nodes(
    nodes: list[Node], page_index: int, hash_cache: dict[Node, int]
) -> Slot:
    """Collapse nodes with the same structure into one slot so lists of any length can be aligned."""
    children_by_hash = defaultdict(list)
    for node in nodes:
        for child in node.children:
            children_by_hash[_structure_hash(child, hash_cache)].append(child)
    children = [
        _collapse_nodes(group, page_index, hash_cache)
        for group in children_by_hash.values()
    ]
    return Slot(nodes[0].label, children, {page_index: nodes})


def _structure_hash(node: Node, hash_cache: dict[Node, int]) -> int:
    """Hash the node's label together with the distinct structure hashes of its children."""
    if node not in hash_cache:
        hash_cache[node] = hash(
            (
                node.label,
                frozenset(_structure_hash(c, hash_cache) for c in node.children),
            )
        )
    return hash_cache[node]


def distinct_page_indices(pages: Sequence[Node]) -> list[int]:
    """Return the indices of pages that have text and are not near-duplicates of an earlier page."""
    distinct: dict[int, set[str]] = {}
    for page_index, page in enumerate(pages):
        texts = {block.text for block in page.blocks()}
        min_overlap = DUPLICATE_OVERLAP_THRESHOLD * sum(map(len, texts))
        similar = [
            other
            for other in distinct.values()
            if sum(map(len, texts & other)) >= min_overlap
        ]
        if texts and (
            not similar or _has_unique_article(page, texts.difference(*similar))
        ):
            distinct[page_index] = texts
    return list(distinct)


def _has_unique_article(page: Node, unique_texts: set[str]) -> bool:
    """Check whether a page's unique text is an article inside a large template, rather than ads or
    comments around a duplicate article. Both give the same overlap ratio, so position is used.
    """
    headline_articles = list(filter(_has_headline, _find_article_nodes(page)))
    scope = headline_articles[0] if len(headline_articles) == 1 else page
    heading_tag = min(
        (node.tag for node in scope.walk() if node.tag in HEADING_TAGS), default=None
    )
    headline_blocks = {
        block
        for node in scope.walk()
        if node.tag == heading_tag
        for block in node.blocks()
    }
    blocks = [
        block
        for block in scope.blocks()
        if block in headline_blocks or not block.linked
    ]
    shared = {block for block in blocks if block.text not in unique_texts}

    unique_blocks = (block for block in blocks if block not in shared)
    if article_blocks := list(
        dropwhile(lambda block: block not in headline_blocks, unique_blocks)
    ):
        return sum(block.size for block in article_blocks[1:]) > article_blocks[0].size
    if scope is not page:
        return False

    # A shared headline may be the site name. Associate it with the first prose that follows it.
    if heading_tag == "h1":
        blocks = dropwhile(lambda block: block not in headline_blocks, blocks)
    if heading_tag:
        blocks = takewhile(
            lambda block: block not in shared or block.size < PROSE_CHARS, blocks
        )
    leading_blocks = set(blocks) - shared
    return any(
        body.weight
        >= max(PROSE_CHARS, (1 - DUPLICATE_OVERLAP_THRESHOLD) * body.node.size)
        and not leading_blocks.isdisjoint(body.node.blocks())
        for body in _find_candidate_containers(page, shared)
    )


def _find_article_nodes(page: Node) -> list[Node]:
    return [node for node in page.walk() if node.tag == "article"]


def _extract_article_blocks(body: _Container, template: set[Node]) -> list[Node]:
    """Return the non-template blocks of the `article` element containing the headline or body text.
    Fall back to those from the last headline before the body text to the end of its container.
    """
    page, *_ = path = [*body.ancestors, body.node]
    headline_articles = list(filter(_has_headline, _find_article_nodes(page)))
    if articles := (
        headline_articles
        if len(headline_articles) == 1
        else [node for node in path if node.tag == "article"]
    ):
        return [block for block in articles[0].blocks() if block not in template]

    blocks = [block for block in page.blocks() if block not in template]
    body_blocks = set(body.node.blocks())
    if not (
        body_indices := [i for i, block in enumerate(blocks) if block in body_blocks]
    ):
        return []
    headline_blocks = {
        block for node in page.walk() if node.tag == "h1" for block in node.blocks()
    }
    headline_indices = [
        i
        for i, block in enumerate(blocks[: body_indices[-1] + 1])
        if block in headline_blocks
    ]
    lead = blocks[min(headline_indices[-1:] + body_indices[:1]) : body_indices[0]]
    lead = [block for block in lead if block in headline_blocks or not block.linked]
    return (
        lead + blocks[body_indices[0] : body_indices[-1] + 1] if body.weight else lead
    )


def _find_candidate_containers(page: Node, template: set[Node]) -> list[_Container]:
    """Find and weight the candidate containers for the article body. Text is attributed to the
    nearest container or, inside a repeated record, to the container of the record list.
    """
    containers = [_Container(page, [])]

    def visit(node: Node, container: _Container, multiplier: float) -> None:
        label_counts = Counter(child.label for child in node.children)
        for child in node.children:
            is_repeated = label_counts[child.label] > 1
            if child.text:
                container.weight += (
                    0 if child.linked or child in template else multiplier * child.size
                )
            elif child.tag in _TEXT_BLOCK_TAGS or multiplier < 1:
                visit(child, container, multiplier)
            elif is_repeated and (
                child.tag == "section" or _has_only_text_children(child)
            ):
                visit(child, container, multiplier)
            elif is_repeated and child.label != child.tag and not _has_headline(child):
                visit(child, container, RECORD_WEIGHT)
            else:
                containers.append(
                    _Container(child, [*container.ancestors, container.node])
                )
                visit(child, containers[-1], multiplier)

    visit(page, containers[0], 1.0)
    return containers


def _has_only_text_children(node: Node) -> bool:
    return all(child.text for child in node.children)


def _has_headline(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())
