"""Separate a site's template from its content by wrapper induction over its pages.

Text that is constant in its wrapper slot is template, and slots that vary are content. Ads, teasers
and comments also vary, so content is narrowed to the slot that holds most of it on a typical page.
Link lists, texts rotated from a small pool and elements marked up as boilerplate are excluded.
A single page has no constants, so only the narrowing step applies.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from hashlib import blake2b
from typing import NamedTuple

from hailscope.llm.dom import Block, Element, parse
from hailscope.llm.tree_matching import align, extract_layout

# A text is constant if it is on this many distinct pages and this share of pages with the slot.
MIN_SUPPORT = 3
CONSTANT_SHARE = 0.8

# Lower support threshold at which a text gets zero weight when locating the article.
MIN_SHARING_ARTICLES = 2

# A slot is a menu if more than this share of its text is link text or repeats across pages.
MENU_SHARE = 0.7

# Minimum share of its parent's variable text for an element to be the article container, and the
# lower threshold that applies if it contains the headline.
BULK_SHARE = 0.6
HEADLINED_SHARE = 0.25

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol dl li dt dd figure header".split()
)

# Sharing one of these generic labels does not imply that two siblings are related.
_LAYOUT_TAGS = frozenset("div table td tr".split())


class SlotValue(NamedTuple):
    """Hash, size and occurrence count (``times``) of a text at one layout position of a page."""

    place: int
    text: int
    chars: int
    link_chars: int
    headline: bool
    times: int


class SlotRule(NamedTuple):
    """Rule for a slot, inferred from a site's pages. ``constants`` maps text hash to support."""

    menu: bool
    typical_weight: float
    constants: Mapping[int, int]


class Page:
    """A parsed page: its layout and its DOM tree with boilerplate removed."""

    def __init__(self, html: str) -> None:
        self.tree, title = parse(html)
        self.layout, self.places = extract_layout(self.tree)
        _strip_boilerplate(self.tree, _length(_blocks(self.tree)))
        self._blocks = list(_blocks(self.tree))
        self.hashes = {b: _hash(f"{b.link_chars} {b.text}") for _, b in self._blocks}
        headings = (
            block.text
            for element, block in self._blocks
            if element.tag in _HEADING_TAGS
        )
        self.key = _hash(html)
        self.headings = _hash("\n".join([title, *headings]))

    def fillings(self) -> list[SlotValue]:
        """Return the slot values used, with the layout and headings, to infer the site template."""
        counts = Counter(
            (self.places[e], block, e.tag == "h1") for e, block in self._blocks
        )
        return [
            SlotValue(
                position,
                self.hashes[block],
                len(block.text),
                block.link_chars,
                is_headline,
                count,
            )
            for (position, block, is_headline), count in counts.items()
        ]

    def main_text(self, rules: Sequence[SlotRule]) -> str:
        """Extract the page's main text, given one rule per layout position."""
        return _PageScorer(self, rules).main_text(self.tree)


def extract_main_texts(html_pages: Sequence[str]) -> list[str]:
    """Extract each page's main text, using a wrapper induced in memory from all the pages."""
    pages = {html: Page(html) for html in dict.fromkeys(html_pages)}
    rules = _build_layout_rules(pages.values())
    texts = {html: page.main_text(rules[page.layout]) for html, page in pages.items()}
    return [texts[html] for html in html_pages]


def _build_layout_rules(pages: Collection[Page]) -> dict[str, list[SlotRule]]:
    """Infer the slot rules for each layout by comparing a site's distinct articles."""
    _, slot_paths = align(page.layout for page in pages)
    slots = {
        layout: [path[-1] for path in paths] for layout, paths in slot_paths.items()
    }
    slot_counts, filled_counts, site_values = Counter(), Counter(), []
    for page in _deduplicate_articles(pages, slots):
        page_values = [
            (slot_paths[page.layout][value.place], value) for value in page.fillings()
        ]
        slot_counts.update(slots[page.layout])
        filled_counts.update({path[-1] for path, _ in page_values})
        site_values += page_values

    support = Counter((path[-1], value.text) for path, value in site_values)
    chars = Counter()
    link_chars = Counter()
    repeated_chars = Counter()
    constants = defaultdict(dict)
    for (*_, slot), value in site_values:
        count = support[slot, value.text]
        chars[slot] += value.chars
        link_chars[slot] += value.link_chars
        repeated_chars[slot] += value.chars * (count > 1)
        if count >= max(MIN_SHARING_ARTICLES, CONSTANT_SHARE * filled_counts[slot]):
            constants[slot][value.text] = count
    menus = {
        s
        for s in chars
        if max(link_chars[s], repeated_chars[s]) > MENU_SHARE * chars[s]
    }

    total_weights = Counter()
    for path, value in site_values:
        if value.text not in constants[path[-1]]:
            non_link_chars = 0 if path[-1] in menus else value.chars - value.link_chars
            weight = value.times * (value.chars if value.headline else non_link_chars)
            total_weights.update(dict.fromkeys(path, weight))
    return {
        layout: [
            SlotRule(
                s in menus, total_weights[s] / max(slot_counts[s], 1), constants[s]
            )
            for s in slot_ids
        ]
        for layout, slot_ids in slots.items()
    }


class _PageScorer:
    """Scores a page's elements with its site's slot rules to locate the main content."""

    def __init__(self, page: Page, rules: Sequence[SlotRule]) -> None:
        self._places = page.places
        self._hashes = page.hashes
        self._rules = {
            element: rules[position] for element, position in page.places.items()
        }
        self._weights: dict[Element, int] = {}
        self._weigh(page.tree)

    def main_text(self, root: Element) -> str:
        """Extract the main text under the page's root element."""
        while root.tag != "article" and (container := self._container_in(root)):
            root = container
        is_article = root.tag == "article"

        def is_content(element: Element, block: Block) -> bool:
            if self._is_constant(element, block, MIN_SUPPORT):
                return is_article and element.tag == "h1"
            return is_article or element.tag == "h1" or not self._rules[element].menu

        blocks = _blocks(root, None if is_article else self._headline_to_body(root))
        return " ".join(
            block.text for element, block in blocks if is_content(element, block)
        )

    def _is_constant(self, element: Element, block: Block, min_support: int) -> bool:
        """Check if nearly all pages with the slot, and at least ``min_support``, have this text."""
        return self._rules[element].constants.get(self._hashes[block], 0) >= min_support

    def _weigh(self, element: Element) -> None:
        """Record each element's weight: the count of variable, non-link characters under it."""
        for child in element.children:
            if isinstance(child, Element):
                self._weigh(child)
        self._weights[element] = sum(
            self._weight(element, child) for child in element.children
        )

    def _weight(self, parent: Element, child: Element | Block) -> int:
        if isinstance(child, Element):
            return self._weights[child]
        if self._is_constant(parent, child, MIN_SHARING_ARTICLES):
            return 0
        if parent.tag == "h1":
            return len(child.text)
        return 0 if self._rules[parent].menu else len(child.text) - child.link_chars

    def _usual_weight(self, element: Element) -> float:
        return self._rules[element].typical_weight or self._weights[element]

    def _varying(self, parent: Element) -> list[Element]:
        return [
            c for c in parent.children if isinstance(c, Element) and self._weights[c]
        ]

    def _varying_tags(self, element: Element) -> set[str]:
        return {element.tag}.union(*map(self._varying_tags, self._varying(element)))

    def _container_in(self, parent: Element) -> Element | None:
        """Return the child that contains the whole article, if any."""
        children = self._varying(parent)
        tags = {
            child: self._varying_tags(child)
            for child in children
            if child.tag not in _PROSE_TAGS
        }
        total = sum(
            {
                self._places[child]: self._usual_weight(child) for child in children
            }.values()
        )

        def score_candidate(child: Element) -> tuple[bool, bool, float]:
            share = self._usual_weight(child) / total
            child_tags = tags[child]
            has_semantic_tag = (
                "main" in child_tags
                or "article" in child_tags
                and ("h1" in child_tags or share > 0.5)
            )
            return (
                has_semantic_tag,
                {"h1", "p"} <= child_tags and share >= HEADLINED_SHARE,
                share,
            )

        best = max(tags, key=score_candidate, default=None)
        siblings = [child for child in children if child is not best]
        if best is None or any(
            self._belong_together(best, other) for other in siblings
        ):
            return None
        has_semantic_tag, has_headline, share = score_candidate(best)
        has_direct_text = self._weights[parent] > sum(
            self._weights[child] for child in children
        )
        is_ambiguous = has_direct_text or any(
            other not in tags or "h1" in tags[other] for other in siblings
        )
        return (
            best
            if has_semantic_tag
            or not is_ambiguous
            and (has_headline or share >= BULK_SHARE)
            else None
        )

    def _belong_together(self, left: Element, right: Element) -> bool:
        labels_match = left.label == right.label and left.label not in _LAYOUT_TAGS
        return labels_match or self._places[left] == self._places[right]

    def _headline_to_body(self, root: Element) -> list[Element | Block]:
        """Trim leading and trailing children that are neither prose nor part of the body."""
        body = max(self._varying(root), key=self._usual_weight, default=None)

        def is_text(child: Element | Block) -> bool:
            if (
                isinstance(child, Block)
                or child.tag in _PROSE_TAGS
                or child.tag in ("section", "table")
            ):
                return True
            return self._belong_together(child, body) or "h1" in self._varying_tags(
                child
            )

        text_indices = [
            i
            for i, c in enumerate(root.children)
            if self._weight(root, c) and is_text(c)
        ]
        return (
            root.children[text_indices[0] : text_indices[-1] + 1]
            if text_indices
            else root.children
        )


def _deduplicate_articles(
    pages: Iterable[Page], slots: Mapping[str, list[int]]
) -> Iterator[Page]:
    """Drop pages that share at least half their text with earlier pages with the same headings."""
    seen = set()
    for page in sorted(pages, key=lambda page: page.key):
        slot_ids = slots[page.layout]
        sizes = {
            (page.headings, slot_ids[v.place], v.text): v.chars for v in page.fillings()
        }
        new_chars = sum(
            chars for text_key, chars in sizes.items() if text_key not in seen
        )
        if 2 * new_chars > sum(sizes.values()):
            yield page
        seen.update(sizes)


def _hash(text: str) -> int:
    digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _strip_boilerplate(
    element: Element, page_chars: int, in_article: bool = False
) -> None:
    in_article = in_article or element.tag in ("article", "main")
    content_children = []
    for child in element.children:
        if isinstance(child, Element):
            if child.furniture and not _is_mislabelled_boilerplate(
                child, page_chars, in_article
            ):
                continue
            _strip_boilerplate(child, page_chars, in_article)
        content_children.append(child)
    element.children = content_children


def _is_mislabelled_boilerplate(
    element: Element, page_chars: int, in_article: bool
) -> bool:
    """Check if flagged boilerplate actually holds the article heading or wraps most of the page."""
    tags = _collect_tags(element)
    if "main" in tags or "h1" in tags and (in_article or "article" in tags):
        return True
    share = _length(_blocks(element)) / max(page_chars, 1)
    return "p" in tags and (
        "h1" in tags and share > 0.5 or element.tag == "form" and share > 0.9
    )


def _blocks(
    element: Element, children: Sequence[Element | Block] | None = None
) -> Iterator[tuple[Element, Block]]:
    """Yield ``(parent, block)`` for each text block under ``element``, or just ``children``."""
    for child in element.children if children is None else children:
        if isinstance(child, Element):
            yield from _blocks(child)
        else:
            yield element, child


def _length(blocks: Iterable[tuple[object, Block]]) -> int:
    return sum(len(block.text) for _, block in blocks)


def _collect_tags(element: Element) -> set[str]:
    child_tags = (
        _collect_tags(child) for child in element.children if isinstance(child, Element)
    )
    return {element.tag}.union(*child_tags)
