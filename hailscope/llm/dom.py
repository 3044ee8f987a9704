"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Deeper elements are flattened into their ancestor, as in browsers; their text is preserved.
MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe|template)[\s/>].*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_INLINE_TAGS = frozenset(
    """a abbr acronym area b base bdi bdo big cite code col data del dfn em embed font i img input
    ins kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike strong
    sub sup time track tt u var wbr""".split()
)
_NODELESS_TAGS = frozenset(["html", "head", "body", "hr"])

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select span svg video".split()
)
_BOILERPLATE_TAGS = _CONTROL_TAGS - {"span"} | set(
    "aside dialog footer form header menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|is|tag|category)[-_]\S*")


class Block(NamedTuple):
    """Decoded, whitespace-normalized text between block boundaries, and its link text length."""

    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``label`` is its tag and the words of its class, id and role."""

    tag: str
    label: str
    furniture: bool = False
    children: list[Element | Block] = field(default_factory=list)


def parse(html: str) -> tuple[Element, str]:
    """Parse any string into a tree (without scripts, styles or comments) and raw title markup."""
    builder, position, title = _TreeBuilder(), 0, ""
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        skipped_tag, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        elif skipped_tag and skipped_tag.lower() == "title":
            title = title or markup[0]
    builder.add_text(html[position:])
    return builder.finish(), title


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Element("html", "html")]
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, source: str) -> None:
        text = unescape(
            _LONG_CHAR_REF_PATTERN.sub(r"&#\1", source) if "&#" in source else source
        )
        self._parts.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _INLINE_TAGS
            or tag == "span"
            and _make_element(tag, attributes).furniture
        ):
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while tag not in _CONTROL_TAGS and self._open[-1].tag in (
                "p",
                *tags_to_close,
            ):
                self._open.pop()
            is_self_closing = tag in _CONTROL_TAGS and attributes.endswith("/")
            if (
                not is_self_closing
                and tag not in _NODELESS_TAGS
                and len(self._open) < MAX_DEPTH
            ):
                element = _make_element(tag, attributes)
                self._open[-1].children.append(element)
                self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS or tag == self._open[-1].tag:
            self._end_block()
            self._in_link = False
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    del self._open[depth:]
                    break

    def finish(self) -> Element:
        self._end_block()
        return self._open[0]

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._open[-1].children.append(
                    Block(text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0


def _make_element(tag: str, attributes: str) -> Element:
    if not attributes:
        return Element(tag, tag, tag in _BOILERPLATE_TAGS)
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = [
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_PATTERN.sub("", names))
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    return Element(tag, " ".join([tag, *words]), is_boilerplate)
