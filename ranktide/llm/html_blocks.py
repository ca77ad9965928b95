"""Single-pass HTML parser that splits a page into visible text blocks and tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class or id tokens that indicate advertising.
AD_KEYWORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Class tokens after a qualifier describe an element's contents or topic rather than its role, e.g. ``no-sidebar``.
_QUALIFIERS = frozenset("category has no tag topic with without".split())

# Inline tags do not split text, void tags have no content, and the content of skipped tags is ignored.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Maps each tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "head": {"body"}}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# A trailing slash in an unquoted attribute value is part of the value and does not close the tag.
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# ``unescape`` fails on decimal references with thousands of digits. Truncating to eight significant digits is safe,
# as that is already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A non-inline element. ``names`` holds lowercase tokens from its class, id, role, itemprop and short label."""

    tag: str
    names: frozenset[str] = frozenset()
    role: str = ""
    parent: "Element | None" = field(default=None, repr=False)


class Block(NamedTuple):
    """A block of whitespace-normalized text, with its link density and containing element."""

    text: str
    link_share: float
    element: Element


class _OpenTag(NamedTuple):
    """An open tag and the parser state that applies to the text inside it."""

    tag: str
    element: Element
    in_link: bool
    hidden: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (parents before children) and its text blocks (in document order)."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, raw_attrs = match.group("closing", "tag", "attributes")
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self):
        self.elements, self.blocks = [Element("")], []
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._parts, self._linked_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._parts.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._stack[-1].in_link:
                self._linked_chars += len(" ".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._linked_chars / len(text), self._stack[-1].element)
                )
            self._parts, self._linked_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        names, hidden = _parse_attributes(attrs) if attrs else (frozenset(), False)
        # Treat a hidden body as visible, since scripts unhide it. Drop inline ads, as they have no block to classify.
        hidden = (
            hidden
            and tag not in ("html", "body")
            or tag in _SKIPPED_TAGS
            or tag in _INLINE_TAGS
            and bool(names & AD_KEYWORDS)
        )
        is_block_boundary = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block_boundary and tag != "br":
            while (
                parent_tag := self._stack[-1].element.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(parent_tag, ()):
                self.close(parent_tag)
        parent = self._stack[-1]
        if is_block_boundary and not hidden and not parent.hidden:
            self.end_block()
        if tag in _VOID_TAGS or _SELF_CLOSING.search(raw_attrs[-2:]) and tag != "a":
            return
        if tag not in _INLINE_TAGS:
            self.elements.append(
                Element(tag, names, attrs.get("role", "").lower(), parent.element)
            )
        element = parent.element if tag in _INLINE_TAGS else self.elements[-1]
        in_link = (
            parent.in_link
            or tag == "a"
            and ("href" in attrs or not attrs.keys() & {"id", "name"})
        )
        self._stack.append(_OpenTag(tag, element, in_link, parent.hidden or hidden))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._open_tags[tag]:
            innermost = self._stack[-1]
            if innermost.tag not in _INLINE_TAGS:
                if tag in _INLINE_TAGS:
                    return
                if not innermost.hidden:
                    self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if innermost.tag == tag:
                return


def _parse_attributes(attrs: dict[str, str]) -> tuple[frozenset[str], bool]:
    """Return an element's name tokens and whether it is hidden. Labels over two words are ignored as titles."""
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    if len(label_words := attrs.get("aria-label", "").split()) <= 2:
        names += label_words
    hidden = (
        "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return frozenset(token for name in names for token in _tokenize_name(name)), hidden


def _tokenize_name(name: str) -> Iterator[str]:
    return takewhile(
        lambda token: token not in _QUALIFIERS, map(str.lower, _NAME_PART.findall(name))
    )
