"""A lenient HTML parser that produces hashed element subtrees over a flat list of text fragments."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Delimiter between text blocks. HTML text cannot contain this character.
BLOCK_BREAK = "\0"

# Block-level tags, split into prose elements and containers of other blocks. All other tags are inline.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary ul".split()
)
BOX_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PROSE_TAGS | BOX_TAGS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/$""")
_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]++|<(?![a-z/!?]))
    | <!--.*?(?:-->|\Z)
    | <(?P<unseen>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text fragments `Page.pieces[first:end]`.

    `digest` hashes the subtree's tags and text, excluding attributes because they vary between
    pages. `chars` and `link_chars` count the subtree's text and link text characters. `own_chars`
    counts the characters outside links and nested blocks.
    """

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0
    content: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether the block `other` is this element or one of its descendants."""
        return self.first <= other.first and other.end <= self.end


class Page:
    """A parsed page: its text fragments (`pieces`), with entities decoded, and its `elements` in pre-order.

    Comments, scripts and styles are skipped. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, markup: bytes) -> None:
        self.pieces: list[str] = []
        self.elements = [Element("html", "", None, 0)]
        self._path = list(self.elements)
        self._open: Counter[str] = Counter()
        source = markup.decode("utf-8-sig", errors="replace").replace(BLOCK_BREAK, "")
        for token in _TOKEN_PATTERN.finditer(source):
            text, _, closing_slash, tag, attributes = token.groups()
            if text:
                self._add_text(html.unescape(text))
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        while self._path:
            self._close_innermost()

    def _add_text(self, text: str) -> None:
        self.pieces.append(text)
        if trimmed := text.strip():
            element = self._path[-1]
            element.content.append(trimmed)
            element.chars += len(trimmed)
            element.own_chars += len(trimmed)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._path[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close_innermost()
            self.pieces.append(BLOCK_BREAK)
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in _VOID_TAGS and not _SELF_CLOSING_PATTERN.search(
            attributes[-2:]
        ):
            self.elements.append(
                Element(tag, attributes, self._path[-1], len(self.pieces))
            )
            self._path.append(self.elements[-1])
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._path.pop()
        self._open[element.tag] -= 1
        element.end = len(self.pieces)
        element.digest = (
            xxhash.xxh3_64_intdigest(BLOCK_BREAK.join([element.tag, *element.content]))
            >> 1
        )
        element.content.clear()
        if element.tag == "a" and "href" in element.attributes.lower():
            element.link_chars, element.own_chars = element.chars, 0
        if is_block := element.tag in BLOCK_TAGS:
            self.pieces.append(BLOCK_BREAK)
        if (parent := element.parent) and element.chars:
            parent.content.append(f"<{element.digest}>")
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.own_chars += 0 if is_block else element.own_chars
