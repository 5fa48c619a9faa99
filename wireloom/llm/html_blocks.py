"""Parse HTML into visible text blocks in linear time, even if the markup is malformed."""

import html
import re
from collections import Counter
from dataclasses import dataclass

from wireloom.llm.markup_names import extract_name_words, has_boilerplate_word

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# Formatting-only tags, which are often misnested.
_STYLE_TAGS = frozenset(
    "b big code em font i mark s small strike strong sub sup tt u".split()
)
# Inline elements inside these tags are part of the surrounding text, regardless of their names.
_TEXT_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes a <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References with thousands of digits would exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its class, id, role, etc.; ``box`` is its parent block."""

    tag: str
    names: str = ""
    box: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    is_block: bool = True


@dataclass(eq=False, slots=True)
class Block:
    """A block of visible text. ``link_share`` is its link density: the fraction inside links."""

    text: str
    element: Element
    link_share: float


def parse_blocks(markup: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements in pre-order from the root, and the text blocks in document order.

    Character references are decoded, and runs of whitespace are collapsed to a single space.
    """
    parser, position = _BlockParser(), 0
    for token in _MARKUP.finditer(markup):
        parser.add_text(markup[position : token.start()])
        position = token.end()
        if token["end"]:
            parser.close(token["tag"].lower())
        elif token["tag"]:
            parser.open(token["tag"].lower(), token["rest"])
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self):
        self.elements, self.blocks = [Element("html")], []
        self._open = self.elements.copy()
        self._open_tags = Counter()
        self._pieces, self._linked = [], 0

    @property
    def _box(self) -> Element:
        current = self._open[-1]
        return current if current.is_block else current.box

    def add_text(self, raw: str) -> None:
        if (raw if self._pieces else raw.strip()) and not self._open[-1].hidden:
            text = (
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._open[-1].in_link:
                self._linked += len("".join(text.split()))

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                Block(text, self._box, self._linked / (len(text) - len(words) + 1))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._box.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.close(self._box.tag)
        parent, container = self._open[-1], self._box
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not parent.hidden:
            self.end_block()
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        hides_content = (
            tag in _NON_TEXT_TAGS or bool(attrs) and tag != "body" and _is_hidden(attrs)
        )
        is_empty = (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_TAGS | {"a"}
        )
        if is_empty or tag in _STYLE_TAGS and not hides_content:
            return
        names = _names(attrs) if attrs else ""
        hidden = parent.hidden or hides_content
        in_link = parent.in_link or tag == "a" and "href" in attrs
        is_block = tag in _BLOCK_TAGS or self._stands_apart(tag, names)
        self._open.append(
            Element(
                tag, names, container, container.depth + 1, hidden, in_link, is_block
            )
        )
        self._open_tags[tag] += 1
        if is_block:
            self.elements.append(self._open[-1])

    def _stands_apart(self, tag: str, names: str) -> bool:
        """Return whether to treat an inline or custom element as a block.

        This applies to elements that appear between blocks and have a boilerplate name.
        """
        if not names and "-" not in tag or self._pieces or self._box.tag in _TEXT_TAGS:
            return False
        return has_boilerplate_word(extract_name_words(tag, names))

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in ("p", "br") and not self._open[-1].hidden:
            self.end_block()
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            if self._open[-1].is_block and not self._open[-1].hidden:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1


def _names(attrs: dict[str, str]) -> str:
    """Join the class, id, role, itemprop and aria-label values.

    Only single-word labels are included, since a longer one may be a title.
    """
    label = attrs.get("aria-label", "")
    names = map(attrs.get, ("class", "id", "role", "itemprop"))
    return " ".join(filter(None, (*names, label.isalpha() and label)))


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
