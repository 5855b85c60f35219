"""Parse HTML into visible text blocks with their tag paths, in a single pass that tolerates malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

# Tag names, grouped as the HTML standard treats them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks `first` to `last`. `names` holds the tokens of its class, id and role.

    Elements share a `path` if their tags and first classes match at every level from the root.
    """

    tag: str
    parent: Self | None = None
    names: frozenset[str] = frozenset()
    path: int = 0
    depth: int = 0
    in_link: bool = False
    hidden: bool = False
    first: int = 0
    last: int = -1
    block: Self = field(init=False)


class Block(NamedTuple):
    """The text between block-level tags. `linked` is the number of its characters inside links."""

    element: Element
    text: str
    linked: int


class Page(NamedTuple):
    """Block-level elements and text blocks, both in document order. The first element represents the body."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string as HTML. Unclosed elements close with their parents, and unmatched end tags are ignored."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        is_end, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if is_end:
            builder.end(tag)
        elif tag not in _UNRENDERED_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAGS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.close_from(0)
    return builder.page


class _TreeBuilder:
    """Builds a `Page` while tracking the stack of open elements."""

    def __init__(self):
        body = Element("body")
        body.block = body
        self.page = Page([body], [])
        self._stack = [body]
        self._depths = defaultdict(list, body=[0])
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        current = self._stack[-1]
        if raw and not current.hidden:
            self._pieces.append(text := _decode_entities(raw))
            self._linked += len(text.strip()) if current.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(("p",), ())
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.add_text(" ")
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(attributes)
                },
            )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            element = self._stack[depths[-1]]
            # Closing an inline formatting tag does not close a block that was opened inside it.
            if (
                tag in _BLOCK_TAGS
                or element.in_link
                or element.hidden
                or self._stack[-1].block.depth < element.depth
            ):
                self.close_from(element.depth)

    def close_from(self, depth: int) -> None:
        if self._stack[-1].block.depth >= depth:
            self._end_block()
        while len(self._stack) > depth:
            element = self._stack.pop()
            element.last = len(self.page.blocks) - 1
            self._depths[element.tag].pop()

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        names = frozenset()
        class_key = ()
        hidden = parent.hidden or tag in _CONTROL_TAGS
        if attributes:
            labels = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            names = frozenset(word.lower() for word in _NAME_WORD.findall(labels))
            class_key = tuple(
                _NAME_WORD.findall(
                    attributes.get("class", "").strip().partition(" ")[0]
                )
            )
            hidden = (
                hidden
                or "hidden" in attributes
                or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
            )
        path = self._paths.setdefault(
            (parent.block.path, tag, class_key), len(self._paths) + 1
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element = Element(
            tag,
            parent.block,
            names,
            path,
            len(self._stack),
            in_link,
            hidden,
            len(self.page.blocks),
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        if tag in _BLOCK_TAGS:
            self.page.elements.append(element)
        self._depths[tag].append(element.depth)
        self._stack.append(element)

    def _end_implied(
        self, tags_to_close: tuple[str, ...], scope_tags: tuple[str, ...]
    ) -> None:
        if (depth := self._deepest(tags_to_close)) and depth > self._deepest(
            scope_tags
        ):
            self.close_from(depth)

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.page.blocks.append(
                Block(self._stack[-1].block, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _decode_entities(raw: str) -> str:
    """Decode character references. Decimal references too long for a code point become the replacement character."""
    if "&#" in raw:
        raw = re.sub(r"&#0*+[0-9]{8,};?", "�", re.sub(r"&#0++", "&#0", raw))
    return unescape(raw)
