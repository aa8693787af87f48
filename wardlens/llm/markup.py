"""Fault-tolerant, linear-time HTML parser that produces an element tree and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

ROOT = 0

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "tbody": {"td", "th", "thead", "tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (nearest block-level ancestor or self) index into ``Page.elements``."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int


@dataclass(slots=True)
class Page:
    """A parsed HTML page.

    Elements are in document order, so parents precede their children. Each block is a list of
    ``(element index, text)`` pairs.
    """

    elements: list[Element] = field(
        default_factory=lambda: [Element("", {}, ROOT, ROOT)]
    )
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])
    title: str | None = None


def normalize_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and strip both ends."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def parse_page(source: str) -> Page:
    """Parse HTML into a :class:`Page`.

    Decodes character references and skips comments, scripts and styles. ``<br>`` ends the current text block.
    """
    builder, position = _PageBuilder(), 0
    while match := _TAG.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            builder.close(tag)
        elif tag in _END_TAGS:
            end = _END_TAGS[tag].search(source, position)
            if tag == "title" and builder.page.title is None:
                builder.page.title = normalize_whitespace(
                    _decoded(source[position : end.start() if end else None])
                )
            position = end.end() if end else len(source)
        else:
            builder.open(tag, attributes)
    builder.add_text(source[position:])
    return builder.page


def _decoded(text: str) -> str:
    if "&" not in text:
        return text
    if text.count("&") == text.count("&amp;"):
        return text.replace("&amp;", "&")
    # Truncate numeric references to stay under Python's int conversion limit. No code point exceeds seven digits.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._current = ROOT
        self._open = Counter()

    def add_text(self, text: str) -> None:
        self.page.blocks[-1].append((self._current, _decoded(text)))

    def open(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag in _BLOCKS:
            self._end_implied(tag)
        elif tag == "a" and elements[self._current].tag == "a":
            self.close("a")
        self._end_block_at(tag)
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        values = {
            name.lower(): _decoded(double or single or unquoted)
            for name, double, single, unquoted in matches
        }
        block_index = len(elements) if tag in _BLOCKS else elements[self._current].block
        elements.append(Element(tag, values, self._current, block_index))
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and (tag == "svg" or self._open["svg"])
        ):
            self._current = len(elements) - 1
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._end_block_at(tag)
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            element = self.page.elements[self._current]
            closed_tag, self._current = element.tag, element.parent
            self._open[closed_tag] -= 1

    def _end_implied(self, tag: str) -> None:
        elements = self.page.elements
        implied = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (block := elements[elements[self._current].block].tag) == "p"
            or block in implied
            or block in HEADINGS
        ):
            self.close(block)

    def _end_block_at(self, tag: str) -> None:
        if self.page.blocks[-1] and (tag in _BLOCKS or tag == "br"):
            self.page.blocks.append([])
