"""Event-based parsing of HTML into lines of text with their tag counts.

A line is the text of one block, regardless of line breaks in the source. No DOM is built: each
block element is recorded only as the range of lines it spans.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements start a new line, void elements have no content, and ignored ones show no prose.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in role, id and class attributes, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disclaimer discussion footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-ads" do not identify an element's role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: str
    furniture: frozenset[str]
    parent: "Block | None"
    first: int
    end: int = 0


@dataclass
class Line:
    text: str
    link_chars: int
    n_tags: int
    block: Block


def _find_boilerplate_markers(tag: str, attr_values: str) -> frozenset[str]:
    """Return the tag name and attribute keywords, if any, that mark an element as boilerplate."""
    words = _NAME_WORD.findall(_QUALIFIER.sub("", attr_values)) if attr_values else ()
    return _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words)) | (
        _BOILERPLATE_TAGS & {tag}
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", frozenset(), None, 0)]
        # Stack of open elements, as (tag, own or enclosing block, is_hidden).
        self._open = [("", self.blocks[0], False)]
        self._n_open = Counter()
        self._parts = []
        self._link_chars = 0
        self._n_tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
            while (enclosing_tag := self._open[-1][1].tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(enclosing_tag)
        elif tag == "a":
            self._close("a")
        self._n_tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attrs = dict(attrs)
        attr_values = " ".join(filter(None, map(attrs.get, ("role", "id", "class"))))
        boilerplate_markers = _find_boilerplate_markers(tag, attr_values)
        _, block, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in _IGNORED_TAGS or "hidden" in attrs
        is_hidden = is_hidden or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
        if tag in _BLOCK_TAGS:
            block = Block(
                tag,
                attrs.get("class") or "",
                boilerplate_markers,
                block,
                len(self.lines),
            )
            self.blocks.append(block)
        elif (
            boilerplate_markers
            and block.tag not in (*HEADING_TAGS, "pre")
            and not self._n_open["code"]
        ):
            is_hidden = True
        self._open.append((tag, block, is_hidden))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._n_open["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def close(self):
        super().close()
        self._end_line()
        for _, block, _ in self._open:
            block.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and all of its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, block, _ = self._open[-1]
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                block.end = len(self.lines)
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(Line(text, link_chars, self._n_tags, self._open[-1][1]))
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order, root block first."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.blocks
