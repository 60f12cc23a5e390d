"""A lenient HTML tree parser built on the standard library's tokenizer."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags by category.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header main nav section
    td""".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS).union(
    """address blockquote caption dd dl dt figcaption figure hgroup hr legend li menu ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")

# A start tag closes an open element in the first set, unless one in the second is open inside it.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False)
class Node:
    """An HTML element, or a text node if ``tag`` is None.

    A page is a flat list of nodes in document order, where a node's subtree is ``index:stop``. This
    allows traversal without recursion, however deeply the page is nested.
    """

    tag: str | None
    index: int
    parent: int
    stop: int
    text: str = ""
    attributes: dict = field(default_factory=dict)


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, decoding character references. The first node is the body.

    As in a browser, a tag or comment truncated by the end of the input is dropped.
    """
    truncated_markup = _MARKUP_START_PATTERN.search(html, html.rfind(">") + 1)
    builder = _TreeBuilder()
    builder.feed(html[: truncated_markup.start()] if truncated_markup else html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, 0, 1)]
        self._open = self.nodes[:]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        node = self._append(tag)
        node.attributes.update(attrs)
        if tag not in _VOID_TAGS:
            self._open.append(node)
            self._open_by_tag[tag].append(node.index)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            tag = self._open[-1].tag
        if tag in ("p", "br") and not self._open_by_tag[tag]:
            self._append("br")
        self._end(tag)

    def handle_data(self, data: str) -> None:
        self._append(None).text = data

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Consume the remaining input for an unterminated comment, as the page is fed all at once."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        for node in self._open:
            node.stop = len(self.nodes)

    def _append(self, tag: str | None) -> Node:
        index = len(self.nodes)
        self.nodes.append(Node(tag, index, self._open[-1].index, index + 1))
        return self.nodes[index]

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        sibling_idx = self._innermost(sibling_tags)
        if sibling_idx and sibling_idx > self._innermost(scope_tags):
            self._end(self.nodes[sibling_idx].tag)

    def _innermost(self, tags: set[str]) -> int:
        """Return the index of the innermost open element matching ``tags``, or 0 (the body) if none."""
        return max(
            (idx for tag in tags for idx in self._open_by_tag[tag][-1:]), default=0
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self._open_by_tag[tag]:
            node = self._open.pop()
            node.stop = len(self.nodes)
            self._open_by_tag[node.tag].pop()
            if node.tag == tag:
                return
