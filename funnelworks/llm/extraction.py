"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalised by its link ratio. The node with the highest
sum of child densities is the content root. The minimum density on the path from the body to that
root is the threshold for any additional part of the article. Elements marked up as boilerplate are
never content, but their links still count towards the page-wide link ratio.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from funnelworks.llm.batches import slice_text_batches
from funnelworks.llm.corpus import text_or_empty
from funnelworks.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Node,
    parse_page,
)

# Tags, ARIA roles, and words in class names and ids that identify boilerplate.
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Density sum multiplier, applied once per hint: inside <article>, inside <main>, has an <h1> child.
HINT_WEIGHT = 4
# A dense block elsewhere on the page needs this fraction of the content root's density sum.
MIN_PART_SHARE = 0.5
# A block within the article is a menu if more than this fraction of its characters is link text.
MAX_LINK_SHARE = 0.6

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LIST_CONTAINER_TAGS = (CONTAINER_TAGS - {"article", "main", "td"}) | {
    "ul",
    "ol",
    "dl",
    "table",
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    The article's blocks are concatenated in document order, with character references decoded and
    whitespace collapsed. The text is empty if ``html`` is null or has no article. Pages are parsed
    in full regardless of length, depth or malformed markup, and ties for the content root go to the
    innermost or last node. Duplicate rows, null ids and null URLs are preserved, empty input gives
    empty output, and other columns are ignored. No shuffle is required.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    metadata_columns = col("page_id").cast("long"), col("url").cast("string")
    return (
        pages.select(*metadata_columns, text_or_empty("html").alias("html"))
        .mapInArrow(extract, "page_id BIGINT, url STRING, text STRING")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    # Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
    page = _PageStats(
        parse_page(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    )
    return " ".join("".join(page.article()).split())


def composite_density(
    num_chars: int,
    num_tags: int,
    num_link_chars: int,
    num_links: int,
    page_link_ratio: float,
) -> float:
    """Return characters per tag, scaled by a log factor that penalises link text and link tags."""
    if not num_chars:
        return 0.0
    num_tags = max(num_tags, 1)
    link_penalty = (
        num_chars / max(num_chars - num_link_chars, 1) * num_link_chars
        + page_link_ratio * num_chars
    )
    inverse_link_ratio = (
        num_chars / max(num_link_chars, 1) * num_tags / max(num_links, 1)
    )
    return (
        num_chars
        / num_tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_penalty + math.e))
    )


class _PageStats:
    """Per-node statistics for a page, stored as lists in document order."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        text_lengths, self.in_link, self.article_of = self._surroundings()
        self.excluded = self._furniture(text_lengths)
        num_link_chars = sum(
            length for length, in_link in zip(text_lengths, self.in_link) if in_link
        )
        self._measure(text_lengths, max(num_link_chars, 1) / max(sum(text_lengths), 1))
        content_nodes = [node for node in reversed(nodes) if self.chars[node.index]]
        self.headline_in = {
            node.parent: node.index for node in content_nodes if node.tag == "h1"
        }
        self.with_paragraphs = {
            node.parent for node in content_nodes if node.tag == "p"
        }
        self.texts = [node.index for node in reversed(content_nodes) if not node.tag]
        self.loose = [
            n.index
            for n in content_nodes
            if not n.parent and n.tag not in CONTAINER_TAGS
        ]

    def article(self) -> Iterator[str]:
        """Yield the article's text fragments, with a space at each block boundary."""
        selected, block_boundaries = self._chosen(), set()
        for node in self.nodes:
            if node.tag in BLOCK_TAGS or node.tag == "br":
                block_boundaries.update((node.index, node.stop))
            if node.index in block_boundaries:
                yield " "
            if selected[node.index]:
                yield node.text

    def _surroundings(self) -> tuple[list[int], list[bool], list[int]]:
        """Return each node's own visible text length, in-link flag and outermost article index."""
        count = len(self.nodes)
        text_lengths = [0] * count
        in_link = [False] * count
        article_of = [0] * count
        skip_until = 0
        for node in self.nodes[1:]:
            idx = node.index
            if node.tag in NON_TEXT_TAGS:
                skip_until = max(skip_until, node.stop)
            text_lengths[idx] = len(node.text.strip()) if idx >= skip_until else 0
            in_link[idx] = in_link[node.parent] or (
                node.tag == "a" and "href" in node.attributes
            )
            article_of[idx] = article_of[node.parent] or (
                idx if node.tag == "article" else 0
            )
        return text_lengths, in_link, article_of

    def _furniture(self, text_lengths: list[int]) -> list[bool]:
        """Return a mask of the nodes in subtrees that the markup identifies as boilerplate."""
        nodes = self.nodes
        prefix_sums = {
            metric: list(accumulate(values, initial=0))
            for metric, values in {
                "chars": text_lengths,
                "main": (node.tag == "main" for node in nodes),
                "h1": (node.tag == "h1" for node in nodes),
                "p": (node.tag == "p" for node in nodes),
                "heading": (node.tag in HEADING_TAGS for node in nodes),
            }.items()
        }

        def subtree_count(node: Node, metric: str) -> int:
            return prefix_sums[metric][node.stop] - prefix_sums[metric][node.index]

        def wraps_article(node: Node) -> bool:
            """Detect article wrappers, such as a form or a "with-sidebar" layout element."""
            has_first_heading = (
                subtree_count(node, "heading")
                and not prefix_sums["heading"][node.index]
            )
            has_headline = (
                subtree_count(node, "h1")
                if subtree_count(nodes[0], "h1")
                else has_first_heading
            )
            has_most_text = 2 * subtree_count(node, "chars") > subtree_count(
                nodes[0], "chars"
            )
            is_article = subtree_count(node, "h1") and (
                node.tag == "article" or subtree_count(node, "p") > 2
            )
            return bool(
                has_headline
                and subtree_count(node, "p")
                and (has_most_text or is_article)
            )

        def is_boilerplate(node: Node) -> bool:
            if node.tag in NON_TEXT_TAGS or (node.attributes and _is_hidden(node)):
                return True
            hints = _get_boilerplate_hints(node)
            if not hints or in_code[node.index] or subtree_count(node, "main"):
                return False
            if (
                hints == {"header"}
                and self.article_of[node.index]
                and subtree_count(node, "heading")
            ):
                return False
            return (
                node.tag in BOILERPLATE_TAGS
                or hints == {"header"}
                or not wraps_article(node)
            )

        # Inside code, class names such as "comment" are only for syntax highlighting.
        excluded = [False] * len(nodes)
        in_code = [False] * len(nodes)
        for node in nodes[1:]:
            in_code[node.index] = in_code[node.parent] or nodes[node.parent].tag in (
                "pre",
                "code",
            )
            in_code[node.index] &= node.tag not in BLOCK_TAGS
            excluded[node.index] = excluded[node.parent] or bool(
                node.tag and is_boilerplate(node)
            )
        return excluded

    def _measure(self, text_lengths: list[int], page_link_ratio: float) -> None:
        """Aggregate character, tag and link counts bottom-up, and sum each node's child densities."""
        count = len(self.nodes)
        self.chars, self.link_chars, self.links = [0] * count, [0] * count, [0] * count
        self.density, self.density_sum, tag_counts = (
            [0.0] * count,
            [0.0] * count,
            [0] * count,
        )
        for node in reversed(self.nodes):
            idx, parent = node.index, node.parent
            if self.excluded[idx]:
                continue
            self.chars[idx] += text_lengths[idx]
            self.link_chars[idx] += text_lengths[idx] * self.in_link[idx]
            self.density[idx] = composite_density(
                self.chars[idx],
                tag_counts[idx],
                self.link_chars[idx],
                self.links[idx],
                page_link_ratio,
            )
            if idx:
                self.chars[parent] += self.chars[idx]
                self.link_chars[parent] += self.link_chars[idx]
                self.links[parent] += self.links[idx] + (
                    node.tag == "a" and self.in_link[idx]
                )
                tag_counts[parent] += tag_counts[idx] + (node.tag is not None)
                self.density_sum[parent] += self.density[idx]

    def _chosen(self) -> list[bool]:
        """Return a mask of the nodes in the content root or an additional part, excluding menus."""
        content_root = self._heart()
        path = {
            node.index
            for node in self.nodes[: content_root.index + 1]
            if node.stop >= content_root.stop
        }
        threshold = min(self.density[idx] for idx in path)
        selected = [False] * len(self.nodes)
        reachable = set(path)
        selected[content_root.index] = True
        same_layout = self._laid_out_like([self.nodes[idx] for idx in sorted(path)])
        for node in self.nodes[1:]:
            idx = node.index
            if self.excluded[idx] or idx in path:
                continue
            if selected[node.parent]:
                is_menu = self._is_menu(node) and self.density[idx] <= threshold
                selected[idx] = not (
                    is_menu or self._is_thread(node) or self._frames_loose_text(node)
                )
            elif node.parent in reachable and self._continues(node, content_root):
                selected[idx] = not self._is_menu(node)
            elif node.parent in reachable and self.density[idx] >= threshold:
                reachable.add(idx)
                is_large = (
                    self.density_sum[idx]
                    >= MIN_PART_SHARE * self.density_sum[content_root.index]
                )
                is_prose = is_large and idx in self.with_paragraphs
                selected[idx] = is_prose and idx in same_layout
        return selected

    def _heart(self) -> Node:
        """Find the content root: the container or article around the highest weighted density sum."""
        in_main = [False] * len(self.nodes)
        for node in self.nodes:
            in_main[node.index] = node.tag == "main" or in_main[node.parent]

        def weighted_sum(node: Node) -> float:
            idx = node.index
            num_hints = (
                bool(self.article_of[idx]) + in_main[idx] + (idx in self.headline_in)
            )
            return self.density_sum[idx] * HINT_WEIGHT**num_hints

        candidates = (node for node in reversed(self.nodes) if self.chars[node.index])
        best = max(candidates, key=weighted_sum, default=self.nodes[0])
        while best.tag not in CONTAINER_TAGS or self._is_data_cell(best):
            best = self.nodes[best.parent]
        return self.nodes[self.article_of[best.index] or best.index]

    def _is_data_cell(self, node: Node) -> bool:
        descendant_tags = (
            self.nodes[idx].tag for idx in range(node.index + 1, node.stop)
        )
        return node.tag == "td" and not any(
            tag in BLOCK_TAGS or tag == "br" for tag in descendant_tags
        )

    def _continues(self, node: Node, content_root: Node) -> bool:
        """Return whether a sibling of the content root is its headline or another article section."""
        if node.parent != content_root.parent or content_root.tag in (
            "article",
            "main",
        ):
            return False
        headline_idx = self.headline_in.get(node.parent, content_root.index)
        if (
            headline_idx < content_root.index
            and content_root.index not in self.headline_in
        ):
            in_same_article = node.index >= headline_idx
        else:
            in_same_article = (
                content_root.tag == "section"
                and content_root.index not in self.headline_in
            )
        if node.tag not in CONTAINER_TAGS:
            return in_same_article and node.tag in BLOCK_TAGS
        is_similar = (
            _node_signature(node) == _node_signature(content_root)
            and node.index in self.with_paragraphs
        )
        return is_similar and (
            in_same_article
            or content_root.tag == "section"
            or "class" in content_root.attributes
        )

    def _laid_out_like(self, path: list[Node]) -> set[int]:
        """Return the indices of nodes whose path from the body matches ``path`` by tag and class."""
        depths = {0: 0}
        for node in self.nodes[1:]:
            depth = depths.get(node.parent, len(path)) + 1
            if depth < len(path) and _node_signature(node) == _node_signature(
                path[depth]
            ):
                depths[node.index] = depth
        return {idx for idx, depth in depths.items() if depth == len(path) - 1}

    def _frames_loose_text(self, node: Node) -> bool:
        """Return whether a small container precedes or follows an article placed directly in the body."""
        in_body_article = (
            not node.parent and 0 in self.headline_in and 0 in self.with_paragraphs
        )
        is_small = 2 * self.chars[node.index] < self.chars[0]
        return (
            in_body_article
            and is_small
            and not self.loose[-1] <= node.index <= self.loose[0]
        )

    def _is_menu(self, node: Node) -> bool:
        idx = node.index
        is_link_heavy = (
            self.links[idx] > 1
            and self.link_chars[idx] > MAX_LINK_SHARE * self.chars[idx]
        )
        return is_link_heavy and node.tag in _LIST_CONTAINER_TAGS

    def _is_thread(self, node: Node) -> bool:
        """Detect a comment thread: a block of several containers that each start with a link."""
        if node.tag not in _LIST_CONTAINER_TAGS or self.links[node.index] < 2:
            return False
        num_comments, idx = 0, node.index + 1
        while idx < node.stop:
            child = self.nodes[idx]
            if self.chars[idx] and child.tag not in HEADING_TAGS:
                first_text_idx = self.texts[bisect_left(self.texts, idx)]
                if (
                    child.tag not in ("article", "div")
                    or not self.in_link[first_text_idx]
                ):
                    return False
                num_comments += 1
            idx = child.stop
        return num_comments > 1


def _node_signature(node: Node) -> tuple:
    return node.tag, node.attributes.get("class")


def _is_hidden(node: Node) -> bool:
    attrs = node.attributes
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "") is not None
    )
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _get_boilerplate_hints(node: Node) -> set[str]:
    """Return the tag, ARIA role and class or id words that mark an element as boilerplate."""
    hints = {node.tag} if node.tag in BOILERPLATE_TAGS or node.tag == "form" else set()
    if attrs := node.attributes:
        # The id of a heading usually repeats its text, and says nothing about its role.
        names = [
            attrs.get("class"),
            None if node.tag in HEADING_TAGS else attrs.get("id"),
        ]
        words = _NAME_WORD_PATTERN.findall(" ".join(filter(None, names)))
        hints |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        hints |= BOILERPLATE_ROLES & {attrs.get("role")}
    return hints - {"header"} if node.tag in ("thead", "tr", "th") else hints
