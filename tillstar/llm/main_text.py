"""Extract the main content of a web page using composite text density.

This follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's
density is its characters per tag, penalised for links. The node with the highest sum of child
densities is the main content node, and the minimum density on its path to the body is the
threshold for including additional blocks.

Density alone cannot distinguish a very short article from a long advert, so elements that the
markup identifies as boilerplate (menus, adverts, comments) are excluded first.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillstar.llm.page_tree import Node, parse_page

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Without this floor, short and long texts would get the same density on a page with no links.
_MIN_LINK_SHARE = 0.05

# The threshold can be as low as the body's density, which lets notices and comments through.
# Additional blocks must therefore also reach this fraction of the maximum density sum.
_MIN_DENSITY_SUM_SHARE = 0.4

# A link list inside the article is treated as a menu above this fraction of link characters.
_MENU_LINK_SHARE = 0.8


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with each page's main content blocks, space-separated in document order.

    Character references are decoded and whitespace is collapsed. Pages that are null, empty or have
    no main content yield an empty string; malformed HTML is parsed on a best-effort basis. Ties in
    density sum go to the first node. Rows are processed independently with no shuffle, so duplicates
    are allowed. Other columns are preserved, and empty input returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "") for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(make_valid_utf8(html_col)))


def main_text(html: str) -> str:
    page = _PageDensity(parse_page(html))
    selected = page.content()
    for index, node in enumerate(page.nodes):
        if page.is_set_aside[index] or node.parent in selected and page.is_menu(index):
            selected.discard(index)
        elif node.parent in selected:
            selected.add(index)
    return " ".join(
        node.text
        for index, node in enumerate(page.nodes)
        if node.text and index in selected
    )


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, link_ratio: float
) -> float:
    """Return characters per tag, penalised for links. `link_ratio` is the page-level link character ratio."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    log_base = math.log(
        chars / max(chars - link_chars, 1) * link_chars + link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), log_base)
    )


class _PageDensity:
    """Per-node density, density sum and highest-scoring descendant. Parents precede their children."""

    def __init__(self, nodes: Sequence[Node]):
        self.nodes = nodes
        raw_counts = self._subtree_counts([False] * len(nodes))
        link_ratio = max(raw_counts[0][1] / max(raw_counts[0][0], 1), _MIN_LINK_SHARE)
        self.is_set_aside = self._furniture(
            [chars - link_chars for chars, link_chars, *_ in raw_counts]
        )
        self.counts = self._subtree_counts(self.is_set_aside)
        self.density = [
            composite_density(*counts, link_ratio) for counts in self.counts
        ]

        self.sums = [0.0] * len(nodes)
        self.best = list(range(len(nodes)))
        for node, density in zip(nodes[1:], self.density[1:]):
            # Score a paragraph only through its parent, so it is not selected without its siblings.
            self.sums[node.parent] += 0 if nodes[node.parent].tag == "p" else density
        for index in range(len(nodes) - 1, 0, -1):
            candidates = self.best[nodes[index].parent], self.best[index]
            self.best[nodes[index].parent] = min(
                candidates, key=lambda candidate: (-self.sums[candidate], candidate)
            )

    def content(self) -> set[int]:
        """Return the root indices of the main content subtrees."""
        path = [self.best[0]]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        if article_roots := self._declared_article(path):
            return article_roots
        threshold = min(self.density[index] for index in path)
        min_sum = self.sums[path[0]] * _MIN_DENSITY_SUM_SHARE
        dense, roots = {-1}, set()
        for index, node in enumerate(self.nodes):
            if (
                node.parent in dense
                and self.density[index] >= threshold
                and self.sums[self.best[index]] >= min_sum
            ):
                dense.add(index)
                roots.add(self.best[index])
        return roots | self._headings_before(dense)

    def is_menu(self, index: int) -> bool:
        chars, link_chars, _, link_tags = self.counts[index]
        return (
            self.nodes[index].tag not in (None, "p")
            and link_tags > 1
            and link_chars > _MENU_LINK_SHARE * chars
        )

    def _declared_article(self, path: Sequence[int]) -> set[int]:
        """Return the <article> enclosing the main content node, or nested ones that hold most of its text."""
        enclosing_articles = [
            index for index in path if self.nodes[index].tag == "article"
        ]
        if enclosing_articles:
            return {enclosing_articles[0]}
        subtree, articles = {path[0]}, set()
        for index, node in enumerate(self.nodes):
            if node.parent in subtree:
                (articles if node.tag == "article" else subtree).add(index)
        covers_majority = (
            2 * sum(self.counts[index][0] for index in articles)
            > self.counts[path[0]][0]
        )
        return articles if covers_majority else set()

    def _headings_before(self, dense: set[int]) -> set[int]:
        """Return headings that directly precede a dense block, as they are too short to qualify by density."""
        last_child, headings = {}, set()
        for index, node in enumerate(self.nodes):
            prev_sibling = last_child.get(node.parent)
            if (
                index in dense
                and prev_sibling
                and self.nodes[prev_sibling].tag in _HEADING_TAGS
            ):
                headings.add(prev_sibling)
            if self.counts[index][0]:
                last_child[node.parent] = index
        return headings

    def _subtree_counts(self, is_excluded: Sequence[bool]) -> list[list[int]]:
        counts = [
            [node.chars, node.link_chars, node.tags, node.link_tags]
            for node in self.nodes
        ]
        for index in range(len(counts) - 1, 0, -1):
            node = self.nodes[index]
            if is_excluded[index]:
                counts[index] = [0, 0, 0, 0]
            else:
                counts[node.parent] = [
                    total + count
                    for total, count in zip(counts[node.parent], counts[index])
                ]
                counts[node.parent][2] += node.tag is not None
        return counts

    def _furniture(self, non_link_chars: Sequence[int]) -> list[bool]:
        """Flag boilerplate subtrees, except wrappers around the main heading and most of the non-link text."""
        has_title = [node.tag in ("h1", "main") for node in self.nodes]
        for index in range(len(self.nodes) - 1, 0, -1):
            has_title[self.nodes[index].parent] |= has_title[index]
        is_boilerplate = [False]
        for index, node in enumerate(self.nodes[1:], 1):
            is_wrapper = (
                node.tag != "header"
                and has_title[index]
                and 2 * non_link_chars[index] > non_link_chars[0]
            )
            is_boilerplate.append(
                is_boilerplate[node.parent] or node.furniture and not is_wrapper
            )
        return is_boilerplate
