"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011)."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from tabulark.functions.columns import column
from tabulark.llm.html_tree import HEADINGS, PROSE_TAGS, Node, parse_blocks
from tabulark.llm.tasks import with_computed_columns


def composite_density(node: Node, body: Node) -> float:
    """Return the node's characters per tag, weighted by how low its link density is relative to the whole page."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    weighted_link_chars = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(
            inverse_link_density,
            math.log(weighted_link_chars + expected_link_chars + math.e),
        )
    )


def _path_to_body(nodes: list[Node], start: int) -> list[int]:
    path = [start]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _content_children(nodes: list[Node], index: int) -> list[int]:
    return [child for child in nodes[index].children if not nodes[child].is_furniture]


def _search_range(nodes: list[Node]) -> range:
    """Return the range of node indices to search for the article.

    Prefers the article element containing the page's only title, then `main`, and falls back to the whole page.
    """
    root = 0
    for predicate in (lambda node: node.has_main, lambda node: node.has_title):
        current = root
        while (
            len(
                matches := [
                    child
                    for child in _content_children(nodes, current)
                    if predicate(nodes[child])
                ]
            )
            == 1
        ):
            current = matches[0]
            if nodes[current].has_main or (
                nodes[current].is_article and len(_content_children(nodes, current)) > 1
            ):
                root = current if nodes[current].chars else root
    last_descendant = root
    while nodes[last_descendant].children:
        last_descendant = nodes[last_descendant].children[-1]
    return range(root, last_descendant + 1)


def _has_title_and_more(node: Node) -> bool:
    return node.has_title and (node.tags > 1 or len(node.children) > 1)


def _find_article_root(nodes: list[Node], densest: int) -> int:
    """Find the article root, starting from the node with the highest density sum, which may be too narrow or broad."""
    path = _path_to_body(nodes, densest)
    if articles := [index for index in path if nodes[index].is_article]:
        return articles[0]
    # A list, table or paragraph may be the densest part of an article, but is never the whole article.
    if prose_parents := [
        nodes[index].parent for index in path[:2] if nodes[index].tag in PROSE_TAGS
    ]:
        return prose_parents[-1]
    # A few notices next to a short article can give their shared wrapper the highest sum, so descend into it.
    while not any(
        nodes[child].tag in ("", "p") for child in _content_children(nodes, densest)
    ):
        non_link_chars = {
            child: nodes[child].chars - nodes[child].link_chars
            for child in _content_children(nodes, densest)
        }
        title_child = next(
            (child for child in non_link_chars if _has_title_and_more(nodes[child])),
            None,
        )
        if title_child is None or not (
            nodes[title_child].is_article
            or non_link_chars[title_child] == max(non_link_chars.values())
        ):
            break
        densest = title_child
    return densest


def _find_article_siblings(
    nodes: list[Node], node_index: int, is_article_root: bool, is_dense: list[bool]
) -> list[int]:
    """For a node on the path to the body, return the siblings that hold the article's title or more of its text."""
    path_node = nodes[node_index]
    siblings = _content_children(nodes, nodes[node_index].parent)
    # The path is still inside the article's container until it reaches a node that includes the title.
    in_container = path_node.parent > 0 and not (
        path_node.has_title or path_node.is_article
    )
    in_container &= is_article_root or nodes[path_node.parent].has_title

    def is_article_part(index: int) -> bool:
        node = nodes[index]
        if node.has_title and node.tags <= 3 and not path_node.has_title:
            return index < node_index and (in_container or not node.link_chars)
        same_markup = (node.tag, node.classes) == (
            path_node.tag,
            path_node.classes,
        ) and (node.classes or node.tag == "section")
        return is_dense[index] and bool(
            (same_markup and is_article_root)
            or (in_container and 10 * node.link_chars <= node.chars)
        )

    parts = [
        index for index in siblings if index != node_index and is_article_part(index)
    ]
    first = min([node_index, *parts])
    last = max([node_index, *parts])
    return parts + [
        index
        for index in siblings
        if first < index < last and nodes[index].tag in PROSE_TAGS
    ]


def main_text(html: str) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines.

    The article is located from the node whose children have the highest density sum. The lowest density on the path
    from that node to the body is the threshold. Sibling text along the path is included if it meets the threshold, and
    link-heavy containers within the article are dropped if they do not.
    """
    nodes = parse_blocks(html)
    densities = [composite_density(node, nodes[0]) for node in nodes]
    densest = max(
        _search_range(nodes),
        key=lambda index: sum(
            densities[child] for child in _content_children(nodes, index)
        ),
    )
    threshold = min(densities[ancestor] for ancestor in _path_to_body(nodes, densest))
    is_dense = [density >= threshold and density > 0 for density in densities]
    article_root = _find_article_root(nodes, densest)
    roots, content_indices = {article_root}, set()
    for ancestor in _path_to_body(nodes, article_root)[:-1]:
        roots.update(
            _find_article_siblings(nodes, ancestor, ancestor == article_root, is_dense)
        )
    for index, node in enumerate(nodes):
        is_container = (
            node.tag not in ("", "p", "li", "td", "body")
            and node.tag not in HEADINGS
            and not node.has_title
        )
        is_link_container = (
            is_container and 2 * node.link_chars > node.chars and not is_dense[index]
        )
        if (
            (index in roots or node.parent in content_indices)
            and not node.is_furniture
            and not is_link_container
        ):
            content_indices.add(index)
    return "\n\n".join(
        node.text
        for index, node in enumerate(nodes)
        if node.text and index in content_indices
    )


def extract_main_text(
    pages_df: DataFrame, html_column: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's `main_text` as the column `output`, replacing any existing column of that name.

    Character references are decoded and whitespace within a block is collapsed to single spaces. Menus, page headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Each page is parsed
    independently and in full, regardless of size, nesting depth or malformed markup. No shuffle is required. A page
    that is null or has no article produces an empty string. Ties between subtrees go to the first in document order.
    Duplicate rows are preserved.
    """

    def extract_batch(html_array: pa.Array) -> tuple[list[str]]:
        return ([main_text(html or "") for html in html_array.to_pylist()],)

    return with_computed_columns(
        pages_df, [column(html_column)], extract_batch, pa.schema({output: pa.string()})
    )
