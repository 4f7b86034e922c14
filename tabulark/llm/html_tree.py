"""A lenient HTML parser that builds a tree of block elements and flags boilerplate based on the markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from tabulark.llm.html_tokens import tokens

# Groups of HTML elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MINOR_HEADINGS = HEADINGS - {"h1", "h2"}
PROSE_TAGS = HEADINGS | frozenset("p blockquote pre ul ol dl table figure".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup li "
    "main menu nav section summary tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# The open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that are unambiguous enough to match as substrings, as in "cookiebar".
_BOILERPLATE_STEMS = re.compile(
    "advert|breadcrumb|comment(?!ar|at|ed)|cookie|footer|navbar|newsletter|sidebar"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names with these prefixes describe an element's topic or surrounding layout rather than its role.
_MODIFIERS = frozenset("category has no tag with without".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|kommentare?|commentaires?|comentarios?)[ :(\d)]*|leave a (comment|reply)",
    re.IGNORECASE,
)
# Maximum length of a line treated as a comment's byline (author and date).
_BYLINE_CHARS = 60

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block element, or a text run if `tag` is empty. Counts include all descendants."""

    parent: int
    tag: str
    classes: str = ""
    text: str = ""
    is_furniture: bool = False
    is_article: bool = False
    has_main: bool = False
    has_title: bool = False
    articles: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    children: list[int] = field(default_factory=list)


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool
    in_article: bool


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    # Ignore heading ids, which usually repeat the heading text. Treat custom element names as class names.
    names = (
        attributes.get("class", ""),
        "" if tag in HEADINGS else attributes.get("id", ""),
        tag if "-" in tag else "",
    )
    tokenised_names = (
        [word.lower() for word in _NAME_WORDS.findall(name)]
        for name in " ".join(names).split()
    )
    relevant_names = [
        parts for parts in tokenised_names if _MODIFIERS.isdisjoint(parts[:-1])
    ]
    words = {word for parts in relevant_names for word in parts}
    stems = {
        stem
        for parts in relevant_names
        for stem in _BOILERPLATE_STEMS.findall("".join(parts))
    }
    indicators = words & _BOILERPLATE_WORDS | stems | {tag} & _BOILERPLATE_TAGS
    if in_article or tag in HEADINGS or words & _ARTICLE_WORDS:
        indicators -= {"header"}
    return (
        bool(indicators)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("itemprop") == "comment"
    )


def _is_block(tag: str) -> bool:
    """Return whether the tag gets its own node.

    Custom elements with boilerplate names need one because they may turn out to wrap the whole page.
    """
    return tag in _BLOCK_TAGS or ("-" in tag and _is_boilerplate(tag, {}, False))


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDING_STYLE.search(attributes.get("style", ""))
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _TreeBuilder:
    """Builds the block tree from HTML tokens.

    Inline elements do not create nodes. Their text is merged into the surrounding run, and only links count as tags.
    """

    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0, False, False)]
        # Maps each tag to a stack with the block index of each open element (its own block or the enclosing one).
        self._blocks_of = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._links = 0
        self._in_link = False

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = Node(
                self._open[-1].block,
                "",
                text=text,
                chars=len(text),
                tags=self._links,
                link_tags=self._links,
            )
            text_node.link_chars = min(self._link_chars, len(text))
            self.nodes.append(text_node)
            self._links = 0
        self._run, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            self._run.append(text)
            if self._in_link:
                self._link_chars += len(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_run()
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        is_block = _is_block(tag) and not self._open[-1].unseen
        if is_block:
            self._end_implied_blocks(tag)
            self.end_run()
        _, block, is_ignored, in_article = self._open[-1]
        # Inside code listings, classes such as "comment" are only used for syntax highlighting.
        in_code = self._blocks_of["pre"] or self._blocks_of["code"]
        may_be_boilerplate = (
            attributes or tag in _BOILERPLATE_TAGS or "-" in tag
        ) and not in_code
        is_boilerplate = may_be_boilerplate and (
            _is_boilerplate(tag, attributes, in_article) or _is_hidden(attributes)
        )
        if is_block:
            node = Node(
                block,
                tag,
                attributes.get("class", ""),
                is_furniture=bool(is_boilerplate),
                has_title=tag == "h1",
            )
            node.is_article = (
                tag == "article" or attributes.get("itemprop") == "articleBody"
            )
            node.articles = int(tag == "article")
            node.has_main = tag == "main" or attributes.get("role") == "main"
            block = len(self.nodes)
            in_article = in_article or node.is_article or node.has_main
            self.nodes.append(node)
        elif is_boilerplate or tag in _IGNORED_TAGS:
            is_ignored = True
        elif tag == "a" and "href" in attributes and not is_ignored:
            self._in_link = True
            self._links += 1
        self._open.append(_OpenElement(tag, block, is_ignored, in_article))
        self._blocks_of[tag].append(block)

    def _end_implied_blocks(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self.nodes[self._open[-1].block].tag) == "p"
            or open_tag in HEADINGS
            or open_tag in tags_to_close
        ):
            self.end(open_tag)

    def end(self, tag: str) -> None:
        """Close the innermost open `tag` element and its descendants. An inline end tag never closes a block."""
        self._in_link &= tag != "a"
        if not self._blocks_of[tag]:
            if tag == "p":
                self.end_run()
            return
        if self._blocks_of[tag][-1] != self._open[-1].block and not _is_block(tag):
            return
        while True:
            if self._open[-1].block != self._open[-2].block:
                self.end_run()
            closed_tag = self._open.pop().tag
            self._blocks_of[closed_tag].pop()
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                return


def _has_comments_heading(nodes: list[Node], container: Node) -> bool:
    """Return whether the container starts with a heading such as "12 comments"."""
    headings = (
        nodes[child] for child in container.children[:1] if nodes[child].tag in HEADINGS
    )
    return any(
        _COMMENTS_HEADING.fullmatch(nodes[child].text)
        for heading in headings
        for child in heading.children
    )


def _is_comment_thread(
    nodes: list[Node], container: Node, in_main_article: bool
) -> bool:
    """Return whether most of the container's text comes from a series of posts.

    A post is an untitled article element or, outside the main article, a block that starts with a short byline.
    """

    def is_post(node: Node) -> bool:
        if node.tag == "article":
            return not node.has_title
        if in_main_article or node.tag not in ("div", "li") or len(node.children) < 2:
            return False
        byline = nodes[node.children[0]]
        return byline.tag not in HEADINGS and 0 < byline.chars <= _BYLINE_CHARS

    post_lengths = [
        nodes[child].chars for child in container.children if is_post(nodes[child])
    ]
    return len(post_lengths) > 1 and 2 * sum(post_lengths) > container.chars


def _is_page_wrapper(node: Node, body: Node, after_title: bool) -> bool:
    """Return whether the node wraps the page's main content.

    Wrappers can look like boilerplate: some sites put the whole page in a form, or name the wrapper after its sidebar.
    """
    wraps_only_article = (
        node.articles == body.articles == 1
        and node.tag not in _BOILERPLATE_TAGS
        and not after_title
    )
    is_full_page_form = (
        node.tag == "form" and node.chars == body.chars and node.link_chars > 0
    )
    wraps_most_text = node.tag != "header" and 2 * node.chars > body.chars
    return node.has_main or (
        wraps_most_text and (node.has_title or wraps_only_article or is_full_page_form)
    )


def _mark_leading_sidebars(nodes: list[Node], article_root: int) -> None:
    """Flag unlabelled sidebars: containers that start with a minor heading and end before the main article."""
    ancestors = set()
    sidebar_indices = set()
    current = article_root
    while current:
        ancestors.add(current := nodes[current].parent)
    for index, node in enumerate(nodes[1:article_root], start=1):
        is_path_sibling = node.parent in ancestors and index not in ancestors
        has_minor_heading = any(
            nodes[child].tag in _MINOR_HEADINGS for child in node.children[:1]
        )
        has_article_markup = node.has_title or node.has_main or node.articles > 0
        if node.parent in sidebar_indices or (
            is_path_sibling and has_minor_heading and not has_article_markup
        ):
            sidebar_indices.add(index)
            node.is_furniture = True


def _resolve_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants and clear them on page wrappers.

    Also flags unlabelled sidebars and comment sections around the main article, which is the first container that
    holds both the title and its body text.
    """
    article_indices, after_title = set(), False
    for index, node in enumerate(nodes[1:], start=1):
        if _is_page_wrapper(node, nodes[0], after_title):
            node.is_furniture = False
        elif nodes[node.parent].is_furniture:
            node.is_furniture = True
        elif after_title and len(node.children) > 1 and not node.has_title:
            is_thread = bool(article_indices) and _is_comment_thread(
                nodes, node, node.parent in article_indices
            )
            node.is_furniture |= is_thread or _has_comments_heading(nodes, node)
        after_title |= node.tag == "h1" and not node.is_furniture
        if node.parent in article_indices:
            article_indices.add(index)
        elif (
            not article_indices
            and node.has_title
            and node.tag != "header"
            and not node.is_furniture
        ):
            n_paragraphs = sum(nodes[child].tag == "p" for child in node.children)
            if n_paragraphs >= (1 if node.is_article else 2):
                article_indices.add(index)
                _mark_leading_sidebars(nodes, index)


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into block and text nodes in document order. The first node represents the body."""
    builder = _TreeBuilder()
    for token in tokens(html):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.attributes is None:
            builder.end(token.name)
        else:
            builder.start(*token)
    builder.end_run()
    nodes = builder.nodes
    for index, node in enumerate(nodes[1:], start=1):
        nodes[node.parent].children.append(index)
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
        parent.has_main |= node.has_main
        parent.has_title |= node.has_title
        parent.articles += node.articles
    _resolve_boilerplate(nodes)
    return nodes
