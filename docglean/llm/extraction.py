"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Each element's density is its characters per tag, weighted to penalize link-heavy content. The
element with the highest sum of child densities contains the main text. The minimum density on the
path from the body to that element is the threshold for selecting additional content blocks.

Elements marked up as menus, ads or similar are treated as boilerplate: they count as links when
computing densities, and their text is never returned. Likewise, if the markup identifies the
article, the search for the maximum is limited to it, regardless of the length of surrounding text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docglean.llm.batches import map_slices


def _names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
_VOID = _names("area base br col embed hr img input link meta source track wbr")
_INLINE = _names("""
    a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""")
_HEADINGS = _names("h1 h2 h3 h4 h5 h6")
_TEXT_BLOCK_TAGS = _HEADINGS | _names("""
    blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody tfoot thead tr
    ul""")
_NON_TEXT_TAGS = _names("""
    audio button canvas iframe input link meta noscript object script select style svg template
    textarea title video""")
_BOILERPLATE_TAGS = _names("aside dialog footer menu nav")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a role, class or id that indicate boilerplate.
_BOILERPLATE_WORDS = _names("""
    ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""")
# Labels containing these words, such as "has-sidebar", do not identify the element's own role.
_QUALIFYING_WORDS = _names("category has layout no tag with without")
_ARTICLE_WORDS = _names("article entry post story")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Headings that introduce a comment section.
_COMMENTS_HEADING = re.compile(
    r"(\d+|reader|user) (comments?|replies)|comments ?\(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Minimum fraction of the best density sum required of an additional content block.
_EXTRA_CONTENT_RATIO = 0.25
# A block with multiple links is a menu if link text exceeds this fraction of its characters.
_MENU_LINK_RATIO = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Each block becomes one line with whitespace collapsed. If the HTML is null or has no article,
    the text is empty, never null. Malformed and deeply nested markup is parsed on a best-effort
    basis. Returns one row per input row, including rows with null or duplicate ids. Other columns
    are ignored.
    """

    def extract_batch(page_ids: pa.Array, urls: pa.Array, html_docs: pa.Array) -> list:
        return [
            page_ids,
            urls,
            [main_text(html or "") for html in html_docs.to_pylist()],
        ]

    input_df = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_slices(input_df, extract_batch, "page_id long, url string, text string")


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_nodes(html)
    landmark = find_landmark(nodes)
    mark_comments(nodes, landmark)
    compute_node_stats(nodes, landmark)
    measure_densities(nodes)
    text = "".join(
        fragment
        for node in select_content(nodes, landmark)
        for fragment in _iter_text_fragments(node)
    )
    return "\n".join(
        filter(None, (" ".join(line.split()) for line in text.split("\n")))
    )


class Node:
    """An HTML element with its ordered children and text, plus aggregate subtree statistics."""

    def __init__(self, tag: str, parent: "Node | None", attributes: dict):
        self.tag = tag
        self.parent = parent
        self.contents = []
        self.children = []
        roles = tag, attributes.get("role")
        self.article = self if "article" in roles else parent and parent.article
        self.main = self if "main" in roles else parent and parent.main
        self.style = tag, attributes.get("class")
        # Inside code blocks, classes such as "comment" are only syntax highlighting.
        self.in_code = tag in ("code", "pre") or bool(parent and parent.in_code)
        words = (
            _label_words(tag, attributes) if attributes and not self.in_code else set()
        )
        is_header = tag == "header" or "header" in words
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self.is_suspect = (
            tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(words)
            or (is_header and not self.article and _ARTICLE_WORDS.isdisjoint(words))
        )
        self.has_title = tag in ("h1", "main")
        self.has_paragraph = tag in ("p", "main")
        self.characters = self.link_characters = self.tags = self.link_tags = 0
        self.own_characters = self.furniture_characters = self.furniture_tags = 0
        self.density = self.density_sum = 0.0


def _label_words(tag: str, attributes: dict) -> set[str]:
    # Skip heading ids and multi-word ARIA labels, which repeat a title rather than name a role.
    attribute_names = (
        "role",
        "class",
        "itemprop",
        *(() if tag in _HEADINGS else ("id",)),
    )
    labels = " ".join(attributes.get(name) or "" for name in attribute_names).split()
    if (aria_label := attributes.get("aria-label") or "").isalpha():
        labels.append(aria_label)
    word_sets = (
        {word.lower() for word in _LABEL_WORD.findall(label)} for label in labels
    )
    return set().union(*filter(_QUALIFYING_WORDS.isdisjoint, word_sets))


class _NodeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None, {})]
        self._open, self._open_blocks, self._open_tags = (
            [*self.nodes],
            [*self.nodes],
            Counter(),
        )

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag not in _INLINE and tag not in _NON_TEXT_TAGS
        while is_block and self._open_blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open_blocks[-1].tag)
        if tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        node = Node(tag, self._open[-1], dict(attributes))
        self.nodes.append(node)
        node.parent.contents.append(node)
        node.parent.children.append(node)
        if tag not in _VOID:
            self._open.append(node)
            self._open_tags[tag] += 1
            if is_block:
                self._open_blocks.append(node)

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            node = self._open.pop()
            self._open_tags[node.tag] -= 1
            if node is self._open_blocks[-1]:
                self._open_blocks.pop()

    def handle_data(self, text: str) -> None:
        self._open[-1].contents.append(text)
        self._open[-1].own_characters += len(text.strip())


def parse_nodes(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the body."""
    parser = _NodeParser()
    # Some HTMLParser versions raise on marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.nodes


def find_landmark(nodes: list[Node]) -> Node:
    """Return the article with the page's only title, else the only main element, else the body."""
    boilerplate = set()
    for node in nodes:
        if node.is_furniture or node.is_suspect or node.parent in boilerplate:
            boilerplate.add(node)
    titles = (
        node
        for node in nodes
        if node.tag == "h1" and (node.article or node not in boilerplate)
    )
    for candidates in (
        {title.article for title in titles},
        {node.main for node in nodes} - {None},
    ):
        if len(candidates) == 1 and None not in candidates:
            return candidates.pop()
    return nodes[0]


def mark_comments(nodes: list[Node], landmark: Node) -> None:
    """Flag likely comment sections as suspected boilerplate.

    These are blocks with a comments heading, and articles nested in a landmark article that has
    text of its own.
    """
    has_text = sum(node.tag == "p" and node.article is landmark for node in nodes) > 1
    for node in nodes[1:]:
        if node is node.article:
            node.is_suspect |= has_text and node.parent.article is landmark
        elif node.tag in _HEADINGS and node is node.parent.children[0]:
            heading = " ".join(
                item.strip() for item in node.contents if isinstance(item, str)
            )
            node.parent.is_suspect |= bool(_COMMENTS_HEADING.fullmatch(heading))


def compute_node_stats(nodes: list[Node], landmark: Node) -> None:
    """Aggregate character, tag and link counts for each subtree, and flag boilerplate nodes."""
    total_chars = sum(
        node.own_characters for node in nodes if node.tag not in _NON_TEXT_TAGS
    )
    for ancestor in _ancestry(landmark):
        ancestor.is_suspect = False
    for node in reversed(nodes):
        node.characters += node.own_characters
        # A form, or an element with a label like "content-sidebar", may wrap the entire article.
        wraps_article = (
            node.has_title and node.has_paragraph and 2 * node.characters > total_chars
        )
        node.is_furniture |= node.tag in _NON_TEXT_TAGS or (
            node.is_suspect and not wraps_article
        )
        if node.parent and not node.is_furniture:
            node.is_furniture = _is_menu(node)
        if node.tag == "a" or node.is_furniture:
            node.link_characters, node.link_tags = node.characters, node.link_tags + 1
        if node.is_furniture:
            node.furniture_characters, node.furniture_tags = (
                node.characters,
                node.link_tags,
            )
        if (parent := node.parent) and node.tag not in _NON_TEXT_TAGS:
            parent.characters += node.characters
            parent.tags += node.tags + 1
            parent.link_characters += node.link_characters
            parent.link_tags += node.link_tags
            parent.furniture_characters += node.furniture_characters
            parent.furniture_tags += node.furniture_tags
            parent.has_title |= node.has_title
            parent.has_paragraph |= node.has_paragraph


def _is_menu(node: Node) -> bool:
    is_plain_block = node.tag in ("div", "section") and not (
        node.has_title or node.has_paragraph
    )
    if (
        not (is_plain_block or node.tag in ("ol", "ul"))
        or node.link_tags - node.furniture_tags < 2
    ):
        return False
    link_characters = node.link_characters - node.furniture_characters
    return link_characters > _MENU_LINK_RATIO * (
        node.characters - node.furniture_characters
    )


def composite_density(
    characters: int,
    tags: int,
    link_characters: int,
    link_tags: int,
    page_link_ratio: float,
) -> float:
    """Compute characters per tag, weighted by the logarithm of the text-to-link ratio."""
    if characters == link_characters:
        return 0.0
    tags = max(tags, 1)
    text_to_link_ratio = characters / max(link_characters, 1) * tags / max(link_tags, 1)
    link_weight = characters / (characters - link_characters) * link_characters
    base = math.log(link_weight + page_link_ratio * characters + math.e)
    return characters / tags * math.log(max(text_to_link_ratio, 2), base)


def measure_densities(nodes: list[Node]) -> None:
    """Set each node's density and sum of child densities. Direct text counts as one child."""
    body = nodes[0]
    link_ratio = max(body.link_characters, 1) / max(body.characters, 1)
    for node in nodes:
        node.is_furniture |= bool(node.parent and node.parent.is_furniture)
        if node.characters and not node.is_furniture:
            counts = node.characters, node.tags, node.link_characters, node.link_tags
            node.density = composite_density(*counts, link_ratio)
            inline_tags = sum(child.tag in _INLINE for child in node.children)
            node.density_sum = composite_density(
                node.own_characters, inline_tags, 0, 0, link_ratio
            )
            if node.parent:
                node.parent.density_sum += node.density


def select_content(nodes: list[Node], landmark: Node) -> list[Node]:
    """Return the subtrees that contain the main text, in document order."""
    densest = {}
    for node in reversed(nodes):
        child_candidates = (densest[child] for child in node.children)
        densest[node] = max((node, *child_candidates), key=lambda n: n.density_sum)
    scope = landmark if densest[landmark].density_sum else nodes[0]
    best = densest[scope]
    if not best.density_sum:
        return []
    path = {*_ancestry(best)}
    threshold = min(node.density for node in path)

    # If the best subtree is inside an element marked as an article, select the whole article.
    article = scope.article or best.article
    selected = (
        {article} if article else {*_with_similar_siblings(_find_container(best))}
    )
    stack = [] if article else [best.main or nodes[0]]
    while stack:
        node = stack.pop()
        is_substantial = (
            densest[node].density_sum >= _EXTRA_CONTENT_RATIO * best.density_sum
        )
        if node.density >= threshold and is_substantial:
            if node not in path and densest[node] is not densest[node.parent]:
                selected.add(_find_container(densest[node]))
            stack += node.children

    # Headings are too short to qualify by density, so include them with their selected siblings.
    has_title = article or any(n.has_title for n in selected)
    subtrees = []
    covered = set()
    parents = set() if has_title else {n.parent for n in selected}
    for node in nodes:
        if node.parent in covered:
            covered.add(node)
        elif node in selected or (
            node.tag in _HEADINGS and _is_heading_of(node, parents)
        ):
            covered.add(node)
            subtrees.append(node)
    return subtrees


def _ancestry(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_container(node: Node) -> Node:
    """Return the node, or its nearest container if it is an inline element or a text block."""
    return next(
        n
        for n in _ancestry(node)
        if not (n.tag in _INLINE or n.tag in _TEXT_BLOCK_TAGS)
    )


def _with_similar_siblings(node: Node) -> list[Node]:
    """Return the node along with similar sibling sections or blocks of the same class."""
    if not node.parent or not (node.tag == "section" or all(node.style)):
        return [node]
    similar = (
        sibling for sibling in node.parent.children if sibling.style == node.style
    )
    return [
        node,
        *(
            sibling
            for sibling in similar
            if sibling.has_paragraph == node.has_paragraph
        ),
    ]


def _is_heading_of(heading: Node, parents: set[Node]) -> bool:
    """Check whether the heading is a child, or an ``h1`` grandchild, of any of ``parents``."""
    return heading.parent in parents or (
        heading.tag == "h1" and heading.parent.parent in parents
    )


def _iter_text_fragments(root: Node) -> Iterator[str]:
    """Yield a subtree's text fragments, with newlines only at the start and end of each block."""
    stack: list = [root]
    while stack:
        item = stack.pop()
        if item is None:
            yield "\n"
        elif isinstance(item, str):
            yield item.replace("\n", " ")
        else:
            breaks = [] if item.tag in _INLINE or item.tag in _NON_TEXT_TAGS else [None]
            stack += [
                *breaks,
                *([] if item.is_furniture else reversed(item.contents)),
                *breaks,
            ]
