"""Minimal HTML tree built on the standard library parser, used as a reference in extractor tests."""

from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def walk(self):
        """Yield all descendant elements and text nodes in document order."""
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def all(self, *tags, **attributes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element)
            and (not tags or node.tag in tags)
            and attributes.items() <= node.attributes.items()
        ]

    def first(self, *tags, **attributes):
        return next(iter(self.all(*tags, **attributes)), None)

    def ancestor(self, tag):
        node = self.parent
        while node and node.tag != tag:
            node = node.parent
        return node

    @property
    def href(self):
        return self.attributes.get("href")

    @property
    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str)).strip()

    @property
    def tight_text(self):
        return "".join(node.strip() for node in self.walk() if isinstance(node, str))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element(None, {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attributes):
        element = Element(
            tag, {name: value or "" for name, value in attributes}, self.open
        )
        self.open.children.append(element)
        self.in_text = False
        if tag not in VOID_TAGS:
            self.open = element

    def handle_endtag(self, tag):
        closed_element = self.open if self.open.tag == tag else self.open.ancestor(tag)
        self.in_text = False
        if closed_element:
            self.open = closed_element.parent

    def handle_comment(self, comment):
        self.in_text = False

    def handle_data(self, data):
        if self.open.tag in ("script", "style"):
            return
        if self.in_text:
            self.open.children[-1] += data
        else:
            self.open.children.append(data)
        self.in_text = True


def parse(content):
    """Parse HTML and return the root. Truncated markup is dropped by not closing the parser."""
    builder = _TreeBuilder()
    text = (
        content.decode("utf-8", "replace")
        if isinstance(content, bytes)
        else content or ""
    )
    builder.feed(text)
    if "<" not in builder.rawdata:
        builder.close()
    return builder.root


def find_first_list_items(container):
    first_list = container and container.first("ul")
    return first_list.all("li") if first_list else []


def extract_release_links(root, div_id):
    anchors = (
        item.first("a") for item in find_first_list_items(root.first("div", id=div_id))
    )
    return [anchor for anchor in anchors if anchor and anchor.href]


def extract_list_paragraphs(root, div_id):
    paragraphs = (
        item.first("p") for item in find_first_list_items(root.first("div", id=div_id))
    )
    return [paragraph for paragraph in paragraphs if paragraph]


def extract_list_links(container):
    return [
        anchor
        for anchor in (container.all("a") if container else [])
        if anchor.href is not None
        and anchor.ancestor("li")
        and anchor.ancestor("li").ancestor("ul")
    ]


def extract_second_column_links(root):
    table = root.first("table")
    return [
        (row_pos, anchor.href)
        for row_pos, row in enumerate(table.all("tr") if table else [])
        if row_pos > 0 and len(row.all("td")) > 1
        for anchor in row.all("td")[1].all("a")
        if anchor.href is not None
    ]


def extract_table_rows(table):
    return [row.all("th", "td") for row in table.all("tr") if row.all("th", "td")]


def extract_cell_texts(table):
    return [[cell.text for cell in row] for row in extract_table_rows(table)]


def find_table_after_heading(root, heading_id):
    elements = root.all()
    for level in ("h4", "h3"):
        heading = root.first(level, id=heading_id)
        following_elements = elements[elements.index(heading) :] if heading else []
        for element in following_elements:
            if element.tag == "table":
                return element
    return None
