"""HTML parser used by :mod:`docglean.functions.html`.

A page is tokenized once into tags and the text between them. An element is represented by the
position of its start tag and its descendants by a range of positions. No tree is built, so deeply
nested unclosed tags cannot cause a stack overflow. Malformed markup is handled as follows:

- void elements and ``<tag/>`` close immediately;
- an end tag closes all elements up to the nearest matching open tag, and is ignored if unmatched;
- all other unclosed elements nest, including ``p``, ``li`` and ``td``;
- comments, scripts and styles are skipped, and extend to the end of the page if unclosed;
- a tag truncated by the end of the page is dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from html import unescape

# The elements that HTML defines as having no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?: (script|style)(?=[\s/>]) .*? (?:</\s*\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])) )*+) >
           | !-- .*? (?:-->|\Z)
           | /?[a-z].* | \Z
           | [!?/][^>]*+>?
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


class Page:
    """An HTML page whose elements are addressed by the positions of their start tags."""

    def __init__(self, content: bytes | str | None):
        if isinstance(content, bytes):
            content = content.decode("utf-8", "replace")
        tokens = _MARKUP.split(content or "")
        self.tags = [tag and tag.lower() for tag in tokens[2::4]]
        self._attributes = tokens[3::4]
        self._text_after = tokens[4::4]

    @cached_property
    def _ends(self) -> list[int]:
        """The position of each element's closing tag."""
        tags = self.tags
        ends = [len(tags)] * len(tags)
        open_elements, open_count = [], defaultdict(int)
        for position, (tag, attributes) in enumerate(zip(tags, self._attributes)):
            if tag is None:
                continue
            if tag[0] == "/":
                name, closed_tag = tag[1:], None
                while closed_tag != name and open_count[name]:
                    element = open_elements.pop()
                    closed_tag, ends[element] = tags[element], position
                    open_count[closed_tag] -= 1
            elif tag in VOID_ELEMENTS or (attributes and _is_self_closing(attributes)):
                ends[position] = position
            else:
                open_elements.append(position)
                open_count[tag] += 1
        return ends

    def inside(self, element: int | None) -> range:
        """Return the positions inside an element at any depth, or in the whole page if ``None``."""
        if element is None:
            return range(len(self.tags))
        return range(element + 1, self._ends[element])

    def find_all(self, *tags: str, within: int | None = None) -> list[int]:
        """Return all elements matching any of ``tags``, in document order."""
        page_tags = self.tags
        return [
            element for element in self.inside(within) if page_tags[element] in tags
        ]

    def find(self, tag: str, within: int | None = None) -> int | None:
        """Return the first element matching ``tag``."""
        return self._first(tag, self.inside(within))

    def find_after(self, tag: str, element: int) -> int | None:
        """Return the first element matching ``tag`` after the start tag of ``element``."""
        return self._first(tag, range(element + 1, len(self.tags)))

    def find_id(self, element_id: str | None, tag: str | None = None) -> int | None:
        """Return the first element with the given id, optionally filtered by ``tag``."""
        for element in self._elements_by_id.get(element_id, ()):
            if tag in (None, self.tags[element]):
                return element
        return None

    def ids(self, *tags: str) -> list[str]:
        """Return the distinct ids of elements matching any of ``tags``."""
        entries = self._elements_by_id.items()
        return [
            id_
            for id_, elements in entries
            if any(self.tags[i] in tags for i in elements)
        ]

    def outermost(self, tag: str, within: int | None = None) -> Iterator[int]:
        """Yield elements matching ``tag``, skipping those nested inside another match."""
        remaining = self.inside(within)
        while (element := self._first(tag, remaining)) is not None:
            yield element
            remaining = range(self._ends[element] + 1, remaining.stop)

    def attribute(self, element: int, name: str) -> str | None:
        """Return an attribute's unescaped value: empty if it has no value, ``None`` if absent."""
        for attr_name, *value_groups in reversed(
            _ATTRIBUTE.findall(self._attributes[element])
        ):
            if attr_name.lower() == name:
                return unescape("".join(value_groups))
        return None

    def text(self, element: int, tight: bool = False) -> str:
        """Return an element's stripped text. ``tight`` strips each fragment before joining."""
        fragments = self._text_after[element : self._ends[element]]
        if tight:
            return "".join([unescape(fragment).strip() for fragment in fragments])
        text = "".join(fragments)
        return ("".join(map(unescape, fragments)) if "&" in text else text).strip()

    def _first(self, tag: str, positions: range) -> int | None:
        try:
            return self.tags.index(tag, positions.start, positions.stop)
        except ValueError:
            return None

    @cached_property
    def _elements_by_id(self) -> dict[str, list[int]]:
        elements = defaultdict(list)
        for element, attributes in enumerate(self._attributes):
            if (
                attributes
                and "id" in attributes.lower()
                and self.tags[element][0] != "/"
            ):
                elements[self.attribute(element, "id")].append(element)
        elements.pop(None, None)
        return elements


def _is_self_closing(attributes: str) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted value."""
    return attributes[-1] == "/" and _ATTRIBUTE.sub(" ", attributes)[-1] == "/"
