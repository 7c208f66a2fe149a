"""Column functions that pull links, lists and tables out of HTML.

Each takes a binary or string column of pages and gives an array per page, in page order. That is
all that happens in Python, in Arrow batches; numbering, filtering, reshaping and joining are left
to Spark. Where a function looks for a container, a page without it gives null and a container
without results gives an empty array, so that a changed layout can be told from an empty list.
Filter pages before extracting from them: filters are not pushed past these functions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from docglean.functions import ColumnOrName, as_column
from docglean.functions.markup import Page
from docglean.functions.urls import has_href

_TEXTS = pa.list_(pa.string())
_LINKS = pa.list_(pa.struct({"text": pa.string(), "href": pa.string()}))
_ROW_LINKS = pa.list_(pa.struct({"row_pos": pa.int32(), "href": pa.string()}))
_PARAGRAPHS = pa.list_(
    pa.struct({"text": pa.string(), "tight_text": pa.string(), "code": _TEXTS})
)
_NAMED_TABLES = pa.list_(pa.struct({"section": pa.string(), "rows": pa.list_(_TEXTS)}))
_LINK_LISTS = pa.list_(pa.struct({"div_ids": _TEXTS, "links": _LINKS}))
_SECTIONS = pa.list_(pa.struct({"section_id": pa.string(), "layout": pa.string()}))
_SECTION_TABLES = pa.list_(pa.struct({"sections": _SECTIONS, "rows": pa.list_(_TEXTS)}))
_CELL = pa.schema(
    {
        **dict.fromkeys(["table_pos", "row_pos", "cell_pos"], pa.int32()),
        "is_header": pa.bool_(),
        "cell_text": pa.string(),
    }
)
HEADING_LEVELS = ("h4", "h3")
# A row of a library table holds three pairs. Cells without end tags nest, so that the texts of all
# cells of all rows would grow with the cube of the rows.
CELLS_PER_ROW = 6
_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_CELL = 100


def extract_list_links(
    content: ColumnOrName, div_id: Column, tight: bool = True
) -> Column:
    """``array<struct<text, href>>``: each item's first link, in the first list of a ``div``.

    Links without an href or with an empty one are left out. The id may differ from row to row.
    """

    def read_list_links(page: Page, div_id: str | None):
        anchors = _first_in_each_item(page, div_id, "a")
        return anchors and [
            (page.text(a, tight), page.attribute(a, "href")) for a in anchors
        ]

    links = _map_pages(read_list_links, _LINKS, content, div_id)
    return F.filter(links, lambda link: has_href(link["href"], allow_empty=False))


def extract_link_lists(content: ColumnOrName) -> Column:
    """What :func:`list_links` gives for every id on a page, to pick from with :func:`links_in`.

    This needs nothing but the page, which can therefore be parsed before any join.
    """

    def read_link_lists(page: Page):
        div_ids = defaultdict(list)
        for div_id in page.ids("div"):
            div_ids[page.find("ul", within=page.find_id(div_id, "div"))].append(div_id)
        anchors = [_first_in_each_item(page, ids[0], "a") for ids in div_ids.values()]
        return [
            (
                ids,
                [(page.text(a, tight=True), page.attribute(a, "href")) for a in listed],
            )
            for ids, listed in zip(div_ids.values(), anchors)
        ]

    return _map_pages(read_link_lists, _LINK_LISTS, content)


def get_div_links(lists: ColumnOrName, div_id: ColumnOrName) -> Column:
    """The links of one ``div`` among a page's :func:`link_lists`."""
    found = F.filter(
        lists, lambda each: F.array_contains(each["div_ids"], as_column(div_id))
    )
    links = F.get(found, 0)["links"]
    return F.filter(links, lambda link: has_href(link["href"], allow_empty=False))


def extract_list_paragraphs(content: ColumnOrName, div_id: Column) -> Column:
    """``array<struct<text, tight_text, code>>``: each item's first paragraph, in the same list.

    ``a <b>b</b>`` has the text ``a b`` and the tight text ``ab``. ``code`` holds the texts of the
    paragraph's ``code`` elements.
    """

    def read_list_paragraphs(page: Page, div_id: str | None):
        paragraphs = _first_in_each_item(page, div_id, "p")
        return paragraphs and [
            (
                page.text(paragraph),
                page.text(paragraph, tight=True),
                [page.text(code) for code in page.find_all("code", within=paragraph)],
            )
            for paragraph in paragraphs
        ]

    return _map_pages(read_list_paragraphs, _PARAGRAPHS, content, div_id)


def extract_scoped_links(
    content: ColumnOrName, tag: str | None = None, element_id: str | None = None
) -> Column:
    """``array<struct<text, href>>``: every link in a list item under one element, once each.

    The element is the first with the tag, the id or both. Links without an href are left out.
    """
    if tag is None and element_id is None:
        raise ValueError("Give a tag, an id or both.")

    def read_scoped_links(page: Page):
        scope = page.find(tag) if element_id is None else page.find_id(element_id, tag)
        if scope is None:
            return None
        in_scope = page.inside(scope)
        return [
            (page.text(anchor), page.attribute(anchor, "href"))
            for items in page.outermost("ul")
            for item in page.outermost("li", within=items)
            for anchor in page.find_all("a", within=item)
            if anchor in in_scope
        ]

    links = _map_pages(read_scoped_links, _LINKS, content)
    return F.filter(links, lambda link: has_href(link["href"]))


def extract_column_links(content: ColumnOrName, column: int = 1) -> Column:
    """``array<struct<row_pos, href>>``: the links in one column of the first table.

    The first row is the header, and only ``td`` cells count as columns.
    """

    def read_column_links(page: Page):
        table = page.find("table")
        if table is None:
            return None
        return [
            (row_pos, page.attribute(anchor, "href"))
            for row_pos, row in enumerate(page.find_all("tr", within=table))
            for cell in page.find_all("td", within=row)[column : column + 1]
            for anchor in page.find_all("a", within=cell)
        ]

    links = _map_pages(read_column_links, _ROW_LINKS, content)
    return F.filter(links, lambda link: (link["row_pos"] > 0) & has_href(link["href"]))


def extract_hrefs(content: ColumnOrName) -> Column:
    """``array<string>``: the href of every anchor on the page that has one."""

    def read_hrefs(page: Page):
        return [page.attribute(anchor, "href") for anchor in page.find_all("a")]

    return F.array_compact(_map_pages(read_hrefs, _TEXTS, content))


def extract_table_cells(
    pages: DataFrame, keys: Sequence[str], content: str = "content"
) -> DataFrame:
    """One row per cell of every table on the ``pages``, with its place in page, table and row.

    Nested tables and cells count again in the outer ones. One page's cells can therefore be far
    larger than the page, so they are given as rows, a few at a time, instead of as an array.
    """

    def read_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, contents = batch.select(keys), batch[content].to_pylist()
            cells = (
                (at, *cell)
                for at, page in enumerate(contents)
                for cell in _iter_cells(Page(page))
            )
            while some := _next_cell_batch(cells):
                owners, *columns = map(list, zip(*some))
                schema = pa.schema([*names.schema, *_CELL])
                yield pa.record_batch(
                    [*names.take(owners).columns, *columns], schema=schema
                )

    schema = StructType([*pages.select(*keys).schema, *from_arrow_schema(_CELL)])
    return pages.select(*keys, content).mapInArrow(read_cells, schema)


def extract_heading_tables(
    content: ColumnOrName, ids: Sequence[str], cells: int | None = CELLS_PER_ROW
) -> Column:
    """``array<struct<section, rows>>``: for each id, the first table after its heading.

    An ``h4`` is tried before an ``h3``. The search does not stop at the next heading, so a section
    without a table takes that of a later one. Ids that lead to no table are left out. A row holds
    the texts of its first ``cells`` cells, or of all.
    """
    return _extract_named_tables(content, ids, _table_after, cells)


def extract_container_tables(
    content: ColumnOrName, ids: Sequence[str], cells: int | None = CELLS_PER_ROW
) -> Column:
    """``array<struct<section, rows>>``: for each id, the first table in the ``div`` that has it."""
    return _extract_named_tables(content, ids, _table_inside, cells)


def extract_section_tables(content: ColumnOrName, ids: Sequence[str] = ()) -> Column:
    """``array<struct<sections, rows>>``: each table once, with the sections that lead to it.

    A section has a ``section_id``, one of ``ids`` if there are any, and the ``layout`` ``heading``
    or ``container``. The sections that lead to no table are listed together, with null rows.
    """
    layouts = {
        "heading": (HEADING_LEVELS, _table_after),
        "container": (["div"], _table_inside),
    }

    def read_section_tables(page: Page):
        sections = defaultdict(list)
        for layout, (tags, locate) in layouts.items():
            for section in filter(None, page.ids(*tags)):
                if not ids or section in ids:
                    sections[locate(page, section)].append((section, layout))
        return [
            (named, None if table is None else _row_texts(page, table, CELLS_PER_ROW))
            for table, named in sections.items()
        ]

    return _map_pages(read_section_tables, _SECTION_TABLES, content)


def _table_after(page: Page, section: str) -> int | None:
    headings = (page.find_id(section, level) for level in HEADING_LEVELS)
    tables = (page.find_after("table", at) for at in headings if at is not None)
    return next((table for table in tables if table is not None), None)


def _table_inside(page: Page, section: str) -> int | None:
    container = page.find_id(section, "div")
    return None if container is None else page.find("table", within=container)


def _extract_named_tables(
    content: ColumnOrName, ids: Sequence[str], locate: Callable, cells: int | None
) -> Column:
    def read_named_tables(page: Page):
        return [
            (section, _row_texts(page, table, cells))
            for section in ids
            if (table := locate(page, section)) is not None
        ]

    return _map_pages(read_named_tables, _NAMED_TABLES, content)


def _iter_rows(page: Page, table: int, cells: int | None = None) -> Iterator[list[int]]:
    """The first ``cells`` cells of each row that has any. Spans are not expanded."""
    tags = page.tags
    for row in page.find_all("tr", within=table):
        if found := [
            *islice((at for at in page.inside(row) if tags[at] in ("th", "td")), cells)
        ]:
            yield found


def _row_texts(page: Page, table: int, cells: int | None) -> list[list[str]]:
    return [[page.text(cell) for cell in row] for row in _iter_rows(page, table, cells)]


def _iter_cells(page: Page) -> Iterator[tuple]:
    for table_pos, table in enumerate(page.find_all("table")):
        for row_pos, row in enumerate(_iter_rows(page, table)):
            for cell_pos, cell in enumerate(row):
                yield table_pos, row_pos, cell_pos, page.tags[cell] == "th", page.text(
                    cell
                )


def _next_cell_batch(cells: Iterator[tuple]) -> list[tuple]:
    some, size = [], 0
    while size < _BATCH_BYTES and (cell := next(cells, None)):
        some.append(cell)
        size += _BYTES_PER_CELL + len(cell[-1])
    return some


def _first_in_each_item(page: Page, div_id: str | None, tag: str) -> list[int] | None:
    """An element in a nested item is the first of the outer item too, and then comes twice."""
    container = page.find_id(div_id, "div")
    if container is None:
        return None
    first_list = page.find("ul", within=container)
    items = [] if first_list is None else page.find_all("li", within=first_list)
    return [
        found for item in items if (found := page.find(tag, within=item)) is not None
    ]


def _map_pages(
    read: Callable, result_type: pa.DataType, *columns: ColumnOrName
) -> Column:
    """Apply ``read`` to the page in the first column and the values of the others.

    Python objects take several times the memory of Arrow's, so only one page and its result are
    held in that form at a time.
    """

    def over_batch(*arrays: pa.Array) -> pa.Array:
        parsed, results = {}, [pa.array([], result_type)]
        for page, *others in zip(*arrays):
            values = [other.as_py() for other in others]
            # A log holds many unchanged copies of a page; those in one batch are parsed once.
            key = (page.is_valid and sha256(page.as_buffer()).digest(), *values)
            if key not in parsed:
                parsed[key] = pa.array([read(Page(page.as_py()), *values)], result_type)
            results.append(parsed[key])
        return pa.concat_arrays(results)

    over_batch.__name__ = read.__name__
    # The result is always the same, but this stops Catalyst from copying the call into filters,
    # which would parse each page twice.
    return F.arrow_udf(over_batch, from_arrow_type(result_type)).asNondeterministic()(
        *columns
    )
