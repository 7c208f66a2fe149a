"""Tests for the Page parser and HTML extractors. The malformed markup is synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docglean.functions import html
from docglean.functions.markup import Page
from tests.support import tree
from tests.support.compare import evaluate_column, collect_rows

TAGS = ["div", "ul", "li", "a", "td", "br"]
HTML_FRAGMENTS = [
    *(template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>", "<{} />")),
    *(
        "<LI ID=x>",
        "</Ul >",
        "<a href>",
        "<a href=/a/b/>",
        "<a\nhref = 'a>b' id=\"&lt;\">",
    ),
    *(
        "<!-- <li> -->",
        "<script>'</div><a>'</script>",
        "<STYLE media=x>a</style>",
        "<!--x-->",
    ),
    *("text", " ", "&amp;", "&nbsp;", "&#128640;", "a < b", "é"),
]


def evaluate_on_pages(spark, column, *pages):
    return evaluate_column(spark, column, "html string", *pages)


@settings(max_examples=1500)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25),
    st.sampled_from(["", "<a hr", "<!-- <a>"]),
)
def test_page_matches_reference_parser_on_arbitrary_markup(fragments, ending):
    markup = "".join(fragments) + ending
    page = Page(markup)
    actual = [
        (page.tags[idx], page.attribute(idx, "href"), page.attribute(idx, "id"))
        + (
            page.text(idx),
            page.text(idx, tight=True),
            len(page.find_all(*TAGS, within=idx)),
        )
        for idx in page.find_all(*TAGS)
    ]
    assert actual == [
        (node.tag, node.href, node.attributes.get("id"))
        + (node.text, node.tight_text, len(node.all(*TAGS)))
        for node in tree.parse(markup).all(*TAGS)
    ]


@pytest.mark.parametrize(
    "ending", ["<script>b<i>", "<style", "<!-- b", "<i title='b>c", "</", "<"]
)
def test_truncated_markup_is_ignored(ending):
    page = Page(f"<p>a{ending}".encode())
    assert page.text(page.find("p")) == "a" and page.find("i") is None


@pytest.mark.parametrize(
    "piece", ["<b>", "<b></i>", "<a href='", "<!--", "<script>", "<a =", "<"]
)
def test_long_malformed_markup_is_parsed_in_one_pass(piece):
    page = Page("<p>" + piece * 200_000)
    assert set(page.text(0)) <= {"<"}


def test_list_links_use_first_list_in_container(spark):
    page = """
        <ul><li><a href="/outside">Outside</a></li></ul>
        <div id="releases">
          <ul>
            <li><a href="r2.html"> Release <b>2</b> </a><a href="second.html">second</a></li>
            <li>no link</li> <li><a href="">empty</a></li> <li><a>no href</a></li>
            <li>Older<ul><li><a href="../old/r1.html">Release 1</a></li></ul></li>
          </ul>
          <ul><li><a href="ignored.html">second list</a></li></ul>
        </div>"""
    nested_link = {"text": "Release 1", "href": "../old/r1.html"}
    pages = [
        f"<div id=outer>{page}</div>",
        "<div id=releases>",
        "<p id=releases>",
        None,
    ]
    expected = [
        [{"text": "Release2", "href": "r2.html"}, nested_link, nested_link],
        [],
        None,
        None,
    ]
    assert (
        evaluate_on_pages(
            spark, html.extract_list_links("html", F.lit("releases")), *pages
        )
        == expected
    )
    div_links = html.get_div_links(html.extract_link_lists("html"), F.lit("releases"))
    assert evaluate_on_pages(spark, div_links, *pages) == expected
    spaced_links = html.extract_list_links("html", F.lit("releases"), tight=False)
    assert evaluate_on_pages(spark, spaced_links[0]["text"], page) == ["Release 2"]


def test_list_paragraphs_return_first_paragraph_per_item(spark):
    page = """
        <div id="features"><ul>
          <li><p>Added <code>merge</code> support</p><p>ignored</p></li>
          <li>no paragraph</li> <li><p>a &lt; b</p></li> <li><p></p></li>
        </ul></div>"""
    (paragraphs,) = evaluate_on_pages(
        spark, html.extract_list_paragraphs("html", F.lit("features")), page
    )
    assert [tuple(paragraph.values()) for paragraph in paragraphs] == [
        ("Added merge support", "Addedmergesupport", ["merge"]),
        ("a < b", "a < b", []),
        ("", "", []),
    ]


def test_column_links_skip_header_and_short_rows(spark):
    page = """
        <table>
          <tr><td>Version</td><td><a href="help">Variants</a></td></tr>
          <tr><td><a href="skip">15.4</a></td>
              <td><a href="15.4">a</a><a href="15.4-ml">b</a></td></tr>
          <tr><th>14.0</th><td><a href="first-td">short</a></td></tr>
          <tr><td>9.1</td><td><a>none</a><a href="">self</a></td></tr>
        </table>
        <table><tr></tr><tr><td></td><td><a href="ignored">x</a></td></tr></table>"""
    links, no_table_result = evaluate_on_pages(
        spark, html.extract_column_links("html"), page, "<p>"
    )
    assert [tuple(link.values()) for link in links] == [
        (1, "15.4"),
        (1, "15.4-ml"),
        (3, ""),
    ]
    assert no_table_result is None
    assert evaluate_on_pages(
        spark, html.extract_column_links("html", 0)["href"], page
    ) == [["skip", "first-td"]]


def test_scoped_links_are_extracted_once_and_only_from_lists(spark):
    page = """
        <ul><li><a href="before">x</a></li></ul>
        <section id="functions">
          <ul><li><a href="abs"> <code>abs</code> function</a>
            <ul><li><a href="">+</a></li></ul></li></ul>
          <ol><li><a href="ordered">x</a></li></ol>
          <ul><li><a>no href</a></li><a href="bare">x</a></ul>
        </section>"""
    expected = [[{"text": "abs function", "href": "abs"}, {"text": "+", "href": ""}]]
    assert (
        evaluate_on_pages(
            spark, html.extract_scoped_links("html", element_id="functions"), page
        )
        == expected
    )
    assert (
        evaluate_on_pages(spark, html.extract_scoped_links("html", tag="section"), page)
        == expected
    )
    assert evaluate_on_pages(
        spark, html.extract_scoped_links("html", "div", "functions"), page
    ) == [None]
    with pytest.raises(ValueError, match="tag"):
        html.extract_scoped_links("html")


def test_heading_tables_use_next_table_and_prefer_h4(spark):
    def make_table(text):
        return f"<table><tr></tr><tr><td>{text}</td></tr></table>"

    page = f"<h3 id=a></h3>{make_table(1)}<h4 id=a></h4><h3 id=b></h3>{make_table(2)}<h4 id=b></h4><h3 id=c>"
    assert evaluate_on_pages(
        spark, html.extract_heading_tables("html", ["c", "b", "a", "d"]), page
    ) == [[{"section": "b", "rows": [["2"]]}, {"section": "a", "rows": [["2"]]}]]
    container_page = f"<div id=a></div>{make_table(1)}<div id=b><p>{make_table(2)}{make_table(3)}</div>"
    assert evaluate_on_pages(
        spark, html.extract_container_tables("html", ["a", "b"]), container_page
    ) == [[{"section": "b", "rows": [["2"]]}]]


def test_nested_table_cells_are_included_in_outer_table(spark):
    page = "<table><tr><th>a<table><tr><td>b</td></tr></table></th></tr></table><table></table>"
    cells_df = html.extract_table_cells(
        spark.createDataFrame([(7, page)], ["id", "html"]), ["id"], "html"
    )
    assert collect_rows(cells_df) == [
        (7, 0, 0, 0, True, "ab"),
        (7, 0, 0, 1, False, "b"),
        (7, 0, 1, 0, False, "b"),
        (7, 1, 0, 0, False, "b"),
    ]


@pytest.fixture
def links_of_batch(spark, monkeypatch):
    """Return the per-batch function behind the Arrow UDF that extracts links under a ``div``."""
    captured_funcs = []
    original_arrow_udf = F.arrow_udf

    def capture_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", capture_udf)
    html.extract_scoped_links("html", "div")
    return captured_funcs[0]


def test_batch_is_not_materialized_as_python_objects(links_of_batch):
    names_by_page = [
        [f"function_{page}_{n}" for n in range(40)] for page in range(1000)
    ]
    items_by_page = (
        "".join(f"<li><a href={name}>{name}</a></li>" for name in names)
        for names in names_by_page
    )
    pages = pa.array([f"<div><ul>{items}".encode() for items in items_by_page])
    links_of_batch(pages[:1])

    tracemalloc.start()
    links = links_of_batch(pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert links.to_pylist() == [
        [{"text": name, "href": name} for name in names] for names in names_by_page
    ]
    assert peak_bytes < pages.nbytes / 2


def test_duplicate_pages_use_no_extra_python_memory(links_of_batch):
    page = "<div><ul><li><a href=abs>abs</a></li></ul></div>" + "filler " * 1000
    pages = pa.array([page, None, "", "<div>"] * 500)
    links_of_batch(pages[:1])

    tracemalloc.start()
    links = links_of_batch(pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert links.to_pylist() == [[{"text": "abs", "href": "abs"}], None, None, []] * 500
    assert peak_bytes < pages.nbytes / 10
