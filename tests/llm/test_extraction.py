"""Tests for main text extraction. The pages and their reader comments are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docglean.llm.extraction import composite_density, extract_main_text, main_text
from tests.llm.support import random_text, with_clashing_columns
from tests.support.compare import assert_same_rows

BLOCKS = [random_text(1, 80), "Short.", random_text(2, 120), random_text(3, 40)]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{random_text(n, 2)}</a>" for n in range(8))
    + "</ul>"
)
BOILERPLATE = f"<p>{random_text(4, 300)}</p>"
LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>
        </header>{PARAGRAPHS}<aside>{BOILERPLATE}</aside><div class=ad-slot>Buy</div>{LINKS}</article>
        <section id=comments><article>{BOILERPLATE * 3}</article></section></main><footer>c</footer>""",
    "labelled": f"""
        <div class=cookieNotice>{BOILERPLATE}</div><div class=content-sidebar><div class=post>
        <h1>Title</h1><div>{PARAGRAPHS}</div></div><div class=sidebar>{BOILERPLATE}</div></div>
        <form><p>Sign up for more</p><input></form>""",
    "unlabelled": f"""
        <div>{LINKS}</div><div>We use cookies on this site.</div><div><h1>Title</h1>{PARAGRAPHS}
        </div><div><h3>More</h3>{LINKS}</div><div>All rights reserved. <a href=/>Terms</a></div>""",
    "sections": f"""
        <main class=has-sidebar><div class=post-header><h1>Title</h1></div>
        <section><p>{"<p>".join(BLOCKS[:3])}</section><section><p>{BLOCKS[3]}</section>
        <div>About the author</div></main><div>{random_text(5, 70)}</div>""",
    "only divs": f"""
        <div><h1>Site</h1>{LINKS}</div><div><h1>Title</h1><div>{BLOCKS[0]}</div><div>Short.</div>
        <div><i></i>{BLOCKS[2]}<img><img></div><div>{BLOCKS[3]}</div></div><div>Imprint</div>""",
    "table": f"""
        <table><tr><td>{LINKS}<td><h1>Title</h1>{"<br><br>".join(BLOCKS)}<tr><td>Imprint</table>""",
    "in one form": f"<form><div>{LINKS}</div><div><h1>Title</h1>{PARAGRAPHS}</div></form>",
    "in two parts": f"""
        <div>{LINKS}</div><div><h1>Title</h1><p>{BLOCKS[0]}<p>{BLOCKS[1]}</div><div>{LINKS}</div>
        <div><p>{BLOCKS[2]}<p>{BLOCKS[3]}</div>""",
    "outweighed article": f"""
        <header><h1>Site</h1></header><div>{BOILERPLATE * 3}</div>
        <article><h1>Title</h1>{PARAGRAPHS}</article>""",
    "outweighed main": f"<main><h2>Title</h2>{PARAGRAPHS}</main><div>{BOILERPLATE * 3}</div>",
    "misleading wrappers": f"""
        <div class=right-sidebar><article class="post comments-open"><h1>Title</h1>{PARAGRAPHS}
        </article></div><footer>{BOILERPLATE * 3}</footer>""",
    "nested comments": f"""
        <article><h1>Title</h1>{PARAGRAPHS}<div><article>{BOILERPLATE * 3}</article></div></article>""",
    "nested body": f"<article><h1>Title</h1><article>{PARAGRAPHS}</article></article>",
    "headed comments": f"""
        <div><h1>Title</h1>{PARAGRAPHS}</div><div><h3>3 Comments</h3>{BOILERPLATE * 3}</div>""",
    "titled teaser": f"""
        <div><h1>Title</h1>{PARAGRAPHS}</div>
        <div class=related><article><h1>Other</h1><p>{random_text(6, 30)}</article></div>""",
    "described": f"""
        <div><h1>Title</h1>{PARAGRAPHS}<div aria-label=Advertisement>Buy</div>
        <div itemprop=comment>{BOILERPLATE}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>let p = '<p>no</p>'</script></head>"
    assert main_text(f"<html>{head}<body>{LAYOUTS[layout]}").split("\n") == [
        "Title",
        *BLOCKS,
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;&#233; <b>c</b>d<!-- e --> <a href=x>f</a> ",
            "a b &é cd f",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>two</p>three</article>",
            "T\none\ntwo\nthree",
        ),
        ("<div><p>x<ul><li>y<li>z</ul></span><p hidden>no</div>", "x\ny\nz"),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>c</footer>",
            "",
        ),
        ("plain &lt;text&gt;", "plain <text>"),
        ("<![if x]><p>cut <script>off", "cut"),
        ("<div><b>" * 20_000 + "deep", "deep"),
        ("<div><h2 id=related-work>Related work</h2><p>x</div>", "Related work\nx"),
        ("<div><p>x<pre>y <span class=comment># z</span></pre></div>", "x\ny # z"),
    ],
    ids=range(9),
)
def test_handles_block_elements_and_malformed_markup(html, text):
    assert main_text(html) == text


def test_density_matches_published_formula_and_decreases_with_links():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    expected = 200 / 8 * math.log(200 / 50 * 8 / 2, base)
    assert composite_density(200, 8, 50, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(200, 8, 0, 0, 0.1)
        > expected
        > composite_density(200, 8, 200, 8, 0.1)
    )


MARKUP = "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <article> <h1> <br> < <! &# x é".split()


@given(st.lists(st.sampled_from(MARKUP) | st.text(max_size=3)).map("".join))
def test_arbitrary_markup_produces_trimmed_nonempty_lines(html):
    text = main_text(html)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extracts_non_null_text_for_every_row(spark):
    long_text = random_text(0, 100_000)
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>x")] * 2,
        (3, "u", f"<p>{long_text}"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert_same_rows(
        extract_main_text(with_clashing_columns(pages_df)),
        [(1, None, ""), (None, "u", ""), *[(2, "u", "x")] * 2, (3, "u", long_text)],
    )
