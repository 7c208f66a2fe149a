from docglean.functions.urls import (
    archive_name,
    has_href,
    extract_host,
    is_web_url,
    resolve_url,
)
from tests.support.compare import evaluate_column

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q, with fragments stripped.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q",
    "g?y#s": "http://a/b/c/g?y",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    ".g": "http://a/b/c/.g",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g",
    "http:g": "http:g",
}


def resolve_urls(spark, *pairs):
    return evaluate_column(
        spark, resolve_url("base", "href"), "base string, href string", *pairs
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    actual = resolve_urls(
        spark, *(("http://a/b/c/d;p?q", href) for href in RFC_EXAMPLES)
    )
    assert dict(zip(RFC_EXAMPLES, actual)) == RFC_EXAMPLES


def test_resolve_url_handles_edge_cases(spark):
    cases = {
        ("https://a.example", "x"): "https://a.example/x",
        ("https://a.example?q=/1/", "x"): "https://a.example/x",
        ("https://a.example/p#/1/", ""): "https://a.example/p",
        ("https://A.example/d/", "É b//c"): "https://A.example/d/É b//c",
        ("https://a.example/d/", "HTTP://b.example/x/../y"): "HTTP://b.example/y",
        ("https://a.example/d/", "//[::1]:80/x[0]"): "https://[::1]:80/x[0]",
        ("https://a.example/d/", "mailto:a@b.example"): "mailto:a@b.example",
        ("https://a.example/d/", "http://[broken"): None,
        ("https://a.example/d/", "//[name]/x"): None,
        ("https://a.example/d/", None): None,
        (None, "x"): None,
    }
    assert dict(zip(cases, resolve_urls(spark, *cases))) == cases


def test_host_extraction_archive_naming_and_url_validation(spark):
    urls = [
        "https://Docs.example:8/a/9.1",
        "http://a.example?x=/",
        "HTTPS://a.example/b.html",
    ]
    hosts = ["docs.example:8", "a.example", "a.example"]
    assert evaluate_column(spark, extract_host("url"), "url string", *urls) == hosts
    names = ["9.1.html", ".html", "b.html.html"]
    assert evaluate_column(spark, archive_name("url"), "url string", *urls) == names
    non_web_urls = ["ftp://a/", "/a", "https:///a", "https://[a/"]
    assert (
        evaluate_column(spark, is_web_url("url"), "url string", *urls, *non_web_urls)
        == [1] * 3 + [0] * 4
    )


def test_has_href_distinguishes_empty_from_null(spark):
    hrefs = ["a", "", None]
    assert evaluate_column(spark, has_href("href"), "href string", *hrefs) == [
        True,
        True,
        False,
    ]
    has_nonempty_href = has_href("href", allow_empty=False)
    assert evaluate_column(spark, has_nonempty_href, "href string", *hrefs) == [
        True,
        False,
        False,
    ]
