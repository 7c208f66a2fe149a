"""URL functions, implemented with built-in Spark string functions so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.functions.text import lower_case

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
# Capture groups: (1) scheme and authority, (2) path, (3) query.
_PARTS = rf"(?s)^({_SCHEME}(?://[^/?]*)?)([^?]*)(.*)"
_IP_LITERAL = (
    r"\[(?:[0-9A-Fa-f.]*:[0-9A-Fa-f:.]+|v[0-9A-Fa-f]+\.[^\]/?]+)\](?::[0-9]*)?"
)
_VALID_HOST = (
    rf"^{_SCHEME}(?:(?!//)|//(?:[^/?\[\]\s]*|(?:[^/?@]*@)?{_IP_LITERAL})(?:[/?]|\z))"
)


def drop_fragment(url: ColumnOrName) -> Column:
    """Remove the ``#fragment`` from a URL."""
    return F.substring_index(url, "#", 1)


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercased substring between ``://`` and the next ``/``, ``?`` or end of URL."""
    return lower_case(F.regexp_extract(url, r"://([^/?]*)", 1))


def is_web_url(url: ColumnOrName) -> Column:
    """Check whether ``url`` is an absolute HTTP or HTTPS URL with a well-formed host."""
    url = drop_fragment(url)
    return url.rlike(r"(?i)^https?://[^/?]") & url.rlike(_VALID_HOST)


def has_href(href: ColumnOrName, allow_empty: bool = True) -> Column:
    """Check whether a link has an href. An empty href refers to the current page."""
    href = as_column(href)
    return href.isNotNull() if allow_empty else href.isNotNull() & (href != "")


def archive_name(url: ColumnOrName) -> Column:
    """Return a page's archive file name: the substring after the last slash, plus ``.html``."""
    return F.concat(F.substring_index(url, "/", -1), F.lit(".html"))


def resolve_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against the absolute URL ``base`` per RFC 3986, dropping the fragment.

    No percent-encoding or case folding is applied. Returns null if the resolved host is malformed.
    """
    base = drop_fragment(base)
    href = drop_fragment(href)
    origin = F.regexp_extract(base, _PARTS, 1)
    page_url = F.substring_index(base, "?", 1)
    dir_url = F.concat(
        F.regexp_extract(page_url, r"(?s)^[^/]*//[^/]*(?:.*(?=/))?", 0), F.lit("/")
    )
    prefix = (
        F.when(href == "", base)
        .when(href.startswith("//"), F.substring_index(base, "/", 1))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), page_url)
        .when(href.rlike(f"^{_SCHEME}"), "")
        .otherwise(dir_url)
    )
    # Bind the concatenated URL to a lambda variable to avoid recomputing it at each reference.
    return F.get(F.transform(F.array(F.concat(prefix, href)), _normalize_url), 0)


def _normalize_url(url: Column) -> Column:
    origin, path, query = (F.regexp_extract(url, _PARTS, group) for group in (1, 2, 3))
    return (
        F.when(~url.rlike(_VALID_HOST), None)
        .when(url.contains("/."), F.concat(origin, _remove_dot_segments(path), query))
        .otherwise(url)
    )


def _remove_dot_segments(path: Column) -> Column:
    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(acc.isNull(), segment)
            .when(segment == ".", acc)
            .when(segment == "..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .otherwise(F.concat_ws("/", acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.aggregate(segments, F.lit(None).cast("string"), merge_segment)
