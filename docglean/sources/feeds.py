"""Release feeds: JSON arrays of releases, polled repeatedly.

A feed is valid (verdict ``good``) if its status is 200 and its entire body is a well-formed JSON
array. Its *items* are the elements that have a tag, and an item is *dated* if its publication
timestamp can be parsed. A feed lists only recent releases, so a repository's *known releases* are
accumulated across all polls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, evaluate_once
from docglean.functions.instants import parse_timestamp
from docglean.operators.keyed import last_per_key
from docglean.operators.partitions import repartition_small_scan
from docglean.sources.store import KeyedTable
from docglean.sources.tables import SCHEMAS, read_table

FEED_URL_TEMPLATE = "https://api.code.example/repos/{owner}/{name}/releases"
LOG_ORDER = ("fetched_at", "feed_id")
RELEASE_KEY = ("repo_id", "tag")
RELEASE_ORDER = ("published_at", "tag")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxStringLen": str(2**31 - 1),
}


def feed_url(template: str = FEED_URL_TEMPLATE) -> Column:
    """Build a repository's feed URL by substituting ``{owner}`` and ``{name}`` in ``template``."""
    pattern = template.replace("%", "%%").format(owner="%1$s", name="%2$s")
    return F.format_string(pattern, "repo_owner", "repo_name")


def parse_feeds(feeds: DataFrame, changelogs: bool = True) -> DataFrame:
    """Add a ``verdict`` to each feed and parse the ``body`` of valid feeds into ``elements``.

    The verdict is ``no_answer``, ``http_error``, ``bad_body`` or ``good``. An element has
    ``tag_name``, ``published_at`` and, if ``changelogs`` is true, ``body``; other keys are
    ignored. Only invalid feeds retain their raw body.
    """
    fields = "tag_name string, published_at string" + (
        ", body string" if changelogs else ""
    )
    # from_json accepts an object in place of an array and ignores trailing content. Wrap the body
    # in a list followed by a sentinel, which is the second and last value only if the body is
    # exactly one JSON value. The sentinel is the body's own hash, so the body cannot spoof it.
    sentinel = "string(xxhash64(body))"
    envelope = F.expr(
        f"""concat('{{"values":[', body, ',[{{"tag_name":"', {sentinel}, '"}}]]}}')"""
    )
    schema = f"values array<array<struct<{fields}>>>, malformed string"
    parsed = F.when(
        F.col("status") == 200, F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )
    is_array = f"""
        _json.malformed IS NULL AND size(_json.values) = 2
        AND get(_json.values, 0) IS NOT NULL AND get(get(_json.values, 1), 0).tag_name = {sentinel}"""
    return feeds.withColumn("_json", evaluate_once(parsed)).selectExpr(
        *(name for name in feeds.columns if name != "body"),
        f"if({is_array}, NULL, body) AS body",
        f"""CASE WHEN status IS NULL THEN 'no_answer'
                 WHEN status != 200 THEN 'http_error'
                 WHEN {is_array} THEN 'good'
                 ELSE 'bad_body' END AS verdict""",
        f"CASE WHEN {is_array} THEN get(_json.values, 0) END AS elements",
    )


def rejected_feeds(parsed_feeds: DataFrame) -> DataFrame:
    """Return invalid feeds with their raw body and verdict, deduplicated by ``feed_id``."""
    return (
        parsed_feeds.filter("verdict != 'good'")
        .drop("elements")
        .dropDuplicates(["feed_id"])
    )


def open_feed_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the ``quarantined_feeds`` table under ``folder``, for upserting rejected feeds."""
    schema = SCHEMAS["release_feeds"] + ", verdict string"
    return KeyedTable(spark, f"{folder}/quarantined_feeds", schema, ["feed_id"])


def dated_items(elements: ColumnOrName = "elements") -> Column:
    """Return a feed's dated items as an ``array<struct<published_at, tag>>``, in feed order."""
    items = F.transform(
        elements,
        lambda element: F.struct(
            parse_timestamp(element["published_at"]).alias("published_at"),
            element["tag_name"].alias("tag"),
        ),
    )
    return F.filter(
        items, lambda item: item["tag"].isNotNull() & item["published_at"].isNotNull()
    )


def feed_items(
    parsed_feeds: DataFrame, columns: Sequence[str] = ("repo_id", *LOG_ORDER)
) -> DataFrame:
    """Explode feeds to one row per item: ``columns``, ``item_pos``, ``tag`` and ``published_at``.

    ``changelog`` is added if the feeds were parsed with changelogs.
    """
    item_cols = [
        F.col("element.tag_name").alias("tag"),
        parse_timestamp("element.published_at").alias("published_at"),
    ]
    if "body" in parsed_feeds.schema["elements"].dataType.elementType.names:
        item_cols.append(F.col("element.body").alias("changelog"))
    elements = parsed_feeds.select(
        *columns, F.posexplode("elements").alias("item_pos", "element")
    )
    return elements.filter("element.tag_name IS NOT NULL").select(
        *columns, "item_pos", *item_cols
    )


def known_releases(parsed_feeds: DataFrame) -> DataFrame:
    """Return the last item per repository and tag, from the latest valid feed with that tag."""
    return last_per_key(feed_items(parsed_feeds), RELEASE_KEY, (*LOG_ORDER, "item_pos"))


def dated_releases(parsed_feeds: DataFrame) -> DataFrame:
    """Return ``repo_id``, ``tag`` and ``published_at`` for known releases that have a date."""
    releases = known_releases(parsed_feeds)
    return releases.filter("published_at IS NOT NULL").select(
        *RELEASE_KEY, "published_at"
    )


def read_feeds(
    spark: SparkSession, data_dir: str, changelogs: bool = False
) -> DataFrame:
    """Read and parse ``release_feeds`` from ``data_dir``. Duplicate feeds are not removed."""
    feeds = repartition_small_scan(
        read_table(spark, data_dir, "release_feeds"), "feed_id"
    )
    return parse_feeds(feeds, changelogs)
