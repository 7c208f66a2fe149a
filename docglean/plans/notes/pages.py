"""Scrape the notes linked from each product's release index into tables and HTML reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions.html import (
    extract_link_lists,
    get_div_links,
    extract_list_paragraphs,
)
from docglean.functions.reports import DEFAULT_NOTE, render_digest, render_release
from docglean.functions.urls import resolve_url
from docglean.operators.keyed import collect_ordered, deduplicate_keep_last
from docglean.parallel import run_concurrently
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.files import publish_documents
from docglean.sources.store import KeyedTable, publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb, fetch_problems, route_failures

# ID of the div that contains the notes on a release page.
NOTES_ID = "new-features-and-improvements-in-this-release"
NOTE_KEY = ("product_id", "release_pos", "note_pos")


class ReleaseIndexes(NamedTuple):
    """Release index ``pages`` and their extracted ``links``, each with its fetch outcome."""

    pages: DataFrame
    links: DataFrame


def scrape_release_indexes(products: DataFrame, web: RecordedWeb) -> ReleaseIndexes:
    """Fetch each release index, then resolve and fetch the links in its release list."""
    index_urls = products.selectExpr(
        "product_id", "title", "notes_scope", "notes_index_url AS url"
    )
    responses = web.fetch(index_urls.filter("url IS NOT NULL"))
    pages = web.scrape(responses, links=extract_link_lists("content"))
    pages = checkpoint(pages.withColumn("links", get_div_links("links", "notes_scope")))
    links = pages.selectExpr(
        "product_id", "url", "posexplode(links) AS (link_pos, link)"
    ).select(
        "product_id",
        "link_pos",
        F.col("link.text").alias("label"),
        "link.href",
        resolve_url("url", "link.href").alias("url"),
    )
    return ReleaseIndexes(pages, web.fetch(links.filter("url IS NOT NULL")))


def scrape_note_pages(links: DataFrame, web: RecordedWeb) -> DataFrame:
    """Return ``release_pos``, ``label``, ``url`` and ``notes`` for each product and release.

    Failed links are dropped. The rest are deduplicated by product and label, keeping the position
    of the first occurrence and the page of the last.
    """
    successful_links = route_failures(links, "drop").select(
        "product_id", "label", "link_pos", "url", "response_id"
    )
    releases = deduplicate_keep_last(
        successful_links, ["product_id", "label"], "link_pos"
    )
    # Window partitions stay small because each product's rows come from a single index page.
    window = Window.partitionBy("product_id").orderBy("link_pos")
    releases = releases.withColumn("release_pos", F.row_number().over(window) - 1)
    pages = web.scrape(
        releases, notes=extract_list_paragraphs("content", F.lit(NOTES_ID))
    )
    return pages.select("product_id", "release_pos", "label", "url", "notes")


def explode_notes(pages: DataFrame) -> DataFrame:
    """Explode ``pages`` into one row per note, with its ``text``, ``tight_text`` and ``code``."""
    notes = pages.selectExpr(
        "* EXCEPT (notes)", "posexplode(notes) AS (note_pos, note)"
    )
    return notes.select("*", "note.*").drop("note")


def scrape_notes(products: DataFrame, web: RecordedWeb) -> DataFrame:
    """Scrape the notes for every release of the given ``products``."""
    return explode_notes(
        scrape_note_pages(scrape_release_indexes(products, web).links, web)
    )


def release_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links in each product's release index, and whether each can be fetched."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    links = scrape_release_indexes(products, web).links
    return links.select(
        "product_id", "link_pos", "label", "href", "url", "outcome", "status"
    )


def store_notes(products: DataFrame, web: RecordedWeb, output_dir: str) -> DataFrame:
    """Overwrite the rows for ``products`` in ``release_notes`` and return the updated table.

    A release without notes gets one row with the default note.
    """
    pages = scrape_note_pages(scrape_release_indexes(products, web).links, web)
    notes = pages.selectExpr(
        "*", "posexplode_outer(notes) AS (note_pos, found)"
    ).select(
        "product_id",
        "release_pos",
        F.zeroifnull("note_pos").alias("note_pos"),
        "label",
        "url",
        F.coalesce("found.text", F.lit(DEFAULT_NOTE)).alias("note"),
        F.coalesce("found.tight_text", F.lit(DEFAULT_NOTE)).alias("tight_note"),
        F.isnull("found").alias("is_default"),
    )
    table = KeyedTable(
        products.sparkSession, f"{output_dir}/release_notes", notes.schema, NOTE_KEY
    )
    table.replace_part(table.read_matching(products.select("product_id")), notes)
    return table.read()


def release_notes_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crawl each product's release index and store every release's notes as ordered rows."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return store_notes(products, web, output_dir or new_scratch_dir(spark, "notes"))


def render_digests(
    indexes: ReleaseIndexes, web: RecordedWeb, escape: bool = True
) -> DataFrame:
    """Render each product's ``html`` report, with counts of ``releases`` and ``failed_links``.

    All three columns are null for a product whose index could not be fetched.
    """
    release_html = render_release("label", "notes.tight_text", escape)
    rendered_releases = (
        scrape_note_pages(indexes.links, web)
        .groupBy("product_id")
        .agg(collect_ordered(release_html, "release_pos").alias("rendered"))
    )
    failure_counts = (
        indexes.links.filter("outcome != 'ok'").groupBy("product_id").count()
    )
    report = F.struct(
        F.zeroifnull(F.array_size("rendered")).alias("releases"),
        F.zeroifnull("count").cast("int").alias("failed_links"),
        render_digest("title", "rendered", escape).alias("html"),
    )
    return (
        indexes.pages.join(rendered_releases, "product_id", "left")
        .join(failure_counts, "product_id", "left")
        .withColumn("report", F.when(F.col("outcome") == "ok", report))
        .select("product_id", "report.*")
    )


def publish_digests(
    products: DataFrame, web: RecordedWeb, output_dir: str, escape: bool = True
) -> DataFrame:
    """Overwrite ``digests`` (one ``<product_id>.html`` per product) and ``fetch_problems``."""
    indexes = scrape_release_indexes(products, web)
    digests = checkpoint(render_digests(indexes, web, escape))
    documents = digests.dropna().selectExpr(
        "product_id || '.html' AS path", "html AS content"
    )
    problems = fetch_problems(index=indexes.pages, release=indexes.links)
    run_concurrently(
        products.sparkSession,
        lambda: publish_documents(documents, f"{output_dir}/digests"),
        lambda: publish_tables(output_dir, fetch_problems=problems),
    )
    return digests


def release_notes_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    escape: bool = False,
) -> DataFrame:
    """Crawl each product's release index and publish one HTML digest of its release notes.

    Scraped text is not HTML-escaped by default. Set ``escape`` for untrusted sites.
    """
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return publish_digests(
        products, web, output_dir or new_scratch_dir(spark, "digests"), escape
    )
