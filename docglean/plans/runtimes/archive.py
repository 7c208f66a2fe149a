"""Sync the page archive with each product's runtime index."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import extract_column_links
from docglean.functions.runtimes import runtime_name
from docglean.functions.text import body_bytes, body_digest, body_size
from docglean.functions.urls import archive_name, resolve_url
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import align_by_key, first_per_key
from docglean.operators.partitions import repartition_small_scan
from docglean.operators.reshape import flatten_sections
from docglean.parallel import run_concurrently
from docglean.plans.runtimes.inventory import page_sections
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.archive import FILE_KEY, PageArchive, read_stored_pages
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb, fetch_problems, route_failures


class RuntimeIndexes(NamedTuple):
    """Product index ``pages`` with their fetch outcomes, and the ``links`` extracted from them."""

    pages: DataFrame
    links: DataFrame


def scrape_runtime_indexes(products: DataFrame, web: RecordedWeb) -> RuntimeIndexes:
    """Fetch each runtime index and resolve the links in its table's second column."""
    index_urls = products.selectExpr("product_id", "runtime_index_url AS url").dropna()
    pages = checkpoint(
        web.scrape(web.fetch(index_urls), links=extract_column_links("content"))
    )
    links = (
        pages.selectExpr("product_id", "url", "posexplode(links) AS (link_pos, link)")
        .select(
            "product_id",
            "link_pos",
            "link.*",
            resolve_url("url", "link.href").alias("url"),
        )
        .filter("url IS NOT NULL")
        .withColumn("file_name", archive_name("url"))
    )
    return RuntimeIndexes(pages, links)


def select_links_to_archive(
    links: DataFrame, files: DataFrame, web: RecordedWeb
) -> DataFrame:
    """Select one link per product and file name, with its fetch ``outcome``.

    Links already archived in ``files`` are not fetched and get the outcome ``kept``. Duplicates
    resolve to the first successfully fetched link, falling back to the first link.
    """
    flagged = links.join(
        files.selectExpr(*FILE_KEY, "true AS kept"), list(FILE_KEY), "left"
    )
    fetched = web.fetch(flagged.filter("kept IS NULL"))
    candidates = fetched.unionByName(
        flagged.filter("kept"), allowMissingColumns=True
    ).selectExpr(
        *FILE_KEY,
        "outcome IS DISTINCT FROM 'ok' AS without_page",
        "link_pos",
        "url",
        "coalesce(outcome, 'kept') AS outcome",
        "status",
        "response_id",
    )
    return first_per_key(candidates, FILE_KEY, ["without_page", "link_pos"]).drop(
        "without_page"
    )


def refresh_archive(
    products: DataFrame, web: RecordedWeb, archive: PageArchive, output_dir: str
) -> DataFrame:
    """Add missing linked pages to the archive and overwrite the ``fetch_problems`` table.

    Returns one row per product and linked ``file_name``, with a ``url`` and an ``outcome`` of
    ``kept``, ``stored`` or ``failed``. Archived pages are never refetched, so a rerun retries only
    the failures.
    """
    indexes = scrape_runtime_indexes(products, web)
    selected_links = checkpoint(
        select_links_to_archive(indexes.links, archive.files(), web)
    )
    to_archive = route_failures(selected_links, "drop").select(*FILE_KEY, "response_id")
    file_cols = {"modified_at": F.col("fetched_at"), "content": body_bytes("content")}
    index_outcome = (
        "if(outcome = 'ok' AND coalesce(array_size(links), 0) = 0, 'no_links', outcome)"
    )
    problems = fetch_problems(
        index=indexes.pages.withColumn("outcome", F.expr(index_outcome)),
        runtime=selected_links.filter("outcome != 'kept'"),
    )
    run_concurrently(
        products.sparkSession,
        lambda: archive.add(web.scrape(to_archive, **file_cols)),
        lambda: publish_tables(output_dir, fetch_problems=problems),
    )
    outcome = (
        "CASE outcome WHEN 'kept' THEN 'kept' WHEN 'ok' THEN 'stored' ELSE 'failed' END"
    )
    return selected_links.selectExpr(*FILE_KEY, "url", f"{outcome} AS outcome")


def open_archive(
    spark: SparkSession, data_dir: str, archive_dir: str, pages_dir: str | None = None
) -> PageArchive:
    """Open the archive in ``archive_dir``, layered over ``pages_dir`` or ``archive_files``."""
    base_pages = read_stored_pages(spark, data_dir, pages_dir, required=False)
    return PageArchive(spark, archive_dir, base_pages)


def runtime_archive_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Archive linked runtime pages that are not yet stored and return each linked file's metadata.

    Files at ``<pages_dir>/<product_id>/<file_name>`` are treated as already archived.
    """
    output_dir = output_dir or new_scratch_dir(spark, "refresh")
    archive = open_archive(
        spark, data_dir, archive_dir or f"{output_dir}/archive", pages_dir
    )
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    outcomes = refresh_archive(products, web, archive, output_dir)
    files = archive.files().select(
        *FILE_KEY,
        body_size("content").alias("size_bytes"),
        body_digest("content").alias("sha256"),
    )
    return outcomes.join(files, list(FILE_KEY), "left")


def runtime_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links in each product's runtime index, with their archive file names."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return scrape_runtime_indexes(products, web).links


def list_archive(files: DataFrame, indexes: RuntimeIndexes) -> DataFrame:
    """List archived files and whether each is still ``linked`` (null if its index is unreadable)."""
    readable_indexes = route_failures(indexes.pages, "drop").selectExpr(
        "product_id", "false AS unlinked"
    )
    linked_files = indexes.links.selectExpr(*FILE_KEY, "true AS linked").distinct()
    listing = files.select(
        *FILE_KEY,
        runtime_name("file_name").alias("runtime"),
        body_size("content").alias("size_bytes"),
        "modified_at",
    )
    return (
        listing.join(linked_files, list(FILE_KEY), "left")
        .join(readable_indexes, "product_id", "left")
        .selectExpr(*listing.columns, "coalesce(linked, unlinked) AS linked")
    )


def archive_listing(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    """List archived pages and flag those that the runtime index no longer links to."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    files = read_stored_pages(spark, data_dir, pages_dir)
    return list_archive(files, scrape_runtime_indexes(products, web))


def find_drift(files: DataFrame, products: DataFrame, web: RecordedWeb) -> DataFrame:
    """Return libraries whose archived version differs from the version on the live page."""
    links = scrape_runtime_indexes(products, web).links.join(
        files, list(FILE_KEY), "left_semi"
    )
    fetched = route_failures(web.fetch(links), "drop").select(
        *FILE_KEY, "link_pos", "response_id"
    )
    live_pages = checkpoint(first_per_key(fetched, FILE_KEY, ["link_pos"]))
    archived_pages = repartition_small_scan(files, *FILE_KEY).join(
        materialize_lookup(live_pages.select(*FILE_KEY)), list(FILE_KEY), "left_semi"
    )

    def extract_entries(pages: DataFrame) -> DataFrame:
        runtimes = pages.select(
            *FILE_KEY, runtime_name("file_name").alias("runtime"), "sections"
        )
        return flatten_sections(runtimes).filter("library != '' AND version != ''")

    versions = align_by_key(
        [*FILE_KEY, "section", "library"],
        ["entry_pos"],
        "version",
        archived_version=extract_entries(
            archived_pages.withColumn("sections", page_sections())
        ),
        live_version=extract_entries(web.scrape(live_pages, sections=page_sections())),
    )
    change_kind = """
        CASE WHEN archived_version IS NULL THEN 'added'
             WHEN live_version IS NULL THEN 'removed'
             ELSE 'changed' END"""
    changed = versions.filter("archived_version IS DISTINCT FROM live_version")
    return changed.withColumn("change_kind", F.expr(change_kind))


def archive_drift(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    """Detect drift between the live site and archived pages, which are never refetched."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return find_drift(read_stored_pages(spark, data_dir, pages_dir), products, web)
