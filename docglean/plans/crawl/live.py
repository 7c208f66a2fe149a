"""Crawl live sites and poll live feeds, appending to the log tables that all other jobs read."""

import os
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import body_text
from docglean.functions.urls import drop_fragment
from docglean.operators.keyed import last_per_key
from docglean.operators.ordered import in_order, row_position
from docglean.plans.crawl.fetching import entry_pages
from docglean.plans.notes.pages import scrape_release_indexes
from docglean.plans.runtimes.archive import open_archive, scrape_runtime_indexes
from docglean.scratch import new_scratch_dir
from docglean.sources.archive import FILE_KEY, PageArchive
from docglean.sources.feeds import FEED_URL_TEMPLATE, feed_url
from docglean.sources.http import Crawler, HttpTransport, Transport
from docglean.sources.store import StoredTable
from docglean.sources.tables import SCHEMAS, read_table
from docglean.sources.web import RecordedWeb

_FEED_REQUEST_SCHEMA = """
    feed_id bigint, repo_id bigint, hop int, url string, fetched_at timestamp, status int,
    redirect_to string, fetch_error string"""


def crawl_pages(urls: DataFrame, crawler: Crawler, log_dir: str) -> DataFrame:
    """Request each ``url`` once, append the responses to ``page_responses``, and return them.

    ``urls`` must also contain the ``product_id`` that each page is crawled for.
    """
    grouped_urls = urls.groupBy(drop_fragment("url").alias("url"))
    responses = crawler.request(
        grouped_urls.agg(F.min("product_id").alias("product_id"))
    )
    return _append_to_log(responses, log_dir, "page_responses", ["product_id", "url"])


def crawl_sites(
    products: DataFrame, archive: PageArchive, crawler: Crawler, log_dir: str
) -> DataFrame:
    """Crawl the entry pages, every release page, and the runtime pages that are not archived."""
    entry_responses = crawl_pages(entry_pages(products), crawler, log_dir)
    web = RecordedWeb(entry_responses)
    runtime_links = scrape_runtime_indexes(products, web).links
    pending = runtime_links.join(archive.files(), list(FILE_KEY), "left_anti")
    release_links = scrape_release_indexes(products, web).links
    urls = pending.select("product_id", "url").union(
        release_links.select("product_id", "url")
    )
    return entry_responses.union(
        crawl_pages(urls.join(entry_responses, "url", "left_anti"), crawler, log_dir)
    )


def poll_feeds(
    repos: DataFrame, template: str, crawler: Crawler, log_dir: str
) -> DataFrame:
    """Poll each repository's feed, append it to ``release_feeds``, and return all requests made.

    A renamed repository redirects; the final response is logged under the originally requested URL.
    The ``feed_requests`` table records every request of a poll, with its redirect target or error.
    """
    feed_urls = repos.select("repo_id", feed_url(template).alias("url"))
    hops = crawler.request(feed_urls)
    final_responses = last_per_key(hops.drop("url"), ["repo_id"], ["hop"]).join(
        feed_urls, "repo_id"
    )
    final_responses = final_responses.withColumn(
        "body", F.when(F.isnotnull("content"), body_text("content"))
    )
    polls = _append_to_log(final_responses, log_dir, "release_feeds", ["repo_id"])
    requests = hops.join(polls.select("repo_id", "feed_id"), "repo_id")
    table = StoredTable(
        repos.sparkSession, f"{log_dir}/feed_requests", _FEED_REQUEST_SCHEMA
    )
    table.append(requests)
    return requests


def request_summary(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per page or feed request, with the response size instead of the body."""
    response_cols = [
        "url",
        "fetched_at",
        "status",
        "bigint(length(content)) AS size_bytes",
        "fetch_error",
    ]
    return pages.selectExpr(
        "'page' AS kind", "response_id AS log_id", *response_cols
    ).union(feeds.selectExpr("'feed' AS kind", "feed_id AS log_id", *response_cols))


def live_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    pages_dir: str | None = None,
    template: str = FEED_URL_TEMPLATE,
    token_variable: str | None = None,
    timeout_seconds: float = Crawler.timeout_seconds,
    connections_per_host: int = Crawler.connections_per_host,
    *,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch the product pages and repository feeds, and log every response.

    Set ``output_dir`` to ``data_dir`` to make the logged responses available to the other jobs.
    ``token_variable`` names the environment variable that holds the feed API's bearer token.
    ``transport`` overrides the default HTTP client.
    """
    api_url = urlsplit(template)
    origin = f"{api_url.scheme}://{api_url.netloc.lower()}"
    tokens = {origin: os.environ[token_variable]} if token_variable else {}
    transport = transport or HttpTransport()
    crawler = Crawler(
        timeout_seconds, connections_per_host, tokens=tokens, transport=transport
    )
    log_dir = output_dir or new_scratch_dir(spark, "crawl")
    archive = open_archive(
        spark, data_dir, archive_dir or f"{log_dir}/archive", pages_dir
    )
    return request_summary(
        crawl_sites(read_table(spark, data_dir, "products"), archive, crawler, log_dir),
        poll_feeds(read_table(spark, data_dir, "repos"), template, crawler, log_dir),
    )


def _append_to_log(
    df: DataFrame, log_dir: str, table_name: str, key_cols: list[str]
) -> DataFrame:
    """Append rows with sequential ids in ``key_cols`` order, starting after the log's maximum id."""
    spark = df.sparkSession
    existing_log = read_table(spark, log_dir, table_name, required=False)
    id_column = existing_log.columns[0]
    (max_id,) = existing_log.agg(F.zeroifnull(F.max(id_column))).first()
    keys = df.select(F.lit(table_name).alias("log"), *key_cols)
    ids = in_order(
        keys, ["log"], key_cols, **{id_column: row_position(start=max_id + 1)}
    ).drop("log")
    with_ids = df.join(ids, key_cols)
    StoredTable(spark, f"{log_dir}/{table_name}", SCHEMAS[table_name]).append(with_ids)
    return with_ids
