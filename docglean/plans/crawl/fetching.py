"""Fetch outcomes and the retry queue for recorded requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import body_size, body_text
from docglean.functions.urls import extract_host
from docglean.operators.joins import salted_join
from docglean.operators.keyed import last_per_key
from docglean.operators.ordered import in_order, row_position
from docglean.scratch import new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import LOG_ORDER, RecordedWeb, is_error


def entry_pages(products: DataFrame) -> DataFrame:
    """Unpivot products into one row per entry page, with its ``page_kind`` and non-null ``url``."""
    unpivot_expr = """stack(
        3, 'runtimes', runtime_index_url, 'notes', notes_index_url, 'functions', functions_url)"""
    pages = products.selectExpr(
        "product_id", "notes_scope", f"{unpivot_expr} AS (page_kind, url)"
    )
    return pages.filter("url IS NOT NULL")


def fetch_all(web: RecordedWeb, output_dir: str) -> DataFrame:
    """Return the fetch outcome of every recorded URL, with the page size where available.

    Overwrites the ``failed_fetches`` table.
    """
    failures = web.outcomes.filter("outcome != 'ok'").drop("response_id")
    publish_tables(output_dir, failed_fetches=failures)
    pages = web.scrape(
        web.outcomes,
        size_bytes=body_size("content"),
        text_chars=F.length(body_text("content")).cast("bigint"),
    )
    return pages.select(*failures.columns, "size_bytes", "text_chars")


def page_fetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve redirects for every recorded URL and classify the fetch as a success or failure."""
    web = RecordedWeb.read(spark, data_dir)
    return fetch_all(web, output_dir or new_scratch_dir(spark, "fetch"))


def queue_retries(responses: DataFrame) -> DataFrame:
    """Queue the URLs whose latest response is an error, per host, fewest failures first."""
    attempts = responses.select(
        "url",
        F.struct(*LOG_ORDER).alias("attempt"),
        "status",
        "fetch_error",
        is_error("status").alias("failed"),
    )
    last_success = F.expr("max(attempt) FILTER (WHERE NOT failed)")
    failing_urls = last_per_key(
        attempts, ["url"], ["attempt"], last_good=last_success
    ).filter("failed")
    failing_urls = failing_urls.selectExpr(
        "url", "status AS last_status", "fetch_error AS last_error", "last_good"
    )
    failed_attempts = attempts.filter("failed").select("url", "attempt").distinct()
    failure_streaks = (
        salted_join(failed_attempts, failing_urls, ["url"], ["attempt"])
        .filter("last_good IS NULL OR attempt > last_good")
        .groupBy("url", extract_host("url").alias("host"), "last_status", "last_error")
        .agg(
            F.count("*").alias("failures"),
            F.min("attempt.fetched_at").alias("failing_since"),
        )
    )
    return in_order(
        failure_streaks,
        ["host"],
        ["failures", "failing_since", "url"],
        queue_pos=row_position(),
    )


def build_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the URLs that are still failing for the next crawl, ordered within each host."""
    return queue_retries(read_table(spark, data_dir, "page_responses"))
