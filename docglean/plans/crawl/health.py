"""Entry page health checks, so that a site redesign does not silently produce empty reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import extract_column_links, extract_list_links
from docglean.plans.crawl.fetching import entry_pages
from docglean.plans.usage.catalogue import catalogue_links
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb


def check_entry_pages(products: DataFrame, web: RecordedWeb) -> DataFrame:
    """Return each entry page's ``state``, ``results`` count and last non-empty fetch time."""
    scope = F.expr("if(page_kind = 'notes', notes_scope, '')")
    pages = entry_pages(products).withColumn("notes_scope", scope)
    join_keys = ["url", "page_kind", "notes_scope"]
    current = web.scrape(
        web.fetch(pages), "page_kind", "notes_scope", results=_result_count()
    )
    last_success = (
        web.scrape_history(pages.select(*join_keys), results=_result_count())
        .filter("results > 0")
        .groupBy(*join_keys)
        .agg(F.max("fetched_at").alias("last_good_at"))
    )
    return current.join(last_success, join_keys, "left").selectExpr(
        "product_id",
        "page_kind",
        """CASE WHEN outcome != 'ok' THEN 'fetch_failed'
                WHEN results IS NULL THEN 'no_container'
                WHEN results = 0 THEN 'empty'
                ELSE 'ok' END AS state""",
        "if(outcome = 'ok', coalesce(results, 0), NULL) AS results",
        "last_good_at",
    )


def _result_count() -> Column:
    """Count the links found by the page kind's extractor; null if the HTML container is missing."""

    # Python UDFs run on every row even inside a CASE, so pass null for other page kinds.
    def content_for_kind(page_kind: str) -> Column:
        return F.when(F.col("page_kind") == page_kind, F.col("content"))

    return F.coalesce(
        F.array_size(extract_column_links(content_for_kind("runtimes"))),
        F.array_size(
            extract_list_links(content_for_kind("notes"), F.col("notes_scope"))
        ),
        F.array_size(catalogue_links(content_for_kind("functions"))),
    )


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect entry pages that no longer yield results."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return check_entry_pages(products, web)
