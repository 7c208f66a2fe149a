"""Link graph analysis: navigation links, broken links, crawl frontier, click depth and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import extract_hrefs, extract_scoped_links
from docglean.functions.urls import archive_name, extract_host, is_web_url, resolve_url
from docglean.operators.graphs import breadth_first_search, page_rank
from docglean.operators.joins import materialize_lookup
from docglean.operators.partitions import repartition_small_scan
from docglean.plans.crawl.fetching import entry_pages
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb, route_failures


def navigation_links(pages: DataFrame) -> DataFrame:
    """Extract the links in each page's first ``nav``, resolving them if its ``url`` is valid."""
    links = pages.select(
        "page_id",
        F.when(is_web_url("url"), F.col("url")).alias("base"),
        F.posexplode(extract_scoped_links("html", tag="nav")).alias("pos", "link"),
    )
    resolved = links.select(
        "page_id",
        "pos",
        F.col("link.text").alias("link_text"),
        "link.href",
        F.when(F.isnotnull("base"), resolve_url("base", "link.href")).alias(
            "target_url"
        ),
    )
    return resolved.withColumn("file_name", archive_name("target_url"))


def menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and resolve the navigation links of arbitrary, possibly malformed web pages."""
    return navigation_links(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )


def page_links(web: RecordedWeb) -> DataFrame:
    """Return the ``target_url`` of every anchor on a live page, with its source URL and response id.

    Links with a malformed host are dropped.
    """
    targets = F.transform(
        extract_hrefs("content"), lambda href: resolve_url("url", href)
    )
    return web.scrape_live_pages(targets=F.array_compact(targets)).selectExpr(
        "url AS source_url",
        "response_id AS source_id",
        "explode(targets) AS target_url",
    )


def working_links(web: RecordedWeb) -> DataFrame:
    """Return links that resolve to another live page, with its ``final_url`` and ``response_id``."""
    resolved = route_failures(web.fetch(page_links(web), "target_url"), "drop")
    return resolved.filter("source_id != response_id")


def find_broken_links(web: RecordedWeb) -> DataFrame:
    """Return links to URLs that were requested but failed, with the failure ``reason``."""
    failures = web.outcomes.filter("outcome != 'ok'").selectExpr(
        "url AS target_url",
        "outcome AS reason",
        "if(outcome = 'http_error', status, NULL) status",
    )
    return (
        page_links(web)
        .join(materialize_lookup(failures), "target_url")
        .groupBy("source_url", *failures.columns)
        .agg(F.count("*").alias("links"))
        .select("source_url", "target_url", "links", "reason", "status")
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links on live pages that lead to errors or redirect loops."""
    return find_broken_links(RecordedWeb.read(spark, data_dir))


def find_frontier(web: RecordedWeb) -> DataFrame:
    """Return the HTTP(S) URLs that are linked from live pages but were never requested."""
    targets = (
        page_links(web)
        .filter("target_url RLIKE '^https?://'")
        .groupBy("target_url")
        .agg(
            extract_host("target_url").alias("host"),
            F.count_distinct("source_url").alias("linking_pages"),
            F.min("source_url").alias("first_source"),
        )
    )
    return targets.join(web.requested.toDF("target_url"), "target_url", "left_anti")


def crawl_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the linked URLs that were never requested to the ``frontier`` table."""
    frontier = find_frontier(RecordedWeb.read(spark, data_dir))
    return publish_tables(
        output_dir or new_scratch_dir(spark, "frontier"), frontier=frontier
    )["frontier"]


def compute_click_depths(products: DataFrame, web: RecordedWeb) -> DataFrame:
    """Compute each live page's minimum click depth from an entry page; null if unreachable."""
    seed_pages = route_failures(web.fetch(entry_pages(products)), "drop")
    edges = working_links(web).selectExpr("source_url AS source", "final_url AS target")
    reachable = breadth_first_search(
        edges.distinct(), seed_pages.selectExpr("final_url AS node")
    )
    reachable = reachable.selectExpr("node AS url", "depth", "parent AS parent_url")
    return web.live_pages.select("url").join(reachable, "url", "left")


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the entry pages and identify unreachable pages."""
    return compute_click_depths(
        read_table(spark, data_dir, "products"), RecordedWeb.read(spark, data_dir)
    )


def compute_page_ranks(web: RecordedWeb) -> DataFrame:
    """Compute each live page's in-degree, out-degree and PageRank (scaled to a mean of 1)."""
    # Use response ids as node ids: each iteration shuffles them, and they are far smaller than URLs.
    pages = web.live_pages.withColumnRenamed("response_id", "node")
    edges = working_links(web).selectExpr(
        "source_id AS source", "response_id AS target"
    )
    edges = checkpoint(edges.distinct())
    degrees = (
        edges.selectExpr("stack(2, target, true, source, false) AS (node, inward)")
        .groupBy("node")
        .agg(
            F.expr("count_if(inward) AS in_links"),
            F.expr("count_if(NOT inward) AS out_links"),
        )
    )
    with_degrees = pages.join(degrees, "node", "left").fillna(
        0, ["in_links", "out_links"]
    )
    return with_degrees.join(page_rank(pages, edges), "node").drop("node")


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank to prioritize recrawls."""
    return compute_page_ranks(RecordedWeb.read(spark, data_dir))
