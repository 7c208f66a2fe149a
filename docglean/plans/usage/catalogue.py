"""Scrape each product's catalogue of built-in functions and track its changes over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName
from docglean.functions.html import extract_scoped_links
from docglean.functions.text import first_token
from docglean.functions.urls import resolve_url
from docglean.operators.joins import broadcast_if_small, salted_join, total_bytes
from docglean.operators.ordered import in_order, lag_value
from docglean.scratch import checkpoint, checkpoint_with_metric, new_scratch_dir
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import LOG_ORDER, RecordedWeb

# The id of the HTML element that lists a product's functions.
CATALOGUE_ID = "alphabetical-list-of-built-in-functions"
# Each joined row carries the catalogue's full array of names, so keep the rows per task low.
_ROWS_PER_SALT = 1_000


def catalogue_links(content: ColumnOrName = "content") -> Column:
    """Extract the links from a page's function list, or null if the page has no such list."""
    return extract_scoped_links(content, element_id=CATALOGUE_ID)


def function_names(links: ColumnOrName) -> Column:
    """Extract the distinct function names from link text, e.g. ``abs`` from ``abs function``."""
    return F.array_distinct(F.transform(links, lambda link: first_token(link["text"])))


class Catalogues:
    """The current function catalogues, scraped from the products' documentation sites."""

    def __init__(self, products: DataFrame, web: RecordedWeb):
        urls = products.selectExpr("product_id", "functions_url AS url")
        pages = web.scrape(web.fetch(urls.dropna()), links=catalogue_links())
        pages = pages.unionByName(urls.filter("url IS NULL"), allowMissingColumns=True)
        problem_expr = """
            CASE WHEN url IS NULL THEN 'no_address'
                 WHEN outcome != 'ok' THEN 'fetch_failed'
                 WHEN links IS NULL THEN 'section_not_found' END AS problem"""
        pages = pages.selectExpr("product_id", "url", "status", problem_expr, "links")
        self._pages, self._size = checkpoint_with_metric(pages, total_bytes(pages))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogues":
        """Load the catalogues from the input tables in ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "products"), RecordedWeb.read(spark, data_dir)
        )

    @property
    def entries(self) -> DataFrame:
        """One row per catalogue link, with its position on the page and its resolved URL."""
        links = self._pages.selectExpr(
            "product_id", "url", "posexplode(links) AS (pos, link)"
        )
        return links.select(
            "product_id",
            "pos",
            first_token("link.text").alias("function_name"),
            "link.href",
            resolve_url("url", "link.href").alias("doc_url"),
        )

    @property
    def name_lists(self) -> DataFrame:
        """One row per product with a catalogue, with its ``documented`` names (possibly empty)."""
        valid_pages = self._pages.filter("problem IS NULL")
        return valid_pages.select(
            "product_id", function_names("links").alias("documented")
        )

    @property
    def names(self) -> DataFrame:
        """One row per product and distinct ``function_name``."""
        return self._pages.select(
            "product_id", F.explode(function_names("links")).alias("function_name")
        )

    @property
    def problems(self) -> DataFrame:
        """The products that have no catalogue, with the URL, HTTP status and ``problem``."""
        return self._pages.filter("problem IS NOT NULL").drop("links")

    def attach(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add the ``documented`` names of each row's product; drop products without a catalogue."""
        return salted_join(
            df,
            self.name_lists,
            ["product_id"],
            [spread_by],
            rows_per_salt=_ROWS_PER_SALT,
        )

    def check(self, usage: DataFrame) -> DataFrame:
        """Flag undocumented functions with ``is_missing``; drop products without a catalogue."""
        products = broadcast_if_small(self.name_lists.select("product_id"), self._size)
        names = broadcast_if_small(
            self.names.withColumn("is_missing", F.lit(False)), self._size
        )
        return (
            usage.join(products, "product_id", "left_semi")
            .join(names, ["product_id", "function_name"], "left")
            .fillna(True, ["is_missing"])
        )

    def missing(self, usage: DataFrame) -> DataFrame:
        """Return rows whose product has a catalogue with no exact match for ``function_name``."""
        return self.check(usage).filter("is_missing").drop("is_missing")


def function_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrape each product's built-in functions into a table of names and documentation links.

    Overwrites the ``function_catalogue`` and ``catalogue_problems`` tables.
    """
    catalogues = Catalogues.read(spark, data_dir)
    return publish_tables(
        output_dir or new_scratch_dir(spark, "catalogue"),
        function_catalogue=catalogues.entries,
        catalogue_problems=catalogues.problems,
    )["function_catalogue"]


def catalogue_snapshots(products: DataFrame, web: RecordedWeb) -> DataFrame:
    """Extract the ``documented`` names from each recorded snapshot of a product's catalogue page.

    Snapshots with no names are dropped, since they more likely indicate a broken page than a
    product with no functions.
    """
    urls = products.selectExpr("product_id", "functions_url AS url")
    names = function_names(catalogue_links())
    snapshots = web.scrape_history(urls.select("url"), documented=names)
    return checkpoint(
        snapshots.filter("size(documented) > 0").join(urls, "url").drop("url")
    )


def diff_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the names ``added`` or ``removed`` in each snapshot since the previous one."""
    changes_expr = """map(
        'added', array_except(documented, before), 'removed', array_except(before, documented))"""
    return (
        in_order(snapshots, ["product_id"], LOG_ORDER, before=lag_value("documented"))
        .selectExpr("*", f"explode({changes_expr}) AS (change_kind, names)")
        .selectExpr(
            "product_id",
            "response_id",
            "explode(names) AS function_name",
            "change_kind",
            "fetched_at AS seen_at",
        )
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when functions are added to or removed from each product's catalogue."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return diff_consecutive_snapshots(catalogue_snapshots(products, web))
