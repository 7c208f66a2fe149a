"""Build a flat inventory of the libraries and versions listed on runtime pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.html import (
    extract_container_tables,
    extract_heading_tables,
    extract_table_cells,
)
from docglean.functions.runtimes import runtime_name
from docglean.operators.partitions import repartition_small_scan
from docglean.operators.reshape import (
    has_truncated_row,
    flatten_sections,
    skip_header,
    unpivot_pairs,
)
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.archive import FILE_KEY, read_stored_pages
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb

# HTML IDs of a runtime page's library sections, in parsing order.
SECTION_IDS = (
    "installed-python-libraries",
    "python-libraries-on-cpu-clusters",
    "python-libraries-on-gpu-clusters",
)


def page_sections(
    content_col: str = "content", section_ids: Sequence[str] = SECTION_IDS
) -> Column:
    """Parse a page's library tables into the nested schema of a manifest's ``sections``."""
    return F.transform(
        extract_heading_tables(content_col, section_ids),
        lambda table: F.struct(
            table["section"].alias("section"),
            unpivot_pairs(skip_header(table["rows"])).alias("libraries"),
        ),
    )


def inventory(files: DataFrame, section_ids: Sequence[str] = SECTION_IDS) -> DataFrame:
    """Flatten the archived ``files`` into one labelled row per library entry, without a shuffle.

    ``pos`` is the entry's position in its file, ordered by section, row and cell.
    """
    runtimes = files.select(
        *FILE_KEY,
        runtime_name("file_name").alias("runtime"),
        page_sections("content", section_ids).alias("sections"),
    )
    section_offsets = """
        transform(sections, (section, at) ->
            aggregate(slice(sections, 1, at), 0, (sum, each) -> sum + size(each.libraries)))"""
    entries = flatten_sections(
        runtimes.withColumn("entries_before", F.expr(section_offsets))
    )
    return entries.selectExpr(
        *FILE_KEY,
        "entries_before[section_pos] + entry_pos AS pos",
        "runtime",
        "section",
        "library",
        "version",
        "base_version",
        "variant",
    )


def build_inventory(
    files: DataFrame, output_dir: str, section_ids: Sequence[str] = SECTION_IDS
) -> DataFrame:
    """Overwrite the ``inventory`` and ``files_without_entries`` tables and return the inventory."""
    inventory_df = publish_tables(output_dir, inventory=inventory(files, section_ids))[
        "inventory"
    ]
    with_entries = inventory_df.filter("pos = 0").select(*FILE_KEY)
    without_entries = files.select(*FILE_KEY).join(
        with_entries, list(FILE_KEY), "left_anti"
    )
    publish_tables(output_dir, files_without_entries=without_entries)
    return inventory_df


def library_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
    section_ids: Sequence[str] = SECTION_IDS,
) -> DataFrame:
    """Parse archived runtime pages into a flat table of libraries, versions and variants.

    Pages are read from ``archive_files``, or from ``<pages_dir>/<product_id>/<file_name>``.
    ``section_ids`` are the HTML IDs of the headings whose tables are parsed.
    """
    files = repartition_small_scan(
        read_stored_pages(spark, data_dir, pages_dir), *FILE_KEY
    )
    return build_inventory(
        files, output_dir or new_scratch_dir(spark, "inventory"), section_ids
    )


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every HTML table cell in the archive, for pages that the inventory cannot parse."""
    return extract_table_cells(
        repartition_small_scan(read_table(spark, data_dir, "archive_files"), *FILE_KEY),
        FILE_KEY,
    )


def scrape_container_tables(
    web: RecordedWeb, output_dir: str, section_ids: Sequence[str] = SECTION_IDS
) -> DataFrame:
    """Overwrite the ``container_libraries`` and ``void_tables`` tables and return the libraries.

    Parsing is strict: a single row truncated before its last pair invalidates the whole HTML table,
    because that table probably uses a different layout.
    """
    tables = web.scrape_live_pages(
        tables=extract_container_tables("content", section_ids)
    )
    tables = tables.select("url", F.inline("tables")).withColumn(
        "rows", skip_header("rows")
    )
    tables = checkpoint(tables.withColumn("is_void", has_truncated_row("rows")))
    pairs = tables.filter("NOT is_void").select(
        "url", "section", F.posexplode(unpivot_pairs("rows")).alias("pos", "pair")
    )
    return publish_tables(
        output_dir,
        container_libraries=pairs.select("url", "section", "pos", "pair.*"),
        void_tables=tables.filter("is_void").select("url", "section"),
    )["container_libraries"]


def container_table_libraries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    section_ids: Sequence[str] = SECTION_IDS,
) -> DataFrame:
    """Extract libraries from live pages that wrap each list in a ``div`` with a known ID."""
    output_dir = output_dir or new_scratch_dir(spark, "containers")
    return scrape_container_tables(
        RecordedWeb.read(spark, data_dir), output_dir, section_ids
    )
