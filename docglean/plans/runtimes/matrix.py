"""Build the version matrix: the version of each library in each variant of a product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.reports import csv_line
from docglean.operators.joins import salted_join
from docglean.operators.keyed import collect_ordered
from docglean.operators.ordered import in_order, row_position
from docglean.operators.partitions import repartition_small_scan
from docglean.parallel import run_concurrently
from docglean.plans.manifests.variants import DEFAULT_VARIANTS
from docglean.plans.runtimes.archive import open_archive, refresh_archive
from docglean.plans.runtimes.inventory import SECTION_IDS, inventory
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.archive import FILE_KEY, PageArchive, read_stored_pages
from docglean.sources.files import publish_documents
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb

ROWS_PER_CSV_FILE = 5_000


def matrix_entries(inventory_entries: DataFrame) -> DataFrame:
    """Select the inventory entries that belong in a matrix: those with a base version."""
    entries = inventory_entries.filter("base_version != ''")
    return entries.select(
        "product_id", "library", "variant", "file_name", "pos", "version"
    )


def _first_version_per_cell(entries: DataFrame) -> DataFrame:
    first_version = (
        "min_by(version, if(version IS NULL, NULL, struct(file_name, pos))) AS version"
    )
    return entries.groupBy("product_id", "library", "variant").agg(
        F.expr(first_version)
    )


def build_matrix_rows(entries: DataFrame) -> DataFrame:
    """Build one row per product and library, with ``row_pos``, ``variants`` and ``versions``.

    Matrix columns differ by product, so they are stored as parallel arrays sorted by variant.
    A cell holds the first non-null version by file name and entry order. ``entries`` is read twice.
    """
    libraries = (
        _first_version_per_cell(entries)
        .groupBy("product_id", "library")
        .agg(
            F.expr("map_from_entries(collect_list(struct(variant, version))) AS listed")
        )
    )
    libraries = checkpoint(
        in_order(libraries, ["product_id"], ["library"], row_pos=row_position())
    )
    # The base version pattern bounds the number of variants per product.
    variants = F.sort_array(F.collect_set("variant"))
    product_variants = checkpoint(
        entries.groupBy("product_id").agg(variants.alias("variants"))
    )
    variant_map = "map_from_arrays(variants, variants)"
    return salted_join(
        libraries, product_variants, ["product_id"], ["library"]
    ).selectExpr(
        "product_id",
        "library",
        "int(row_pos) AS row_pos",
        "variants",
        f"map_values(map_zip_with({variant_map}, listed, (key, name, cell) -> cell)) AS versions",
    )


def explode_matrix_cells(rows: DataFrame) -> DataFrame:
    """Explode matrix rows to long format, with one row per cell, including empty cells."""
    cells = rows.selectExpr("*", "posexplode(versions) AS (column_pos, version)")
    variant = "variants[column_pos] AS variant"
    return cells.selectExpr(
        "product_id", "library", variant, "version", "row_pos", "column_pos"
    )


def render_matrix_csv(
    rows: DataFrame, rows_per_file: int = ROWS_PER_CSV_FILE
) -> DataFrame:
    """Render matrix rows as wide CSV files, ``<product_id>/part-<n>.csv``, each with a header."""
    path = F.expr(
        f"format_string('%d/part-%05d.csv', product_id, row_pos div {rows_per_file})"
    )
    header = csv_line(F.array_prepend("variants", F.lit("library")))
    line = csv_line(F.array_prepend("versions", F.col("library")))
    lines = F.when(
        F.col("row_pos") % rows_per_file == 0, F.concat(header, line)
    ).otherwise(line)
    return rows.groupBy(path.alias("path")).agg(
        F.array_join(collect_ordered(lines, "row_pos"), "").alias("content")
    )


def publish_matrices(
    entries: DataFrame, archive: PageArchive, output_dir: str
) -> DataFrame:
    """Overwrite the ``matrices`` CSV files and ``unused_pages``, and return the matrix rows.

    ``unused_pages`` lists the archived pages that have no matrix entries.
    """
    rows = build_matrix_rows(entries)
    file_keys = archive.files().select(*FILE_KEY)
    unused_pages = file_keys.join(
        entries.filter("pos = 0"), list(FILE_KEY), "left_anti"
    )
    run_concurrently(
        entries.sparkSession,
        lambda: publish_documents(render_matrix_csv(rows), f"{output_dir}/matrices"),
        lambda: publish_tables(output_dir, unused_pages=unused_pages),
    )
    return rows


def build_matrices(
    products: DataFrame,
    web: RecordedWeb,
    archive: PageArchive,
    output_dir: str,
    section_ids: Sequence[str] = SECTION_IDS,
) -> DataFrame:
    """Refresh the archive, write every product's matrix, and return all cells.

    Failed fetches and malformed pages are reported under ``output_dir`` and never fail the job.
    """
    refresh_archive(products, web, archive, output_dir)
    entries = checkpoint(
        matrix_entries(inventory(archive.files_to_parse(), section_ids))
    )
    return explode_matrix_cells(publish_matrices(entries, archive, output_dir))


def library_version_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    pages_dir: str | None = None,
    section_ids: Sequence[str] = SECTION_IDS,
) -> DataFrame:
    """Build each product's matrix of library versions by variant from its runtime index.

    Existing pages in ``<pages_dir>/<product_id>/<file_name>`` are reused, not fetched again.
    ``section_ids`` are the ids of the headings whose tables are read.
    """
    output_dir = output_dir or new_scratch_dir(spark, "matrix")
    archive = open_archive(
        spark, data_dir, archive_dir or f"{output_dir}/archive", pages_dir
    )
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return build_matrices(products, web, archive, output_dir, section_ids)


def wide_version_matrix(
    spark: SparkSession,
    data_dir: str,
    variants: Sequence[str] = DEFAULT_VARIANTS,
    pages_dir: str | None = None,
    section_ids: Sequence[str] = SECTION_IDS,
) -> DataFrame:
    """Pivot the existing archive into one sorted table, with a column per selected variant.

    ``other_variants`` maps every other variant that lists the library to its version, so no cells
    or rows are dropped, whichever variants are selected.
    """
    files = repartition_small_scan(
        read_stored_pages(spark, data_dir, pages_dir), *FILE_KEY
    )
    entries = matrix_entries(inventory(files, section_ids))
    row_key = ["product_id", "library"]
    variant = F.col("variant")
    pivot_cols = (
        F.max(F.when(variant == name, F.col("version"))).alias(name)
        for name in variants
    )
    other_entries = F.collect_list(
        F.when(~variant.isin(*variants), F.struct("variant", "version"))
    )
    other_variants = F.map_from_entries(F.sort_array(other_entries)).alias(
        "other_variants"
    )
    pivoted = (
        _first_version_per_cell(entries)
        .groupBy(*row_key)
        .agg(*pivot_cols, other_variants)
    )
    return checkpoint(pivoted).orderBy(*row_key)
