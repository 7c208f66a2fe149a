"""Backfill an existing page archive and report each file's contribution to the matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import body_digest
from docglean.plans.runtimes.archive import open_archive, refresh_archive
from docglean.plans.runtimes.inventory import inventory
from docglean.plans.runtimes.matrix import matrix_entries, publish_matrices
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.archive import FILE_KEY, PageArchive
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb


def count_file_contributions(
    files: DataFrame, inventory_entries: DataFrame
) -> DataFrame:
    """Add the number of inventory ``entries`` and matrix ``cells`` that each file contributes.

    A cell is attributed to the first file, by name, that lists a version for it.
    """
    entry_counts = inventory_entries.groupBy(*FILE_KEY).agg(
        F.count("*").alias("entries")
    )
    cell_counts = (
        matrix_entries(inventory_entries)
        .filter("version IS NOT NULL")
        .groupBy("product_id", "library", "variant")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy(*FILE_KEY)
        .agg(F.count("*").alias("cells"))
    )
    file_stats = files.join(entry_counts, list(FILE_KEY), "left").join(
        cell_counts, list(FILE_KEY), "left"
    )
    return file_stats.fillna(0, ["entries", "cells"])


def backfill_archive(
    products: DataFrame, web: RecordedWeb, archive: PageArchive, output_dir: str
) -> DataFrame:
    """Fetch the pages missing from an archive, write the matrices, and return per-file stats."""
    refresh_archive(products, web, archive, output_dir)
    inventory_entries = checkpoint(
        inventory(archive.files_to_parse()).drop("runtime", "section")
    )
    publish_matrices(matrix_entries(inventory_entries), archive, output_dir)
    files = archive.files_by_origin()
    return count_file_contributions(
        files.select(*FILE_KEY, "origin", body_digest("content").alias("sha256")),
        inventory_entries,
    )


def page_folder_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Build the matrices from existing pages, fetching only missing ones, and list every file.

    The pages come from ``archive_files``, or from ``<pages_dir>/<product_id>/<file_name>``. They
    are re-read on every run and never modified.
    """
    output_dir = output_dir or new_scratch_dir(spark, "takeover")
    archive = open_archive(spark, data_dir, f"{output_dir}/archive", pages_dir)
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return backfill_archive(products, web, archive, output_dir)
