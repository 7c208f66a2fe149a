"""Streams that incrementally update the cells of the version matrix."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.runtimes import GPU_SUFFIX, base_version
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import first_per_key
from docglean.plans.runtimes.inventory import inventory
from docglean.plans.runtimes.matrix import matrix_entries
from docglean.scratch import checkpoint
from docglean.sources.manifests import (
    LOG_ORDER,
    PIN_KEY,
    RUNTIME_KEY,
    latest_manifests,
    extract_pins,
)
from docglean.sources.store import KeyedTable
from docglean.sources.tables import SCHEMAS
from docglean.streaming.base import TableStream

_CELL_SCHEMA = "product_id bigint, variant string, library string, version string"


class ArchiveMatrixStream(TableStream):
    """Parses each archived page once on arrival, and stores each cell's first version in ``cells``.

    A late-arriving page overwrites a cell if its file name sorts first.
    """

    source = "archive_files"
    output_mode = "update"

    @cached_property
    def cells(self) -> KeyedTable:
        return self.keyed_table("cells", f"{_CELL_SCHEMA}, file_name string", *PIN_KEY)

    def transform(self, rows: DataFrame) -> DataFrame:
        entries = matrix_entries(inventory(rows)).filter("version IS NOT NULL")
        return first_per_key(entries, PIN_KEY, ["file_name", "pos"])

    def write(self, batch: DataFrame, load: str) -> None:
        self.store_updates(self.cells, batch, load)

    def read(self) -> DataFrame:
        return self.cells.read()


def stream_archive_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update the version matrix as pages arrive in the archive, without reprocessing old pages."""
    return ArchiveMatrixStream(spark, output_dir).catch_up(data_dir, landing_dir)


class ManifestMatrixStream(TableStream):
    """Stores pinned versions in ``cells``, and each runtime's latest manifest in ``manifests``.

    When a manifest drops a library, another runtime with the same base version may supply the cell.
    Each batch therefore recomputes the variants of affected base versions and writes the changes.
    """

    source = "runtime_manifests"

    @cached_property
    def manifests(self) -> KeyedTable:
        schema = f"{SCHEMAS[self.source]}, base string"
        return self.keyed_table("manifests", schema, *RUNTIME_KEY, "base")

    @cached_property
    def cells(self) -> KeyedTable:
        return self.keyed_table(
            "cells", f"{_CELL_SCHEMA}, manifest_id bigint", *PIN_KEY
        )

    def write(self, batch: DataFrame, load: str) -> None:
        latest = checkpoint(
            latest_manifests(batch).withColumn("base", base_version("runtime"))
        )
        self.manifests.merge(self.manifests.later_than_stored(latest, LOG_ORDER), load)
        base_versions = materialize_lookup(
            latest.select("product_id", "base").distinct()
        )
        variant_col = F.explode(F.array("base", F.concat("base", F.lit(GPU_SUFFIX))))
        variants = base_versions.select("product_id", variant_col.alias("variant"))
        pins = extract_pins(self.manifests.read_matching(base_versions), "manifest_id")
        self.cells.replace_part(self.cells.read_matching(variants), pins, load)

    def read(self) -> DataFrame:
        return self.cells.read()


def stream_manifest_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update the library version matrix as manifests arrive."""
    return ManifestMatrixStream(spark, output_dir).catch_up(data_dir, landing_dir)
