"""Runtime manifests: library lists that a product publishes as structured data instead of pages.

A runtime is captured many times, and its latest manifest supersedes the earlier ones. The
*candidates* are the entries of the latest manifests that have a base version, a library and a
version. Several runtimes can share a variant and a list can repeat a library, so candidates are
deduplicated by product, variant and library. The first, by runtime and list order, is the *pin*.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions.runtimes import upgrade_track, track_sort_keys
from docglean.operators.by_id import get_latest_rows
from docglean.operators.keyed import first_per_key
from docglean.operators.partitions import repartition_small_scan
from docglean.operators.reshape import flatten_sections
from docglean.sources.tables import read_table

LOG_ORDER = ("captured_at", "manifest_id")
RUNTIME_KEY = ("product_id", "runtime")
VARIANT_KEY = ("product_id", "variant")
PIN_KEY = ("product_id", "variant", "library")
ENTRY_ORDER = ("runtime", "section_pos", "entry_pos")


def latest_manifests(manifests: DataFrame) -> DataFrame:
    """Return the latest manifest per product and runtime, without shuffling the older ones."""
    return get_latest_rows(manifests, RUNTIME_KEY, LOG_ORDER)


def candidates(manifests: DataFrame) -> DataFrame:
    """Return the entries of the latest ``manifests`` with a base version, library and version."""
    return flatten_sections(manifests).filter(
        "base_version != '' AND library != '' AND version != ''"
    )


def extract_pins(manifests: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the pins from the latest ``manifests``.

    Returns the product, variant, library and version of each pin, plus ``extra_cols``.
    """
    entries = candidates(manifests).select(
        *PIN_KEY, "version", *extra_cols, *ENTRY_ORDER
    )
    return first_per_key(entries, PIN_KEY, ENTRY_ORDER).drop(*ENTRY_ORDER)


def variant_tracks(manifests: DataFrame) -> DataFrame:
    """Return each variant that has pins, with its upgrade ``track``, track length and position.

    Expects the latest ``manifests``. A track has a bounded number of variants, so a plain window
    is safe here.
    """
    track_window = Window.partitionBy("product_id", "track")
    ordered_window = track_window.orderBy(*track_sort_keys("variant"))
    variants = candidates(manifests).select(*VARIANT_KEY).distinct()
    return variants.withColumn("track", upgrade_track("variant")).withColumns(
        {
            "track_pos": F.row_number().over(ordered_window) - 1,
            "track_length": F.count("*").over(track_window).cast("int"),
            "previous_variant": F.lag("variant").over(ordered_window),
            "next_variant": F.lead("variant").over(ordered_window),
        }
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``runtime_manifests`` log from ``data_dir``."""
    return read_table(spark, data_dir, "runtime_manifests")


def read_latest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest manifest per product and runtime from ``data_dir``."""
    return latest_manifests(read_manifests(spark, data_dir))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all manifests, deduplicate by ``manifest_id`` and flatten into labelled entries."""
    manifests = repartition_small_scan(read_manifests(spark, data_dir), "manifest_id")
    return flatten_sections(manifests.dropDuplicates(["manifest_id"]))
