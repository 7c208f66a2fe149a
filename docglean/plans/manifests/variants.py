"""Library inventories per variant, differences between variants, and version conflicts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.operators.joins import materialize_lookup
from docglean.operators.reshape import flatten_sections, pivot_versions
from docglean.scratch import checkpoint
from docglean.sources.manifests import (
    ENTRY_ORDER,
    PIN_KEY,
    candidates,
    read_entries,
    read_latest_manifests,
)

DEFAULT_VARIANTS = (
    "9.3lts",
    "9.3lts-ml",
    "9.3lts-ml-gpu",
    "10.0",
    "10.0-ml",
    "10.0-ml-gpu",
)


def flatten_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every manifest into one row per library, labelled with its variant."""
    return read_entries(spark, data_dir).select(
        "manifest_id",
        "section_pos",
        "entry_pos",
        "product_id",
        "runtime",
        "section",
        "library",
        "version",
        "base_version",
        "is_gpu",
        "variant",
    )


def preview(latest_manifests: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` entries per product, sorted by variant, library and version.

    Spark applies the per-product limit within each task before the shuffle.
    """
    window = Window.partitionBy("product_id").orderBy("variant", "library", "version")
    ranked = flatten_sections(latest_manifests).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.filter(F.col("place") <= num_rows).selectExpr(
        "product_id",
        "place - 1 AS pos",
        "variant",
        "base_version",
        "library",
        "version",
    )


def inventory_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 3
) -> DataFrame:
    """Preview each product's sorted inventory. Null and empty labels sort first."""
    return preview(read_latest_manifests(spark, data_dir), num_rows)


def compare_variants(latest_manifests: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Pivot the pins of ``variants`` into one column each, e.g. ``9.3lts-ml`` to ``v9_3lts_ml``."""
    key_cols = ["product_id", "library"]
    variant_cols = ["v" + re.sub(r"\W", "_", variant) for variant in variants]
    return pivot_versions(
        candidates(latest_manifests), key_cols, ENTRY_ORDER, variants
    ).toDF(*key_cols, *variant_cols)


def selected_variants_matrix(
    spark: SparkSession, data_dir: str, variants: Sequence[str] = DEFAULT_VARIANTS
) -> DataFrame:
    """Compare library versions across the selected variants, with one column per variant."""
    return compare_variants(read_latest_manifests(spark, data_dir), variants)


def diff_gpu_variants(latest_manifests: DataFrame) -> DataFrame:
    """Return the pins that differ between a base version and its GPU variant, where both exist."""
    base_keys = ["product_id", "base_version"]
    is_gpu = F.col("is_gpu")
    entry_order = F.struct(*ENTRY_ORDER)
    pins = checkpoint(
        candidates(latest_manifests)
        .groupBy(*base_keys, "library")
        .agg(
            F.min_by("version", F.when(~is_gpu, entry_order)).alias("cpu_version"),
            F.min_by("version", F.when(is_gpu, entry_order)).alias("gpu_version"),
        )
    )
    has_both = F.expr("count(cpu_version) > 0 AND count(gpu_version) > 0 AS has_both")
    comparable_bases = materialize_lookup(
        pins.groupBy(*base_keys).agg(has_both).filter("has_both")
    )
    difference_sql = """
        CASE WHEN gpu_version IS NULL THEN 'cpu_only'
             WHEN cpu_version IS NULL THEN 'gpu_only'
             ELSE 'version' END"""
    return (
        pins.filter("cpu_version IS DISTINCT FROM gpu_version")
        .join(comparable_bases, base_keys, "left_semi")
        .withColumn("difference", F.expr(difference_sql))
    )


def cpu_gpu_library_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the GPU variant of a runtime differs from its CPU variant."""
    return diff_gpu_variants(read_latest_manifests(spark, data_dir))


def find_version_conflicts(latest_manifests: DataFrame) -> DataFrame:
    """Return the matrix cells that have more than one distinct candidate version."""
    entries = candidates(checkpoint(latest_manifests))
    # Conflicts are rare, so collect version lists only for the conflicting keys.
    conflicts = entries.groupBy(*PIN_KEY).agg(
        F.expr("min(version) != max(version) AS disputed")
    )
    conflicts = materialize_lookup(conflicts.filter("disputed").select(*PIN_KEY))
    pinned_version = F.min_by("version", F.struct(*ENTRY_ORDER))
    return (
        entries.join(conflicts, list(PIN_KEY), "left_semi")
        .groupBy(*PIN_KEY)
        .agg(
            F.count("*").alias("candidates"),
            F.count_distinct("runtime").alias("runtimes"),
            pinned_version.alias("pinned_version"),
            F.sort_array(
                F.array_remove(F.collect_set("version"), pinned_version)
            ).alias("other_versions"),
        )
    )


def variant_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version conflicts caused by runtimes sharing a label or by duplicate library entries."""
    return find_version_conflicts(read_latest_manifests(spark, data_dir))
