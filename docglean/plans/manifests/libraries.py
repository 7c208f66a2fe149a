"""Library usage across all products: version distribution and name spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.text import ascii_lower
from docglean.functions.versions import version_sort_key
from docglean.operators.joins import materialize_lookup
from docglean.operators.reshape import flatten_sections
from docglean.scratch import checkpoint, checkpoint_with_metric
from docglean.sources.manifests import (
    extract_pins,
    read_entries,
    read_latest_manifests,
    read_manifests,
)


def compute_version_spread(pins: DataFrame) -> DataFrame:
    """Summarize each library's pins, products and versions, and count the outdated products."""
    usage = pins.groupBy("library", "version", "product_id").agg(
        F.count("*").alias("pins")
    )
    usage = checkpoint(usage.withColumn("number", version_sort_key("version")))
    version_stats = (
        usage.groupBy("library", "number", "version")
        .agg(F.sum("pins").alias("pins"))
        .groupBy("library", "number")
        .agg(
            F.sum("pins").alias("pins"),
            F.count("*").alias("versions"),
            F.expr("min(struct(-pins, version)) AS commonest"),
            F.min("version").alias("version"),
        )
        .groupBy("library")
        .agg(
            F.sum("pins").alias("pins"),
            F.sum("versions").alias("versions"),
            F.min("commonest")["version"].alias("commonest_version"),
            F.max_by("version", "number").alias("highest_version"),
        )
    )
    # A product with a numeric version is behind if its highest pin is below the overall maximum.
    behind_sql = (
        "sum(products) FILTER (WHERE number IS NOT NULL) - max_by(products, number)"
    )
    product_stats = (
        usage.groupBy("library", "product_id")
        .agg(F.max("number").alias("number"))
        .groupBy("library", "number")
        .agg(F.count("*").alias("products"))
        .groupBy("library")
        .agg(
            F.sum("products").alias("products"),
            F.expr(f"coalesce({behind_sql}, 0) AS behind"),
        )
    )
    return version_stats.join(product_stats, "library").select(
        "library",
        "pins",
        "products",
        "versions",
        "commonest_version",
        "highest_version",
        F.col("behind").alias("products_behind"),
    )


def library_version_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each library's usage and version spread across products."""
    return compute_version_spread(extract_pins(read_latest_manifests(spark, data_dir)))


def find_name_spellings(manifests: DataFrame) -> DataFrame:
    """Find library names with multiple spellings and map each to the one most products use."""
    spellings = checkpoint(
        flatten_sections(manifests)
        .filter("library != ''")
        .groupBy("library")
        .agg(F.count_distinct("product_id").alias("products"))
        .withColumn(
            "normal_name", F.regexp_replace(ascii_lower("library"), "[-_.]+", "-")
        )
    )
    canonical = spellings.groupBy("normal_name").agg(
        F.count("*").alias("spellings"),
        F.expr("min_by(library, struct(-products, library)) AS usual_spelling"),
    )
    return spellings.join(
        materialize_lookup(canonical.filter("spellings > 1")), "normal_name"
    ).select("library", "normal_name", "products", "usual_spelling")


def library_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spellings that split a library across matrix rows, and the most common spelling."""
    return find_name_spellings(read_manifests(spark, data_dir))


def find_frequent_versions(entries: DataFrame, inverse_support: int) -> DataFrame:
    """Return the library versions that account for at least ``1 / inverse_support`` of entries.

    There are far fewer distinct versions than entries, so map-side partial aggregation costs no
    more than a sketch would, and the counts are exact.
    """
    valid_entries = entries.filter("library != '' AND version != ''")
    counts = valid_entries.groupBy("library", "version").agg(
        F.count("*").alias("entries")
    )
    counts, total = checkpoint_with_metric(counts, F.sum("entries"))
    return counts.filter(F.col("entries") * inverse_support >= total)


def approx_common_versions(
    spark: SparkSession, data_dir: str, inverse_support: int = 1000
) -> DataFrame:
    """Find the most frequent library versions in the manifests."""
    return find_frequent_versions(read_entries(spark, data_dir), inverse_support)
