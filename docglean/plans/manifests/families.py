"""Find and cluster variants with near-identical library versions, within and across products."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.operators.joins import salted_join
from docglean.operators.similarity import SetSimilarityJoin
from docglean.scratch import checkpoint
from docglean.sources.manifests import VARIANT_KEY, extract_pins, read_latest_manifests

MIN_SIMILARITY = Fraction(4, 5)


def find_similar_variants(
    pins: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all variant pairs whose pins have a Jaccard similarity of at least ``threshold``."""
    pairs = SetSimilarityJoin(
        pins, VARIANT_KEY, ["library", "version"], threshold
    ).pairs()
    return pairs.selectExpr(
        "owner_a.product_id AS product_id_a",
        "owner_a.variant AS variant_a",
        "owner_b.product_id AS product_id_b",
        "owner_b.variant AS variant_b",
        "shared AS shared_pins",
        "similarity",
    )


def similar_runtimes(
    spark: SparkSession, data_dir: str, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find the pairs of runtime variants that ship nearly the same library versions."""
    return find_similar_variants(
        extract_pins(read_latest_manifests(spark, data_dir)), threshold
    )


def cluster_variants(
    pins: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Cluster similar variants, returning each with its family's minimum variant key and size."""
    members = checkpoint(
        SetSimilarityJoin(pins, VARIANT_KEY, ["library", "version"], threshold).groups()
    )
    families = members.groupBy("group").agg(
        F.min("owner").alias("lowest"), F.count("*").alias("family_size")
    )
    return salted_join(members, families, ["group"], ["owner"]).selectExpr(
        "owner.*",
        "lowest.product_id AS family_product_id",
        "lowest.variant AS family_variant",
        "family_size",
    )


def runtime_families(
    spark: SparkSession, data_dir: str, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Group runtime variants into connected components by library set similarity."""
    return cluster_variants(
        extract_pins(read_latest_manifests(spark, data_dir)), threshold
    )
