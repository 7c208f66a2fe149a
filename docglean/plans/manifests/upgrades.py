"""Analyze upgrades between variants on the same track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions.versions import version_sort_key
from docglean.operators.joins import materialize_lookup
from docglean.scratch import checkpoint
from docglean.sources.manifests import (
    VARIANT_KEY,
    extract_pins,
    read_latest_manifests,
    variant_tracks,
)


def join_pins_to_tracks(latest_manifests: DataFrame) -> DataFrame:
    """Join each pin to its variant's track, track position, and previous and next variants."""
    latest_manifests = checkpoint(latest_manifests)
    return extract_pins(latest_manifests).join(
        materialize_lookup(variant_tracks(latest_manifests)), list(VARIANT_KEY)
    )


def diff_adjacent_variants(latest_manifests: DataFrame) -> DataFrame:
    """Return the libraries whose pinned version differs between consecutive variants on a track.

    Each pin emits its change from the previous variant, plus a removal if the next variant drops
    the library.
    """
    window = Window.partitionBy("product_id", "track", "library").orderBy("track_pos")
    in_previous = F.lag("track_pos").over(window) == F.col("track_pos") - 1
    in_next = F.lead("track_pos").over(window).eqNullSafe(F.col("track_pos") + 1)
    pins = join_pins_to_tracks(latest_manifests).withColumns(
        {
            "before": F.when(in_previous, F.lag("version").over(window)),
            "goes_on": in_next,
        }
    )
    transitions = pins.selectExpr(
        "product_id",
        """stack(2,
            variant, library, previous_variant, before, version,
            if(goes_on, NULL, next_variant), library, variant, version, NULL
        ) AS (to_variant, library, from_variant, old_version, new_version)""",
    )
    return transitions.dropna(subset=["from_variant", "to_variant"]).filter(
        "old_version IS DISTINCT FROM new_version"
    )


def classify_upgrade_changes(latest_manifests: DataFrame) -> DataFrame:
    """Add a ``change_kind`` column to the output of :func:`diff_adjacent_variants`."""
    old_key = version_sort_key("old_version")
    new_key = version_sort_key("new_version")
    change_kind = (
        F.when(F.isnull("old_version"), "added")
        .when(F.isnull("new_version"), "removed")
        .when(new_key > old_key, "upgraded")
        .when(new_key < old_key, "downgraded")
        .otherwise("changed")
    )
    return diff_adjacent_variants(latest_manifests).withColumn(
        "change_kind", change_kind
    )


def runtime_upgrade_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the library changes between each runtime and the next."""
    return classify_upgrade_changes(read_latest_manifests(spark, data_dir))


def compute_version_spans(latest_manifests: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive variants that pin a library to the same version."""
    group_cols = ["product_id", "track", "library", "version"]
    window = Window.partitionBy(*group_cols).orderBy("track_pos")
    # Gaps and islands: track position minus row number is constant within a run.
    run_id = F.col("track_pos") - F.row_number().over(window)
    spans = (
        join_pins_to_tracks(latest_manifests)
        .withColumn("run", run_id)
        .groupBy(*group_cols, "run")
        .agg(
            F.min_by("variant", "track_pos").alias("first_variant"),
            F.max_by("variant", "track_pos").alias("last_variant"),
            F.count("*").cast("int").alias("variants"),
            F.bool_or(F.isnull("next_variant")).alias("is_current"),
        )
    )
    return spans.select(
        "product_id",
        "library",
        "first_variant",
        "track",
        "version",
        "last_variant",
        "variants",
        "is_current",
    )


def library_version_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive runtimes that ship each library version."""
    return compute_version_spans(read_latest_manifests(spark, data_dir))


def safe_variant_bitmaps(latest_manifests: DataFrame) -> DataFrame:
    """For each variant, find the later variants that remove or downgrade none of its libraries.

    To avoid pairwise comparison, a set of variants is encoded as a bitmap of track positions, with
    one row per 64-bit ``word``. A cumulative OR in descending version order gives the variants that
    satisfy each pin, and an AND across a variant's pins gives the ``safe`` bitmap.
    """
    bitmap_words = (
        join_pins_to_tracks(latest_manifests)
        .withColumn("number", version_sort_key("version"))
        .selectExpr(
            "*",
            "explode(sequence(track_pos div 64, (track_length - 1) div 64)) AS word",
        )
        .selectExpr(
            "*",
            "if(word = track_pos div 64, shiftleft(1L, track_pos % 64), 0) AS own_bit",
        )
    )
    # A non-numeric version is satisfied only by an exact string match.
    window = Window.partitionBy(
        "product_id",
        "track",
        "library",
        "word",
        F.expr("if(number IS NULL, version, NULL)"),
    )
    same_or_higher_mask = F.bit_or("own_bit").over(window.orderBy(F.desc("number")))
    later_variants_mask = F.expr("if(own_bit = 0, -1L, shiftleft(-2L, track_pos % 64))")
    return (
        bitmap_words.withColumn(
            "satisfying", same_or_higher_mask.bitwiseAND(later_variants_mask)
        )
        .groupBy(*VARIANT_KEY, "track", "track_pos", "track_length", "word")
        .agg(F.bit_and("satisfying").alias("safe"))
    )


def find_safe_upgrade_targets(latest_manifests: DataFrame) -> DataFrame:
    """For each variant, count the later and safe variants and select the latest safe target."""
    highest_set_bit = F.expr("if(safe = 0, NULL, word * 64 + length(bin(safe)) - 1)")
    variants = checkpoint(
        safe_variant_bitmaps(latest_manifests)
        .groupBy(*VARIANT_KEY, "track", "track_pos", "track_length")
        .agg(
            F.sum(F.bit_count("safe")).alias("safe"),
            F.max(highest_set_bit).alias("target_pos"),
        )
    )
    targets = variants.selectExpr(
        "product_id", "track", "track_pos AS target_pos", "variant AS target_variant"
    )
    return variants.join(
        targets, ["product_id", "track", "target_pos"], "left"
    ).selectExpr(
        *VARIANT_KEY,
        "track_length - track_pos - 1 AS later_variants",
        "int(safe) AS safe_variants",
        "target_variant",
    )


def safe_upgrade_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each runtime's latest upgrade target that neither removes nor downgrades a library."""
    return find_safe_upgrade_targets(read_latest_manifests(spark, data_dir))
