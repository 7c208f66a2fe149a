"""Identify runtimes that are missing a library's security releases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName
from docglean.functions.text import strip_text
from docglean.operators.joins import materialize_lookup
from docglean.plans.manifests.upstream import rank_by_version, resolve_upstream_repos
from docglean.scratch import checkpoint
from docglean.sources.feeds import known_releases, read_feeds
from docglean.sources.manifests import (
    VARIANT_KEY,
    extract_pins,
    read_latest_manifests,
    variant_tracks,
)
from docglean.sources.tables import read_table


def has_security_heading(changelog: ColumnOrName) -> Column:
    """Return whether any changelog line starts with ``#`` and mentions security."""
    return F.exists(
        F.split(changelog, "\n"),
        lambda line: strip_text(line).rlike(r"(?is)\A#.*security"),
    )


def compute_fix_rollout(
    latest_manifests: DataFrame, repos: DataFrame, releases: DataFrame
) -> DataFrame:
    """For each security release, return the tracks where any variant pins a lower version.

    Security releases are ranked by version number. Each track is joined only to the releases above
    its lowest pin, so the join produces no pairs that need to be filtered out.
    """
    pins = checkpoint(
        extract_pins(latest_manifests).join(resolve_upstream_repos(repos), "library")
    )
    fixes, version_ranks = rank_by_version(
        releases.filter(has_security_heading("changelog")), pins
    )
    fixes = materialize_lookup(fixes.select("repo_id", "rank", "tag"))
    max_fix_ranks = materialize_lookup(
        fixes.groupBy("repo_id").agg(F.max("rank").alias("top"))
    )
    # collect_list is safe here because the number of variants per track is bounded.
    tracks = (
        pins.join(version_ranks, ["repo_id", "version"])
        .join(variant_tracks(latest_manifests), list(VARIANT_KEY))
        .groupBy("library", "repo_id", "product_id", "track", "track_length")
        .agg(
            F.min("rank").alias("lowest"),
            F.expr(
                "sort_array(collect_list(struct(track_pos, variant, rank))) AS pins"
            ),
        )
    )
    return (
        tracks.join(max_fix_ranks, "repo_id")
        .filter("lowest < top")
        .withColumn("rank", F.expr("explode(sequence(lowest + 1, top))"))
        .withColumn("exposed", F.expr("filter(pins, pin -> pin.rank < rank)"))
        .withColumn("last", F.element_at("exposed", -1))
        .withColumn(
            "fixed",
            F.expr("get(filter(pins, pin -> pin.track_pos > last.track_pos), 0)"),
        )
        .withColumn("exposed_variants", F.size("exposed"))
        .join(fixes, ["repo_id", "rank"])
        .selectExpr(
            "library",
            "tag",
            "product_id",
            "track",
            "exposed_variants",
            "last.variant AS last_exposed",
            "fixed.variant AS fixed_in",
            "last.track_pos = track_length - 1 AS is_open",
        )
    )


def security_fix_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runtimes missing each upstream security release, and the first patched runtime."""
    return compute_fix_rollout(
        read_latest_manifests(spark, data_dir),
        read_table(spark, data_dir, "repos"),
        known_releases(read_feeds(spark, data_dir, changelogs=True)),
    )
