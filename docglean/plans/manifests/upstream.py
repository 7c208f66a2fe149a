"""Compare shipped library versions with the releases of their upstream repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import days_between
from docglean.functions.versions import is_final, version_sort_key
from docglean.operators.dominance import dominance_aggregate
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import first_per_key
from docglean.operators.ordered import in_order, running_sum
from docglean.operators.reshape import flatten_sections
from docglean.plans.manifests.upgrades import diff_adjacent_variants
from docglean.scratch import checkpoint
from docglean.sources.feeds import dated_releases, known_releases, read_feeds
from docglean.sources.manifests import (
    PIN_KEY,
    extract_pins,
    read_latest_manifests,
    read_manifests,
)
from docglean.sources.tables import read_table


def resolve_upstream_repos(repos: DataFrame) -> DataFrame:
    """Map each ``library`` to its ``repo_id``, using the lowest ID since forks share the name."""
    library_repos = repos.filter("library IS NOT NULL")
    return materialize_lookup(
        library_repos.groupBy("library").agg(F.min("repo_id").alias("repo_id"))
    )


def rank_by_version(
    releases: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign comparable ranks to final releases and shipped versions within each repository.

    Returns two DataFrames: the final releases with a 1-based ``rank`` in version order, and the
    distinct numeric ``versions``, each with the rank of the last release at or below it (0 if none).
    Version ranges can then be expressed as rank ranges, which avoids a non-equi join.
    """
    final_releases = releases.filter(is_final("tag")).select(
        "repo_id", "tag", "published_at"
    )
    shipped_versions = versions.select("repo_id", "version").distinct()
    combined = final_releases.unionByName(
        shipped_versions, allowMissingColumns=True
    ).withColumn("number", version_sort_key(F.coalesce("tag", "version")))
    # Release rows have a null version, so they sort before shipped versions with the same number.
    ranked = in_order(
        checkpoint(combined).filter("number IS NOT NULL"),
        ["repo_id"],
        ["number", "version", "tag"],
        rank=running_sum(F.expr("int(tag IS NOT NULL)")),
    )
    return (
        ranked.filter("tag IS NOT NULL").drop("version"),
        materialize_lookup(
            ranked.filter("tag IS NULL").select("repo_id", "version", "rank")
        ),
    )


def compute_upstream_lag(
    latest_manifests: DataFrame, repos: DataFrame, releases: DataFrame
) -> DataFrame:
    """Summarize the final ``releases`` above each pin as of its manifest's capture time."""
    pins = checkpoint(
        extract_pins(latest_manifests, "captured_at").join(
            resolve_upstream_repos(repos), "library"
        )
    )
    final_releases, version_ranks = rank_by_version(releases, pins)
    lag = dominance_aggregate(
        pins.join(version_ranks, ["repo_id", "version"]).selectExpr(
            *PIN_KEY, "version", "repo_id", "rank", "captured_at AS time"
        ),
        final_releases.selectExpr(
            "repo_id",
            "rank",
            "published_at AS time",
            "struct(number, -rank, tag) AS value",
        ),
        ["repo_id"],
    )
    return lag.select(
        *PIN_KEY,
        "version",
        "repo_id",
        F.col("points").alias("releases_behind"),
        F.col("highest_value.tag").alias("newest_tag"),
        days_between("earliest_time", "time").alias("days_behind"),
    )


def library_upstream_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each shipped library lagged behind upstream at capture time."""
    return compute_upstream_lag(
        read_latest_manifests(spark, data_dir),
        read_table(spark, data_dir, "repos"),
        dated_releases(read_feeds(spark, data_dir)),
    )


def find_upgrade_changelogs(
    latest_manifests: DataFrame, repos: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the final ``releases`` in the range (old version, new version] for each upgrade."""
    releases = checkpoint(releases.filter(is_final("tag")))
    changes = checkpoint(
        diff_adjacent_variants(latest_manifests)
        .dropna()
        .join(resolve_upstream_repos(repos), "library")
    )
    version_bounds = changes.selectExpr(
        "repo_id", "explode(array(old_version, new_version)) AS version"
    )
    final_releases, version_ranks = rank_by_version(releases, version_bounds)
    changelogs = final_releases.select("repo_id", "tag", "rank").join(
        releases, ["repo_id", "tag"]
    )
    key_cols = ["product_id", "to_variant", "library"]
    return (
        changes.join(
            version_ranks.toDF("repo_id", "old_version", "old_rank"),
            ["repo_id", "old_version"],
        )
        .join(
            version_ranks.toDF("repo_id", "new_version", "new_rank"),
            ["repo_id", "new_version"],
        )
        .filter("new_rank > old_rank")
        .selectExpr("*", "explode(sequence(old_rank + 1, new_rank)) AS rank")
        .join(changelogs, ["repo_id", "rank"])
        .select(*key_cols, "tag", "from_variant", "published_at", "changelog")
    )


def upgrade_changelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the upstream changelogs that apply when upgrading to the next runtime."""
    return find_upgrade_changelogs(
        read_latest_manifests(spark, data_dir),
        read_table(spark, data_dir, "repos"),
        known_releases(read_feeds(spark, data_dir, changelogs=True)),
    )


def compute_adoption_delays(
    manifests: DataFrame, repos: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute the days from a version's release to its first appearance in a product's manifests.

    Versions are matched to dated releases by exact tag, falling back to the ``v``-prefixed tag.
    """
    first_shipped = (
        flatten_sections(manifests)
        .groupBy("product_id", "library", "version")
        .agg(F.min("captured_at").alias("first_shipped_at"))
    )
    tag_versions_sql = (
        "if(startswith(tag, 'v'), array(tag, substring(tag, 2)), array(tag))"
    )
    release_lookup = releases.join(resolve_upstream_repos(repos), "repo_id").selectExpr(
        "library",
        "tag",
        "published_at",
        f"posexplode({tag_versions_sql}) AS (preference, version)",
    )
    release_lookup = materialize_lookup(
        first_per_key(release_lookup, ["library", "version"], ["preference"])
    )
    return first_shipped.join(release_lookup, ["library", "version"]).select(
        "product_id",
        "library",
        "version",
        "tag",
        "published_at",
        "first_shipped_at",
        days_between("published_at", "first_shipped_at").alias("delay_days"),
    )


def library_adoption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days each product took to ship a library version after its release."""
    return compute_adoption_delays(
        read_manifests(spark, data_dir),
        read_table(spark, data_dir, "repos"),
        dated_releases(read_feeds(spark, data_dir)),
    )
