"""Release cadence metrics over each repository's full known history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions.instants import DAY, HOUR, days_between, elapsed, utc_date
from docglean.functions.versions import is_final, version_sort_key
from docglean.operators.joins import materialize_lookup
from docglean.operators.ordered import (
    OrderedGroups,
    preceding_max,
    in_order,
    lag_value,
    running_sum,
)
from docglean.scratch import checkpoint
from docglean.sources.feeds import (
    RELEASE_KEY,
    RELEASE_ORDER,
    dated_releases,
    read_feeds,
)
from docglean.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def order_releases(releases: DataFrame) -> OrderedGroups:
    """Order dated releases within each repository and add ``previous_at``."""
    ordered = OrderedGroups.of(releases, ["repo_id"], RELEASE_ORDER)
    return ordered.measure(previous_at=lag_value("published_at"))


def gap_statistics(parsed_feeds: DataFrame) -> DataFrame:
    """Compute mean, median and max gap and days inactive per repository with multiple releases."""
    valid_feeds = checkpoint(
        parsed_feeds.filter("verdict = 'good'").drop("url", "body")
    )
    latest_polls = valid_feeds.groupBy("repo_id").agg(
        F.max("fetched_at").alias("polled_at")
    )
    releases = order_releases(dated_releases(valid_feeds)).rows
    gap = days_between("previous_at", "published_at")
    # The exact median keeps a count per distinct value, and whole-day gaps have low cardinality.
    gap_stats = releases.groupBy("repo_id").agg(
        F.count("*").alias("releases"),
        F.avg(gap).alias("mean_gap_days"),
        F.median(gap).alias("median_gap_days"),
        F.max(gap).alias("max_gap_days"),
        F.max("published_at").alias("last_at"),
    )
    return (
        gap_stats.filter("releases > 1")
        .join(latest_polls, "repo_id")
        .withColumn("silent_days", days_between("last_at", "polled_at"))
        .withColumn("overdue", F.expr("silent_days > max_gap_days"))
        .drop("last_at", "polled_at")
    )


def release_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each repository's release gaps and flag repositories overdue for a release."""
    return gap_statistics(read_feeds(spark, data_dir))


def gap_quantiles(releases: DataFrame) -> DataFrame:
    """Compute approximate quantiles of hours between releases, by the later release's UTC year."""
    gap_hours = elapsed("previous_at", "published_at") / HOUR
    yearly_quantiles = (
        order_releases(releases)
        .rows.filter("previous_at IS NOT NULL")
        .groupBy(F.year(utc_date("published_at")).alias("release_year"))
        .agg(
            F.count("*").alias("gaps"),
            F.percentile_approx(gap_hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
    )
    return yearly_quantiles.selectExpr(
        "release_year",
        "gaps",
        "hours[0] p50_hours",
        "hours[1] p90_hours",
        "hours[2] p99_hours",
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of the time between releases across all repositories."""
    return gap_quantiles(dated_releases(read_feeds(spark, data_dir)))


def rollup_release_counts(releases: DataFrame, repos: DataFrame) -> DataFrame:
    """Count releases per owner and UTC month, with year and owner subtotals and a grand total."""
    # Pre-aggregate by repository and month, since the rollup expands each input row into four.
    day = utc_date("published_at")
    monthly_counts = releases.groupBy(
        "repo_id",
        F.year(day).alias("release_year"),
        F.month(day).alias("release_month"),
    ).agg(
        F.count("*").alias("releases"),
        F.count_if(F.weekday(day) >= 5).alias("on_weekends"),
    )
    rollup_cols = ["repo_owner", "release_year", "release_month"]
    grain = """
        CASE WHEN grouping(repo_owner) = 1 THEN 'all'
             WHEN grouping(release_year) = 1 THEN 'owner'
             WHEN grouping(release_month) = 1 THEN 'year'
             ELSE 'month' END"""
    return (
        monthly_counts.join(repos.select("repo_id", "repo_owner"), "repo_id")
        .rollup(*rollup_cols)
        .agg(
            F.expr(grain).alias("grain"),
            F.sum("releases").alias("releases"),
            F.count_distinct("repo_id").alias("active_repos"),
            F.sum("on_weekends").alias("weekend_releases"),
        )
        .select("grain", *rollup_cols, "releases", "active_repos", "weekend_releases")
    )


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per owner, year and month, with subtotals."""
    releases = dated_releases(read_feeds(spark, data_dir))
    return rollup_release_counts(releases, read_table(spark, data_dir, "repos"))


def classify_version_bumps(releases: DataFrame) -> DataFrame:
    """Classify each release's ``bump`` against ``previous_tag``, the highest earlier final tag."""
    versioned = releases.withColumns(
        {"number": version_sort_key("tag"), "is_final": is_final("tag")}
    )
    ordered = OrderedGroups.of(versioned, ["repo_id"], RELEASE_ORDER)
    # Tags such as 1.2 and v1.2.0 share a sort key, so use the earliest as the canonical tag.
    canonical_tags = materialize_lookup(
        ordered.rows.filter("is_final")
        .groupBy("repo_id", F.col("number").alias("highest"))
        .agg(F.min_by("tag", F.struct(*RELEASE_ORDER)).alias("highest_tag"))
    )
    with_highest = ordered.measure(
        highest=preceding_max(F.expr("if(is_final, number, NULL)"))
    )
    joined = with_highest.rows.join(canonical_tags, ["repo_id", "highest"], "left")
    bump = (
        F.when(F.isnull("number"), "other")
        .when(~F.col("is_final"), "prerelease")
        .when(F.isnull("highest"), "first")
        .when(F.expr("number <= highest"), "backport")
        .when(version_sort_key("tag", 1) != version_sort_key("highest_tag", 1), "major")
        .when(version_sort_key("tag", 2) != version_sort_key("highest_tag", 2), "minor")
        .otherwise("patch")
    )
    previous_tag = F.expr("if(is_final, highest_tag, NULL) AS previous_tag")
    return joined.select(*RELEASE_KEY, "published_at", bump.alias("bump"), previous_tag)


def release_bump_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each release as a major, minor or patch bump, a backport or a prerelease."""
    return classify_version_bumps(dated_releases(read_feeds(spark, data_dir)))


def find_bursts(releases: DataFrame, max_gap_hours: int) -> DataFrame:
    """Sessionize releases into bursts of two or more, with gaps of at most ``max_gap_hours``."""
    is_new_burst = elapsed("previous_at", "published_at") > max_gap_hours * HOUR
    sessionized = order_releases(releases).measure(
        run=running_sum(is_new_burst.cast("int"))
    )
    release = F.struct(*RELEASE_ORDER)
    bursts = sessionized.rows.groupBy("repo_id", "run").agg(
        F.min(release).alias("first"),
        F.max(release).alias("last"),
        F.count("*").alias("releases"),
    )
    return bursts.filter("releases > 1").selectExpr(
        "repo_id",
        "first.tag AS first_tag",
        "last.tag AS last_tag",
        "first.published_at AS started_at",
        "last.published_at AS ended_at",
        "releases",
    )


def release_bursts(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 48
) -> DataFrame:
    """Find bursts of releases in quick succession, which often indicate hotfixes."""
    return find_bursts(dated_releases(read_feeds(spark, data_dir)), max_gap_hours)


def compute_rolling_rates(releases: DataFrame) -> DataFrame:
    """For each release, count its repository's releases in the trailing 90 days and the prior 90.

    A range frame would put a whole repository in one task. Instead, look up the cumulative release
    count at 0, 90 and 180 days before each release and take the differences.
    """
    # A null days_back marks the release itself, which sorts before lookups at the same timestamp.
    events = releases.withColumn(
        "days_back", F.expr("explode(array(NULL, 0, 90, 180))")
    )
    event_micros = F.unix_micros("published_at") - F.zeroifnull("days_back") * DAY
    order_cols = ["at", "days_back", "tag"]
    running_count = running_sum(F.isnull("days_back").cast("int"))

    def count_at(days_back: int) -> Column:
        return F.max(F.when(F.col("days_back") == days_back, F.col("so_far")))

    counts = (
        in_order(
            events.withColumn("at", event_micros),
            ["repo_id"],
            order_cols,
            so_far=running_count,
        )
        .groupBy(*RELEASE_KEY, "published_at")
        .agg(
            (count_at(0) - count_at(90)).alias("last_90_days"),
            (count_at(90) - count_at(180)).alias("previous_90_days"),
        )
    )
    return counts.withColumn(
        "pace_ratio", F.try_divide("last_90_days", "previous_90_days")
    )


def rolling_release_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a repository's rolling 90-day release count with the prior period at each release."""
    return compute_rolling_rates(dated_releases(read_feeds(spark, data_dir)))
