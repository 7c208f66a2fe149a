"""Release history and cadence from each watched repository's current feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, evaluate_once
from docglean.functions.instants import days_between
from docglean.operators.by_id import prefilter_by_ids
from docglean.operators.joins import broadcast_if_small, total_bytes
from docglean.operators.keyed import last_per_key, deduplicate_keep_last
from docglean.scratch import checkpoint, checkpoint_with_metric, new_scratch_dir
from docglean.sources.feeds import (
    FEED_URL_TEMPLATE,
    LOG_ORDER,
    RELEASE_KEY,
    dated_items,
    feed_items,
    feed_url,
    parse_feeds,
    read_feeds,
)
from docglean.sources.store import publish_tables
from docglean.sources.tables import read_table


def current_feeds(
    repos: DataFrame, feeds: DataFrame, template: str, changelogs: bool
) -> DataFrame:
    """Return the latest response from each repository's feed URL, with ``outcome`` and ``elements``.

    The outcome is ``not_polled``, ``request_failed``, ``bad_body`` or ``ok``. There is no fallback
    to an older successful response, so current failures stay visible. The latest responses are
    selected from metadata alone, and only their bodies are parsed.
    """
    latest = last_per_key(feeds.select("url", *LOG_ORDER, "status"), ["url"], LOG_ORDER)
    polled = repos.select("repo_id", feed_url(template).alias("url")).join(
        latest, "url", "left"
    )
    polled, size_bytes = checkpoint_with_metric(polled, total_bytes(polled))
    successful = polled.filter("status = 200")
    bodies = feeds.filter("status = 200").select("feed_id", "status", "body")
    parsed = parse_feeds(
        prefilter_by_ids(bodies, successful.select("feed_id"), size_bytes), changelogs
    )
    outcome = """
        CASE WHEN feed_id IS NULL THEN 'not_polled'
             WHEN verdict = 'good' THEN 'ok'
             WHEN verdict = 'bad_body' THEN 'bad_body'
             ELSE 'request_failed' END AS outcome"""
    return (
        parsed.select("feed_id", "verdict", "elements")
        .dropDuplicates(["feed_id"])
        .join(broadcast_if_small(successful, size_bytes), "feed_id")
        .unionByName(
            polled.filter("status IS DISTINCT FROM 200"), allowMissingColumns=True
        )
        .selectExpr("repo_id", "url", "status", outcome, "elements")
    )


def add_release_gaps(items: ColumnOrName) -> Column:
    """Add ``previous_at`` and ``gap_days`` to each dated item in an array (null for the first).

    Each feed is a single row, so looking up the previous item needs no window or shuffle.
    """

    def with_gap(item: Column, pos: Column) -> Column:
        previous_at = F.get(items, pos - 1)["published_at"]
        gap_days = days_between(previous_at, item["published_at"])
        return item.withField("previous_at", previous_at).withField(
            "gap_days", gap_days
        )

    return F.transform(items, with_gap)


def build_history(
    repos: DataFrame, feeds: DataFrame, template: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``release_history`` and ``failed_feeds`` tables and return the history.

    Duplicate tags in a feed keep the position of the first occurrence and the values of the last.
    """
    current = checkpoint(current_feeds(repos, feeds, template, changelogs=True))
    releases = deduplicate_keep_last(
        feed_items(current, ("repo_id",)), RELEASE_KEY, "item_pos"
    )
    # Each window partition is bounded: a repository's rows all come from a single feed body.
    pos = F.row_number().over(Window.partitionBy("repo_id").orderBy("item_pos")) - 1
    history = releases.select(
        *RELEASE_KEY, pos.alias("pos"), "published_at", "changelog"
    )
    failed = current.filter("outcome != 'ok'").drop("elements")
    return publish_tables(output_dir, release_history=history, failed_feeds=failed)[
        "release_history"
    ]


def release_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = FEED_URL_TEMPLATE,
) -> DataFrame:
    """List each version in every watched repository's feed, with its date and changelog."""
    repos = read_table(spark, data_dir, "repos")
    feeds = read_table(spark, data_dir, "release_feeds")
    return build_history(
        repos, feeds, template, output_dir or new_scratch_dir(spark, "history")
    )


def build_cadence(
    repos: DataFrame,
    feeds: DataFrame,
    template: str,
    output_dir: str,
    by_time: bool = False,
) -> DataFrame:
    """Overwrite and return the ``release_cadence`` table of mean gaps in days per repository.

    Gaps are rounded down before averaging. They are computed in feed order, so a feed that lists
    the newest release first has a negative mean. Set ``by_time`` to sort by publish time instead.
    """
    items = F.sort_array(dated_items()) if by_time else dated_items()
    current = current_feeds(repos, feeds, template, changelogs=False)
    gaps = current.withColumn("items", evaluate_once(items)).withColumn(
        "gaps", F.array_compact(add_release_gaps("items")["gap_days"])
    )
    cadence = gaps.selectExpr(
        "repo_id",
        "outcome",
        "array_size(gaps) AS gaps",
        "aggregate(gaps, 0L, (sum, gap) -> sum + gap) / greatest(size(gaps), 1) AS avg_gap_days",
    )
    return publish_tables(output_dir, release_cadence=cadence)["release_cadence"]


def release_cadence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = FEED_URL_TEMPLATE,
    by_time: bool = False,
) -> DataFrame:
    """Compute the mean days between releases in every watched repository's current feed."""
    repos = read_table(spark, data_dir, "repos")
    feeds = read_table(spark, data_dir, "release_feeds")
    output_dir = output_dir or new_scratch_dir(spark, "cadence")
    return build_cadence(repos, feeds, template, output_dir, by_time)


def latest_gaps(parsed_feeds: DataFrame) -> DataFrame:
    """Return the dated items in each repository's latest valid feed, with the gaps between them."""
    valid_feeds = parsed_feeds.filter("verdict = 'good'").select(
        "repo_id", *LOG_ORDER, "elements"
    )
    latest = last_per_key(valid_feeds, ["repo_id"], LOG_ORDER)
    items = latest.withColumn("items", evaluate_once(dated_items())).select(
        "repo_id", F.posexplode(add_release_gaps("items")).alias("pos", "item")
    )
    return items.select(
        "repo_id",
        "pos",
        "item.tag",
        "item.published_at",
        "item.previous_at",
        "item.gap_days",
    )


def release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each release in a feed, count the whole days since the previous feed entry."""
    return latest_gaps(read_feeds(spark, data_dir))
