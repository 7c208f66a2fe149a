"""Data quality checks for polls: invalid feeds, changes between polls and missed releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.functions.instants import days_between
from docglean.operators.joins import materialize_lookup
from docglean.operators.keyed import last_per_key
from docglean.operators.ordered import in_order, lag_value
from docglean.scratch import checkpoint, new_scratch_dir
from docglean.sources.feeds import (
    LOG_ORDER,
    dated_items,
    feed_items,
    read_feeds,
    rejected_feeds,
)
from docglean.sources.store import publish_tables


def validate_feeds(parsed_feeds: DataFrame, output_dir: str) -> DataFrame:
    """Return each feed's verdict and error counts, and overwrite the ``quarantined_feeds`` table."""
    with_arrays = parsed_feeds.withColumn(
        "times", evaluate_once(dated_items()["published_at"])
    ).withColumn("tags", F.array_compact("elements.tag_name"))
    metrics = """struct(
        array_size(elements) AS elements,
        array_size(elements) - array_size(tags) AS untagged,
        array_size(tags) - array_size(times) AS undated,
        array_size(tags) - array_size(array_distinct(tags)) AS repeated_tags,
        array_size(filter(times, (time, pos) -> time > get(times, pos - 1))) AS out_of_order)"""
    validated = with_arrays.withColumn("faults", F.expr(metrics)).drop(
        "elements", "times", "tags"
    )
    validated = checkpoint(validated.dropDuplicates(["feed_id"]))
    publish_tables(
        output_dir, quarantined_feeds=rejected_feeds(validated.drop("faults"))
    )
    return validated.select("feed_id", "repo_id", "verdict", "faults.*")


def feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every polled feed, quarantine unreadable ones and count the errors in the rest."""
    output_dir = output_dir or new_scratch_dir(spark, "validation")
    return validate_feeds(read_feeds(spark, data_dir), output_dir)


def diff_consecutive_polls(parsed_feeds: DataFrame) -> DataFrame:
    """Return tags added, redated, edited or withdrawn since a repository's previous valid feed.

    Duplicate tags in a feed keep the last occurrence. A missing tag counts as withdrawn only if an
    older one is still listed; otherwise it has just aged out of the feed.
    """
    valid_feeds = checkpoint(
        parsed_feeds.filter("verdict = 'good'").select(
            "repo_id", *LOG_ORDER, "elements"
        )
    )
    polls = valid_feeds.drop("elements").distinct()
    polls = in_order(
        polls, ["repo_id"], LOG_ORDER, previous_feed_id=lag_value("feed_id")
    )
    items = feed_items(valid_feeds, ["feed_id"]).selectExpr(
        "feed_id",
        "tag",
        "item_pos",
        "struct(published_at, unhex(sha2(changelog, 256))) AS item",
    )
    tags = checkpoint(
        last_per_key(items, ["feed_id", "tag"], ["item_pos"]).drop("item_pos")
    )
    oldest = tags.groupBy("feed_id").agg(F.min("item.published_at").alias("oldest_at"))
    poll_pairs = materialize_lookup(
        polls.dropna(subset="previous_feed_id").join(oldest, "feed_id", "left")
    )
    old_tags = tags.toDF("previous_feed_id", "tag", "old").join(
        poll_pairs, "previous_feed_id"
    )
    new_tags = (
        tags.toDF("feed_id", "tag", "new").join(poll_pairs, "feed_id").drop("oldest_at")
    )
    joined = old_tags.join(
        new_tags, ["feed_id", "tag", "repo_id", "previous_feed_id"], "full"
    )
    change_kind = """
        CASE WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN if(oldest_at < old.published_at, 'withdrawn', NULL)
             WHEN old.published_at IS DISTINCT FROM new.published_at THEN 'redated'
             WHEN old != new THEN 'edited' END AS change_kind"""
    changes = joined.selectExpr(
        "feed_id", "tag", "repo_id", "previous_feed_id", change_kind
    )
    return changes.filter("change_kind IS NOT NULL")


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect releases that were added, redated, edited or withdrawn between two polls."""
    return diff_consecutive_polls(read_feeds(spark, data_dir, changelogs=True))


def find_polling_gaps(parsed_feeds: DataFrame) -> DataFrame:
    """Return feeds that share no tags with the previous feed and list only newer releases."""
    polls = parsed_feeds.withColumn("items", evaluate_once(dated_items())).filter(
        "size(items) > 0"
    )
    polls = polls.selectExpr(
        "repo_id",
        *LOG_ORDER,
        "items.tag AS tags",
        "array_min(items.published_at) AS oldest_at",
        "array_max(items.published_at) AS newest_at",
    )
    polls = checkpoint(polls.dropDuplicates(["feed_id"]))
    previous_poll = lag_value(F.struct("feed_id", "tags", "newest_at"))
    return (
        in_order(polls, ["repo_id"], LOG_ORDER, before=previous_poll)
        .filter(
            "oldest_at > before.newest_at AND NOT arrays_overlap(tags, before.tags)"
        )
        .selectExpr(
            "feed_id",
            "repo_id",
            "before.feed_id AS previous_feed_id",
            "before.newest_at AS blind_from",
            "oldest_at AS blind_to",
        )
        .withColumn("blind_days", days_between("blind_from", "blind_to"))
    )


def feed_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges in which releases may have been missed because polls were too far apart."""
    return find_polling_gaps(read_feeds(spark, data_dir))
