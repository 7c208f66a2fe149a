"""Tests for release job outputs, failure reporting and release table upserts."""

import json
import random

import pytest

from docglean.definitions import sql_definitions
from docglean.plans.releases import table as release_table
from docglean.plans.releases.changelogs import changelog_digest
from docglean.plans.releases.current import release_cadence, release_history
from docglean.plans.releases.polls import feed_changes, feed_validation
from docglean.sources.feeds import open_feed_quarantine
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import (
    assert_same_rows,
    documents,
    collect_rows,
    run_sql,
    stored,
)
from tests.support.tables import at, create_dataframe, write_tables

TEMPLATE = "https://git.example/{name}/{owner}"
RELEASES = [
    ("v0.3.0", "2024-04-10T18:00:00Z", "- new"),
    ("v0.2.1", "2024-04-10T17:00:00Z", None),
    ("draft", None, None),
    ("v0.2.0", "2024-04-09T05:00:00Z", "fixes"),
    ("v0.3.0", "2024-04-02T05:00:00Z", "- first"),
]


def feed(*releases):
    return json.dumps(
        [
            dict(zip(("tag_name", "published_at", "body"), release))
            for release in releases
        ]
    )


def make_feed_tables(directory, *feed_responses):
    """Write repos 0 to 4 and a feed table built from ``(repo_id, status, body)`` responses."""
    return write_tables(
        directory,
        repos=[
            {"repo_id": n, "repo_owner": "o", "repo_name": f"r{n}"} for n in range(5)
        ],
        release_feeds=[
            {
                "feed_id": n,
                "repo_id": repo_id,
                "url": f"https://git.example/r{repo_id}/o",
            }
            | {"fetched_at": at(days=n), "status": status, "body": body}
            for n, (repo_id, status, body) in enumerate(feed_responses)
        ],
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    return make_feed_tables(
        tmp_path,
        (0, 200, feed(*RELEASES)),
        (1, 200, "[]"),
        (2, 404, "{}"),
        (3, 200, "[{"),
    )


@pytest.mark.parametrize(("by_time", "mean"), [(False, -10 / 3), (True, 8 / 3)])
def test_cadence_floors_each_interval_in_either_sort_order(
    spark, data_dir, by_time, mean
):
    release_cadence(spark, data_dir, data_dir, TEMPLATE, by_time)
    assert_same_rows(
        stored(spark, data_dir, "release_cadence"),
        [(0, "ok", 3, mean), (1, "ok", 0, 0.0), (2, "request_failed", None, None)]
        + [(3, "bad_body", None, None), (4, "not_polled", None, None)],
    )


def test_history_is_stored_and_failed_feeds_are_reported(spark, data_dir):
    release_history(spark, data_dir, data_dir, TEMPLATE)
    assert_same_rows(
        stored(spark, data_dir, "release_history")["pos", "tag", "changelog"],
        [
            (0, "v0.3.0", "- first"),
            (1, "v0.2.1", None),
            (2, "draft", None),
            (3, "v0.2.0", "fixes"),
        ],
    )
    failed_df = stored(spark, data_dir, "failed_feeds")["repo_id", "status"]
    assert_same_rows(failed_df, [(2, 404), (3, 200), (4, None)])


def test_invalid_feeds_are_quarantined_with_their_body(spark, data_dir):
    feed_validation(spark, data_dir, data_dir)
    quarantined_df = stored(spark, data_dir, "quarantined_feeds")["verdict", "body"]
    assert_same_rows(quarantined_df, [("http_error", "{}"), ("bad_body", "[{")])


def test_digests_are_partitioned_by_month_and_overwritten(spark, data_dir, tmp_path):
    changelog_digest(spark, data_dir, data_dir)
    assert list(documents(spark, data_dir, "changelog_digests")) == ["2024-04/0.html"]
    make_feed_tables(
        tmp_path, (1, 200, feed(("<v1>", "2024-06-01T00:30:00+01:00", "* a & b")))
    )
    ((html,),) = collect_rows(
        changelog_digest(spark, data_dir, data_dir).select("html")
    )
    assert documents(spark, data_dir, "changelog_digests") == {"2024-05/1.html": html}
    assert "<b>&lt;v1&gt;</b><ul><li><p>a &amp; b</p>" in html


def test_superseded_item_does_not_mark_missing_tag_as_withdrawn(spark, tmp_path):
    timestamps = [f"2024-01-0{day}T00:00:00Z" for day in (1, 2, 3)]
    before = feed(("b", timestamps[2]), ("a", timestamps[1]))
    after = feed(("b", timestamps[0]), ("b", timestamps[2]))
    assert feed_changes(
        spark, make_feed_tables(tmp_path, (0, 200, before), (0, 200, after))
    ).isEmpty()


def test_upsert_handles_overlapping_replayed_late_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    feeds = EdgeCaseGenerator(seed=3).tables()["release_feeds"]
    random.Random(1).shuffle(feeds)
    first_df, second_df, third_df = (
        create_dataframe(spark, "release_feeds", feeds[n : n + 50]) for n in (0, 30, 60)
    )
    table = release_table.ReleaseTable(spark, str(tmp_path))

    def merge_with_failure(batch_df):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(release_table, "feed_items", lambda parsed: 1 / 0)
            table.merge(batch_df)

    merge_with_failure(first_df)
    table.merge(first_df)
    committed_rows = collect_rows(table.read())
    merge_with_failure(second_df)
    assert_same_rows(table.read(), committed_rows)
    for batch_df in (third_df, second_df, first_df):
        table.merge(batch_df)

    data_dir = write_tables(tmp_path, release_feeds=feeds)
    sql = sql_definitions()
    assert_same_rows(
        table.read(), collect_rows(run_sql(sql["release_table_upsert"], data_dir))
    )
    validation_rows = [
        row[:3] for row in collect_rows(run_sql(sql["feed_validation"], data_dir))
    ]
    assert_same_rows(
        open_feed_quarantine(spark, str(tmp_path)).read()[
            "feed_id", "repo_id", "verdict"
        ],
        [row for row in validation_rows if row[2] != "good"],
    )
