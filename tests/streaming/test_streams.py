"""Streaming tests. A stream restarted after a mid-batch failure must match an uninterrupted run."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docglean.definitions import sql_definitions
from docglean.plans.usage.catalogue import Catalogues
from docglean.sources import store
from docglean.sources.store import VersionedFolder
from docglean.streaming import crawl, matrices, notes, releases, usage
from tests.support.awkward import EdgeCaseGenerator
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import assert_same_rows, collect_rows, run_sql, stored
from tests.support.tables import create_arrow_table, at, responses, write_tables

STREAMS = {
    "stream_page_archive": crawl.PageArchiveStream,
    "stream_host_health": crawl.HostHealthStream,
    "stream_crawl_sessions": crawl.CrawlRunStream,
    "stream_failure_recovery": crawl.FailureRecoveryStream,
    "stream_archive_matrix": matrices.ArchiveMatrixStream,
    "stream_manifest_matrix": matrices.ManifestMatrixStream,
    "stream_release_notes": notes.ReleaseNoteStream,
    "stream_new_releases": releases.NewReleaseStream,
    "stream_release_cadence": releases.ReleaseCadenceStream,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=3).tables()
    )


def expected(job_name, data_dir):
    sql = sql_definitions().get(job_name)
    return (
        collect_rows(run_sql(sql, data_dir))
        if sql
        else getattr(ReferenceJobs(data_dir), job_name)()
    )


def run_with_interruption(make_stream, data_dir, monkeypatch):
    """Fail after the second batch's first write, before Spark commits the batch, then restart."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(folder, write, since=0, load=""):
        version = original_commit(folder, write, since, load)
        if load == "batch-1":
            raise RuntimeError("stopped on purpose")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(VersionedFolder, "commit", commit_and_fail)
        make_stream().catch_up(data_dir)
    return make_stream().catch_up(data_dir)


def ingest_batch(stream, base_dir, *rows):
    """Write rows to a new file in the landing directory and run the stream to completion."""
    landing_dir = base_dir / "incoming"
    landing_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(stream.source, list(rows)), landing_dir / file_name
    )
    query = stream.start(str(landing_dir))
    query.awaitTermination()
    return query


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dir, tmp_path, monkeypatch, name
):
    result_df = run_with_interruption(
        lambda: STREAMS[name](spark, str(tmp_path)), data_dir, monkeypatch
    )
    assert_same_rows(result_df, expected(name, data_dir))
    assert len(list((tmp_path / "progress/commits").glob("[0-9]"))) == 3


def test_totals_and_quarantined_lines_are_correct_after_restart(
    spark, data_dir, tmp_path, monkeypatch
):
    stream = usage.MissingFunctionStream(
        spark, Catalogues.read(spark, data_dir), str(tmp_path)
    )

    totals_df = run_with_interruption(lambda: stream, data_dir, monkeypatch)

    assert_same_rows(totals_df, expected("stream_missing_functions", data_dir))
    assert_same_rows(
        stream.quarantine.read().drop("line"),
        [
            (*row[:2], row[-1])
            for row in expected("usage_report_ingest", data_dir)
            if row[-1]
        ],
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_directory_is_streamed_in_place_and_new_files_are_ingested(
    spark, tmp_path, files
):
    table_dir = tmp_path / "page_responses.parquet"
    table_dir.mkdir()
    response_rows = responses(*[("https://A.example/", "page")] * 6)

    def ingest_and_count_requests(indices, file_times=None, **options):
        for index in indices:
            pq.write_table(
                create_arrow_table("page_responses", [response_rows[index]]),
                table_dir / f"{index}",
            )
            os.utime(table_dir / f"{index}", file_times)
        health_df = crawl.stream_host_health(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        )
        return collect_rows(health_df["host", "requests"])

    assert ingest_and_count_requests(range(files)) == [("a.example", files)]
    options = {"landing_dir": str(table_dir)} if files == 3 else {}
    assert ingest_and_count_requests([5], file_times=(1, 1), **options) == [
        ("a.example", files + 1)
    ]
    assert not (tmp_path / "out/landing").exists()


def test_only_new_rows_are_ingested_when_single_file_is_overwritten(spark, tmp_path):
    response_rows = responses(*[("https://a.example/", "")] * 5)
    stream = crawl.HostHealthStream(spark)
    for row_count in (2, 5):
        data_dir = write_tables(tmp_path, page_responses=response_rows[:row_count])
        assert collect_rows(stream.catch_up(data_dir).select("requests")) == [
            (row_count,)
        ]
    assert collect_rows(stream.catch_up(data_dir).select("requests")) == [(5,)]
    assert stored(spark, stream.folder, "landing").count() == 5


def test_late_response_merges_two_crawl_sessions(spark, tmp_path):
    stream = crawl.CrawlRunStream(spark, str(tmp_path))

    def ingest_and_get_sessions(*minutes):
        rows = (
            {"response_id": n, "product_id": 1, "fetched_at": at(minutes=n)}
            for n in minutes
        )
        ingest_batch(stream, tmp_path, *rows)
        return sorted(collect_rows(stream.read()["started_at", "requests"]))

    assert ingest_and_get_sessions(0, 58, 88) == [
        (at(), 1),
        (at(minutes=58), 1),
        (at(minutes=88), 1),
    ]
    assert ingest_and_get_sessions(29, 58) == [(at(), 3), (at(minutes=88), 1)]


def test_successes_are_pruned_by_day_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_CHANGES", 1)
    stream = crawl.FailureRecoveryStream(spark)
    captured_dfs = []
    original_match = crawl.match_recoveries

    def capture_successes(failures, successes):
        captured_dfs.append(successes)
        return original_match(failures, successes)

    monkeypatch.setattr(crawl, "match_recoveries", capture_successes)
    for hours, status in [(900, 200), (25, 200), (23, 503)]:
        row = {
            "response_id": hours,
            "url": "u",
            "fetched_at": at(hours=hours),
            "status": status,
        }
        ingest_batch(stream, tmp_path, row)

    assert collect_rows(stream.read()["response_id", "recovery_id"]) == [(23, 25)]
    assert len(stream.successes.versions.current()) == 2
    plan = captured_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: .*In\(_part, \[\d+,\d+,\d+\]", plan)


def test_page_archive_preserves_raw_bytes_and_stores_other_responses_separately(
    spark, tmp_path
):
    stream = crawl.PageArchiveStream(spark, str(tmp_path))

    def build_response(minute, status, content):
        row = {
            "response_id": minute,
            "url": "https://a.example/",
            "fetched_at": at(minutes=minute),
        }
        return row | {"status": status, "content": content}

    ingest_batch(
        stream,
        tmp_path,
        build_response(5, 200, b"second"),
        build_response(0, 503, b"busy"),
    )
    ingest_batch(
        stream,
        tmp_path,
        build_response(1, 200, b"\xfffirst"),
        build_response(0, 503, b"busy"),
    )
    ingest_batch(
        stream,
        tmp_path,
        build_response(9, 200, b"third"),
        build_response(8, None, None),
    )

    assert collect_rows(stream.pages.read().select("content")) == [(b"\xfffirst",)]
    assert_same_rows(
        stream.other_responses.read()["status", "content"],
        [(503, b"busy"), (None, None)],
    )


def test_archive_matrix_reads_only_new_pages(spark, tmp_path):
    stream = matrices.ArchiveMatrixStream(spark, str(tmp_path))

    def build_page(file_name, version):
        html = f"<h3 id=installed-python-libraries><table><tr><th></tr><tr><td>a</td><td>{version}"
        return {"product_id": 1, "file_name": file_name, "content": html.encode()}

    ingest_batch(
        stream, tmp_path, build_page("9.1ml.html", "2"), build_page("9.1x.html", "3")
    )
    query = ingest_batch(stream, tmp_path, build_page("9.1.html", "1"))

    assert [progress.numInputRows for progress in query.recentProgress] == [1]
    assert collect_rows(stream.read()) == [(1, "9.1", "a", "1", "9.1.html")]


def test_draft_is_not_emitted_and_invalid_feed_is_quarantined_once(spark, tmp_path):
    stream = releases.NewReleaseStream(spark, str(tmp_path))

    def build_feed_row(feed_id, body):
        row = {"feed_id": feed_id, "repo_id": 1, "fetched_at": at(minutes=feed_id)}
        return row | {"status": 200, "body": json.dumps(body)}

    ingest_batch(
        stream, tmp_path, build_feed_row(1, [{"tag_name": "v1"}]), build_feed_row(2, {})
    )
    assert stream.read().isEmpty()
    published_release = {"tag_name": "v1", "published_at": "2024-03-01T00:01:59.5Z"}
    ingest_batch(
        stream, tmp_path, build_feed_row(3, [published_release]), build_feed_row(2, {})
    )

    assert collect_rows(stream.read()["feed_id", "delay_seconds"]) == [(3, 60)]
    assert collect_rows(stream.quarantine.read()["feed_id", "body"]) == [(2, "{}")]
