"""Tests for crawl logging with a fake transport and for the tables the crawl jobs persist.

The token is a dummy value used only in tests.
"""

import pyarrow.parquet as pq

from docglean.definitions import sql_definitions
from docglean.jobs import all_jobs
from docglean.plans.crawl.changes import page_change_history
from docglean.plans.crawl.fetching import page_fetch
from docglean.plans.crawl.links import crawl_frontier
from docglean.plans.crawl.live import crawl_sites, live_fetch, poll_feeds
from docglean.plans.releases.current import release_history
from docglean.plans.runtimes.archive import open_archive
from docglean.plans.runtimes.matrix import library_version_matrix
from docglean.sources.archive import PageArchive
from docglean.sources.feeds import FEED_URL_TEMPLATE
from docglean.sources.http import Crawler, HttpResponse
from docglean.sources.tables import read_table
from docglean.streaming.crawl import stream_host_health
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import assert_same_rows, collect_rows, run_sql, stored
from tests.support.tables import create_dataframe, responses, write_tables

TOKEN = "made-up-token"
SITE = "https://docs.example"


def make_crawler(pages):
    def fake_transport(url, headers, timeout):
        page = pages.get(url.split("/", 3)[3], HttpResponse(404))
        return HttpResponse(200, page.encode()) if isinstance(page, str) else page

    return Crawler(pause_seconds=0, transport=fake_transport)


def test_crawl_feeds_downstream_jobs_and_skips_archived_pages(spark, tmp_path):
    crawler = make_crawler(
        {
            "runtimes": "<table><tr></tr><tr><td></td><td><a href=9.1></a><a href=9.2></a>",
            "9.1": HttpResponse(301, redirect_to="moved"),
            "moved": "<h3 id=installed-python-libraries><table><tr><th></tr><tr><td>a</td><td>1",
            "notes": "<div id=list><ul><li><a href=r1>One",
        }
    )
    product = {
        "product_id": 1,
        "runtime_index_url": f"{SITE}/runtimes",
        "notes_scope": "list",
    }
    products_df = create_dataframe(
        spark, "products", [product | {"notes_index_url": f"{SITE}/notes"}]
    )
    products_df.write.parquet(f"{tmp_path}/products.parquet")
    archive = PageArchive(spark, f"{tmp_path}/archive")
    data_dir = str(tmp_path)

    def crawl():
        requested = collect_rows(
            crawl_sites(products_df, archive, crawler, data_dir).select("url")
        )
        return sorted(url.removeprefix(f"{SITE}/") for (url,) in requested)

    def get_health_totals():
        daily_health_df = stream_host_health(spark, data_dir, f"{tmp_path}/health")
        return collect_rows(daily_health_df.selectExpr("sum(requests)", "sum(errors)"))

    assert crawl() == ["9.1", "9.2", "moved", "notes", "r1", "runtimes"]
    assert get_health_totals() == [(6, 2)]
    matrix_df = library_version_matrix(spark, data_dir, data_dir)
    assert collect_rows(matrix_df) == [(1, "a", "9.1", "1", 0, 0)]
    assert crawl() == ["9.2", "notes", "r1", "runtimes"]
    ids_df = read_table(spark, data_dir, "page_responses").select("response_id")
    assert_same_rows(ids_df, zip(range(1, 11)))
    assert (
        get_health_totals() == [(10, 4)] and not (tmp_path / "health/landing").exists()
    )


def test_live_fetch_logs_all_requests_and_redacts_token(spark, tmp_path, monkeypatch):
    def fake_transport(url, headers, timeout):
        if "slow" in url:
            raise TimeoutError(headers["Authorization"])
        if headers.get("Authorization") != f"Bearer {TOKEN}":
            return HttpResponse(401)
        return (
            HttpResponse(301, redirect_to="/new")
            if "old" in url
            else HttpResponse(200, b'[{"tag_name":"1"}]')
        )

    monkeypatch.setenv("FEED_TOKEN", TOKEN)
    data_dir = write_tables(
        tmp_path,
        products=[{"product_id": 1, "functions_url": f"{SITE}/sql"}],
        repos=[
            {"repo_id": n, "repo_owner": "o", "repo_name": name}
            for n, name in enumerate(["old", "slow"])
        ],
        release_feeds=[{"feed_id": 40}],
    )

    log_df = live_fetch(
        spark, data_dir, data_dir, token_variable="FEED_TOKEN", transport=fake_transport
    )

    assert_same_rows(
        log_df["kind", "log_id", "status"],
        [("page", 1, 401), ("feed", 41, 301), ("feed", 41, 200), ("feed", 42, None)],
    )
    assert_same_rows(
        stored(spark, data_dir, "feed_requests")[
            "feed_id", "hop", "redirect_to", "fetch_error"
        ],
        [
            (41, 0, "/new", None),
            (41, 1, None, None),
            (42, 0, None, "TimeoutError: Bearer ***"),
        ],
    )
    assert collect_rows(release_history(spark, data_dir)["repo_id", "tag"]) == [
        (0, "1")
    ]
    written_rows = [
        pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert TOKEN not in repr([written_rows, collect_rows(log_df)])


def test_replayed_crawl_reproduces_job_results(spark, sample_data, tmp_path):
    sample_dir = sample_data / "sf0.001"
    data_dir = str(tmp_path)
    responses_by_url = {}
    for name in ("products", "repos", "archive_files"):
        (tmp_path / f"{name}.parquet").symlink_to(sample_dir / f"{name}.parquet")
    for name, key in {
        "page_responses": "response_id",
        "release_feeds": "feed_id",
    }.items():
        rows = pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        for row in sorted(rows, key=lambda row: (row["fetched_at"], row[key])):
            content = row.get("content") or (row.get("body") or "").encode()
            responses_by_url[row["url"]] = HttpResponse(
                row["status"], content, None, row.get("redirect_to")
            )
    crawler = Crawler(
        pause_seconds=0,
        transport=lambda url, *_: responses_by_url.get(url, HttpResponse(None)),
    )
    archive = open_archive(spark, data_dir, f"{data_dir}/archive")

    crawl_sites(read_table(spark, data_dir, "products"), archive, crawler, data_dir)
    poll_feeds(
        read_table(spark, data_dir, "repos"), FEED_URL_TEMPLATE, crawler, data_dir
    )

    for name in (
        "library_version_matrix",
        "release_notes_digest",
        "function_catalogue",
    ):
        assert_same_rows(
            all_jobs()[name](spark, data_dir),
            getattr(ReferenceJobs(sample_dir), name)(),
        )
    expected_history = run_sql(sql_definitions()["release_history"], str(sample_dir))
    assert_same_rows(release_history(spark, data_dir), collect_rows(expected_history))


def test_persists_failed_fetches_frontier_and_page_versions(spark, tmp_path):
    log = responses(
        (f"{SITE}/a", "old"), (f"{SITE}/a", "<a href=b><a href=c>"), (f"{SITE}/b", None)
    )
    data_dir = write_tables(tmp_path, page_responses=log)

    for job in (page_fetch, crawl_frontier, page_change_history, page_change_history):
        job(spark, data_dir, data_dir)

    failed_df = stored(spark, data_dir, "failed_fetches")["url", "outcome"]
    assert collect_rows(failed_df) == [(f"{SITE}/b", "no_answer")]
    frontier_df = stored(spark, data_dir, "frontier")
    assert collect_rows(frontier_df) == [(f"{SITE}/c", "docs.example", 1, f"{SITE}/a")]
    assert stored(spark, data_dir, "page_versions").count() == 2
