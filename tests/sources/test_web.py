import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docglean.operators import joins
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb, route_failures
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_dataframe, responses

BASE_URL = "https://docs.example"


def create_recorded_web(spark, *page_responses, **options):
    return RecordedWeb(
        create_dataframe(spark, "page_responses", responses(*page_responses)), **options
    )


def requests(spark, *paths):
    return spark.createDataFrame(
        [(f"{BASE_URL}/{path}",) for path in paths], "url string"
    )


@pytest.mark.parametrize("limit", [1, 7, 30])
def test_redirects_are_followed_exactly_up_to_the_limit(spark, limit):
    redirect_chain = [(f"{BASE_URL}/{n}", 302, str(n - 1)) for n in range(1, 33)]
    web = create_recorded_web(
        spark, (f"{BASE_URL}/0", "page"), *redirect_chain, max_redirects=limit
    )
    assert_same_rows(
        web.outcomes.select("url", "final_url", "redirects", "outcome"),
        [(f"{BASE_URL}/{n}", f"{BASE_URL}/0", n, "ok") for n in range(limit + 1)]
        + [
            (f"{BASE_URL}/{n}", f"{BASE_URL}/{n - limit}", limit, "too_many_redirects")
            for n in range(limit + 1, 33)
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [-1, joins.BROADCAST_LIMIT_BYTES])
def test_fetch_uses_latest_response_with_or_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    page_responses = [
        ("a", "old"),
        ("a", "new"),
        ("b", "old"),
        ("b", 503),
        ("c", 301, "a"),
        ("d", 301, "e"),
    ]
    web = create_recorded_web(
        spark,
        *((f"{BASE_URL}/{path}", *response) for path, *response in page_responses),
    )
    fetched_df = web.fetch(requests(spark, "a#top", "a", "b", "c", "d", "e"))
    assert_same_rows(
        web.scrape(fetched_df, text=F.col("content").cast("string")).select(
            "outcome", "status", "text"
        ),
        [("ok", 200, "new")] * 3
        + [("http_error", 503, None)]
        + [("unrecorded", None, None)] * 2,
    )


def test_scrape_matches_all_requests_with_skewed_join_key(spark):
    web = create_recorded_web(
        spark,
        (f"{BASE_URL}/0", "hot"),
        (f"{BASE_URL}/1", 301, "0"),
        (f"{BASE_URL}/2", 404),
    )
    requests_df = spark.range(3 * joins.ROWS_PER_SALT).selectExpr(
        "id", f"'{BASE_URL}/' || id % 3 AS url"
    )
    scraped_df = web.scrape(
        web.fetch(requests_df), text=F.col("content").cast("string")
    )
    assert_same_rows(
        scraped_df.groupBy("text").agg(F.count("*"), F.count_distinct("id")),
        [("hot", *[2 * joins.ROWS_PER_SALT] * 2), (None, *[joins.ROWS_PER_SALT] * 2)],
    )


def measure_batch_bytes(column):
    return F.arrow_udf(lambda batch: pa.repeat(batch.nbytes, len(batch)), "long")(
        column
    )


def test_scrape_limits_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    responses_df = create_dataframe(
        session,
        "page_responses",
        responses(*((f"{BASE_URL}/{n}", "x") for n in range(100))),
    )
    large_content = F.repeat(F.col("content").cast("string"), 100_000).cast("binary")
    web = RecordedWeb(responses_df.coalesce(1).withColumn("content", large_content))
    scraped_df = web.scrape(
        responses_df.select("response_id"), batch=measure_batch_bytes("content")
    )
    batch_sizes = [size for (size,) in collect_rows(scraped_df.select("batch"))]
    assert len(batch_sizes) == 100 and max(batch_sizes) < 5_000_000


@pytest.mark.parametrize(("own_limit", "megabytes"), [(None, 4), ("1m", 1), ("8m", 8)])
def test_read_table_limits_arrow_batch_size(spark, tmp_path, own_limit, megabytes):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    pages_df = session.range(0, 100, numPartitions=1).selectExpr(
        "rpad(id, 100000) AS html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    batch_sizes = collect_rows(
        read_table(session, str(tmp_path), "pages").select(measure_batch_bytes("html"))
    )
    assert len(batch_sizes) == 100 and max(batch_sizes)[0] // 2**20 == megabytes


def test_route_failures_supports_keep_drop_and_fail_modes(spark):
    web = create_recorded_web(
        spark, (f"{BASE_URL}/good", "page"), (f"{BASE_URL}/gone", 404)
    )
    fetched_df = web.fetch(requests(spark, "good", "gone"))
    assert route_failures(fetched_df, "keep").count() == 2
    assert collect_rows(route_failures(fetched_df, "drop").select("url")) == [
        (f"{BASE_URL}/good",)
    ]
    assert route_failures(web.fetch(requests(spark, "good")), "fail").count() == 1
    with pytest.raises(Exception, match="gone http_error 404"):
        route_failures(fetched_df, "fail").count()
    with pytest.raises(ValueError, match="on_error"):
        route_failures(fetched_df, "ignore")
