"""The input tables and their schemas.

``page_responses``, ``runtime_manifests``, ``release_feeds`` and ``usage_reports`` are logs: rows
can arrive late or more than once, and rows with the same ID are duplicates. Each log is ordered by
timestamp, then by ID.
"""

from pyspark.sql import DataFrame, SparkSession

from docglean.session import limit_python_batches
from docglean.sources.paths import HadoopPath
from docglean.sources.store import StoredTable

SCHEMAS = {
    "products": """
        product_id bigint, title string, runtime_index_url string, notes_index_url string,
        notes_scope string, functions_url string""",
    "page_responses": """
        response_id bigint, product_id bigint, url string, fetched_at timestamp, status int,
        redirect_to string, content_type string, content binary, fetch_error string""",
    "archive_files": "product_id bigint, file_name string, modified_at timestamp, content binary",
    "runtime_manifests": """
        manifest_id bigint, product_id bigint, runtime string, captured_at timestamp,
        sections array<struct<
            section: string, libraries: array<struct<library: string, version: string>>>>""",
    "repos": "repo_id bigint, repo_owner string, repo_name string, library string",
    "release_feeds": """
        feed_id bigint, repo_id bigint, url string, fetched_at timestamp, status int,
        body string""",
    "usage_reports": """
        report_id bigint, account_id bigint, product_id bigint, usage_month date,
        received_at timestamp, report_text string""",
    "note_labels": "label_id bigint, note string, category string",
    "pages": "page_id bigint, url string, html string",
}
# Deduplication keys for the tables that can be streamed.
ROW_KEYS = {
    "page_responses": ["response_id"],
    "archive_files": ["product_id", "file_name"],
    "runtime_manifests": ["manifest_id"],
    "release_feeds": ["feed_id"],
    "usage_reports": ["report_id"],
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: bool = True
) -> DataFrame:
    """Read an input table with its declared schema.

    Unions ``<data_dir>/<name>.parquet`` (a file or directory) with any crawled rows stored in
    ``<data_dir>/<name>``. Returns an empty DataFrame if neither exists and ``required`` is false.
    Also caps the Arrow batch size so that HTML extractors receive pages a few MB at a time.
    """
    limit_python_batches(spark)
    path = f"{data_dir}/{name}.parquet"
    crawl_table = StoredTable(spark, f"{data_dir}/{name}", SCHEMAS[name])
    was_crawled = bool(crawl_table.versions.newest())
    if (was_crawled or not required) and not HadoopPath(spark, path).exists():
        return crawl_table.read()
    input_rows = spark.read.schema(SCHEMAS[name]).parquet(path)
    return input_rows.union(crawl_table.read()) if was_crawled else input_rows
