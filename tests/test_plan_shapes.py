"""Tests for physical plan properties that keep jobs efficient on large and skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from docglean.jobs import all_jobs
from docglean.operators import by_id, joins
from docglean.operators.partitions import split_into_batches
from docglean.plans.runtimes.inventory import inventory
from docglean.scratch import materialize_to_parquet
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb
from tests.support.compare import assert_same_rows, collect_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    captured = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        captured.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return captured


@pytest.fixture
def nodes(monkeypatch):
    """Capture the physical plan nodes of every checkpoint and Parquet write during the test."""
    captured = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrameWriter.parquet

    def collect_nodes(node):
        node = node.initialPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        captured.append(node)
        for i in range(node.children().size()):
            collect_nodes(node.children().apply(i))

    def record_checkpoint(df):
        collect_nodes(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    def record_write(writer, path):
        collect_nodes(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return captured


def test_inventory_parses_each_page_once_without_shuffle(spark, data_dir):
    plan = get_physical_plan(inventory(read_table(spark, data_dir, "archive_files")))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "modified_at" not in plan


def test_redirects_are_resolved_without_reading_response_bodies(spark, data_dir, plans):
    plans.append(get_physical_plan(RecordedWeb.read(spark, data_dir).outcomes))
    assert not any("content" in plan or "Python" in plan for plan in plans)


@pytest.mark.parametrize(
    ("name", "body", "moves"),
    [
        ("broken_links", "content", 0),
        ("release_notes_digest", "content", 0),
        ("runtime_archive_refresh", "content", 1),
        ("release_history", "body", 0),
    ],
)
def test_response_bodies_are_shuffled_only_for_writes_when_broadcast_is_disabled(
    scattered, data_dir, nodes, name, body, moves
):
    all_jobs()[name](scattered, data_dir).checkpoint()

    def has_body_column(node):
        return body in list(node.schema().fieldNames())

    # An aggregate renames its input columns before the exchange, so inspect its child instead.
    children = [node.child() for node in nodes if node.nodeName() == "Exchange"]
    shuffle_inputs = [
        node.child() if "Aggregate" in node.nodeName() else node for node in children
    ]
    assert sum(map(has_body_column, shuffle_inputs)) == moves
    scans = [
        node.metadata()
        for node in nodes
        if "parquet" in node.nodeName() and has_body_column(node)
    ]
    log_scans = [scan for scan in scans if "file_name" not in scan.apply("ReadSchema")]
    assert log_scans and all(
        "EqualTo(status,200)" in scan.apply("PushedFilters") for scan in log_scans
    )


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_version_history_does_not_shuffle_exploded_manifests(
    request, session, data_dir, nodes
):
    all_jobs()["manifest_version_history"](request.getfixturevalue(session), data_dir)
    exchange_plans = [
        node.toString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert exchange_plans and not any("posexplode" in plan for plan in exchange_plans)


@pytest.mark.parametrize(
    ("words", "most_passed"), [(by_id.MAX_FILTER_WORDS, 3_000), (4, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    scattered, monkeypatch, words, most_passed
):
    monkeypatch.setattr(by_id, "MAX_FILTER_WORDS", words)
    log_df = scattered.range(100_000)
    ids_df = scattered.range(0, 100_000, 100)
    assert by_id.prefilter_by_ids(log_df, ids_df, 0).count() <= most_passed
    assert_same_rows(
        by_id.filter_by_ids(log_df.union(log_df), ids_df), zip(range(0, 100_000, 100))
    )


@pytest.mark.parametrize(
    ("words", "partners"), [(by_id.MAX_FILTER_WORDS, 50), (1, 500), (1, 0)]
)
def test_sparse_left_join_matches_regular_left_join(
    scattered, monkeypatch, words, partners
):
    monkeypatch.setattr(by_id, "MAX_FILTER_WORDS", words)
    df = scattered.range(3_000).selectExpr("nullif(id % 1000, 7) AS key", "id")
    lookup_df = scattered.range(partners).selectExpr(
        "nullif(id div 2, 3) AS key", "id AS value"
    )
    joined_df = by_id.sparse_left_join(df, lookup_df, "key")
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", "left")))


def test_batch_time_range_filters_are_pushed_down(spark, data_dir):
    log_df = read_table(spark, data_dir, "release_feeds")
    batches = split_into_batches(log_df, "fetched_at", 3)
    assert len(batches) == 3 and sum(df.count() for df in batches) == log_df.count()
    assert all(
        re.search(r"PushedFilters: .*Than\w*\(fetched_at", get_physical_plan(df))
        for df in batches
    )


@pytest.mark.parametrize(
    ("name", "python_stages"),
    [
        ("archive_drift", 3),
        ("broken_links", 1),
        ("catalogue_changes", 1),
        ("changelog_items", 0),
        ("feed_blind_spots", 0),
        ("function_name_suggestions", 1),
        ("library_upstream_lag", 0),
        ("menu_links", 1),
        ("repeated_release_notes", 2),
        ("safe_upgrade_target", 0),
        ("similar_runtimes", 0),
        ("upgrade_changelogs", 0),
    ],
)
def test_plans_avoid_redundant_parsing_and_cross_joins(
    spark, data_dir, plans, name, python_stages
):
    all_plans = get_physical_plan(all_jobs()[name](spark, data_dir)) + "".join(plans)
    assert (
        all_plans.count("EvalPython")
        == all_plans.count("ArrowEvalPython")
        == python_stages
    )
    assert all_plans.count("from_json(") <= 1
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", all_plans)


def test_preview_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(all_jobs()["inventory_preview"](spark, data_dir))
    assert re.search(
        r"Exchange hashpartitioning\(product_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: df.join(joins.materialize_lookup(lookup_df), "key"),
        lambda df, lookup_df: by_id.sparse_left_join(
            df, materialize_to_parquet(lookup_df), "key"
        ),
    ],
    ids=["plain", "sparse"],
)
def test_aqe_splits_skewed_partition_when_broadcast_is_disabled(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) key"
    )

    joined_df = join(df, df.groupBy("key").count())

    assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)
