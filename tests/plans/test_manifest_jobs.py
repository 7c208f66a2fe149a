"""Tests for incremental merges into the version history and for manifest job parameters."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from docglean.definitions import sql_definitions
from docglean.operators import partitions
from docglean.plans.manifests.history import VersionHistory
from docglean.plans.manifests.variants import selected_variants_matrix
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import at, create_dataframe, write_tables


def make_manifest(manifest_id, day, version):
    sections = [{"section": "gpu", "libraries": [{"library": "a", "version": version}]}]
    return {"manifest_id": manifest_id, "product_id": 1, "runtime": "9.1"} | {
        "captured_at": at(days=day),
        "sections": sections,
    }


def test_late_arriving_manifest_splits_and_merges_validity_periods(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path))

    def merge_and_read(*manifests):
        history.merge(create_dataframe(spark, "runtime_manifests", list(manifests)))
        return sorted(collect_rows(history.read()["valid_from", "version", "valid_to"]))

    single_period = [(at(days=0), "1", None)]
    assert (
        merge_and_read(make_manifest(1, 0, "1"), make_manifest(2, 4, "1"))
        == single_period
    )
    split_periods = [
        (at(days=0), "1", at(days=2)),
        (at(days=2), "2", at(days=4)),
        (at(days=4), "1", None),
    ]
    assert merge_and_read(make_manifest(4, 2, "2")) == split_periods
    assert (
        merge_and_read(make_manifest(3, 2, "loses to the higher id")) == split_periods
    )
    assert merge_and_read(make_manifest(5, 2, "1")) == single_period


def test_history_merge_is_order_independent_and_idempotent(spark, tmp_path):
    manifests = EdgeCaseGenerator(seed=3).tables()["runtime_manifests"]
    history = VersionHistory(spark, str(tmp_path))
    for offset in (0, 1, 2, 1):
        history.merge(
            create_dataframe(spark, "runtime_manifests", manifests[offset::3])
        )
    data_dir = write_tables(tmp_path, runtime_manifests=manifests)
    expected = run_sql(sql_definitions()["manifest_version_history"], data_dir)
    assert_same_rows(history.read(), collect_rows(expected))


def test_large_batch_is_sorted_in_bounded_blocks(scattered, tmp_path, monkeypatch):
    block_sizes = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "_block" in checkpointed_df.columns:
            block_sizes.extend(
                size
                for _, size in collect_rows(checkpointed_df.groupBy("_block").count())
            )
        return checkpointed_df

    def make_cpu_manifest(index):
        libraries = [
            {"library": f"a{n}", "version": str(n % 2 * index)} for n in range(10)
        ]
        sections = [{"section": "cpu", "libraries": libraries}]
        return make_manifest(index, index % 2, "") | {
            "product_id": index // 2,
            "sections": sections,
        }

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(partitions, "ROWS_PER_SORT", 50, raising=False)
    manifests = [
        make_cpu_manifest(n)
        for n in range(10 * (scattered.sparkContext.defaultParallelism + 10))
    ]
    history = VersionHistory(scattered, str(tmp_path))
    for batch in (manifests[1::2], manifests[::2]):
        history.merge(create_dataframe(scattered, "runtime_manifests", batch))

    data_dir = write_tables(tmp_path, runtime_manifests=manifests)
    expected = run_sql(sql_definitions()["manifest_version_history"], data_dir)
    assert_same_rows(history.read(), collect_rows(expected))
    assert max(block_sizes) <= 100


def test_only_oversized_runtimes_are_split_into_blocks(
    scattered, tmp_path, monkeypatch
):
    split_products = set()
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "_block" in checkpointed_df.columns:
            split_products.update(collect_rows(checkpointed_df.select("product_id")))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    monkeypatch.setattr(partitions, "ROWS_PER_SORT", 160)
    manifests = [make_manifest(n, n, str(n // 3 % 2)) for n in range(40)]
    manifests += [
        make_manifest(n, n, str(n // 3)) | {"product_id": n // 4} for n in range(40, 80)
    ]
    history = VersionHistory(scattered, str(tmp_path))
    for batch in (manifests[1::2], manifests[::2]):
        history.merge(create_dataframe(scattered, "runtime_manifests", batch))

    data_dir = write_tables(tmp_path, runtime_manifests=manifests)
    expected = run_sql(sql_definitions()["manifest_version_history"], data_dir)
    assert_same_rows(history.read(), collect_rows(expected))
    assert split_products == {(1,)}


@pytest.mark.parametrize(
    "rows_per_sort", [partitions.ROWS_PER_SORT, 8], ids=["small", "large"]
)
def test_merge_ignores_duplicates_and_null_keys_and_closes_period_on_empty_manifest(
    spark, tmp_path, monkeypatch, rows_per_sort
):
    monkeypatch.setattr(partitions, "ROWS_PER_SORT", rows_per_sort)
    manifests = [
        *[make_manifest(1, 0, "1")] * 2,
        make_manifest(2, 1, "") | {"sections": None},
        make_manifest(3, 2, "1"),
        make_manifest(4, 3, "") | {"sections": []},
        make_manifest(5, 0, "") | {"product_id": 2, "sections": None},
        make_manifest(6, 0, "2") | {"product_id": None},
        make_manifest(7, 0, "2") | {"runtime": None},
        make_manifest(8, 0, "2") | {"captured_at": None},
    ]
    history = VersionHistory(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    for batch in ([], manifests, []):
        history.merge(create_dataframe(spark, "runtime_manifests", batch))
    periods = [
        (1, "9.1", "gpu", "a", at(days=day), "1", at(days=day + 1)) for day in (0, 2)
    ]
    assert sorted(collect_rows(history.read())) == periods
    assert spark.conf.getAll == original_conf


def test_selected_variants_matrix_accepts_arbitrary_variants(spark, tmp_path):
    data_dir = write_tables(tmp_path, runtime_manifests=[make_manifest(1, 0, "1")])
    matrix_df = selected_variants_matrix(spark, data_dir, ["9.1-gpu", "20.0"])
    assert matrix_df.columns == ["product_id", "library", "v9_1_gpu", "v20_0"]
    assert collect_rows(matrix_df) == [(1, "a", "1", None)]
