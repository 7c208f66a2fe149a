"""Tests for per-key row selection, set operations and reshaping."""

from pyspark.sql import functions as F

from docglean.operators import keyed, reshape, sets
from docglean.operators.partitions import split_into_batches, repartition_small_scan
from tests.support.compare import assert_same_rows, evaluate_column, collect_rows
from tests.support.tables import at


def test_per_key_selection_preserves_nulls(scattered):
    df = scattered.createDataFrame(
        [("a", 2, None), ("a", 0, "first"), ("a", 1, "middle"), (None, 5, "only")],
        "key string, pos int, value string",
    )
    null_key_row = (None, 5, "only")
    assert_same_rows(
        keyed.first_per_key(df, ["key"], ["pos"]), [("a", 0, "first"), null_key_row]
    )
    assert_same_rows(
        keyed.last_per_key(df, ["key"], ["pos"]), [("a", 2, None), null_key_row]
    )
    assert_same_rows(
        keyed.deduplicate_keep_last(df, ["key"], "pos"), [("a", 0, None), null_key_row]
    )
    collected_df = df.groupBy("key").agg(keyed.collect_ordered("value", -F.col("pos")))
    assert_same_rows(collected_df, [("a", ["middle", "first"]), (None, ["only"])])
    aligned_df = keyed.align_by_key(
        ["key"], ["pos"], "value", low=df.filter("pos < 2"), high=df.filter("pos > 0")
    )
    assert_same_rows(aligned_df, [("a", "first", "middle"), (None, None, "only")])


def test_set_operations_are_consistent_and_case_sensitive(spark):
    used = ["abs", "to_widget", "Concat", "abs"]
    documented = ["abs", "concat", "+", "+"]
    left_df, right_df = (
        spark.createDataFrame(zip(names), "name string") for names in (used, documented)
    )
    expected = [
        ("abs", sets.IN_BOTH),
        ("to_widget", sets.LEFT_ONLY_LABEL),
        ("Concat", sets.LEFT_ONLY_LABEL),
    ]
    expected += [("concat", sets.RIGHT_ONLY_LABEL), ("+", sets.RIGHT_ONLY_LABEL)]

    assert_same_rows(sets.compare_keys(left_df, right_df, ["name"]), expected)
    assert_same_rows(sets.common_keys(left_df, right_df, ["name"]), [("abs",)])
    assert_same_rows(
        sets.subtract_keys(right_df, left_df, ["name"]), [("concat",), ("+",)]
    )
    groups_df = spark.range(1).select(
        F.explode(sets.compare_arrays(F.lit(used), F.lit(documented)))
    )
    assert_same_rows(groups_df.select(F.explode("value"), "key"), expected)


def test_unpivot_pairs_handles_ragged_rows(spark):
    table = [
        ["header"],
        ["a", "1", "", "x", "b", "2", "late", "3"],
        ["c"],
        ["", "", "d"],
    ]
    pairs = reshape.unpivot_pairs(reshape.skip_header("rows"))
    result, empty_result = evaluate_column(
        spark, pairs, "rows array<array<string>>", table, []
    )
    expected = [("a", "1"), ("b", "2"), ("c", None), ("", ""), ("d", None)]
    assert [tuple(pair.values()) for pair in result] == expected and empty_result == []


def test_flatten_sections_accepts_map_column(spark):
    nested_df = spark.createDataFrame(
        [
            ("9.1-ml", {"on-gpu": [None, ("a", "1")]}),
            ("9.2", {"empty": []}),
            ("9.3", None),
        ],
        "runtime string, sections map<string, array<struct<library: string, version: string>>>",
    )
    flat_df = reshape.flatten_sections(nested_df).select(
        "variant", "entry_pos", "library", "version"
    )
    assert collect_rows(flat_df) == [("9.1-ml-gpu", 1, "a", "1")]


def test_pivot_versions_uses_first_non_null_version(scattered):
    entries_df = scattered.createDataFrame(
        [
            ("a", "9.1", 2, "late"),
            ("a", "9.1", 0, None),
            ("a", "9.1", 1, ""),
            ("b", "10.0", 0, "1"),
        ],
        "library string, variant string, pos int, version string",
    )
    pivoted_df = reshape.pivot_versions(entries_df, ["library"], ["pos"])
    assert pivoted_df.columns == ["library", "10.0", "9.1"]
    assert_same_rows(pivoted_df, [("a", None, ""), ("b", "1", None)])
    selected_df = reshape.pivot_versions(
        entries_df, ["library"], ["pos"], ["9.1", "8.0"]
    )
    assert_same_rows(selected_df, [("a", "", None)])


def test_batches_contain_each_row_exactly_once(spark):
    times = [(at(days=day),) for day in (0, 0, 0, 1, 2, 3, 4, 5, 6)]
    batches = split_into_batches(
        spark.createDataFrame(times, "time timestamp"), "time", 3
    )
    assert [sorted(collect_rows(batch)) for batch in batches] == [
        times[:3],
        times[3:6],
        times[6:],
    ]


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_small_scan(df, "id") is df
    assert (
        repartition_small_scan(
            spark.range(0, 100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
