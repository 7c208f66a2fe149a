"""Tests for graph algorithms, set similarity and greedy cover against naive implementations."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from docglean.operators.cover import greedy_cover
from docglean.operators.graphs import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from docglean.operators.similarity import SetSimilarityJoin
from tests.support.by_hand import group_rows
from tests.support.compare import assert_same_rows, collect_rows


def make_graph(session, nodes, edges):
    return (
        session.createDataFrame([(node,) for node in nodes], "node long"),
        session.createDataFrame(list(edges), "source long, target long"),
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def partition(labelled_df):
    by_label = group_rows(collect_rows(labelled_df), lambda row: row[1])
    return {frozenset(member for member, _ in rows) for rows in by_label.values()}


def test_bfs_finds_shortest_distance_and_lowest_parent(scattered):
    edges = [
        (1, 5),
        (0, 5),
        (0, 1),
        (5, 5),
        (5, 6),
        (1, 4),
        (4, 6),
        (6, 0),
        (6, 7),
        (9, 7),
        (4, 6),
    ]
    start_nodes, edges = make_graph(scattered, [0, 1, 1, 3], edges)
    assert_same_rows(
        breadth_first_search(edges, start_nodes),
        [
            (0, 0, None),
            (1, 0, None),
            (3, 0, None),
            (4, 1, 1),
            (5, 1, 0),
            (6, 2, 4),
            (7, 3, 6),
        ],
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = range(1100)
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(n, 600) for n in range(600, 1090)]
        + [(1095, 1094)]
    )
    components_df = connected_components(*make_graph(spark, nodes, edges))
    assert partition(components_df) == reference_components(nodes, edges)


def test_page_rank_is_within_tolerance_with_cycles_and_dangling_nodes(spark):
    chain = [(n, n + 1) for n in range(40)]
    hub = [(n, 0) for n in range(50, 280)]
    cycles = [(41, 42), (42, 41), (43, 44), (44, 45), (45, 43), (3, 41), (5, 43)]
    edges, size = chain + hub + cycles, 300
    adjacency = np.zeros((size, size))
    for source, target in edges:
        adjacency[target, source] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(size, 0.15)
    )

    scores = dict(collect_rows(page_rank(*make_graph(spark, range(size), edges))))

    assert scores == pytest.approx(dict(enumerate(exact)), rel=0.01)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similarity_join_finds_all_pairs_and_transitive_groups(spark, threshold):
    rng = random.Random(1)
    base_sets = [
        set(rng.sample(range(60), size)) for size in (1, 2, 4, 5, 9, 10, 20, 20)
    ]
    sets = [
        rng.choice(base_sets) | set(rng.sample(range(60), rng.randrange(5)))
        for _ in range(150)
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    df = spark.createDataFrame(rows, "number int, item int")

    similarity_join = SetSimilarityJoin(
        df, ["number"], ["item"], threshold, tile_size=3
    )

    pairs_df = similarity_join.pairs().select(
        "owner_a.*", "owner_b.*", "shared", "similarity"
    )
    assert_same_rows(pairs_df.toDF("a", "b", "shared", "similarity"), expected)
    expected_groups = reference_components(
        range(len(sets)), [pair[:2] for pair in expected]
    )
    assert (
        partition(similarity_join.groups().select("owner.*", "group"))
        == expected_groups
    )


def max_shuffle_rows(node) -> int:
    """Return the maximum number of rows written by any shuffle in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return max_shuffle_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return max_shuffle_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_counts = [max_shuffle_rows(children.apply(i)) for i in range(children.size())]
    return max([metric.get().value() if metric.isDefined() else 0, *child_counts])


def test_similarity_join_does_not_shuffle_dissimilar_overlapping_pairs(
    scattered, monkeypatch
):
    shuffle_row_counts = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_row_counts.append(
            max_shuffle_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    rng = random.Random(1)
    sets = [rng.sample(range(80), 20) for _ in range(600)]
    sets.append([*sets[0][1:], 80])
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    df = scattered.createDataFrame(rows, "number int, item int")

    groups_df = SetSimilarityJoin(df, ["number"], ["item"], Fraction(4, 5)).groups()

    assert partition(groups_df.select("owner.*", "group")) == reference_components(
        range(601), [(0, 600)]
    )
    assert 0 < max(shuffle_row_counts) <= len(rows)


@pytest.mark.parametrize("rows_per_task", [0, 40, 10_000])
def test_greedy_cover_matches_reference_with_joins_or_single_task(spark, rows_per_task):
    rng = random.Random(1)
    options = [*"abcdefghijklmn", "É", "Ａ", "😀"]
    memberships = {
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(40), rng.choice(options))
        for _ in range(180)
    }
    expected = []
    for problem, uncovered in group_rows(memberships, lambda row: row[0]).items():
        while uncovered:
            by_option = group_rows(uncovered, lambda row: row[2])
            _, best = min((-len(rows), option) for option, rows in by_option.items())
            covered = {member for _, member, _ in by_option[best]}
            expected.append((problem, best, len(covered)))
            uncovered = [row for row in uncovered if row[1] not in covered]
    df = spark.createDataFrame(
        list(memberships), "problem long, member long, option string"
    )
    assert_same_rows(greedy_cover(df, rows_per_task), expected)
