"""Greedy set cover for many independent problems with highly skewed sizes."""

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docglean.operators.sets import union_all
from docglean.scratch import checkpoint, checkpoint_with_metric

ROWS_PER_TASK = 200_000


def greedy_cover(needs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return the options selected by greedy set cover as ``problem``, ``option`` and ``reached``.

    ``needs`` has distinct rows of ``problem``, ``member`` and ``option``. Each step selects the
    option that covers the most uncovered members, breaking ties by lowest option. The selection
    order is therefore ``reached`` descending, then ``option``.

    A problem with at most ``rows_per_task`` rows is solved in a single task. Larger problems are
    first reduced to that size with joins, which select the same options.
    """
    selections = []
    while True:
        needs = checkpoint(needs)
        large_problems = (
            needs.groupBy("problem")
            .count()
            .where(f"count > {rows_per_task}")
            .select("problem")
        )
        large_problems, large_problem_count = checkpoint_with_metric(
            large_problems, F.count("*")
        )
        schema = needs.selectExpr("problem", "option", "0L AS reached").schema
        small_problem_rows = needs.join(large_problems, "problem", "left_anti")
        selections.append(
            small_problem_rows.groupBy("problem").applyInPandas(_solve, schema)
        )
        if not large_problem_count:
            return union_all(selections)
        needs = needs.join(large_problems, "problem", "left_semi")
        covered = checkpoint(_covered_by_guaranteed_picks(needs))
        selections.append(covered.select("problem", "option", "reached").distinct())
        needs = needs.join(covered, ["problem", "member"], "left_anti")


def _covered_by_guaranteed_picks(needs: DataFrame) -> DataFrame:
    """Return the members of every option that is the best option for all of its members.

    Coverage counts never increase, so no overlapping option can be selected before such an option.
    All of them can therefore be selected at once, with their current counts.
    """
    coverage_counts = needs.groupBy("problem", "option").agg(
        F.count("*").alias("reached")
    )
    best_per_member = (
        needs.join(coverage_counts, ["problem", "option"])
        .groupBy("problem", "member")
        .agg(
            F.expr("min_by(struct(option, reached), struct(-reached, option)) AS best")
        )
        .select("problem", "member", "best.*")
    )
    guaranteed = (
        best_per_member.groupBy("problem", "option", "reached")
        .count()
        .where("count = reached")
    )
    return best_per_member.join(guaranteed, ["problem", "option"], "left_semi")


def _solve(needs: pd.DataFrame) -> pd.DataFrame:
    members_by_option = {}
    for option, member in zip(needs["option"], needs["member"]):
        members_by_option.setdefault(option, set()).add(member)
    # Lazy greedy: heap counts may be stale, so select an option only if its count is still current.
    heap = sorted(
        (-len(members), option) for option, members in members_by_option.items()
    )
    covered, selections = set(), []
    while heap:
        negated_count, option = heapq.heappop(heap)
        uncovered = members_by_option[option] = members_by_option[option] - covered
        if len(uncovered) == -negated_count:
            selections.append((needs["problem"].iloc[0], option, len(uncovered)))
            covered |= uncovered
        elif uncovered:
            heapq.heappush(heap, (-len(uncovered), option))
    return pd.DataFrame(selections, columns=["problem", "option", "reached"])
