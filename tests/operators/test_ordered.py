import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docglean.operators import ordered
from docglean.operators.ordered import OrderedGroups
from tests.support.compare import assert_same_rows, collect_rows


def make_skewed_rows(session):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None, "a", "b", "z"]
    rows = [
        (rng.choice(keys), time, rng.choice([None, None, -3, 1, 8]))
        for time in range(600)
    ]
    return session.createDataFrame(
        rng.sample(rows, len(rows)), "key string, time int, value int"
    )


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_measures_match_native_window_functions(request, session):
    df = make_skewed_rows(request.getfixturevalue(session))
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "place": (ordered.row_position(start=5), F.row_number().over(window) + 4),
        "so_far": (
            ordered.running_sum("value"),
            F.zeroifnull(F.sum("value").over(window)),
        ),
        "total": (
            ordered.group_sum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "highest": (
            ordered.preceding_max("value"),
            F.max("value").over(preceding_window),
        ),
        "lowest": (
            ordered.preceding_min("value"),
            F.min("value").over(preceding_window),
        ),
        "before": (ordered.lag_value("value"), F.lag("value").over(window)),
        "after": (ordered.lead_value("value"), F.lead("value").over(window)),
    }
    result_df = ordered.in_order(
        df, ["key"], ["time"], **{n: pair[0] for n, pair in pairs.items()}
    )
    assert_same_rows(
        result_df,
        collect_rows(df.withColumns({n: pair[1] for n, pair in pairs.items()})),
    )


def test_hot_key_is_split_across_blocks(scattered):
    blocked_df = OrderedGroups.of(
        make_skewed_rows(scattered), ["key"], ["time"]
    ).blocked
    sizes = [
        size
        for _, size in collect_rows(
            blocked_df.filter("key = 'hot'").groupBy("_block").count()
        )
    ]
    assert len(sizes) == 3 and max(sizes) < sum(sizes) / 2


def test_measures_can_be_chained(scattered):
    groups = OrderedGroups.of(make_skewed_rows(scattered), ["key"], ["time"])
    lagged = groups.measure(
        before=ordered.lag_value("time"), first=ordered.preceding_min("time")
    )
    summed = lagged.measure(
        elapsed=ordered.running_sum(F.col("time") - F.col("before"))
    )
    assert summed.rows.filter("elapsed != time - coalesce(first, time)").isEmpty()
