import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docglean.operators import dominance, joins
from docglean.operators.as_of import as_of_join
from docglean.operators.dominance import dominance_aggregate
from docglean.operators.spelling import edit_distance_join
from tests.support.by_hand import edit_distance
from tests.support.compare import assert_same_rows, collect_rows


def make_skewed_join_inputs(session):
    df = session.range(4000).selectExpr(
        "id", "if(id % 10 < 7, 1, nullif(id % 50, 7)) AS key"
    )
    return df, session.range(30).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(scattered, how):
    df, lookup_df = make_skewed_join_inputs(scattered)
    salted_df = joins.salted_join(df, lookup_df, ["key"], ["id"], how, rows_per_salt=50)
    assert_same_rows(salted_df, collect_rows(df.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    salted_df = joins.salted_join(
        *make_skewed_join_inputs(session), ["key"], ["id"], rows_per_salt=50
    )
    key_partitions = collect_rows(salted_df.select("key", F.spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 1
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(*make_skewed_join_inputs(session), ["key"], ["id"], "full")


def test_lookup_is_broadcast_only_when_small_and_enabled(
    spark, scattered, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)

    def is_broadcast(session, width):
        lookup_df = session.range(3).withColumn("text", F.repeat(F.lit("x"), width))
        session.range(9).join(joins.materialize_lookup(lookup_df), "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    assert is_broadcast(spark, 10)
    assert not is_broadcast(spark, 5_000) and not is_broadcast(scattered, 10)


def test_total_bytes_includes_nested_values(spark):
    text = "repeat('é', 5000)"
    df = spark.range(2).selectExpr(
        f"map({text}, array(array(struct({text}, id), NULL))) AS deep"
    )
    assert 40_000 < df.agg(joins.total_bytes(df)).first()[0] < 41_000


def test_as_of_join_returns_latest_state_at_or_before_row_time(scattered):
    rng = random.Random(1)
    states = [
        (rng.choice("aab"), rng.randrange(5, 30), rng.randrange(100)) for _ in range(60)
    ]
    rows = [(rng.choice("aabc"), rng.randrange(35)) for _ in range(150)]
    joined_df = as_of_join(
        scattered.createDataFrame(rows, "key string, time int"),
        scattered.createDataFrame(states, "key string, time int, state int"),
        ["key"],
        "time",
        "state",
    )
    assert_same_rows(
        joined_df,
        [
            (
                key,
                time,
                max(
                    (s for s in states if s[0] == key and s[1] <= time), default=[None]
                )[-1],
            )
            for key, time in rows
        ],
    )


def test_dominance_aggregate_matches_brute_force(scattered):
    rng = random.Random(1)
    points = [
        (rng.choice("aaab"), rng.randrange(70), rng.randrange(9), n) for n in range(200)
    ]
    queries = {
        (rng.choice("aabc"), rng.randrange(140), rng.randrange(9)) for _ in range(400)
    }
    result_df = dominance_aggregate(
        scattered.createDataFrame(list(queries), "key string, rank long, time int"),
        scattered.createDataFrame(points, "key string, rank long, time int, value int"),
        ["key"],
    )
    expected = []
    for key, rank, time in queries:
        dominating = [p for p in points if p[0] == key and p[1] > rank and p[2] <= time]
        min_time = min((point[2] for point in dominating), default=None)
        max_value = max((point[3] for point in dominating), default=None)
        expected.append((key, rank, time, len(dominating), min_time, max_value))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("listed", "in_cells"), [(100, set()), (6, {("a", 0), ("a", 1)})]
)
def test_only_queries_below_top_points_fall_back_to_cells(
    scattered, monkeypatch, listed, in_cells
):
    fallback_queries = set()
    original_in_order = dominance.in_order

    def spy_in_order(df, *args, **measures):
        fallback_queries.update(
            map(tuple, df.filter("_is_query").select("key", "rank").collect())
        )
        return original_in_order(df, *args, **measures)

    monkeypatch.setattr(dominance, "in_order", spy_in_order)
    monkeypatch.setattr(dominance, "LISTED_POINTS", listed, raising=False)
    # With a limit of six, the cutoff falls among the four points tied at rank 2.
    points = [
        ("a", rank, time, 10 * rank + time) for rank in (1, 2, 3) for time in range(4)
    ]
    points += [
        *[("b", 2, 1, None)] * 2,
        ("b", 3, None, 7),
        ("b", None, 0, 9),
        (None, 3, 0, 9),
    ]
    keys = ("a", "b", "c", None)
    ranks = (0, 1, 2, 3, None)
    times = (0, 3, None)
    queries = [(key, rank, time) for key in keys for rank in ranks for time in times]
    result_df = dominance_aggregate(
        scattered.createDataFrame(queries, "key string, rank long, time int"),
        scattered.createDataFrame(points, "key string, rank long, time int, value int"),
        ["key"],
    )
    expected = []
    for key, rank, time in queries:
        higher_ranked = [
            p
            for p in points
            if None not in (key, rank, p[1]) and p[0] == key and p[1] > rank
        ]
        dominating = [
            p
            for p in higher_ranked
            if p[2] is None or (time is not None and p[2] <= time)
        ]
        min_time = min((p[2] for p in dominating if p[2] is not None), default=None)
        max_value = max((p[3] for p in dominating if p[3] is not None), default=None)
        expected.append((key, rank, time, len(dominating), min_time, max_value))
    assert_same_rows(result_df, expected)
    assert fallback_queries == in_cells


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)

    def make_names():
        return [
            (n % 2, "".join(rng.choices("ab😀", k=rng.randrange(9))))
            for n in range(200)
        ]

    left, right = make_names(), make_names()
    result_df = edit_distance_join(
        spark.createDataFrame(left, "key int, typed string"),
        spark.createDataFrame(right, "key int, meant string"),
        ["key"],
        ("typed", "meant"),
        limit,
    )
    all_pairs = {
        (k, a, b, edit_distance(a, b))
        for k, a in left
        for right_key, b in right
        if k == right_key
    }
    assert set(collect_rows(result_df)) == {
        pair for pair in all_pairs if pair[-1] <= limit
    }
