"""Tests for approximate and ML jobs: error bounds, holdout accuracy, leakage and determinism."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from docglean.definitions import sql_definitions
from docglean.plans.crawl.changes import forecast_changes, page_change_forecast
from docglean.plans.crawl.links import page_importance
from docglean.plans.notes.categories import (
    NoteClassifier,
    categorize_notes,
    note_category_model,
)
from docglean.plans.notes.topics import discover_topics, release_note_topics
from docglean.plans.releases.forecast import (
    forecast_releases,
    build_gap_features,
    next_release_forecast,
)
from docglean.plans.releases.rhythm import approx_gap_quantiles
from docglean.plans.usage.segments import account_usage_segments, segment_accounts
from docglean.plans.usage.trends import approx_function_reach, reach
from tests.support.by_hand import ReferenceJobs, group_rows
from tests.support.compare import assert_same_rows, collect_rows, run_sql, stored
from tests.support.tables import at, create_dataframe, responses


@pytest.fixture(scope="module")
def medium(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


def load_release_times(data_dir):
    """Return each repository's non-null release timestamps in ascending order."""
    releases = collect_rows(
        run_sql(sql_definitions()["release_table_upsert"], data_dir)
    )
    releases_by_repo = group_rows(
        (row for row in releases if row[2]), lambda row: row[0]
    )
    return {
        repo_id: sorted(row[2] for row in rows)
        for repo_id, rows in releases_by_repo.items()
    }


def test_page_importance_matches_exact_pagerank(spark, medium):
    links = ReferenceJobs(medium).links
    index = {url: i for i, url in enumerate(links)}
    transition = np.zeros((len(index), len(index)))
    for url, targets in links.items():
        target_indices = [index[target] for target in targets or links]
        transition[target_indices, index[url]] = 1 / len(target_indices)
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition, np.full(len(index), 0.15)
    )
    in_degree = Counter(target for targets in links.values() for target in targets)

    rows = collect_rows(page_importance(spark, medium))

    assert sorted(row[:3] for row in rows) == sorted(
        (u, in_degree[u], len(links[u])) for u in links
    )
    assert all(
        score == pytest.approx(expected[index[url]], rel=0.01)
        for url, _, _, score in rows
    )


def test_gap_quantiles_are_within_rank_error_bound(spark, medium):
    gaps_by_year = defaultdict(list)
    for times in load_release_times(medium).values():
        for prev, curr in zip(times, times[1:]):
            gaps_by_year[curr.year].append((curr - prev).total_seconds() / 3600)

    rows = collect_rows(approx_gap_quantiles(spark, medium))

    assert {year: count for year, count, *_ in rows} == {
        y: len(gaps) for y, gaps in gaps_by_year.items()
    }
    for year, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                np.flatnonzero(
                    np.isclose(sorted(gaps_by_year[year]), estimate, rtol=1e-12)
                )
                + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_function_reach_and_date_range_sketches_are_within_tolerance(
    spark, medium, tmp_path
):
    date_range = date(2024, 3, 1), date(2024, 8, 1)
    accounts_by_period = defaultdict(set)
    accounts_in_range = defaultdict(set)
    for line in ReferenceJobs(medium).lines:
        accounts_by_period[line.name, "all"].add(line.account_id)
        if line.usage_month:
            accounts_by_period[line.name, f"{line.usage_month:%Y-%m}"].add(
                line.account_id
            )
            if date_range[0] <= line.usage_month <= date_range[1]:
                accounts_in_range[line.name].add(line.account_id)

    rows = collect_rows(approx_function_reach(spark, medium, str(tmp_path)))
    sketches_df = stored(spark, tmp_path, "account_sketches")

    def approx_counts(groups):
        return pytest.approx(
            {key: len(group) for key, group in groups.items()}, rel=0.05, abs=2
        )

    assert {(name, period): count for name, period, count in rows} == approx_counts(
        accounts_by_period
    )
    assert dict(collect_rows(reach(sketches_df, date_range))) == approx_counts(
        accounts_in_range
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_and_beat_single_cluster_baseline(
    spark, sample_data, tmp_path, scale
):
    data_dir = str(sample_data / scale)
    usage = {(line.account_id, line.name) for line in ReferenceJobs(data_dir).lines}
    accounts, row_idx = np.unique(
        [account for account, _ in usage], return_inverse=True
    )
    names, col_idx = np.unique(
        np.array([name for _, name in usage], object), return_inverse=True
    )
    vectors = np.zeros((len(accounts), len(names)))
    vectors[row_idx, col_idx] = 1
    expected_counts = vectors.sum(axis=1)
    vectors /= np.sqrt(expected_counts)[:, None]

    rows = sorted(collect_rows(account_usage_segments(spark, data_dir, str(tmp_path))))

    ids, function_counts, segments, distances = map(np.array, zip(*rows))
    centroids = [vectors[segments == i].mean(axis=0) for i in range(segments.max() + 1)]
    sq_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert (ids == accounts).all() and (function_counts == expected_counts).all()
    assert (
        list(dict.fromkeys(segments)) == list(range(len(centroids)))
        and len(centroids) <= 6
    )
    assert distances == pytest.approx(sq_distances[segments, range(len(ids))], abs=1e-9)
    assert (distances <= sq_distances.min(axis=0) + 1e-6).mean() >= 0.98
    assert distances.sum() / ((vectors - vectors.mean(axis=0)) ** 2).sum() <= 0.92
    profiles = collect_rows(stored(spark, tmp_path, "segment_profiles"))
    assert {segment: size for segment, size, _ in profiles} == Counter(
        segments.tolist()
    )


def test_segments_are_independent_of_partitioning(spark, scattered, medium):
    assert_same_rows(
        account_usage_segments(scattered, medium),
        collect_rows(account_usage_segments(spark, medium)),
    )


@pytest.mark.parametrize("names", [["a"], ["a", "a", "a"], ["a", "b", "a"]])
def test_few_or_identical_accounts_have_zero_centroid_distance(spark, tmp_path, names):
    reports = [
        {"report_id": i, "account_id": i, "report_text": f"header\n{name}\t1\t1\nbad"}
        for i, name in enumerate(names)
    ]
    result_df = segment_accounts(
        create_dataframe(spark, "usage_reports", reports), 6, str(tmp_path)
    )
    assert_same_rows(
        result_df, [(n, 1, "ab".index(name), 0.0) for n, name in enumerate(names)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_note_classifier_meets_accuracy_bounds_and_can_be_reloaded(
    spark, sample_data, tmp_path, scale
):
    rows = collect_rows(
        note_category_model(spark, str(sample_data / scale), str(tmp_path))
    )

    is_correct = [
        category == predicted for _, category, predicted, _ in rows if category
    ]
    assert 0.78 <= np.mean(is_correct) <= 0.97
    assert all(
        predicted and 0 <= confidence <= 1 for _, _, predicted, confidence in rows
    )
    metrics = stored(spark, tmp_path, "category_quality").collect()
    assert sum(row.labelled * row.recall for row in metrics) == pytest.approx(
        sum(is_correct)
    )
    lines_df = spark.createDataFrame(
        [("Fixed a crash",), ("Removed the legacy API",)], "line string"
    )
    classified_df = NoteClassifier.load(spark, f"{tmp_path}/category_model").classify(
        lines_df, "line"
    )
    assert [row.predicted for row in classified_df.collect()] == ["fix", "deprecation"]


def test_duplicate_notes_do_not_leak_labels(spark, tmp_path):
    rng = random.Random(1)
    categories = [rng.choice("abcd") for _ in range(200)]
    labels = [
        {"label_id": 3 * i + variant, "note": note, "category": category}
        for i, category in enumerate(categories)
        for variant, note in enumerate([f"word{i}", f"WORD{i}", f"\xa0word{i}\n"])
    ]
    rows = collect_rows(
        categorize_notes(create_dataframe(spark, "note_labels", labels), str(tmp_path))
    )
    assert np.mean([category == predicted for _, category, predicted, _ in rows]) < 0.4


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([("a", None), (" ", "fix"), (None, "fix")], [(0, None, None, None)]),
        ([("a", "fix"), ("b", None)], [(0, "fix", "fix", 1.0), (1, None, "fix", 1.0)]),
    ],
)
def test_categorize_notes_handles_zero_or_one_usable_label(
    spark, tmp_path, labels, expected
):
    rows = [
        {"label_id": n, "note": note, "category": c}
        for n, (note, c) in enumerate(labels)
    ]
    assert_same_rows(
        categorize_notes(create_dataframe(spark, "note_labels", rows), str(tmp_path)),
        expected,
    )


def test_release_forecast_beats_global_median_baseline(spark, large, tmp_path):
    gaps = {
        repo_id: [
            (curr - prev).total_seconds() / 86400
            for prev, curr in zip(times, times[1:])
        ]
        for repo_id, times in load_release_times(large).items()
        if len(times) >= 5
    }
    median = np.median([gap for days in gaps.values() for gap in days[:-1]])

    rows = collect_rows(next_release_forecast(spark, large, str(tmp_path)))

    repos, _, actual, predicted, next_days = map(np.array, zip(*rows))
    error = np.abs(np.log1p(predicted) - np.log1p(actual)).mean()
    baseline_error = np.abs(np.log1p(median) - np.log1p(actual)).mean()
    assert dict(zip(repos, actual)) == pytest.approx(
        {key: days[-1] for key, days in gaps.items()}
    )
    assert all(0 <= days < math.inf for days in (*predicted, *next_days))
    assert error / baseline_error <= 0.85
    (metrics,) = collect_rows(stored(spark, tmp_path, "forecast_error"))
    assert metrics == pytest.approx((len(gaps), error, baseline_error), abs=0.005)


def test_release_forecast_does_not_leak_held_out_release(spark, tmp_path):
    def predict_gaps(last_day):
        rng = random.Random(1)
        releases = [
            (repo_id, f"v{i}", at(days=day))
            for repo_id in range(30)
            for i, day in enumerate(
                [*rng.choices(range(9 * repo_id + 1), k=repo_id % 12), last_day]
            )
        ]
        df = spark.createDataFrame(
            releases, "repo_id long, tag string, published_at timestamp"
        )
        return dict(
            collect_rows(
                forecast_releases(df, str(tmp_path))["repo_id", "predicted_days"]
            )
        )

    predictions = predict_gaps(last_day=300)
    assert predictions.keys() == {repo_id for repo_id in range(30) if repo_id % 12 >= 4}
    assert predictions == predict_gaps(last_day=900)


def test_gap_features_cover_every_gap_and_use_full_history(scattered):
    days = np.random.default_rng(1).integers(50, size=60)
    releases = [
        (1, f"v{n:02}", at(days=int(days[:n].sum()))) for n in range(len(days) + 1)
    ]
    df = scattered.createDataFrame(
        releases, "repo_id long, tag string, published_at timestamp"
    )

    examples = sorted(
        collect_rows(
            build_gap_features(df)["earlier_gaps", "age", "days", "typical_gap"]
        )
    )

    assert [row[:3] for row in examples] == [
        (n, 60 - n, d) for n, d in enumerate([*days, None])
    ]
    expected_rms = [np.sqrt(np.mean(np.log1p(days[:n]) ** 2)) for n in range(1, 61)]
    assert [row[3] for row in examples[1:]] == pytest.approx(expected_rms, abs=0.005)


@pytest.mark.parametrize("later_gaps", [2, 40])
def test_training_includes_oldest_gaps_regardless_of_history_length(
    spark, tmp_path, later_gaps
):
    def predict_next_gap(*oldest_gaps):
        days = np.cumsum([0, *oldest_gaps, *([3, 9] * (later_gaps // 2))])
        releases = [(1, f"v{day}", at(days=int(day))) for day in days]
        df = spark.createDataFrame(
            releases, "repo_id long, tag string, published_at timestamp"
        )
        return forecast_releases(df, str(tmp_path)).first().next_days

    # No later feature encodes the order of the oldest gaps, so it only matters through training.
    assert predict_next_gap(1, 90) != predict_next_gap(90, 1)


@pytest.mark.parametrize("periods", [[0], [7], [1, 30]])
def test_release_forecast_predicts_fixed_intervals(spark, tmp_path, periods):
    releases = [
        (repo_id, f"v{i}", at(days=i * period))
        for repo_id, period in enumerate(periods * 10)
        for i in range(12)
    ]
    df = spark.createDataFrame(
        releases, "repo_id long, tag string, published_at timestamp"
    )
    for _, _, actual, predicted, next_days in collect_rows(
        forecast_releases(df, str(tmp_path))
    ):
        assert (predicted, next_days) == pytest.approx(
            (actual, actual), rel=0.05, abs=0.01
        )


@pytest.mark.parametrize(
    "job", [note_category_model, next_release_forecast, page_change_forecast]
)
def test_predictions_are_independent_of_partitioning(spark, scattered, medium, job):
    assert sorted(collect_rows(job(scattered, medium))) == sorted(
        collect_rows(job(spark, medium))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_change_forecast_beats_best_constant_baseline(
    spark, sample_data, tmp_path, scale
):
    data_dir = str(sample_data / scale)
    versions = run_sql(sql_definitions()["page_change_history"], data_dir).to_pylist()
    latest = [version for version in versions if version["replaced_at"] is None]
    labels = {
        v["url"]: v["responses"] == 1
        for v in latest
        if v["version_pos"] or v["responses"] > 1
    }

    rows = collect_rows(page_change_forecast(spark, data_dir, str(tmp_path)))

    urls, _, changed, probability = map(np.array, zip(*rows))
    brier_score = ((probability - changed) ** 2).mean()
    assert dict(zip(urls, changed)) == labels
    assert brier_score / changed.var() <= 0.8
    (metrics,) = collect_rows(stored(spark, tmp_path, "change_forecast_error"))
    assert metrics == pytest.approx((len(labels), brier_score, changed.var()))


def test_change_forecast_does_not_leak_held_out_response_body(spark, tmp_path):
    def predict_probabilities(last_body):
        rng = random.Random(1)
        log = [
            {
                "response_id": 10 * page + fetch,
                "url": f"https://a.example/{page % 3}x/{page}",
            }
            | {
                "fetched_at": at(days=fetch * (page % 7)),
                "status": 200,
                "content": body,
            }
            for page in range(40)
            for fetch, body in enumerate(
                [*rng.choices([b"a", b"", None], k=page % 6), last_body]
            )
        ]
        forecast_df = forecast_changes(
            create_dataframe(spark, "page_responses", log), str(tmp_path)
        )
        return dict(collect_rows(forecast_df["url", "probability"]))

    assert predict_probabilities(b"a") == predict_probabilities(b"new")


def test_change_forecast_learns_from_small_training_set(spark, tmp_path):
    log = responses(
        *((url, body) for n in "abcd" for url, body in [("/x/new", n), ("/x/old", "")])
    )
    forecast_df = forecast_changes(
        create_dataframe(spark, "page_responses", log), str(tmp_path)
    )
    probabilities = dict(collect_rows(forecast_df["url", "probability"]))
    assert probabilities["/x/old"] < 0.5 < probabilities["/x/new"]


def test_note_classifier_retains_rare_words_in_large_vocabulary(spark):
    common_words = " ".join(f"w{i}" for i in range(270_000))
    examples = [(common_words, "other")] * 2 + [("mended", "fix"), ("added", "feature")]
    classifier = NoteClassifier.train(
        spark.createDataFrame(examples, ["note", "category"])
    )
    classified_df = classifier.classify(
        spark.createDataFrame(examples[2:], ["note", "category"])
    )
    assert collect_rows(classified_df.select("predicted")) == [("fix",), ("feature",)]


def test_notes_with_only_rare_words_are_assigned_topics(spark):
    text_expr = (
        "array_join(transform(sequence(1, 100), n -> concat('word', id, '_', n)), ' ')"
    )
    notes_df = spark.range(300).selectExpr(
        "'repo' source_kind", "0L source_id", f"{text_expr} text"
    )
    assert all(row.top_words for row in discover_topics(notes_df, topics=2).collect())


def test_topics_separate_unrelated_themes(spark):
    rng = random.Random(1)
    themes = [
        "cache memory latency heap",
        "token password login role",
        "table column schema view",
    ]
    notes = [
        ("repo", source_id, "The " + " of ".join(rng.sample(theme.split(), 3)))
        for source_id, theme in enumerate(themes)
        for _ in range(100)
    ]
    notes += [("product", 0, text) for text in ("", "the 42", None)]
    schema = "source_kind string, source_id long, text string"

    rows = discover_topics(spark.createDataFrame(notes, schema), topics=3).collect()

    for source_id, theme in enumerate(themes):
        (dominant_topic,) = [
            row for row in rows if row[:2] == ("repo", source_id) and row.share > 0.9
        ]
        assert set(dominant_topic.top_words.split()[:4]) == set(theme.split())
    assert [row[2:] for row in rows if row.source_kind == "product"] == [
        (None, None, 3, 1.0)
    ]


def test_topics_account_for_every_note(spark, medium):
    items = collect_rows(run_sql(sql_definitions()["changelog_items"], medium))
    expected = Counter(("repo", item[0]) for item in items)
    expected.update(
        ("product", n[0])
        for n in ReferenceJobs(medium).release_notes_table()
        if not n[-1]
    )

    by_source = group_rows(
        release_note_topics(spark, medium).collect(), lambda row: row[:2]
    )

    assert {
        key: sum(row.notes for row in rows) for key, rows in by_source.items()
    } == expected
    assert all(
        sum(row.share for row in rows) == pytest.approx(1)
        for rows in by_source.values()
    )
    by_topic = group_rows(
        (row for rows in by_source.values() for row in rows), lambda row: row.topic
    )
    assert (
        max(sum(row.notes for row in rows) for rows in by_topic.values())
        < expected.total() / 3
    )
