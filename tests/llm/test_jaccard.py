import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docglean.llm.jaccard import (
    compute_partition_signatures,
    drop_near_duplicates,
    jaccard_join,
)
from docglean.llm.regions import SetSpace
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    mutate_text,
    random_text,
    reference_similarity,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def make_near_duplicates(seed, num_texts, words=150):
    """Generate near-duplicate texts, each derived from an earlier one by up to four word edits."""
    rng = random.Random(seed)
    texts = [random_text(seed, words)]
    while len(texts) < num_texts:
        texts.append(
            mutate_text(rng.choice(texts[-12:]), rng.random(), rng.randrange(5))
        )
    return texts


def assert_equal_to_brute_force(spark, rows, width, threshold, **options):
    joined_df = jaccard_join(
        spark.createDataFrame(rows, DOCS_SCHEMA), width, threshold, **options
    )
    assert_same_rows(
        joined_df.drop("text"), reference_similarity(rows, width, threshold)
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.4)])
def test_degrees_and_components_match_brute_force(scattered, width, threshold):
    words = random_text(5, 120).split()
    long_text = random_text(6, 30_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicates(1, 40),
        *make_near_duplicates(2, 30, words=40),
        *(" ".join(words[:size]) for size in range(1, 120, 2)),
        *(random_text(seed, 30) + " " + random_text(0, 30) for seed in range(10, 30)),
        "A B\tc  D",
        "a b c d",
        long_text,
        mutate_text(long_text, 0, 200),
    ]
    rows = [
        *enumerate(reversed(texts)),
        (None, texts[20]),
        (None, "alone"),
        (7, texts[60]),
    ]
    assert_equal_to_brute_force(scattered, rows, width, threshold)


def test_oversized_regions_are_split_without_missing_or_duplicate_edges(spark):
    base_text = random_text(0, 100)
    variants = [mutate_text(base_text, seed, 1 + seed % 2) for seed in range(120)]
    rows = list(enumerate(variants + make_near_duplicates(3, 150)))
    assert_equal_to_brute_force(spark, rows, 3, 0.9, task_sets=24)


def test_windows_prune_most_comparisons_between_dissimilar_sets(monkeypatch):
    sets = [set(range(start, start + 100)) for start in range(0, 400)]
    space = SetSpace(pa.array(map(list, sets)), Fraction(19, 20))
    comparison_counts = []
    original_compare = space._compare

    def count_comparisons(left, right):
        comparison_counts.append(len(left) * len(right))
        original_compare(left, right)

    monkeypatch.setattr(space, "_compare", count_comparisons)
    space.join(*[np.arange(len(sets))] * 2)

    index_distances = abs(np.subtract.outer(range(400), range(400)))
    assert (space.linked == ((index_distances > 0) & (index_distances <= 2))).all()
    assert sum(comparison_counts) < 400 * 399 / 2 / 2


@given(st.integers(1, 400), st.sampled_from(["0.5", "0.8", "0.9", "1"]), st.booleans())
def test_signature_overlap_at_threshold_exceeds_skip_limits(size, threshold, is_skewed):
    threshold, rng = Fraction(threshold), np.random.default_rng(size)
    superset = rng.integers(
        2**20 if is_skewed else 2**64, size=size // threshold, dtype=np.uint64
    )
    left_groups, right_groups = (
        compute_partition_signatures(np.sort(hashes), threshold)
        for hashes in (superset, superset[:size])
    )
    assert any(
        len({*left["signatures"]} & {*right["signatures"]})
        > max(left["skip"], right["skip"])
        for left in left_groups
        for right in right_groups
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text_a, text_b, text_c = (random_text(seed, 200) for seed in range(3))
    expected = [
        (2, mutate_text(text_a, 0, 1)),
        (5, text_b),
        (None, text_c),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [(3, text_a), (None, text_a), (5, text_b), (6, text_b), (None, text_c)]
    docs_df = with_clashing_columns(
        spark.createDataFrame(duplicates + expected, DOCS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df["doc_id", "text"], expected)
    assert_clashing_columns_survive(deduplicated_df)
