import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docglean.llm.repeats import (
    drop_repeats,
    find_repeats,
    remove_byte_ranges,
    compute_piece_spans,
)
from docglean.llm.suffix_arrays import (
    lcp_array,
    group_windows,
    merge_windows,
    suffix_array,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    corpus,
    mutate_text,
    random_text,
    reference_repeats,
    with_clashing_columns,
    remove_ranges,
)
from tests.support.compare import assert_same_rows

runs = st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), st.integers(1, 70))
repetitive_bytes = st.lists(runs, max_size=12).map(
    lambda parts: b"".join(s * n for s, n in parts)
)


@given(repetitive_bytes | st.binary())
def test_suffix_and_lcp_arrays_match_naive_sort(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    suffixes = [data[offset:] for offset in order]
    assert suffixes == sorted(data[offset:] for offset in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(text, order).tolist() == expected_lcp


@given(repetitive_bytes, repetitive_bytes, st.integers(1, 9))
def test_merge_windows_finds_duplicates_across_shards(left, right, width):
    data = b"\0" * width + left + right + b"a" * width
    text = np.frombuffer(data, np.uint8)
    starts = np.arange(len(data) - width + 1)
    split = len(left) + 1
    existing, _ = group_windows(text[: split + width - 1], starts[:split], width)
    new = group_windows(text[split:], starts[split:] - split, width)[0] + split

    merged, matches = merge_windows(text, starts, width, existing, new)

    def get_windows(offsets):
        return [data[offset : offset + width] for offset in offsets]

    assert get_windows(merged) == sorted(set(get_windows(starts)))
    assert get_windows(matches) == get_windows(new) and set(matches) <= set(merged)


@given(repetitive_bytes, st.integers(1, 12), st.integers(0, 20))
def test_duplicate_windows_share_a_repeated_anchor(data, anchor_bytes, extra_bytes):
    window = anchor_bytes + extra_bytes
    spans = compute_piece_spans(data, window, anchor_bytes).T.tolist()
    anchors = [anchor for anchor, _, size in spans for _ in range(size - window + 1)]
    assert len(anchors) == max(0, len(data) - window + 1)
    for offset, anchor in enumerate(anchors):
        if (first := data.index(data[offset : offset + window])) < offset:
            assert (
                anchors[first] == anchor
                and [span[0] for span in spans].count(anchor) > 1
            )


def assert_equal_to_brute_force(spark, texts, window, **limits):
    repeats_df = find_repeats(corpus(spark, texts), window, **limits)
    expected = zip(texts, reference_repeats(texts, window))
    assert_same_rows(
        repeats_df.select("doc_id", "repeats", remove_byte_ranges("text", "repeats")),
        [
            (i, ranges, remove_ranges(text, ranges))
            for i, (text, ranges) in enumerate(expected)
        ],
    )


def test_finds_duplicate_documents_shared_passages_and_periodic_text(scattered):
    base = random_text(0, 500)
    ascii_text = random_text(1, 200).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        *(mutate_text(base, seed, 4) for seed in range(5)),
        *(f"{affix}{ascii_text[:399]}{affix}" for affix in "12"),
        *(f"{affix}{ascii_text[500:900]}{affix}" for affix in "34"),
        "y" * 400,
        "z" * 401,
        "😀ab" * 3000,
        random_text(2, 20) * 5,
        f"{random_text(3, 70)} {random_text(4, 40_000)} {random_text(3, 70)}",
    ]
    assert_equal_to_brute_force(scattered, texts, 400)


@pytest.mark.parametrize("limits", [{"shard_bytes": 150}, {"anchor_limit_bytes": 900}])
def test_small_shards_and_skewed_anchors_do_not_change_results(spark, limits):
    rng = random.Random(0)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [f"{make_noise()}a passage shared{make_noise()}" for _ in range(300)]
    assert_equal_to_brute_force(spark, texts, 24, **limits)


def test_drop_repeats_returns_valid_utf8_and_preserves_other_columns(spark):
    passage = random_text(0, 10)
    duplicate = random_text(1, 10)
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    rows = [
        (1, f"1é{passage}é2"),
        (1, f"3ĩ{passage}è4"),
        (None, None),
        (2, ""),
        *[(3, duplicate)] * 2,
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    cleaned_df = drop_repeats(docs_df, 30)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df["doc_id", "text"], [(1, "12"), (1, "34"), (None, None), (2, "")]
    )
    assert_clashing_columns_survive(cleaned_df)
