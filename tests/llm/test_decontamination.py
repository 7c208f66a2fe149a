"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from docglean.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    mutate_text,
    random_text,
    make_shingles,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(docs, items, min_containment=0.8):
    def tokenize(text):
        return tuple(re.findall(r"[^\W_]+", (text or "").lower()))

    unique_items = {
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    }
    unique_items = [
        (item_id, make_shingles(words, 5)) for item_id, words in unique_items
    ]
    widths = {
        len(shingle) for _, item_shingles in unique_items for shingle in item_shingles
    }
    for doc_id, text in docs:
        doc_shingles = set().union(
            *(make_shingles(tokenize(text), width) for width in widths)
        )
        for item_id, item_shingles in unique_items:
            if len(item_shingles & doc_shingles) >= Fraction(
                str(min_containment)
            ) * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize("least", [0.5, 0.8, 1])
def test_finds_all_leaks_across_item_lengths(scattered, least):
    texts = [
        random_text(size, size)
        for size in (1, 3, 5, 6, 9, 12, 20, 35, 36, 68, 150, 700)
    ]
    items = [
        *enumerate([*texts, None, "?"]),
        (3, texts[3]),
        (3, texts[4]),
        (None, texts[5]),
    ]
    mutated = [
        mutate_text(text, num_edits, num_edits)
        for text in texts[4:]
        for num_edits in range(8)
    ]
    truncated = [
        " ".join(text.split()[:size])
        for text in texts
        for size in (2, 8, 17, 29, 30, 600)
    ]
    reformatted = [text.upper().replace(" ", ",\n") for text in texts]
    docs = [
        f"{random_text(i + 1000, 80)} {variant} end"
        for i, variant in enumerate(mutated + truncated + reformatted)
    ]
    docs = list(
        enumerate(
            [*docs, *texts, *EDGE_CASE_TEXTS, f"{random_text(-1, 60_000)} {texts[5]}"]
        )
    )

    leaks_df = find_leaks(
        scattered.createDataFrame(docs, DOCS_SCHEMA),
        scattered.createDataFrame(items, ITEMS_SCHEMA),
        5,
        least,
    )

    expected = list(reference_contamination(docs, items, least))
    assert (len(docs) - 1, 5, 1.0) in expected
    assert_same_rows(leaks_df.select("doc_id", F.inline("leaks")), expected)
    assert "Python" not in leaks_df._jdf.queryExecution().executedPlan().toString()


def test_drop_contaminated_filters_on_text_only_and_preserves_columns(spark):
    item_text = random_text(1, 20)
    clean_text = random_text(2, 20)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (1, item_text),
        (None, item_text),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA)
    ).withColumn("leaks", F.lit(7))
    benchmark_df = with_clashing_columns(
        spark.createDataFrame([(0, item_text)], ITEMS_SCHEMA)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, collect_rows(docs_df)[:4])


def test_empty_benchmark_produces_no_leaks(spark):
    leaks_df = find_leaks(
        corpus(spark, [random_text(0, 9), None]),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert collect_rows(leaks_df.select("leaks")) == [([],), ([],)]
