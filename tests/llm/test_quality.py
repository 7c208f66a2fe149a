"""Tests for quality filtering. The low-quality and abusive texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from docglean.llm.quality import (
    RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    evaluate_quality,
    order_rules,
    profile_rules,
)
from docglean.llm.queries import QUALITY_METRICS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": " ".join([random_text(2, 30)] * 2),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 5 for word in random_text(3, 60).split()),
    "symbols": random_text(4, 60).replace(" ", "# ", 7),
    "repeated_lines": "\n".join(["Read more"] * 5 + [random_text(5, 60)]),
    "few_letters": random_text(6, 50) + " " + " ".join(map(str, range(1000, 1013))),
    "abusive": random_text(7, 200) + " You pathetic, stupid CLOWN!",
}


def reference_quality_metrics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("aab#😀  \n\r", k=rng.randrange(80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a a",
        "x\n \n \nx\nx\r\n",
        random_text(0, 50_000) + " b c d" * 9000,
    ]
    quality_df = evaluate_quality(corpus(spark, texts), report=QUALITY_METRICS)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(quality_df.select("doc_id", *QUALITY_METRICS), expected)


def test_each_rule_rejects_matching_text_without_python_udfs_or_shuffle(spark):
    clean_texts = [
        random_text(8, 50),
        random_text(9, 900) + " Take out the trash, clown, and be not stupid.",
    ]
    quality_df = evaluate_quality(
        corpus(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts])
    )
    assert LOW_QUALITY_TEXTS.keys() == {rule.name for rule in RULES}
    expected = [(name, False) for name in LOW_QUALITY_TEXTS] + [(None, True)] * 2
    assert collect_rows(quality_df["rejected_by", "kept"]) == expected
    assert not re.search(
        "Python|Exchange", quality_df._jdf.queryExecution().executedPlan().toString()
    )


def test_rejects_texts_up_to_200_words_with_two_abusive_terms(spark):
    texts = [
        random_text(10, num_words - 2) + " stupid clown" for num_words in (50, 200, 201)
    ]
    quality_df = evaluate_quality(
        corpus(spark, [*texts, random_text(11, 50) + " Take out the trash."])
    )
    assert (
        collect_rows(quality_df["rejected_by", "kept"])
        == [("abusive", False)] * 2 + [(None, True)] * 2
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "covered", "cheap", "idle")]
    profiles = [
        RuleProfile([True, True, True, False], 40, [900, 20, 10, 5]),
        RuleProfile([True, False, False, False], 10, [100, 0, 0, 0]),
    ]
    ordered_rules = order_rules(rules, profiles)
    assert [rule.name for rule in ordered_rules] == ["cheap", "dear", "idle", "covered"]


def test_profile_rules_measures_costs(spark):
    def expensive_predicate(metrics):
        digests = F.transform(
            F.sequence(F.lit(1), F.lit(999)), lambda n: F.sha2(metrics["text"], 512)
        )
        return (F.size(F.array_distinct(digests)) > 0) & (metrics["n_words"] < 300)

    rules = [
        Rule("dear", expensive_predicate),
        Rule("cheap", lambda metrics: metrics["n_words"] < 300),
    ]
    profiles = profile_rules(
        corpus(spark, [random_text(n, n) for n in range(250, 350)]), rules
    )
    assert sorted((profile.verdicts, profile.documents) for profile in profiles) == [
        ([False, False], 50),
        ([True, True], 50),
    ]
    assert [rule.name for rule in order_rules(rules, profiles)] == ["cheap", "dear"]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: metrics["n_words"] == 0),
        Rule(
            "undecided",
            lambda metrics: F.assert_true(metrics["n_words"] > 0).cast("boolean"),
        ),
    ]
    quality_df = evaluate_quality(corpus(spark, [None, "word"]), rules, sample_rows=0)
    assert collect_rows(quality_df["rejected_by", "kept"]) == [
        ("empty", False),
        (None, True),
    ]


def test_drop_low_quality_preserves_duplicate_rows_and_all_columns(spark):
    valid_row = (None, random_text(0, 60))
    docs_df = spark.createDataFrame(
        [valid_row, valid_row, (1, None), (2, "")], "doc_id long, text string"
    )
    docs_df = with_clashing_columns(docs_df).withColumn("kept", F.lit("mine"))
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_rows(filtered_df) == collect_rows(docs_df)[:2]
    )
    assert drop_low_quality(docs_df.limit(0)).isEmpty()
