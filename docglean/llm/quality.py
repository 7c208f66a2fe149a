"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

Each rule is profiled on a sample to measure its cost and which documents it rejects. The rules are
then ordered by rejections per unit of cost and compiled into a single ``CASE`` expression. The
order affects only performance: a document is kept if no rule rejects it. All rules are row-level
Spark expressions, so documents are never shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.llm.columns import (
    WORD_CHARACTER,
    bind_once,
    pack_rows,
    split_words,
    text_or_empty,
    unpack_rows,
    word_windows,
)

SAMPLE_ROWS = 2_000
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# Common English terms of abuse.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless""".split()


class Rule(NamedTuple):
    """A quality rule. ``rejects`` maps named text metrics to a rejection predicate."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class RuleProfile(NamedTuple):
    """The count and total time per rule for sampled documents with the same verdicts."""

    verdicts: Sequence[bool]
    documents: int
    nanoseconds: Sequence[int]


BASE_RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda metrics: 100 * metrics["n_repeat_words"] > 50 * metrics["n_words"],
    ),
)
RULES = (
    *BASE_RULES,
    Rule("short_words", lambda metrics: metrics["word_chars"] < 3 * metrics["n_words"]),
    Rule("long_words", lambda metrics: metrics["word_chars"] > 12 * metrics["n_words"]),
    Rule(
        "symbols", lambda metrics: 100 * metrics["n_symbols"] > 10 * metrics["n_words"]
    ),
    Rule(
        "repeated_lines",
        lambda metrics: 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"],
    ),
    Rule(
        "few_letters",
        lambda metrics: 100 * metrics["n_letterless_words"] > 20 * metrics["n_words"],
    ),
    # Require at least two matches: a single word such as "trash" or "clown" is often literal.
    Rule(
        "abusive",
        lambda metrics: 100 * metrics["n_insults"]
        >= F.greatest(metrics["n_words"], F.lit(200)),
    ),
)


def text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. Only referenced metrics are evaluated."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": bind_once(
            word_windows(words, REPEAT_WINDOW, F.xxhash64), _count_repeated_words
        ),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_insults": F.size(
            F.filter(F.split(F.lower(text), r"\P{L}+"), lambda word: word.isin(INSULTS))
        ),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the hash of each n-gram window."""

    def filter_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.filter(sorted_windows, is_duplicate)

    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))
    )
    positions = F.transform(
        bind_once(F.sort_array(indexed_windows), filter_duplicates),
        lambda window: F.array(
            *(window["at"] + offset for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        _count_duplicates(windows) > 0, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _with_words(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    packed = pack_rows(docs, text=text_or_empty())
    packed = packed.withColumn("words", evaluate_once(split_words("text")))
    return packed, text_metrics(F.col("text"), F.col("words"))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Run each rule on about ``sample_rows`` random documents and time it with the JVM clock."""
    texts = docs.select("text")
    sample, metrics = _with_words(
        texts.sample(min(1.0, sample_rows / (texts.count() or 1)), 0)
    )
    clock = F.expr("bigint(java_method('java.lang.System', 'nanoTime'))")

    def time_rule(rule: Rule) -> Column:
        # The lambda stops Spark from sharing subexpressions across rules or evaluating them early.
        verdict = F.coalesce(rule.rejects(metrics), F.lit(False)).alias("verdict")
        return bind_once(
            clock, lambda start: F.struct(verdict, (clock - start).alias("spent"))
        )

    runs = sample.select(F.array(*map(time_rule, rules)).alias("runs"))
    elapsed_ns = F.array(*(F.sum(F.col("runs.spent")[i]) for i in range(len(rules))))
    return [
        RuleProfile(*row)
        for row in runs.groupBy("runs.verdict").agg(F.count("*"), elapsed_ns).collect()
    ]


def order_rules(rules: Sequence[Rule], profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Greedily order rules by rejections per unit of cost.

    Only documents that pass all earlier rules count as rejections. Rules that reject no additional
    documents come last, cheapest first.
    """
    costs = {
        i: 1 + sum(profile.nanoseconds[i] for profile in profiles)
        for i in range(len(rules))
    }
    ordered = []
    while costs:
        rejections = {
            i: sum(profile.documents for profile in profiles if profile.verdicts[i])
            for i in costs
        }
        best_idx = max(costs, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        ordered.append(rules[best_idx])
        profiles = [profile for profile in profiles if not profile.verdicts[best_idx]]
        del costs[best_idx]
    return ordered


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``rejected_by``, ``kept`` and the metrics named in ``report`` to every document.

    ``rejected_by`` is the first rule that rejected the document. It can vary between runs when
    several rules match, but ``kept`` is deterministic. Null text is treated as empty and therefore
    too short, a rule that evaluates to null does not reject, and long texts are not truncated. IDs
    are ignored, so duplicate rows get the same verdict. Other columns are preserved, and empty
    input produces empty output.
    """
    if not rules:
        raise ValueError("There must be at least one rule.")
    packed, metrics = _with_words(docs)
    packed = packed.withColumns({name: metrics[name] for name in report})
    report_cols = {name: F.col(name) for name in report}
    first_rule, *remaining_rules = order_rules(
        rules, profile_rules(docs, rules, sample_rows)
    )
    cascade = F.when(first_rule.rejects(metrics | report_cols), first_rule.name)
    for rule in remaining_rules:
        cascade = cascade.when(rule.rejects(metrics | report_cols), rule.name)
    evaluated = packed.withColumn("rule", cascade)
    return unpack_rows(
        evaluated, **report_cols, rejected_by="rule", kept=F.isnull("rule")
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass every rule, with their columns unchanged."""
    packed = pack_rows(docs, text=F.col("text"))
    return unpack_rows(evaluate_quality(packed, rules).filter("kept"))
