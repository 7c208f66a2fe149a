"""Search release notes for keywords, duplicate notes and function mentions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.functions import evaluate_once
from docglean.functions.text import collapse_whitespace, words
from docglean.operators.keyed import collect_ordered
from docglean.plans.notes.pages import scrape_notes
from docglean.plans.usage.catalogue import Catalogues
from docglean.scratch import checkpoint_with_metric
from docglean.sources.tables import read_table
from docglean.sources.web import RecordedWeb

DEFAULT_SEARCH_WORDS = ("checkpoint", "deprecated", "memory")
# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def search_notes(
    notes: DataFrame, search_words: Sequence[str], top_k: int
) -> DataFrame:
    """Return the ``top_k`` notes for ``search_words`` by BM25, with ``score`` and rank (``place``).

    Term frequencies and corpus statistics are computed in a single pass.
    """
    terms = sorted({word.lower() for word in search_words})
    if not terms:
        raise ValueError("Give at least one search word.")
    occurrences = F.transform(
        F.lit(terms),
        lambda term: F.size("words") - F.size(F.array_remove("words", term)),
    )
    note_stats = notes.withColumn("words", evaluate_once(words("text"))).select(
        "product_id",
        "label",
        "note_pos",
        F.col("text").alias("note"),
        F.size("words").alias("length"),
        occurrences.alias("occurrences"),
    )
    term_freqs = [F.get("occurrences", i) for i in range(len(terms))]
    corpus_stats = F.array(
        F.count("*"), F.sum("length"), *(F.count_if(tf > 0) for tf in term_freqs)
    )
    note_stats, (num_docs, total_words, *doc_freqs) = checkpoint_with_metric(
        note_stats, corpus_stats
    )

    relative_length = F.col("length") / (total_words / num_docs if total_words else 1.0)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    score = sum(
        math.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        * (BM25_K1 + 1)
        * tf
        / (tf + length_norm)
        for doc_freq, tf in zip(doc_freqs, term_freqs)
    )
    matches = note_stats.filter("array_max(occurrences) > 0").select(
        "product_id", "label", "note_pos", "note", score.alias("score")
    )
    # Round the score so that floating-point error does not affect the order of tied notes.
    sort_keys = [-F.round("score", 9), "product_id", "label", "note_pos"]
    top_matches = matches.orderBy(*sort_keys).limit(top_k)
    ranking = top_matches.agg(
        collect_ordered(F.struct(*top_matches.columns), *sort_keys).alias("ranking")
    )
    return ranking.selectExpr("posexplode(ranking)").selectExpr(
        "col.*", "pos + 1 AS place"
    )


def release_notes_search(
    spark: SparkSession,
    data_dir: str,
    search_words: Sequence[str] = DEFAULT_SEARCH_WORDS,
    top_k: int = 50,
) -> DataFrame:
    """Search the release notes of all products, and return the best matches."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return search_notes(scrape_notes(products, web), search_words, top_k)


def summarize_release_occurrences(notes: DataFrame, group_col: str) -> DataFrame:
    """Return the release count and the oldest and newest release per product and ``group_col``.

    Release indexes list the newest release first.
    """
    return notes.groupBy("product_id", group_col).agg(
        F.count_distinct("release_pos").alias("releases"),
        F.max_by("label", "release_pos").alias("oldest_label"),
        F.min_by("label", "release_pos").alias("newest_label"),
    )


def find_repeated_notes(notes: DataFrame) -> DataFrame:
    """Return notes that occur in multiple releases of a product, after normalizing whitespace."""
    normalized = notes.withColumn("note", collapse_whitespace("text")).filter(
        "text != ''"
    )
    return summarize_release_occurrences(normalized, "note").filter("releases > 1")


def repeated_release_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes repeated across a product's releases, and where each first appeared."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return find_repeated_notes(scrape_notes(products, web))


def announcements(notes: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Summarize the releases whose notes mention each documented function in a ``code`` element."""
    mentions = notes.withColumn("mention", F.explode("code")).withColumn(
        "function_name", F.regexp_replace("mention", r"\(\)\z", "")
    )
    mention_stats = summarize_release_occurrences(mentions, "function_name")
    functions = catalogues.names.join(
        mention_stats, ["product_id", "function_name"], "left"
    )
    return functions.fillna(0, ["releases"])


def function_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each documented function to the release notes that mention it."""
    products = read_table(spark, data_dir, "products")
    web = RecordedWeb.read(spark, data_dir)
    return announcements(scrape_notes(products, web), Catalogues(products, web))
