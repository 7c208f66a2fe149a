"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.llm.bpe import encode_texts
from docglean.llm.columns import text_or_empty
from docglean.llm.decontamination import find_leaks
from docglean.llm.extraction import extract_main_text
from docglean.llm.jaccard import jaccard_join
from docglean.llm.quality import BASE_RULES, evaluate_quality
from docglean.llm.repeats import find_repeats, remove_byte_ranges
from docglean.llm.sharding import assign_shards, write_shards
from docglean.llm.suffix_tree import fit_suffix_tree, score_texts
from docglean.llm.tables import (
    default_tokenizer_file,
    read_corpus,
    read_with_min_partitions,
)
from docglean.llm.url_filter import ALLOW, BLOCK, classify_urls, site_rules, word_rules
from docglean.llm.warc import read_warc, write_warc
from docglean.scratch import new_scratch_dir

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Site rules (host and path prefix) that take precedence over the word rules.
SITES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_min_partitions(spark, data_dir, "documents").select(
        "doc_id", "text"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it is kept."""
    evaluated = evaluate_quality(_read_texts(spark, data_dir), report=QUALITY_METRICS)
    metrics = {name: F.col(name) for name in QUALITY_METRICS}
    base_failed = F.greatest(*(rule.rejects(metrics) for rule in BASE_RULES))
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the item's matched fraction."""
    with_leaks = find_leaks(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return with_leaks.select("doc_id", F.inline("leaks"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text (one line per block) and its length in characters."""
    articles = extract_main_text(read_with_min_partitions(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links (3-word shingles, Jaccard >= 0.9)."""
    joined = jaccard_join(_read_texts(spark, data_dir), shingle_words=3, threshold=0.9)
    return joined.drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's coverage by repeated 400-byte substrings and hash the remainder."""
    with_repeats = find_repeats(_read_texts(spark, data_dir), window=400)
    return with_repeats.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (sum, each) -> sum + each.stop - each.start) AS n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_byte_ranges("text", "repeats"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree model with a 1/7 holdout and return every document's log10 probability."""
    docs = _read_texts(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back the record metadata."""
    warc_dir = output_dir or new_scratch_dir(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to 64 shards and read back each document's slot and shard."""
    assigned = assign_shards(read_corpus(spark, data_dir, "documents"))
    written = write_shards(assigned, output_dir or new_scratch_dir(spark, "shards"))
    return written.select("doc_id", "slot", "shard")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict and the site ``rule`` or ``blocked_word`` that decided it."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, site_rules(spark, SITES).union(word_rules(spark)))
    is_site_rule = F.col("rule").isin([site for _, site in SITES])
    return classified.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("blocked_word"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    docs = _read_texts(spark, data_dir)
    encoded = encode_texts(
        docs, tokenizer_file or default_tokenizer_file(), decode=True
    )
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
