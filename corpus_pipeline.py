"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last return the ``documents`` columns and pass extra columns through, regardless
of name. All columns are nullable, texts are never truncated, and empty input yields empty output.

Usage: ``python corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docglean.llm.bpe import encode_texts
from docglean.llm.decontamination import drop_contaminated
from docglean.llm.jaccard import drop_near_duplicates
from docglean.llm.quality import drop_low_quality
from docglean.llm.repeats import drop_repeats
from docglean.llm.tables import (
    default_tokenizer_file,
    read_corpus,
    read_with_min_partitions,
)
from docglean.operators.partitions import repartition_small_scan
from docglean.scratch import IntermediateTables
from docglean.session import build_session

# Shorter than any document that passes the quality rules (over 50 words of at least 3 characters).
PASSAGE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(repartition_small_scan(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once and recompute ``n_chars``.

    Documents made up entirely of such passages are dropped. Null and short texts are unchanged.
    """
    cleaned = drop_repeats(repartition_small_scan(docs), PASSAGE_BYTES)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and ``decoded`` for each row. Null text has no tokens."""
    encoded = encode_texts(
        repartition_small_scan(docs), default_tokenizer_file(), decode=True
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_with_min_partitions(spark, sf_dir, "documents")
    tables = IntermediateTables(spark)
    *filters, encode = (stage for _, stage in STAGES)
    for stage in filters:
        docs = tables.write(stage(spark, docs, sf_dir))
    return tables.finish(encode(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
