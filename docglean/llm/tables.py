"""Corpus table schemas and readers, and the default tokenizer path."""

import os

from pyspark.sql import DataFrame, SparkSession

from docglean.sources.paths import HadoopPath

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
TOKENIZER_NAME = "word_bpe_49k.json"
# Spark's minimum input split size.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_min_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning if its files are too few and small to give each core a split.

    Larger tables are returned without a shuffle.
    """
    df = read_corpus(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = HadoopPath(spark, data_dir).size_of(f"{name}.parquet")
    needs_repartition = (
        size_bytes < num_cores * _SMALLEST_SPLIT_BYTES
        and 2 * len(df.inputFiles()) <= num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def default_tokenizer_file() -> str:
    """Return the tokenizer file path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
