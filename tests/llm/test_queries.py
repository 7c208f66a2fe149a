"""Tests for all corpus queries and the pipeline on sample data with edge cases and empty input."""

import math
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docglean.llm import queries
from docglean.llm.definitions import sql_definition
from docglean.llm.sharding import SHARDS, build_lookup_table
from docglean.llm.tables import SCHEMAS, default_tokenizer_file
from docglean.scratch import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    reference_repeats,
    sha256,
    with_clashing_columns,
    remove_ranges,
    split_words,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_warc import reference_records
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = [
    corpus_pipeline.run,
    queries.similar_documents,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.document_quality,
    queries.benchmark_leaks,
    queries.page_main_text,
    queries.archived_pages,
    queries.document_shards,
    queries.url_verdicts,
    queries.token_digests,
]


class QueryRuns:
    """Run all queries on the given tables, a few at a time because small jobs are mostly idle."""

    def __init__(self, spark, data_dir, tables):
        self.tables = tables
        for name, table in tables.items():
            pq.write_table(table, data_dir / f"{name}.parquet")
        with ThreadPoolExecutor(4) as pool:
            self._done = {
                query: pool.submit(
                    lambda query_fn: query_fn(spark, str(data_dir)).toArrow(), query
                )
                for query in QUERIES
            }
        self.docs = collect_rows(tables["documents"].select(["doc_id", "text"]))

    def __getitem__(self, query):
        return self._done[query].result()


@pytest.fixture(scope="module")
def tables(sample_data):
    def load_with_edge_cases(name):
        table = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        edge_case_rows = [
            {"doc_id": 5, "page_id": 5, "text": text} for text in EDGE_CASE_TEXTS
        ] + [{}]
        return pa.concat_tables(
            [table, table[:3], pa.Table.from_pylist(edge_case_rows, table.schema)]
        )

    return {name: load_with_edge_cases(name) for name in SCHEMAS}


@pytest.fixture(scope="module")
def runs(spark, tables, tmp_path_factory):
    return QueryRuns(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def runs_on_nothing(spark, tables, tmp_path_factory):
    empty_tables = {name: table[:0] for name, table in tables.items()}
    return QueryRuns(spark, tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(runs, runs_on_nothing, query):
    assert runs_on_nothing[query].num_rows == 0 < runs[query].num_rows
    assert runs_on_nothing[query].schema == runs[query].schema


@pytest.mark.parametrize(
    "name", ["document_quality", "similar_documents", "url_verdicts"]
)
def test_results_match_sql_definitions(runs, name):
    with duckdb.connect() as connection:
        for table in runs.tables.items():
            connection.register(*table)
        expected = pa.table(connection.sql(sql_definition(name)))
    result = runs[getattr(queries, name)]
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, collect_rows(expected))


def test_benchmark_leaks(runs):
    expected = reference_contamination(
        runs.docs, collect_rows(runs.tables["benchmark"])
    )
    assert_same_rows(runs[queries.benchmark_leaks], expected)


def test_page_main_text(runs):
    def build_expected_row(page_id, url, html):
        article_html = (
            re.search("<article>(.*)</article>|$", html or "", re.DOTALL)[1] or ""
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    expected = [
        build_expected_row(*page) for page in collect_rows(runs.tables["pages"])
    ]
    assert_same_rows(runs[queries.page_main_text], expected)


def test_repeated_passages(runs):
    repeats = reference_repeats([text for _, text in runs.docs], 400)
    expected = []
    for (doc_id, text), ranges in zip(runs.docs, repeats):
        num_bytes = len(remove_ranges(text, []))
        remaining = remove_ranges(text, ranges)
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(remaining),
                len(ranges),
                sha256(remaining),
            )
        )
    assert_same_rows(runs[queries.repeated_passages], expected)


def test_language_model_scores(runs):
    docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*split_words(text), "end"],
        )
        for doc_id, text in runs.docs
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, held_out, tokens):
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        return doc_id, held_out, len(tokens), num_in_vocab, total, round(baseline, 4)

    scored_rows = collect_rows(runs[queries.language_model_scores])
    rounded_rows = [
        (*exact_fields, round(baseline, 4))
        for *exact_fields, baseline, _ in scored_rows
    ]
    assert Counter(rounded_rows) == Counter(build_expected_row(*doc) for doc in docs)
    assert (
        sum(
            score - baseline
            for _, held_out, *_, baseline, score in scored_rows
            if held_out
        )
        > 0
    )


def test_archived_pages(runs):
    pages = collect_rows(runs.tables["pages"].select(["page_id", "html"]))
    assert_same_rows(runs[queries.archived_pages], reference_records(pages))


def test_document_shards(runs):
    assignments = collect_rows(runs[queries.document_shards])
    lookup_table = build_lookup_table(SHARDS)
    assert Counter(row[0] for row in assignments) == Counter(
        doc_id for doc_id, _ in runs.docs
    )
    assert all(lookup_table[slot] == shard for _, slot, shard in assignments)


def test_token_digests(runs):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)

    assert_same_rows(
        runs[queries.token_digests], [build_expected_row(*doc) for doc in runs.docs]
    )


def test_each_pipeline_stage_removes_only_expected_content(spark, tmp_path):
    clean_text = random_text(1, 20_000)
    item_text = random_text(2, 20)
    passage = " ".join(f"p{n:02}" for n in range(51))
    prefix = random_text(3, 90) + "1"
    suffix = "2" + random_text(4, 90)
    rows = [
        *[(1, clean_text)] * 2,
        (2, mutate_text(clean_text, 0, 50)),
        (3, prefix + passage),
        (4, passage + suffix),
        (5, f"{random_text(5, 400)} {item_text}"),
        (None, random_text(6, 60)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [item_text]}), tmp_path / "benchmark.parquet"
    )
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    docs_df = with_clashing_columns(docs_df)
    results = []
    input_dtypes = docs_df.dtypes

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_to_parquet(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.orderBy("doc_id").collect())

    assert [[row.doc_id for row in result] for result in results] == [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 3, 4, 5],
        [None, 1, 3, 4, 5],
        [None, 1, 3, 4],
        [None, 1, 3, 4],
    ]
    expected_texts = [random_text(6, 60), clean_text, prefix, suffix]
    assert [(row.text, row.n_chars) for row in results[3]] == [
        (text, len(text)) for text in expected_texts
    ]
    encodings = Tokenizer.from_file(default_tokenizer_file()).encode_batch(
        expected_texts
    )
    assert [row.token_ids for row in results[4]] == [
        encoding.ids for encoding in encodings
    ]


@pytest.mark.parametrize(("stage", "rows_left"), list(enumerate([0, 8, 9, 9, 9])))
def test_each_pipeline_stage_handles_unfiltered_edge_case_rows(
    spark, sample_data, stage, rows_left
):
    rows = [
        (None, text, None, None, None) for text in [*EDGE_CASE_TEXTS, None, "", "one"]
    ]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))
    _, run_stage = corpus_pipeline.STAGES[stage]
    assert (
        len(run_stage(spark, docs_df, str(sample_data / "sf0.001")).collect())
        == rows_left
    )
