import pytest

from docglean.llm import tables
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(("split_bytes", "is_dealt"), [(2**22, True), (1, False)])
def test_repartitions_only_when_table_has_too_few_splits(
    spark, sample_data, monkeypatch, split_bytes, is_dealt
):
    monkeypatch.setattr(tables, "_SMALLEST_SPLIT_BYTES", split_bytes)
    read_args = spark, str(sample_data / "sf0.001"), "documents"
    docs_df = tables.read_with_min_partitions(*read_args)
    assert (
        "Exchange" in docs_df._jdf.queryExecution().executedPlan().toString()
    ) == is_dealt
    assert_same_rows(docs_df, collect_rows(tables.read_corpus(*read_args)))
