"""Tests for the CLI and the scratch storage setup shared by all jobs."""

from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from docglean.cli import build_parser, main
from docglean.jobs import all_jobs
from docglean.scratch import IntermediateTables, new_scratch_dir, get_checkpoint_dir
from tests.support.compare import stored


def test_every_job_has_subcommand_and_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_option_types_are_inferred_from_defaults():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["similar_runtimes", "data", "--threshold", "2/3"]
    ).threshold == Fraction(2, 3)
    assert parse_args(["release_cadence", "data", "--by-time"]).by_time is True
    args = parse_args(
        ["release_notes_search", "data", "--search-words", "a", "b", "--results", "5"]
    )
    assert (args.search_words, args.results) == (["a", "b"], 5)


def test_cli_prints_and_saves_job_output(spark, sample_data, tmp_path, capsys):
    data_dir = str(sample_data / "sf0.001")
    main(
        ["inventory_preview", data_dir, "--rows", "1", "--save", f"{tmp_path}/preview"]
    )
    assert "base_version" in capsys.readouterr().out
    assert {row.pos for row in stored(spark, tmp_path, "preview").collect()} == {0}


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "anything")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_tables_are_deleted_on_finish(spark):
    tables = IntermediateTables(spark)
    intermediate_df = tables.write(spark.range(5))
    files = [Path(urlsplit(file).path) for file in intermediate_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert tables.finish(intermediate_df.filter("id > 1")).count() == 3
    assert not any(file.exists() for file in files)
