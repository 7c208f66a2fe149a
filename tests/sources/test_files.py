from datetime import date

import pytest

from docglean.sources.archive import read_page_folders
from docglean.sources.files import list_files, write_files
from docglean.sources.usage import parse_delimited, read_report_files
from tests.support.compare import assert_same_rows


def files(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def test_hidden_empty_and_binary_files_round_trip(spark, tmp_path):
    pages_dir = tmp_path / "100% pages"
    pages = {"1/.html": b"dot", "1/_9.1.html": b"", "2/é %20[1].gz": b"\xffa\r\n"}
    write_files(
        files(spark, {**pages, "readme": b"", "notes/x": b"", "2/old/y": b""}),
        str(pages_dir),
    )

    assert {path: (pages_dir / path).read_bytes() for path in pages} == pages
    assert sorted(path.name for path in (pages_dir / "1").iterdir()) == [
        ".html",
        "_9.1.html",
    ]
    assert_same_rows(
        list_files(spark, str(pages_dir))["path", "size_bytes"], [("readme", 0)]
    )
    assert_same_rows(
        read_page_folders(spark, str(pages_dir)).drop("modified_at"),
        [(int(path[0]), path[2:], content) for path, content in pages.items()],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="out of the folder"):
        write_files(files(spark, {"../escaped": b""}), f"{tmp_path}/inside")
    assert not (tmp_path / "escaped").exists()


def test_report_ids_are_parsed_from_file_paths(spark, tmp_path):
    contents = {
        "7/3/2024-05/1.tsv": b"a\tb",
        "unknown/4/unknown/2.tsv": b"",
        "7/3/2024-05/x.txt": b"",
    }
    write_files(files(spark, contents), str(tmp_path))
    assert_same_rows(
        read_report_files(spark, str(tmp_path)).drop("received_at"),
        [(1, 3, 7, date(2024, 5, 1), "a\tb"), (2, 4, None, None, "")],
    )


def test_parse_delimited_preserves_raw_field_values(spark):
    text_df = spark.createDataFrame(
        [('NAME\tRUNS\r\n "a"\t1,234\tmore\n \t\nshort\n',), (None,)], ["text"]
    )
    header = (0, "NAME", "RUNS")
    data_rows = [(1, ' "a"', "1,234"), (3, "short", None)]
    assert_same_rows(
        parse_delimited(text_df, "text", ["name", "runs"]).drop("line"), data_rows
    )
    with_header_df = parse_delimited(text_df, "text", ["name", "runs"], header=False)
    assert_same_rows(with_header_df.drop("line"), [header, *data_rows])
