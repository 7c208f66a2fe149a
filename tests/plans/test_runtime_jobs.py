"""Tests for runtime job outputs, failure reporting and rerun behavior."""

import csv

import pytest

from docglean.plans.runtimes import matrix
from docglean.plans.runtimes.archive import archive_listing, runtime_archive_refresh
from docglean.plans.runtimes.inventory import (
    container_table_libraries,
    library_inventory,
)
from docglean.plans.runtimes.sections import library_section_survey
from docglean.plans.runtimes.takeover import page_folder_backfill
from docglean.sources.archive import PageArchive
from tests.support.compare import assert_same_rows, documents, collect_rows, stored
from tests.support.tables import at, responses, write_tables

SITE = "https://docs.example/runtime/"
HEADER = "<table><tr><th>Library</th></tr>"
STANDARD_RUNTIME_HTML = f"""<h3 id="installed-python-libraries">Installed</h3>{HEADER}
    <tr><td> alpha </td><td>1.0</td><td>beta</td><td>2.0</td><td>Zeta</td><td>0.1</td></tr>
    <tr><td>gamma</td><td>3.0</td><td>&nbsp;</td><td></td><td></td><td></td></tr></table>"""
ML_RUNTIME_HTML = f"""<h4 id="python-libraries-on-cpu-clusters">CPU</h4>{HEADER}
    <tr><td>alpha</td><td>1.5</td><td></td><td></td><td>delta</td><td>4.0+cpu</td></tr></table>
    <h4 id="python-libraries-on-gpu-clusters">GPU</h4>{HEADER}
    <tr><td>delta</td><td>4.0+gpu</td><td></td><td></td><td></td><td></td></tr></table>"""


def write_site_tables(directory, links, *page_responses, **tables):
    anchors = "".join(f'<a href="{link}"></a>' for link in links)
    index_response = (SITE, f"{HEADER}<tr><td></td><td>{anchors}</td></tr></table>")
    urls = [SITE, f"{SITE}bare", f"{SITE}down", None]
    return write_tables(
        directory,
        products=[
            {"product_id": n, "runtime_index_url": url} for n, url in enumerate(urls, 1)
        ],
        page_responses=responses(
            index_response,
            (urls[1], "<p>"),
            (urls[2], 500),
            *((SITE + path, response) for path, response in page_responses),
        ),
        **tables,
    )


def test_second_refresh_retries_only_failed_pages(spark, tmp_path):
    links = ["9.1", "15.4", "15.4", "gone"]
    output_dir = f"{tmp_path}/new/folder"
    existing_files = [
        {
            "product_id": 1,
            "file_name": "9.1.html",
            "modified_at": at(),
            "content": b"old",
        }
    ]

    def refresh(*page_responses):
        data_dir = write_site_tables(
            tmp_path, links, *page_responses, archive_files=existing_files
        )
        return dict(
            collect_rows(
                runtime_archive_refresh(spark, data_dir, output_dir)[
                    "file_name", "outcome"
                ]
            )
        )

    first_outcomes = refresh(("9.1", "changed"), ("15.4", b"\xffa"), ("gone", 404))
    assert first_outcomes == {
        "9.1.html": "kept",
        "15.4.html": "stored",
        "gone.html": "failed",
    }
    assert_same_rows(
        stored(spark, output_dir, "fetch_problems"),
        [
            (1, "runtime", f"{SITE}gone", "http_error", 404),
            (2, "index", f"{SITE}bare", "no_links", 200),
            (3, "index", f"{SITE}down", "http_error", 500),
        ],
    )

    second_outcomes = refresh(("15.4", "changed"), ("gone", "back"))
    assert second_outcomes == {
        "9.1.html": "kept",
        "15.4.html": "kept",
        "gone.html": "stored",
    }
    assert_same_rows(
        PageArchive(spark, f"{output_dir}/archive").files()["file_name", "content"],
        [("15.4.html", b"\xffa"), ("gone.html", b"back")],
    )


def test_wide_matrix_is_written_after_interrupted_run(spark, tmp_path, monkeypatch):
    pages = {
        "9.1": STANDARD_RUNTIME_HTML,
        "15.4lts-ml": ML_RUNTIME_HTML,
        "9.1ml": STANDARD_RUNTIME_HTML.replace("1.0", "9.9"),
        "index": STANDARD_RUNTIME_HTML,
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(matrix, "matrix_entries", lambda files: 1 / 0)
        matrix.library_version_matrix(
            spark, write_site_tables(tmp_path, pages, *pages.items()), str(tmp_path)
        )

    # The pages are no longer served, so the rerun must read them from the archive.
    matrix.library_version_matrix(
        spark, write_site_tables(tmp_path, pages), str(tmp_path)
    )

    (csv_text,) = documents(spark, tmp_path, "matrices").values()
    assert list(csv.reader(csv_text.splitlines())) == [
        ["library", "15.4lts-ml", "15.4lts-ml-gpu", "9.1"],
        ["Zeta", "", "", "0.1"],
        ["alpha", "1.5", "", "1.0"],
        ["beta", "", "", "2.0"],
        ["delta", "4.0+cpu", "4.0+gpu", ""],
        ["gamma", "", "", "3.0"],
    ]
    assert collect_rows(stored(spark, tmp_path, "unused_pages")) == [(1, "index.html")]
    assert stored(spark, tmp_path, "archive").count() == 4


def test_large_matrix_is_split_into_files_with_headers(scattered):
    entries_df = scattered.createDataFrame(
        [(7, library, "9.1", "9.1.html", 0, "1") for library in "cab"],
        ["product_id", "library", "variant", "file_name", "pos", "version"],
    )
    assert dict(
        collect_rows(
            matrix.render_matrix_csv(
                matrix.build_matrix_rows(entries_df), rows_per_file=2
            )
        )
    ) == {
        "7/part-00000.csv": '"library","9.1"\n"a","1"\n"b","1"\n',
        "7/part-00001.csv": '"library","9.1"\n"c","1"\n',
    }


def test_inventory_reads_directory_and_is_overwritten_on_rerun(spark, tmp_path):
    (tmp_path / "pages/5").mkdir(parents=True)
    for name, text in {
        "9.1.html": STANDARD_RUNTIME_HTML,
        "_15.4lts-ml.html": ML_RUNTIME_HTML,
        ".html": "",
    }.items():
        (tmp_path / "pages/5" / name).write_text(text)

    for _ in range(2):
        library_inventory(spark, "", str(tmp_path), pages_dir=f"{tmp_path}/pages")

    counts_df = stored(spark, tmp_path, "inventory").groupBy("variant").count()
    assert_same_rows(counts_df, [("9.1", 4), ("15.4lts-ml", 2), ("15.4lts-ml-gpu", 1)])
    assert collect_rows(stored(spark, tmp_path, "files_without_entries")) == [
        (5, ".html")
    ]


def test_truncated_row_invalidates_its_table(spark, tmp_path):
    section = "installed-python-libraries"

    def build_page(*rows):
        rows_html = "".join(
            "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows
        )
        return f'<div id="{section}">{HEADER}{rows_html}</table></div>'

    page_responses = [
        ("whole", build_page("a1b2 ")),
        ("five", build_page("a1b2c3", "a1b2c")),
        ("four", build_page("a1  ")),
    ]
    libraries_df = container_table_libraries(
        spark, write_site_tables(tmp_path, [], *page_responses), str(tmp_path)
    )

    assert_same_rows(
        libraries_df.drop("url", "section"), [(0, "a", "1"), (1, "b", "2")]
    )
    invalid_tables_df = stored(spark, tmp_path, "void_tables")
    assert_same_rows(
        invalid_tables_df, [(f"{SITE}five", section), (f"{SITE}four", section)]
    )


def test_existing_page_files_are_preserved_and_rerun_detects_new_files(spark, tmp_path):
    data_dir = write_site_tables(
        tmp_path, ["9.1", "9.2"], ("9.1", ML_RUNTIME_HTML), ("9.2", ML_RUNTIME_HTML)
    )
    product_dir = tmp_path / "pages/1"
    output_dir = f"{tmp_path}/out"
    product_dir.mkdir(parents=True)
    (product_dir / "9.1.html").write_text(STANDARD_RUNTIME_HTML)
    options = {"pages_dir": str(product_dir.parent)}

    refreshed_df = runtime_archive_refresh(spark, data_dir, output_dir, **options)[
        "file_name", "outcome"
    ]
    assert_same_rows(refreshed_df, [("9.1.html", "kept"), ("9.2.html", "stored")])
    cells_df = matrix.library_version_matrix(
        spark, data_dir, output_dir, **options
    ).dropna()
    assert_same_rows(
        cells_df.groupBy("variant").count(), [("9.1", 4), ("9.2", 2), ("9.2-gpu", 1)]
    )

    (product_dir / "9.2.html").write_text("")
    (product_dir / "_9.1").write_text(STANDARD_RUNTIME_HTML)
    assert_same_rows(
        page_folder_backfill(spark, data_dir, output_dir, **options).drop(
            "product_id", "sha256"
        ),
        [("9.1.html", "inherited", 4, 4), ("9.2.html", "inherited", 0, 0)]
        + [("_9.1", "inherited", 4, 0)],
    )
    assert collect_rows(stored(spark, output_dir, "archive").select("file_name")) == [
        ("9.2.html",)
    ]
    unlinked_df = archive_listing(spark, data_dir, **options).filter("NOT linked")
    assert collect_rows(unlinked_df.select("file_name")) == [("_9.1",)]
    with pytest.raises(ValueError, match="pages_dir"):
        runtime_archive_refresh(spark, data_dir, archive_dir=str(product_dir.parent))


def test_reads_custom_section_ids(spark, tmp_path):
    row = "<tr><td>ggplot</td><td>3</td>" + "<td></td>" * 4
    page = f"{STANDARD_RUNTIME_HTML}<div id=r><h3 id=r></h3>{HEADER}{row}</tr></table></div>"
    files = [{"product_id": 1, "file_name": "9.1.html", "content": page.encode()}]
    data_dir = write_site_tables(tmp_path, [], ("9.1", page), archive_files=files)

    for job in (
        library_inventory,
        matrix.library_version_matrix,
        container_table_libraries,
    ):
        libraries_df = job(spark, data_dir, section_ids=["r"])
        assert collect_rows(libraries_df["library", "version"]) == [("ggplot", "3")]
    counts_df = library_section_survey(spark, data_dir, data_dir, section_ids=["r"])
    assert_same_rows(
        counts_df, [(1, "r", layout, 1, 1, 1, 1) for layout in ("heading", "container")]
    )
    assert_same_rows(
        stored(spark, data_dir, "section_pairs"),
        [
            (1, "9.1.html", "r", layout, 0, "ggplot", "3")
            for layout in ("heading", "container")
        ],
    )


def test_parses_large_table_without_closing_tags(spark, tmp_path):
    cells = [f"c{i}" for i in range(6 * 400)]
    rows_html = "".join(
        "<tr>" * (i % 6 == 0) + f"<td>{cell}" for i, cell in enumerate(cells)
    )
    page = f"<h3 id=installed-python-libraries></h3>{HEADER}{rows_html}</table>"
    files = [{"product_id": 1, "file_name": "9.1.html", "content": page.encode()}]
    data_dir = write_site_tables(tmp_path, [], archive_files=files)
    # Unclosed cells are nested, so each cell's text includes all subsequent cells.
    expected_pairs = [
        ("".join(cells[i:]), "".join(cells[i + 1 :])) for i in range(0, len(cells), 2)
    ]
    for job in (library_inventory, matrix.library_version_matrix):
        assert_same_rows(job(spark, data_dir)["library", "version"], expected_pairs)


def test_wide_matrix_preserves_variants_without_a_column(spark, tmp_path):
    files = [
        {
            "product_id": product_id,
            "file_name": name,
            "modified_at": at(),
            "content": STANDARD_RUNTIME_HTML.encode(),
        }
        for product_id, name in [(1, "10.0.html"), (1, "15.4.html"), (2, "15.4.html")]
    ]
    wide_df = matrix.wide_version_matrix(
        spark, write_tables(tmp_path, archive_files=files)
    )
    alpha_df = wide_df.filter("library = 'alpha'").select(
        "product_id", "`10.0`", "other_variants"
    )
    assert_same_rows(
        alpha_df, [(1, "1.0", [("15.4", "1.0")]), (2, None, [("15.4", "1.0")])]
    )
