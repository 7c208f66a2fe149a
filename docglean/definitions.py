"""Reference SQL definitions for jobs that can be expressed in SQL.

``<job>.sql`` is stored next to the job's code and defines its expected output as simply as
possible, ignoring scalability. Tests run it in DuckDB, with each input table as a view, and compare
the results. The ``-- uses: feeds, manifests`` directive includes CTEs from ``sources/<name>.sql``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SOURCES_DIR = _PACKAGE / "sources"
_JOB_FOLDERS = ("plans", "streaming")


def sql_definitions() -> dict[str, str]:
    """Return the complete DuckDB query for each job that has one, keyed by job name."""
    files = sorted(
        path for folder in _JOB_FOLDERS for path in (_PACKAGE / folder).rglob("*.sql")
    )
    return {path.stem: _with_source_ctes(path.read_text("utf-8")) for path in files}


def _with_source_ctes(query: str) -> str:
    sources = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)[1].split(", ")
    ctes = ",\n".join(
        (_SOURCES_DIR / f"{name}.sql").read_text("utf-8").strip() for name in sources
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"
