"""DuckDB reference implementations of the corpus queries expressible in SQL, not built to scale."""

from pathlib import Path


def sql_definition(query_name: str) -> str:
    """Load the SQL for a :mod:`docglean.llm.queries` function. The SQL expects a view per table."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")
