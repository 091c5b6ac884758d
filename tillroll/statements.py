"""DuckDB reference queries for cross-checking the Spark jobs that produce exact results.

Each ``sql/<name>.sql`` file contains one SELECT over the raw feeds or other reference queries.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Return a job's reference SQL as a self-contained query over views named after the raw feeds."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Make a query self-contained by prepending the SQL files it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            if has_statement(name) and name not in ctes:
                add_dependencies(_load_sql_files()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]}),\n"

    add_dependencies(query)
    return (
        f"WITH {''.join(ctes.values())}outcome AS (\n{query}\n)\nSELECT * FROM outcome"
    )
