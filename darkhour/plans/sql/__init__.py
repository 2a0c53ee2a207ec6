"""DuckDB SQL reference implementations of the exact queries, used to verify results in tests.

Each NAME.sql defines one query over the input tables. It may select from other queries by
declaring them as dependencies in a comment such as ``-- uses: place_records``. ``${NAME}`` inlines
another file's full statement, so that it runs against tables the current file has redefined.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all queries that have a SQL file."""
    return {path.stem for path in _FOLDER.glob("*.sql")}


def statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _steps(dependency)
    return ctes | {name: re.sub(r"\$\{(\w+)\}", lambda match: statement(match[1]), sql)}
