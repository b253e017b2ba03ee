"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps its statements in its `sql` folder. They favour clarity over performance: the tests
compare the Spark jobs against them, and they serve as a concise specification of each result.
A statement can reference input tables by name, as well as the statements listed in its `-- uses:` line.
In that line, `NAME AS TABLE` substitutes a statement for an input table.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies, ready to run."""
    return with_dependencies(_text(name))


def with_dependencies(statement: str) -> str:
    """Return `statement` with its dependencies prepended as common table expressions (CTEs)."""
    ctes = [
        f"{alias} AS MATERIALIZED (\n{_text(name)})"
        for alias, name in _resolve_dependencies(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Map CTE aliases to statement names for all transitive dependencies, in dependency order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for dependency in line.split(", "):
            name, _, alias = dependency.partition(" AS ")
            dependencies |= _resolve_dependencies(_text(name)) | {alias or name: name}
    return dependencies


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
