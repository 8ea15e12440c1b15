"""Reference SQL definitions of the jobs' results, in DuckDB's dialect.

The jobs do not run these queries. They specify the expected results, and the tests check each job
against its query. A file can declare dependencies on others in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definitions() -> list[str]:
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load the query called `name`, ready to run against views named after the tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Return `statement` with its transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _find_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _find_dependencies(statement: str) -> list[str]:
    dependencies = []
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            dependencies += [*_find_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(dependencies))
