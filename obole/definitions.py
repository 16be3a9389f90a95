"""Reference DuckDB SQL for the queries, used by the tests to verify the Spark plans.

Each ``sql/<name>.sql`` contains one SELECT. A ``-- uses: a, b`` line declares the other files that
it reads as CTEs. A ``{{name}}`` placeholder inlines another complete definition, so that it runs
against any tables redefined in that scope.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_definition(name: str) -> bool:
    """Return whether the query ``name`` has a SQL definition. Estimates and models have none."""
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Return the complete SQL statement for the query ``name`` over the input tables."""
    return with_dependencies(_load_sql_statements()[name])


def with_dependencies(statement: str) -> str:
    """Return ``statement`` with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    collect_dependencies(_load_sql_statements()[name])
                    dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(statement)
    statement = re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_sql_definition(match[1]), statement
    )
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in (dependencies | {"result": statement}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
