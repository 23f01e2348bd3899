"""Reference DuckDB queries that define each job's expected result, for tests and audits.

Each file in ``sql`` defines one result as simply as possible, without regard for performance. It
may reference other queries by name, and these are prepended as CTEs. ``$name`` inlines a query as
a subquery instead, so that it sees any tables the file redefines, such as the punches after a load.
"""

import re
from collections.abc import Iterator, Set
from importlib.resources import files

EXPECTED_SQL_BY_NAME = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in (files(__package__) / "sql").iterdir()
}


def _needed(sql: str, excluded: Set[str]) -> Iterator[str]:
    """Yield the names of the reference queries that ``sql`` depends on, dependencies first."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in EXPECTED_SQL_BY_NAME and name not in excluded:
            yield from _needed(EXPECTED_SQL_BY_NAME[name], excluded)
            yield name


def _inline_subqueries(sql: str) -> str:
    local_ctes = set(re.findall(r"(\w+) AS \(", sql))
    return re.sub(
        r"\$(\w+)",
        lambda match: f"({prepend_dependency_ctes(EXPECTED_SQL_BY_NAME[match[1]], local_ctes)})",
        sql,
    )


def prepend_dependency_ctes(sql: str, excluded: Set[str] = frozenset()) -> str:
    """Prepend a CTE for each reference query that ``sql`` depends on, except ``excluded`` ones."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_inline_subqueries(EXPECTED_SQL_BY_NAME[name])})"
        for name in dict.fromkeys(_needed(sql, excluded))
    ]
    body = _inline_subqueries(sql)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})" if ctes else body


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    return prepend_dependency_ctes(EXPECTED_SQL_BY_NAME[name])
