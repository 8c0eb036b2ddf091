"""Reference implementations in DuckDB SQL for each exact query.

Statements are stored in a ``sql`` directory next to the corresponding code, and tests compare the
results. They favour readability over performance and support three kinds of macro:

* ``FROM other`` reads the result of the named statement.
* ``FROM other(table := rows, ...)`` does the same, substituting ``rows`` for the input ``table``.
* ``$int(x)``, ``$bigint(x)``, ``$iso_date(x)`` and ``$compact_date(x)`` parse raw text.
"""

import re
from functools import cache
from pathlib import Path

_NUMBER_TEMPLATE = (
    "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({0} AS %s) END"
)
_DATE_TEMPLATE = (
    "CASE WHEN regexp_full_match({0}, '%s') AND NOT starts_with(trim({0}, ' '), '0000') "
    "THEN CAST(try_strptime(trim({0}, ' '), '%s') AS DATE) END"
)
_PARSE_MACROS = {
    "int": _NUMBER_TEMPLATE % "INTEGER",
    "bigint": _NUMBER_TEMPLATE % "BIGINT",
    "iso_date": _DATE_TEMPLATE % (" *[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] *", "%Y-%m-%d"),
    "compact_date": _DATE_TEMPLATE % ("[0-9]{{8}} *", "%Y%m%d"),
}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement over the input tables."""
    return expand_macros(_load_statements()[name])


def expand_macros(statement: str) -> str:
    """Expand the macros in a statement, adding its dependencies as CTEs."""
    ctes = (
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    )
    if cte_sql := ",\n".join(ctes):
        statement = f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
    statement = re.sub(
        r"(\w+)\(((?:\s*\w+ := \w+,?)+)\s*\)", _expand_with_input_overrides, statement
    )
    return re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda use: _PARSE_MACROS[use[1]].format(use[2]),
        statement,
    )


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _expand_with_input_overrides(use: re.Match) -> str:
    override_ctes = re.sub(r"(\w+) := (\w+)", r"\1 AS (SELECT * FROM \2)", use[2])
    return f"(WITH {override_ctes}\nSELECT * FROM (\n{get_definition(use[1])}))"


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"(?:FROM|JOIN|:=) (\w+)\b(?!\()", statement):
        if name in _load_statements():
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))
