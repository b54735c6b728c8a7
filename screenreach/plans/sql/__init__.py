"""DuckDB SQL reference implementations of the jobs that produce exact results.

The queries favour clarity over scalability and share no code with the jobs, so tests can compare
their results. They assume the default rules. A file's ``uses`` line lists the queries it depends
on, which are included as CTEs. Two macros handle text parsing: ``present(x)`` returns x, or NULL
if it is missing, and ``as_integer(x)`` parses x as an integer, returning NULL on failure.
"""

import re
from importlib.resources import files

_SQL_MACROS = {
    "present": "(CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {0} END)",
    "as_integer": (
        "(CASE WHEN regexp_full_match({0},"
        r" ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        " THEN TRY_CAST(trunc(TRY_CAST({0} AS DOUBLE)) AS INTEGER) END)"
    ),
}


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _expand_macros(name: str) -> str:
    pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)"
    return re.sub(
        pattern,
        lambda match: _SQL_MACROS[match[1]].format(match[2]),
        _read_sql_file(name),
    )


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE)
    dependencies = (
        [_resolve_dependencies(dep) for dep in match[1].split(", ")] if match else []
    )
    return list(dict.fromkeys([*sum(dependencies, []), name]))


def build_sql_statement(name: str) -> str:
    """Build a self-contained query for ``<name>.sql`` over views named after the raw tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_expand_macros(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
