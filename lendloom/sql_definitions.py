"""Reference queries that define each job's expected output in DuckDB SQL.

Each package stores its queries in its ``sql`` directory, named after the job. They favour clarity
over speed and serve as an independent check of the Spark code. A query can reference others as
tables by declaring dependencies in ``-- uses: name, name`` lines. ``-- uses: name as other``
substitutes the query ``name`` for ``other`` in all dependencies listed after it.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _find_sql_files()


def _collect_definitions(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" as ")
    if (alias or name) in ctes:
        return
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_definitions(dependency, ctes)
    ctes[alias or name] = _USES_PATTERN.sub("", sql)


def definition(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as CTEs.

    The source tables must be registered as views under their source names.
    """
    ctes: dict[str, str] = {}
    _collect_definitions(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
