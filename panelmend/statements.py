"""Reference SQL for the output of each job with its default arguments.

The statements target DuckDB and favor clarity over speed; the tests compare the jobs against them.
A file in an ``sql`` folder declares its dependencies on other files in a leading ``-- uses:`` line.
``table=name`` on that line substitutes the statement ``name`` for an input table.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a statement called ``name`` exists."""
    return name in _files()


def load_statement(name: str) -> str:
    """Return the statement ``name`` with its dependencies inlined as CTEs.

    The query expects views named after the input tables.
    """
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in _collect_ctes(name, name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_ctes(alias: str, name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependency_alias, _, dependency_name = dependency.partition("=")
            ctes |= _collect_ctes(dependency_alias, dependency_name or dependency_alias)
    return ctes | {alias: sql}


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
