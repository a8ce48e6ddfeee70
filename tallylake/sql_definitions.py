"""Reference implementations in DuckDB SQL that tests compare job output against.

Each ``.sql`` file is stored next to the code it describes and named after its result. It reads
the input tables as views and declares dependencies on other definitions with ``-- uses: a, b``.
An entry such as ``newest(header_changes)`` includes a file with that relation substituted for
``$1``, as a CTE named ``newest_header_changes``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all job definitions and shared definitions."""
    return sorted(_files())


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        stem, _, argument = reference.strip().removesuffix(")").partition("(")
        sql = _files()[stem].read_text(encoding="utf-8").replace("$1", argument)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                add_cte(dependency)
        ctes.setdefault(f"{stem}_{argument}" if argument else stem, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
