"""Reference DuckDB SQL for jobs whose results can be specified exactly.

Each ``sql/<name>.sql`` corresponds to the job of that name in the same package, and may select from the raw tables
and from other statements. The statements define a job's expected output for the tests and are not written to scale.
Timezone-aware timestamps are returned as naive timestamps in UTC.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order, followed by its own."""
    direct_deps = (
        ref
        for ref in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if ref in _load_sql_files()
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for source in direct_deps
                    for dep in _resolve_dependencies(source)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the raw tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    """Return the names of all statements, including intermediate ones."""
    return sorted(_load_sql_files())
