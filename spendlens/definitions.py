"""Reference SQL definitions of the job outputs.

A ``<job>.sql`` file next to a job's module defines its result in the simplest possible DuckDB SQL,
without regard for scalability. These files document the jobs, and the tests validate each job against
its file. A file can select from other files by declaring them in a ``-- uses:`` directive.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_RE.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in [*_resolve_dependencies(dep), dep]
        )
    )


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL definition."""
    return name in _load_sql_files()


def build_sql_query(name: str) -> str:
    """Build a self-contained DuckDB query for ``name`` that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
