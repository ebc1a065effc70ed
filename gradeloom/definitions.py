"""Reference DuckDB SQL queries that define the expected job outputs from the input tables.

The queries live in ``sql`` directories next to the jobs. They favour clarity over speed, and the
tests compare job results against them. A ``-- uses: a, b`` header on the first line lists queries
to prepend as common table expressions (CTEs), and ``${a}`` expands to the text of another query.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

_ROOT = Path(__file__).parent


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _ROOT.glob("*/sql/**/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of the query ``name`` in topological order."""
    header = re.match(r"-- uses: (.*)", _load_sql_statements()[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in [*_resolve_dependencies(dep), dep]
        )
    )


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def sql(name: str) -> str:
    """Build the self-contained reference query for the job ``name``."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in [*_resolve_dependencies(name), name]
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
        _load_sql_statements()
    )
