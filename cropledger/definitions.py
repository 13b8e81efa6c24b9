"""Reference SQL definitions of the queries, for DuckDB to run against the staging tables.

The definitions live in each package's ``sql`` directory and favour clarity over scalability. The
tests compare their results with the Spark jobs. A file declares its dependencies in a line such as
``-- uses: clean_batches, clean_skus``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates, samples and models have none."""
    return name in _read_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    uses_lines = _USES_PATTERN.findall(_read_sql_files()[name])
    dependencies = [
        cte_name
        for line in uses_lines
        for dependency in line.split(", ")
        for cte_name in _resolve_dependencies(dependency)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text("utf-8") for file in files}
