"""Load the portable SQL statements, stored alongside the jobs, that define each query's expected result."""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(DEPENDENCY_PREFIX)
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(DEPENDENCY_PREFIX)
    ]
    dependencies = " ".join(declarations).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    """Check whether a SQL file exists for the query ``name``."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build a single DuckDB query from ``NAME.sql``, including its ``-- uses:`` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
