"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each spec is stored next to its query as ``<query>.sql`` and favours clarity over speed. It references the
tables in a data directory by name, and may use the shared CTEs in the ``*.with.sql`` files.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SUFFIX = ".with.sql"


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared CTEs to make the statement self-contained."""
    shared_ctes = ",\n".join(
        file.read_text("utf-8") for file in sorted(_PACKAGE.rglob(f"*{_SHARED_SUFFIX}"))
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{statement})"


def sql_specs() -> dict[str, str]:
    """Return the reference SQL for all batch and streaming jobs, keyed by query name."""
    paths = sorted(
        path
        for folder in ("plans", "streaming")
        for path in (_PACKAGE / folder).rglob("*.sql")
    )
    return {
        path.stem: with_shared_definitions(path.read_text("utf-8")) for path in paths
    }
