"""Reference implementations of the jobs in plain DuckDB SQL.

Each package's ``sql`` directory defines what its jobs compute, written for clarity rather than
scale. The tests run these queries on the same tables as the Spark jobs and compare the results.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _PACKAGE_DIR / "operators" / "sql" / "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the shared typed views of the input tables to ``query``."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def list_definition_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        path.stem
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path != _SHARED_VIEWS_PATH
    )


def load_definition(name: str) -> str:
    """Load reference query ``name`` with the shared views. It expects views named after the input tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return with_shared_views(path.read_text(encoding="utf-8"))
