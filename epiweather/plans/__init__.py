"""DataFrame plans of the jobs, one module per stage.

Each module's functions take and return DataFrames; reference SQL for the
results sits beside the module as ``<result>.sql`` (DuckDB dialect, reading
the feed tables as views named after them).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reference SQL files in this package."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
