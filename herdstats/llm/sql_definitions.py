"""DuckDB SQL reference implementations of the exact parts of the corpus jobs, for documentation and tests."""

from importlib import resources


def load_sql_definition(name: str) -> str:
    """Load a query from the ``sql`` directory. Queries expect views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
