"""Reference implementations of the jobs in plain DuckDB SQL, for documentation and testing.

The statements live in ``sql`` folders next to the jobs and favour readability over performance. A statement can
reference the results of others by name if it declares them as dependencies in a ``-- uses:`` line.
"""

import re
from importlib import resources

_FOLDERS = tuple(
    resources.files(__package__) / package / "sql" for package in ("plans", "streaming")
)


def defined_names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for folder in _FOLDERS
        for file in folder.iterdir()
    }


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    files = [
        folder / f"{name}.sql"
        for folder in _FOLDERS
        if (folder / f"{name}.sql").is_file()
    ]
    if not files:
        raise KeyError(f"There is no SQL definition of {name}")
    sql = files[0].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    statements.setdefault(name, sql)


def build_sql_statement(name: str) -> str:
    """Build a job's query, with its dependencies as CTEs, over views named after the input tables."""
    statements = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
