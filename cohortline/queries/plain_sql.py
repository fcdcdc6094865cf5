"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check results in tests and audits.

These statements prioritise readability and correctness over performance. Each statement references the input
tables by name and may depend on other statements listed in its `-- uses:` line.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared CTEs."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Return the named SQL statement with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
