"""Reference DuckDB SQL that defines each job's output, stored next to the jobs in `plans/sql` and `streaming/sql`.

The queries favour simplicity over scalability. They serve as a concise specification and as an independent check of
the Spark code, which never runs them. The input tables must be registered as views.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in files("leasetrail").joinpath(package, "sql").iterdir()
}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the named query as self-contained SQL, with its transitive "-- uses:" dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{key} AS (\n{sql})" for key, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
