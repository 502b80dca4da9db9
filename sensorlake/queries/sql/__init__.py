"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each statement reads the snapshot's tables as views. A ``-- uses: a, b`` line declares its
dependencies on subqueries in ``shared/``.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (file.name for file in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def read_statement(name: str) -> str:
    """Return a query's SQL as one self-contained statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = _SQL_FOLDER.joinpath(f"{path}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for cte_name in line.split(", "):
                ctes[cte_name] = load_sql(f"shared/{cte_name}")
        return sql

    main_sql = load_sql(name)
    if not ctes:
        return main_sql
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{main_sql})"
