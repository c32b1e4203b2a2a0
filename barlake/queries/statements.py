"""Reference implementations of the queries in plain DuckDB SQL over the exported tables.

The statements favor clarity over scalability, so they serve as both documentation and an
independent check on the Spark jobs.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files("barlake.queries") / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(_texts(_SQL_FOLDER))


def load_statement(name: str) -> str:
    """Return the complete SQL for a query, including its shared CTEs."""
    return prepend_shared_ctes(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that ``sql`` references, directly or transitively."""
    shared_ctes = _texts(_SQL_FOLDER / "shared")
    required_ctes = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in shared_ctes and name not in required_ctes:
                collect_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    collect_dependencies(sql)
    if not required_ctes:
        return sql
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in required_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _texts(folder) -> dict[str, str]:
    sql_files = (path for path in folder.iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }
