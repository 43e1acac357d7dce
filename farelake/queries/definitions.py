"""Reference SQL implementations of the queries, in DuckDB's dialect, used to test their results.

Each file in `sql/` defines one result in terms of the input tables and the results of other files.
The SQL favors readability over scalability, using self-joins, unbounded windows and recursion.

Means are rounded as round(cents / count), which is exact as long as cents stays below 2^52.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_query_names() -> set[str]:
    """Return the names of all queries that have a reference SQL file."""
    return {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}


def load_query_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    query_names, ctes = list_sql_query_names(), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in query_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
