"""Reference implementations of the named queries in plain DuckDB SQL over the input tables.

The statements favour readability over performance and share no code with the Spark jobs. The
tests compare their results. A statement can reference another by its file name.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for file in files(__package__).iterdir()
    if file.name.endswith(".sql")
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a SQL statement with its dependencies prepended as common table expressions."""
    sql_by_name = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = _SQL_FILES[statement_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in sql_by_name:
                add_with_dependencies(dependency)
        sql_by_name[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
