"""Load DuckDB SQL that computes expected query results from views named after the input tables.

A file in ``sql/`` can depend on other files by listing them in a ``-- uses: a, b`` line.
"""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_expected_sql(query_name: str) -> bool:
    """Return whether the query has reference SQL. Approximate queries and models have none."""
    return (_SQL_FOLDER / f"{query_name}.sql").is_file()


def load_expected_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(query_name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"
