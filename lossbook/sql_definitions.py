"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each statement is stored in the ``sql`` directory of the package that implements the query. They
favor clarity over scalability: they document the expected results, and the tests compare the Spark
output against them. A statement declares its dependencies on a ``-- uses:`` line.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Build the named query as standalone SQL over the source tables, with dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _load_statement(cte_name)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        statements.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_statement(name: str) -> str:
    for package in resources.files(__package__).iterdir():
        sql_file = package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name}")
