"""Reference DuckDB SQL that the tests use to verify query results.

Each `.sql` file is stored next to its query and contains one SELECT over the extracts. A `-- uses: a, b` line
includes other files as CTEs named after those files.

NaN is detected by string comparison: Parquet statistics exclude it, so DuckDB may optimise `isnan` away.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def build_statement(name: str) -> str:
    """Build a single SQL statement for `name`, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def has_statement(name: str) -> bool:
    return name in _SQL_FILES
