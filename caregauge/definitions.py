"""Reference implementations of the queries in DuckDB SQL.

Each package keeps one statement per result in its ``sql`` folder. The statements favor clarity
over performance, assume the default policy, and provide the expected results for testing the
Spark queries. A statement references source tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def definition(name: str, **overrides: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs.

    Keyword arguments override a statement or source table with the given SQL.
    """
    statements = _load_sql_statements() | overrides
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[cte_name]):
            if (
                dependency in statements
                and dependency != cte_name
                and dependency not in ctes
            ):
                add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    ctes_sql = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
