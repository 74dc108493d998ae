"""Reference DuckDB SQL that the tests use to verify query results.

The statements use none of the Spark jobs' optimisations: intervals are matched with an inequality
join and pairs with a self-join. A file's ``-- uses:`` line lists the shared CTEs it depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load the statement in ``sql_dir/name.sql`` and prepend its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def read_with_dependencies(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for cte_name in line.split(", "):
                ctes.setdefault(
                    cte_name,
                    read_with_dependencies(_SQL_DIR / "steps" / f"{cte_name}.sql"),
                )
        return sql

    ctes["result"] = read_with_dependencies(sql_dir / f"{name}.sql")
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
