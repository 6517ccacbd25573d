"""Reference SQL queries for validating job output with DuckDB.

Each package keeps its queries in a `sql` directory, one file per result. They are deliberately
naive, with all-pairs joins and whole-group windows, so they share no optimizations with the jobs.
Queries reference source tables by name. Two comment directives declare dependencies on other files:

    -- uses: stg_orders, bands
    -- replaces: raw_orders with changed_orders
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
REPLACES_PATTERN = re.compile(r"^-- replaces: (\w+) with (\w+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes = {
        table: build_query(replacement)
        for table, replacement in REPLACES_PATTERN.findall(_load_sql_files()[name])
    }

    def add_cte(cte_name: str) -> None:
        sql = _load_sql_files()[cte_name]
        if cte_name != name and REPLACES_PATTERN.search(sql):
            sql = build_query(cte_name)
        else:
            for line in USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"
