"""Reference SQL for DuckDB that specifies the expected result of each query.

Each package keeps its specifications in its ``sql`` folder, one ``SELECT`` per file. They are not tuned
for scale and share no code with the Spark jobs, so they serve as both documentation and an independent
check. A file may reference another file by name as a table.
"""

from __future__ import annotations

import re
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_specification_files(*extra_folders: Path) -> dict[str, Path]:
    """Return the SQL files in this package and ``extra_folders``, keyed by file stem."""
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.rglob("*.sql")
    }


def build_specification_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained SQL statement for ``name``, inlining its dependencies as CTEs."""
    files = find_specification_files(*extra_folders)
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in TABLE_REFERENCE_PATTERN.findall(sql):
            if (
                dependency in files
                and dependency != cte_name
                and dependency not in statements
            ):
                add_cte(dependency)
        statements[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
