"""Reference implementations of each query in DuckDB SQL, used by the tests to verify the Spark results.

The statements favour clarity and correctness over performance, and reference the input tables by name.
A statement declares its dependencies on other statements in ``-- uses:`` comments.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the statements in this directory and ``extra_dirs``, keyed by name, with dependencies inlined as CTEs."""
    paths = (
        path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def inline_dependencies(name: str) -> str:
        dependencies = re.findall(r"^-- uses: (\w+)$", sql_by_name[name], re.MULTILINE)
        ctes = ",\n".join(
            f"{dependency} AS (\n{inline_dependencies(dependency)})"
            for dependency in dependencies
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})\n"
            if dependencies
            else sql_by_name[name]
        )

    return {name: inline_dependencies(name) for name in sql_by_name}
