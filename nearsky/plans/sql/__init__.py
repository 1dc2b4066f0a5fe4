"""Brute-force DuckDB SQL reference implementations, used by the tests to verify job results.

Each file is named after its result. A ``$name`` placeholder expands to ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the named query with placeholders expanded. It reads from views named after the input tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$([a-z][a-z0-9_]*)", lambda match: f"(\n{get_statement(match[1])})", template
    )
