"""Reference SQL implementations of the named queries, written for DuckDB.

They favour readability over speed, share no code with the Spark jobs, and provide the expected results
in tests. ``{{name}}`` expands to the statement in ``name.sql``; the input tables are views.
"""

import re
from importlib import resources


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )


def list_statement_names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
