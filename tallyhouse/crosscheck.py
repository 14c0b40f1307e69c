"""Reference DuckDB SQL statements for validating job results against a second engine.

Each statement is stored as `sql/NAME.sql` in the package of the job it validates. It references the input tables
by name; a `${other}` placeholder expands to another statement as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all job statements and shared subqueries."""
    return sorted(_find_statement_files())


def render_statement(name: str) -> str:
    """Render the named SQL statement, recursively expanding its subquery placeholders."""
    template = Template(_find_statement_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{render_statement(ref)})" for ref in template.get_identifiers()}
    )
