"""Reference DuckDB SQL that specifies the expected query results.

Each package keeps its specs in its ``sql`` folder, one file per query. They are written for clarity,
not for scale, and the tests compare the Spark jobs against them. ``$name`` in a file is a placeholder
for the result of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec exists for ``name``."""
    return name in _find_spec_files()


def load_sql_spec(name: str) -> str:
    """Return the spec for ``name`` as one statement over the raw tables, with its dependencies inlined."""
    template = Template(_find_spec_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: f"(\n{load_sql_spec(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
