"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

The queries are stored in the `sql` folders next to the jobs and are used to validate them. They
favour clarity over speed and read the input tables as views. `$name` includes another definition.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def _find_sql_files() -> dict[str, Traversable]:
    return {
        sql_file.name.removesuffix(".sql"): sql_file
        for folder in _SQL_FOLDERS
        for sql_file in files(__package__).joinpath(folder).iterdir()
    }


def list_definition_names() -> set[str]:
    """Return the names of all job definitions and shared subqueries."""
    return set(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load `<name>.sql`, recursively inlining referenced definitions as subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
