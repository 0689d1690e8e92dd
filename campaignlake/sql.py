"""Reference SQL that the tests use to verify query results.

Each statement is in the ``sql`` folder next to its query. The statements run on DuckDB against views
named after the input tables, and favor simplicity over scalability.
"""

from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL named after a query function, if any. Estimates, models and file counts have none."""
    package = query.__module__.rpartition(".")[0]
    name = query.__name__
    has_sql_file = package and files(package).joinpath("sql", f"{name}.sql").is_file()
    return build_reference_sql(package, name) if has_sql_file else None


def build_reference_sql(package: str, name: str) -> str:
    """Load the SQL statement ``name`` from ``package`` and prepend the shared view definitions."""
    shared_views = (
        files("campaignlake.sources")
        .joinpath("sql", "shared_views.sql")
        .read_text(encoding="utf-8")
    )
    statement = (
        files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return f"{shared_views}SELECT * FROM (\n{statement})"
