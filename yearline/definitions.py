"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each statement is stored under the query's name in the `sql` directory next to its module. The SQL
prioritizes obvious correctness over speed, and the tests compare the Spark jobs against it.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_relations(statement: str) -> str:
    """Prepend the relations in `shared_relations.sql` to make a statement self-contained."""
    shared_sql = (files(__package__) / "shared_relations.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def sql_definition(query: Callable) -> str | None:
    """Return the query's SQL over the exported tables, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_relations(sql_file.read_text()) if sql_file.is_file() else None
