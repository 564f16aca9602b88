"""DuckDB SQL definitions of the queries, used to independently verify the Spark jobs."""

import re
from importlib.resources import files

_SQL = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL.iterdir() if file.is_file()
    )


def load_query_sql(name: str) -> str:
    """Load a query as a single SQL statement over views named after the archive tables."""
    return with_shared_views((_SQL / f"{name}.sql").read_text("utf-8"))


def with_shared_views(query: str) -> str:
    """Prepend the query's direct and transitive dependencies from `sql/shared` as CTEs."""
    views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            file = _SQL / "shared" / f"{name}.sql"
            if name not in views and file.is_file():
                body = file.read_text("utf-8")
                collect_dependencies(body)
                views[name] = body

    collect_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
