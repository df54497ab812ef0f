"""Discovery of built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

AREAS = (
    "plans",
    "operators",
    "dashboard",
    "sources",
    "quality",
    "resends",
    "streaming",
    "analytics",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module. Each takes a SparkSession and input directory."""
    queries = {}
    for module in (import_module(f"meterhouse.{area}.queries") for area in AREAS):
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL equivalent to ``query`` with default arguments, or None if there is none.

    The SQL is stored in ``sql/<query name>.sql`` in the query's package. It reads the input tables and may use the
    relations in ``sql/trip_relations.sql``.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_trip_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_trip_relations(statement: str) -> str:
    """Prepend the shared definitions in ``sql/trip_relations.sql`` to a DuckDB query."""
    shared_sql = (
        resources.files("meterhouse") / "sql" / "trip_relations.sql"
    ).read_text(encoding="utf-8")
    return f"{shared_sql}select * from (\n{statement})"
