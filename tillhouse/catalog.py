"""Catalog of named queries and their reference SQL.

A query is a public function taking (spark, data_dir) in a package's `queries` module. If its result
is exact, sql/<name>.sql in the same package holds the equivalent DuckDB SQL, written against views
named after the dataset's tables. The tests verify that both return the same result.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.retail import SOURCES

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans.raw",
    "plans.silver",
    "plans.gold",
    "plans.daily",
    "streaming",
    "audits",
    "reports",
    "identity",
    "learning",
)


def queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL as one self-contained statement, or None if it has none."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return prepend_shared_views(file.read_text("utf-8")) if file.is_file() else None


def prepend_shared_views(statement: str) -> str:
    """Prepend a CTE for each view in plans/sql that the statement depends on.

    A file with TABLE in its name is a template that defines one view per source table by substituting
    $table and $key. A dedicated file for a view overrides the template.
    """
    views = {}
    folder = resources.files("tillhouse.plans") / "sql"
    for file in sorted(folder.iterdir(), key=lambda file: "TABLE" not in file.name):
        name, sql = file.name.removesuffix(".sql"), file.read_text("utf-8")
        for spec in SOURCES.values():
            views[name.replace("TABLE", spec.name)] = sql.replace(
                "$table", spec.name
            ).replace("$key", spec.key)

    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if token in views:
                definition = views.pop(token)
                collect_dependencies(definition)
                ctes[token] = definition

    collect_dependencies(statement)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
