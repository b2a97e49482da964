"""Named models that are persisted in their layer's namespace or inlined, and resolved by name downstream."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.operators.columns import union_all
from tillhouse.session import create_local_dataframe
from tillhouse.sources.warehouse import MissingTableError, Warehouse

INVENTORY_SCHEMA = (
    "namespace_name string, table_name string, row_count bigint, column_count int"
)


class ModelRegistry:
    """Registry of a warehouse's models. Models without an explicit namespace use `default_namespace`."""

    def __init__(self, warehouse: Warehouse, default_namespace: str = "sandbox"):
        self.warehouse = warehouse
        self.default_namespace = default_namespace
        self._inlined: dict[str, DataFrame] = {}

    def store(
        self, name: str, df: DataFrame, namespace: str | None = None
    ) -> DataFrame:
        """Overwrite a model's table. `namespace` is trimmed of whitespace and otherwise used as given."""
        target_namespace = (namespace or "").strip() or self.default_namespace
        self.warehouse.create_namespace(target_namespace)
        stored_df = self.warehouse.table(target_namespace, name).replace(df)
        self._inlined.pop(name, None)
        return stored_df

    def inline(self, name: str, df: DataFrame) -> None:
        """Register an ephemeral model, whose plan is inlined into each downstream query instead of being persisted."""
        self._inlined[name] = df

    def read(self, name: str) -> DataFrame:
        """Return the inlined model or stored table with this name. Table names must be unique across namespaces."""
        if name in self._inlined:
            return self._inlined[name]
        matches = [
            table
            for (_, table_name), table in self.warehouse.tables().items()
            if table_name == name
        ]
        if len(matches) != 1:
            raise MissingTableError(
                f"{len(matches)} models are named {name} in {self.warehouse.root}"
            )
        return matches[0].read()

    def inventory(self) -> DataFrame:
        """Return the row and column counts of every stored table."""
        stats_dfs = [create_local_dataframe(self.warehouse.spark, [], INVENTORY_SCHEMA)]
        for (namespace, name), table in self.warehouse.tables().items():
            df = table.read()
            stats_df = df.agg(
                lit(namespace), lit(name), count("*"), lit(len(df.columns))
            )
            stats_dfs.append(stats_df.toDF(*stats_dfs[0].columns))
        return union_all(stats_dfs)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving each {name} placeholder to the model with that name."""
        model_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.warehouse.spark.sql(
            query, **{name: self.read(name) for name in model_names}
        )
