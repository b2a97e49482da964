"""Tables that store repeated fields as arrays of structs to avoid duplicating the parent columns."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode_outer,
    expr,
    greatest,
    lit,
    size,
)


@dataclass(frozen=True)
class NestedTable:
    """A logical table of `columns`, some of which are struct fields in the array columns (`lists`) of `rows`.

    Each row in `rows` flattens to the Cartesian product of its arrays. A null or empty array counts as a single
    all-null element, like an unmatched row in a left join. Without array columns, `rows` is already flat.
    """

    rows: DataFrame
    lists: tuple[str, ...]
    columns: tuple[str, ...]

    @classmethod
    def of(cls, table: DataFrame | NestedTable) -> NestedTable:
        """Wrap a DataFrame as a NestedTable, or return an existing NestedTable unchanged."""
        return table if isinstance(table, cls) else cls(table, (), tuple(table.columns))

    def flat(self) -> DataFrame:
        """Explode the array columns and return the flattened rows."""
        df, field_exprs = self.rows, {}
        for name in self.lists:
            df = df.withColumn(name, explode_outer(name))
            field_exprs |= {
                field: col(name)[field].alias(field) for field in self.fields(name)
            }
        return (
            df.select(*(field_exprs.get(name, name) for name in self.columns))
            if self.lists
            else df
        )

    def fields(self, array_column: str) -> list[str]:
        """Return the struct field names of an array column."""
        return self.rows.schema[array_column].dataType.elementType.names

    def select(self, *columns: str) -> NestedTable:
        """Select `columns` and prune the rest. Unselected arrays keep one field to preserve the row count."""
        pruned_arrays = []
        for name in self.lists:
            fields = [
                field for field in self.fields(name) if field in columns
            ] or self.fields(name)[:1]
            pruned_arrays.append(
                arrays_zip(*(col(name)[field].alias(field) for field in fields)).alias(
                    name
                )
            )
        parent_columns = [
            name
            for name in columns
            if all(name not in self.fields(array) for array in self.lists)
        ]
        return replace(
            self,
            rows=self.rows.select(*parent_columns, *pruned_arrays),
            columns=columns,
        )

    def values(self, *columns: str) -> DataFrame:
        """Return each combination of values in `columns` at least once, reading only the arrays that contain them."""
        required_arrays = tuple(
            name for name in self.lists if set(columns) & set(self.fields(name))
        )
        return replace(self, lists=required_arrays).select(*columns).flat()

    def count(self) -> int:
        """Return the flattened row count without exploding the arrays."""
        fanout = math.prod(
            (greatest(size(name), lit(1)) for name in self.lists), start=expr("1L")
        )
        return self.select().rows.agg(F.sum(fanout)).first()[0] or 0
