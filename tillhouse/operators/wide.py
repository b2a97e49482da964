"""Build wide (denormalized) tables from an ordered list of join specs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillhouse.operators.joins import join_one_to_many, skew_join, lookup_join
from tillhouse.sources.nested import NestedTable


@dataclass(frozen=True)
class JoinSpec:
    """Join configuration and output columns for one input of a wide table.

    `columns` lists the columns to select. Those in `prefixed` (all by default) get `prefix` in the
    output, unless they already start with it. `on` maps this table's join keys to columns of earlier
    tables, written as "table.column". `condition` is an additional SQL join predicate over this table
    and earlier ones, in the same notation. It only affects matching and never drops left-side rows.
    Every spec after the first needs `on` or `condition`; without an equality, Spark must compare all row pairs.

    If one left-side row can match a large share of this table, set `split_by` to this table's key.
    If the join keys cannot be skewed on either side, `one_to_one` avoids shuffles when the tables
    are already partitioned by them. Both options apply only to specs without a `condition`.

    A `nested` spec requires `split_by`. Its columns and those of its child specs are collected into one
    array-of-structs column named after the table, so other specs cannot reference them. Because it is split,
    it qualifies as `one_to_one` as long as the join keys are not skewed on the left side.
    """

    table: str
    columns: tuple[str, ...] = ()
    prefix: str = ""
    prefixed: tuple[str, ...] | None = None
    on: Mapping[str, str] = field(default_factory=dict)
    condition: str | None = None
    split_by: str | None = None
    one_to_one: bool = False
    nested: bool = False

    @property
    def published(self) -> list[str]:
        """The output names of `columns` in the wide table."""
        prefixed = self.columns if self.prefixed is None else self.prefixed
        return [
            self.prefix + name.removeprefix(self.prefix) if name in prefixed else name
            for name in self.columns
        ]

    @property
    def needs(self) -> set[str]:
        """The tables referenced by `on`."""
        return {column.split(".")[0] for column in self.on.values()}

    def project(self, df: DataFrame) -> DataFrame:
        """Select this spec's columns from `df` and rename them to their output names."""
        return df.select(*self.columns).toDF(*self.published)

    def only(self, output_columns: Collection[str]) -> JoinSpec:
        """Return a copy restricted to `output_columns`. The join still runs and can still multiply rows."""
        name_pairs = zip(self.columns, self.published, strict=True)
        return replace(
            self,
            columns=tuple(
                column for column, alias in name_pairs if alias in output_columns
            ),
        )


def build_wide_table(
    specs: Sequence[JoinSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join the tables in `specs` to the first. An unmatched table's columns are all null, including its key.

    Each table is joined to its parent before the parent is joined to the rest. A lookup therefore
    shuffles only the parent's rows and columns rather than the whole intermediate result.
    """
    _validate_parts(specs)
    base_spec = specs[0]

    def get_parent_table(spec: JoinSpec) -> str:
        return (
            min(spec.needs)
            if len(spec.needs) == 1 and spec.condition is None
            else base_spec.table
        )

    def join_subtree(spec: JoinSpec) -> DataFrame:
        df = tables[spec.table]
        df = df.toDF(*(f"{spec.table}.{name}" for name in df.columns))
        for child_spec in specs[1:]:
            if get_parent_table(child_spec) == spec.table:
                df = _join_part(df, child_spec, join_subtree(child_spec), specs)
        return df

    nested_tables = set()
    for spec in specs[1:]:
        if spec.nested or get_parent_table(spec) in nested_tables:
            nested_tables.add(spec.table)
    array_columns = (f"`{spec.table}`" for spec in specs if spec.nested)
    return join_subtree(base_spec).selectExpr(
        *_build_alias_exprs(spec for spec in specs if spec.table not in nested_tables),
        *array_columns,
    )


def build_nested_table(
    specs: Sequence[JoinSpec], df: DataFrame, columns: Sequence[str]
) -> NestedTable:
    """Wrap a `build_wide_table` result so that a warehouse stores it nested and reads it back flattened to `columns`."""
    return NestedTable(
        df, tuple(spec.table for spec in specs if spec.nested), tuple(columns)
    )


def _build_alias_exprs(specs: Iterable[JoinSpec]) -> list[str]:
    return [f"`{column}` AS `{alias}`" for column, alias in _published(specs).items()]


def _published(specs: Iterable[JoinSpec]) -> dict[str, str]:
    return {
        f"{spec.table}.{name}": alias
        for spec in specs
        for name, alias in zip(spec.columns, spec.published, strict=True)
    }


def _join_part(
    left_df: DataFrame, spec: JoinSpec, right_df: DataFrame, specs: Sequence[JoinSpec]
) -> DataFrame:
    join_keys = {
        left_key: f"{spec.table}.{right_key}" for right_key, left_key in spec.on.items()
    }
    if spec.nested:
        fields = (
            col(f"`{column}`").alias(alias)
            for column, alias in _published(specs).items()
            if column in right_df.columns
        )
        struct_df = right_df.withColumn(spec.table, struct(*fields))
        return join_one_to_many(
            left_df,
            struct_df,
            join_keys,
            f"{spec.table}.{spec.split_by}",
            listed=spec.table,
            unique=spec.one_to_one,
        )
    if spec.condition is not None:
        joined_df = skew_join(
            _add_table_structs(left_df),
            _add_table_structs(right_df),
            join_keys,
            "left",
            also=expr(spec.condition),
        )
        return joined_df.select(
            *(f"`{name}`" for name in [*left_df.columns, *right_df.columns])
        )
    if spec.split_by is not None:
        return join_one_to_many(
            left_df, right_df, join_keys, f"{spec.table}.{spec.split_by}"
        )
    if spec.one_to_one:
        return left_df.join(
            right_df,
            [
                expr(f"`{left_key}` = `{right_key}`")
                for left_key, right_key in join_keys.items()
            ],
            "left",
        )
    return lookup_join(left_df, right_df, join_keys)


def _add_table_structs(df: DataFrame) -> DataFrame:
    """Add one struct per table so that SQL can resolve table.column references. The optimizer prunes the structs."""
    fields_by_table = defaultdict(list)
    for name in df.columns:
        table, column = name.split(".", 1)
        fields_by_table[table].append(col(f"`{name}`").alias(column))
    return df.withColumns(
        {table: struct(*columns) for table, columns in fields_by_table.items()}
    )


def _validate_parts(specs: Sequence[JoinSpec]) -> None:
    seen_tables: set[str] = set()
    for spec in specs:
        if spec.table in seen_tables:
            raise ValueError(
                f"{spec.table} is listed twice; pass the table under a second name"
            )
        if seen_tables and not (spec.on or spec.condition):
            raise ValueError(f"{spec.table} has no match condition")
        if spec.condition and (spec.split_by or not seen_tables):
            raise ValueError(
                f"{spec.table} is split or comes first, so it takes no condition; filter its table"
            )
        if spec.nested and not (spec.split_by and seen_tables):
            raise ValueError(
                f"{spec.table} is nested, so it must be split and cannot come first"
            )
        if not spec.needs <= seen_tables:
            raise ValueError(
                f"{spec.table} is matched on {sorted(spec.needs - seen_tables)}, which must come before it"
            )
        seen_tables.add(spec.table)
    output_columns = [name for spec in specs for name in spec.published]
    duplicate_columns = sorted(
        {name for name in output_columns if output_columns.count(name) > 1}
    )
    if duplicate_columns:
        raise ValueError(
            f"several parts publish {duplicate_columns}; give them prefixes"
        )
