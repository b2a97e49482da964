"""Data quality checks that find violations, and quality gates that compare failure counts with thresholds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.clock import timestamp_or_now, seconds_between
from tillhouse.operators.columns import union_with_label, union_all

PASS, WARN, ERROR = "pass", "warn", "error"


class CheckFailedError(ValueError):
    """Raised when rows fail a data quality check."""


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a named data quality check on a column.

    More than `warn_above` failures produce a warning. More than `error_above` produce an error,
    unless the severity is `WARN`.
    """

    name: str
    column: str
    _: KW_ONLY
    severity: str = ERROR
    warn_above: int = 0
    error_above: int = 0

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"the severity of {self.name} must be {WARN} or {ERROR}, not {self.severity!r}"
            )

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""

    def status(self, failure_count: Column) -> Column:
        """Map a failure count to a pass, warn or error status."""
        is_error = lit(self.severity == ERROR) & (failure_count > self.error_above)
        return (
            when(is_error, ERROR)
            .when(failure_count > self.warn_above, WARN)
            .otherwise(PASS)
        )

    def result(self, failure_count: Column) -> Column:
        """Return this check's report row as a struct."""
        return struct(
            lit(self.name).alias("check_name"),
            lit(self.column).alias("column_name"),
            failure_count.alias("failures"),
            self.status(failure_count).alias("status"),
        )

    def require(self, df: DataFrame) -> None:
        """Raise on any violation, regardless of thresholds. Can be passed as the `check` of a table write."""
        require_no_violations(
            self.violations(df), f"{self.name} failed on {self.column}"
        )


@dataclass(frozen=True)
class RowCheck(Check):
    """Fails on each row for which the SQL `condition` is false. A null condition passes."""

    condition: str

    @property
    def fails(self) -> Column:
        """Predicate that is true for rows that fail the check."""
        return ~expr(self.condition)

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.fails)


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Fails once for each duplicated non-null value in each group defined by the `within` columns."""

    within: tuple[str, ...] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        groups = df.where(isnotnull(self.column)).groupBy(self.column, *self.within)
        return groups.agg(count("*").alias("row_count")).where("row_count > 1")


@dataclass(frozen=True)
class QueryCheck(Check):
    """Fails once for each row that `query` returns. Use for checks that need a join or an aggregation."""

    query: Callable[[DataFrame], DataFrame]

    def violations(self, df: DataFrame) -> DataFrame:
        return self.query(df)


@dataclass(frozen=True)
class NotEmptyCheck(Check):
    """Fails once if there are no rows."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.agg(count("*").alias("row_count")).where("row_count = 0")


def not_null(column: str, name: str = "not_null", **options: str | int) -> RowCheck:
    """Build a check that `column` contains no nulls."""
    return RowCheck(name, column, f"`{column}` IS NOT NULL", **options)


def unique(column: str, *within: str, **options: str | int) -> UniqueCheck:
    """Build a check that `column` is unique in each group defined by the `within` columns."""
    return UniqueCheck("unique", column, within, **options)


def known(column: str, reference_df: DataFrame, **options: str | int) -> QueryCheck:
    """Build a referential integrity check: each non-null value must exist in the same column of `reference_df`."""

    def find_orphan_values(df: DataFrame) -> DataFrame:
        return (
            df.select(column)
            .dropna()
            .distinct()
            .join(reference_df.select(column).distinct(), column, "left_anti")
        )

    return QueryCheck("known", column, find_orphan_values, **options)


def not_empty(**options: str | int) -> NotEmptyCheck:
    """Build a check that the table has at least one row."""
    return NotEmptyCheck("not_empty", "*", **options)


def fails_any_check(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true for rows that fail any of the checks."""
    return reduce(or_, (check.fails for check in checks))


def failed_check_names(checks: Sequence[RowCheck]) -> Column:
    """Return the names of the checks that a row fails, as an array."""
    return array_compact(array(*(when(check.fails, check.name) for check in checks)))


def faults(checks: Sequence[RowCheck]) -> Column:
    """Return `failed_check_names` as a comma-separated string, or null if all checks pass."""
    return when(fails_any_check(checks), array_join(failed_check_names(checks), ","))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `CheckFailedError` with an example row if there are any violations."""
    example = violations.first()
    if example is not None:
        raise CheckFailedError(f"{message}, for example {example.asDict()}")


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. All row-level checks share a single pass over the table."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    results = [
        check.violations(df).agg(array(check.result(count("*"))).alias("lines"))
        for check in checks
        if check not in row_checks
    ]
    if row_checks:
        result_cols = (check.result(count_if(check.fails)) for check in row_checks)
        results.append(df.agg(array(*result_cols).alias("lines")))
    return union_all(results).select(inline("lines"))


def gate(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run every table's checks. `may_proceed` is the same on all rows, and false if any check has error status."""
    report = union_with_label(
        "table_name", {name: run_checks(tables[name], checks[name]) for name in checks}
    )
    return _add_gate_result(report.agg(collect_list(struct("*")).alias("lines")))


def run_gate_per_group(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[RowCheck]],
    group_col: str,
) -> DataFrame:
    """Like `gate`, but evaluated separately for each value of `group_col` found in any of the tables."""
    checks_by_flag = {
        f"{table}_{i}": (table, check)
        for table in checks
        for i, check in enumerate(checks[table])
    }

    def flag_failures(name: str) -> DataFrame:
        flags = {
            flag: check.fails if table == name else lit(False)
            for flag, (table, check) in checks_by_flag.items()
        }
        return tables[name].withColumns(flags).select(group_col, *flags)

    result_cols = (
        check.result(count_if(flag)) for flag, (_, check) in checks_by_flag.items()
    )
    return _add_gate_result(
        union_all(map(flag_failures, checks))
        .groupBy(group_col)
        .agg(array(*result_cols).alias("lines")),
        group_col,
    )


def _add_gate_result(reports: DataFrame, *group_cols: str) -> DataFrame:
    may_proceed = forall("lines", lambda result: result["status"] != ERROR)
    return reports.select(
        *group_cols, inline("lines"), may_proceed.alias("may_proceed")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_with_label(
        "table_name",
        {name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()},
    )


def check_freshness(
    sources: Mapping[str, DataFrame],
    cursor_col: str,
    as_of: datetime | None,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Check the age of each source's latest row against the thresholds. A source with no timestamps is an error."""
    latest_df = union_with_label(
        "source_table",
        {
            name: df.agg(F.max(cursor_col).alias("newest"))
            for name, df in sources.items()
        },
    )
    age = seconds_between(col("newest"), timestamp_or_now(as_of)).cast("bigint")
    status = (
        when(age.isNull() | (age > error_after.total_seconds()), ERROR)
        .when(age > warn_after.total_seconds(), WARN)
        .otherwise(PASS)
    )
    return latest_df.withColumns({"age_seconds": age, "status": status})
