"""Compact a change feed to its distinct row states, so that silver rebuilds read less data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by

from tillhouse.operators.quality import require_no_violations
from tillhouse.plans.retail import CHANGE_ID, LOAD_DATE
from tillhouse.sources.warehouse import Table


def deduplicate_states(changes: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `state_columns`, keeping the last change to land so that each key's current row is preserved."""
    return changes.groupBy(*state_columns).agg(
        F.max(CHANGE_ID).alias(CHANGE_ID),
        max_by(LOAD_DATE, CHANGE_ID).alias(LOAD_DATE),
        count("*").alias("copies"),
        F.min(LOAD_DATE).alias("first_load_date"),
    )


def require_same_states(
    changes: DataFrame, compacted_df: DataFrame, state_columns: Sequence[str]
) -> None:
    """Raise unless the states and copy counts in `compacted_df` reconcile exactly with `changes`."""
    signed_counts_df = changes.select(
        *state_columns, lit(-1).alias("copies")
    ).unionByName(compacted_df.select(*state_columns, "copies"))
    mismatches_df = (
        signed_counts_df.groupBy(*state_columns)
        .agg(F.sum("copies").alias("surplus"))
        .where("surplus <> 0")
    )
    require_no_violations(mismatches_df, "compaction lost or invented a state")


def compact_into(
    table: Table, changes: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Overwrite `table` with the compacted feed, checking the written rows for data loss before committing."""
    return table.replace(
        deduplicate_states(changes, state_columns),
        check=lambda written_df: require_same_states(
            changes, written_df, state_columns
        ),
    )
