"""Raw-to-bronze ingestion for a source that delivers full snapshots and has no change feed of its own."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, to_json, unhex

from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import add_window_measures, count_before
from tillhouse.plans.retail import CHANGE_ID, LOAD_DATE, RAW, SOURCES
from tillhouse.session import run_concurrently
from tillhouse.sources.key_ranges import partition_by_key_range, prune_by_key_range
from tillhouse.sources.schema import TableSpec
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming.ingest import ingest, read_bronze
from tillhouse.streaming.landing import Landing

# Each table here holds the key and hash of every bronze row state, up to the change ID stored as its position.
NAMESPACE = "handover"


def ingest_raw_to_bronze(
    warehouse: Warehouse,
    landing: Landing,
    load_date: date,
    names: Collection[str] = SOURCES,
) -> None:
    """Land the raw rows missing from bronze as changes for `load_date`, and ingest them.

    Rows are compared by key and hash, so each bronze row is read only once, when it is new.
    Previously landed changes are ingested first, so rerunning an interrupted or completed call is idempotent.
    """

    def land_new_rows(name: str) -> None:
        spec = SOURCES[name]
        state_table = warehouse.table(NAMESPACE, f"{name}_states")
        _sync_known_states(state_table, warehouse, landing, spec)
        raw_df = warehouse.table(RAW, name).read().withColumn("digest", _hash_row(spec))
        unmatched_df = anti_join(
            raw_df,
            prune_by_key_range(state_table.read(), raw_df.select(spec.key)).select(
                "digest"
            ),
            "digest",
        )
        with staged(unmatched_df.drop("digest").distinct()) as new_states_df:
            if not new_states_df.isEmpty():
                landing.land(
                    {
                        name: _assign_change_ids(
                            new_states_df, int(state_table.position() or 0), load_date
                        )
                    },
                    [name],
                )
                _sync_known_states(state_table, warehouse, landing, spec)

    run_concurrently(warehouse.spark, land_new_rows, names)


def _hash_row(spec: TableSpec) -> Column:
    """Hash all source columns with SHA-256. Serializing them as a JSON string array keeps the input unambiguous."""
    return unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in spec.columns))), 256)
    )


def _sync_known_states(
    state_table: Table, warehouse: Warehouse, landing: Landing, spec: TableSpec
) -> None:
    """Ingest landed changes and append the keys and hashes of new bronze rows to `state_table`."""
    ingest(landing, warehouse, [spec.name])
    bronze_df = read_bronze(warehouse, spec.name)
    if (checkpoint := state_table.position()) is not None:
        bronze_df = bronze_df.where(col(CHANGE_ID) > int(checkpoint))
    (max_change_id,) = bronze_df.agg(F.max(CHANGE_ID).cast("string")).first()
    if max_change_id is not None or not state_table.exists():
        states_df = bronze_df.select(
            spec.key, _hash_row(spec).alias("digest")
        ).distinct()
        state_table.append(
            states_df if checkpoint else partition_by_key_range(states_df, [spec.key]),
            max_change_id,
        )


def _assign_change_ids(
    df: DataFrame, last_change_id: int, load_date: date
) -> DataFrame:
    """Assign distinct rows sequential IDs after `last_change_id`. Ordering by value makes retries deterministic."""
    return add_window_measures(df, [], df.columns, _earlier=count_before()).select(
        *df.columns,
        (last_change_id + col("_earlier") + 1).alias(CHANGE_ID),
        lit(load_date).alias(LOAD_DATE),
    )
