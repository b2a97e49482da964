"""Tests for warehouse tables, the model registry and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support import assert_rows, create_session_with_settings
from tillhouse.operators import quality
from tillhouse.operators.merge import replace_groups, upsert_into
from tillhouse.sources import scratch
from tillhouse.sources.key_ranges import FILE_BYTES_SETTING
from tillhouse.sources.models import ModelRegistry
from tillhouse.sources.warehouse import MAX_SMALL_FILES, MissingTableError, Table


def test_table_does_not_exist_before_first_write(table):
    assert not table.exists()
    assert table.position() is None
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2), "first")
    with pytest.raises(Exception, match="task lost"):
        table.replace(
            spark.range(9).where(assert_true(col("id") < 8, "task lost").isNull()),
            "second",
        )
    assert_rows(table.read(), [(0,), (1,)])
    assert table.position() == "first"
    assert_rows(table.replace(spark.range(1)), [(0,)])


def test_failed_quality_check_prevents_commit(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(quality.CheckFailedError):
        table.replace(
            spark.range(2).union(spark.range(2)), check=quality.unique("id").require
        )
    assert_rows(table.read(), [(0,)])


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.read(), [(10,), (11,)])


def test_only_superseded_folders_are_unused(spark, table):
    for write in (table.replace, table.replace, table.append):
        write(spark.range(1))
    assert_rows(table.read(), [(0,), (0,)])
    assert [Path(folder).name for folder in table.unused_folders()] == ["00000001"]


def test_append_compacts_small_files_when_count_exceeds_limit(spark, table):
    table.append(spark.range(0, 100, numPartitions=MAX_SMALL_FILES + 1))
    compacted_df = table.append(spark.range(100, 101, numPartitions=1))
    assert len(compacted_df.inputFiles()) <= 2
    assert_rows(compacted_df, spark.range(101).collect())


def test_upserting_recent_keys_does_not_rewrite_old_files(spark, tmp_path):
    session = create_session_with_settings(spark, {FILE_BYTES_SETTING: "20000"})

    def create_batch(first_id, last_id, version):
        return session.range(first_id, last_id + 1).selectExpr(
            "id", f"{version} AS version", "xxhash64(id) AS filler"
        )

    table = Table(session, str(tmp_path))
    table.replace(create_batch(0, 19_999, 0))
    upsert_into(table, create_batch(0, 19_999, 1).where("id % 100 = 0"), ["id"])
    files_before = set(table.read().inputFiles())
    upsert_into(table, create_batch(19_990, 20_009, 2), ["id"])
    upsert_into(table, create_batch(30_000, 30_000, 3), ["id"])

    assert len(files_before) >= 8
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_rows(
        table.read().groupBy("version").count(),
        [(0, 19_790), (1, 200), (2, 20), (3, 1)],
    )


def test_replace_groups_handles_null_keys_and_keys_outside_file_ranges(spark, tmp_path):
    session = create_session_with_settings(spark, {FILE_BYTES_SETTING: "1000"})
    table = Table(session, str(tmp_path))
    schema = "key int, note string"
    table.replace(session.createDataFrame([(None, "old"), (1, "old")], schema))
    for row in [(None, "new"), (2, "new")]:
        updates_df = session.createDataFrame([row], schema)
        replace_groups(table, updates_df.select("key"), updates_df)
    assert_rows(table.read(), [(None, "new"), (1, "old"), (2, "new")])


def test_models_are_routed_to_layers_and_resolved_by_name(spark, warehouse):
    models = ModelRegistry(warehouse)
    models.store("padded", spark.range(3), " gold ")
    models.store("plain", spark.range(2))
    models.inline("unstored", spark.range(1))
    assert list(warehouse.tables()) == [("gold", "padded"), ("sandbox", "plain")]
    assert_rows(
        models.sql("SELECT * FROM {padded} EXCEPT SELECT * FROM {unstored}"),
        [(1,), (2,)],
    )
    with pytest.raises(MissingTableError):
        ModelRegistry(warehouse).read("unstored")


def test_staging_uses_shared_folder_and_cleans_up_on_exit(spark):
    shared_folder = Path(urlparse(scratch.get_shared_folder(spark)).path)
    with scratch.staged(spark.range(3)) as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(shared_folder)
        assert staged_df.count() == 3
    assert not file.exists()
    assert shared_folder.exists()


def test_remove_part_rejects_paths_outside_scratch_folder(spark, tmp_path):
    folder = scratch.create_scratch_folder(spark)
    for path in (str(tmp_path), f"{folder.path}/../other", f"{folder.path}-other"):
        with pytest.raises(ValueError, match="not inside"):
            folder.remove_part(path)
