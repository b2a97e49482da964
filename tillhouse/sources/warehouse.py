"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed job would lose the table. Each write
therefore goes to a new version folder, and a commit marker, written last, makes it current:

    <root>/<namespace>/<table>/00000007/part-*.parquet
    <root>/<namespace>/<table>/00000007/_published.json

Concurrent writers to a table are not supported. This module never deletes files; see `Table.unused_folders`.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.key_ranges import (
    MIN_FILES,
    get_target_file_bytes,
    partition_by_key_range,
    prune_by_key_range,
)
from tillhouse.sources.nested import NestedTable
from tillhouse.sources.sieve import transform_candidates, prefilter_by_keys

COMMIT_MARKER = "_published.json"

# Files below this fraction of the target size are compacted by every `revise`, and by `append` if there are too many.
SMALL_FILE_SHARE = 1 / 8
MAX_SMALL_FILES = 64


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its folder, plus the files retained from earlier versions and their sizes.

    `schema` is the physical file schema. For a `NestedTable`, `nesting` holds its array and logical column names.
    """

    folder: str
    schema: dict
    kept_files: dict[str, int]
    position: str | None
    nesting: dict[str, list[str]] | None = None


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    A write may record a `position`, the input offset processed so far. It is committed
    atomically with the data, so a restarted job can skip input it has already processed.
    """

    spark: SparkSession
    path: str

    def edition(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        for folder in reversed(self._folders()):
            marker_path = f"{self.path}/{folder}/{COMMIT_MARKER}"
            if files.glob_exists(self.spark, marker_path):
                return TableVersion(
                    **json.loads(files.read_text(self.spark, marker_path))
                )
        return None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.edition() is not None

    def position(self) -> str | None:
        """Return the input position recorded by the latest commit, if any."""
        version = self.edition()
        return version and version.position

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the returned DataFrame."""
        return self.read_nested().flat()

    def read_nested(self) -> NestedTable:
        """Read the current version in its stored layout, without exploding array columns."""
        return self._rows(self._current())

    def written_after(self, folder: str) -> DataFrame:
        """Read the current rows in version folders newer than `folder`, a superset of the rows changed since then."""
        return self._rows(self._current(), after=folder).flat()

    def replace(
        self,
        rows: DataFrame | NestedTable,
        position: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`. `check` validates the written data and may raise to abort the commit."""
        return self._publish(rows, {}, position, check)

    def append(self, rows: DataFrame, position: str | None = None) -> DataFrame:
        """Append `rows`, creating the table if needed. A nested table is flattened and fully rewritten."""
        version = self.edition()
        if version and version.nesting:
            return self.replace(
                self.read().unionByName(rows, allowMissingColumns=True), position
            )
        kept_files = self._files(version) if version else {}
        small_files = self._small(kept_files)
        if len(small_files) > MAX_SMALL_FILES:
            compacted_df = self._scan(version, small_files).coalesce(
                1 + sum(small_files.values()) // get_target_file_bytes(self.spark)
            )
            rows = rows.unionByName(compacted_df)
            kept_files = _exclude_files(kept_files, small_files)
        return self._publish(rows, kept_files, position)

    def revise(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        position: str | None = None,
    ) -> DataFrame:
        """Apply `transform` as a copy-on-write update, rewriting only small files and those matching `keys_df`.

        `transform` must leave non-matching rows unchanged, since it may receive only some of them.
        Large rewrites are range-partitioned by key, one file per range. Updates mostly affect recent
        keys, so later rewrites skip the files with older keys. A nested table is flattened and fully rewritten.
        """
        version = self._current()
        if version.nesting:
            return self.replace(transform(self.read()), position)
        current_files = self._files(version)
        large_files = _exclude_files(current_files, self._small(current_files))
        kept_files = (
            _exclude_files(
                large_files, self._files_holding(version, large_files, keys_df)
            )
            if large_files
            else {}
        )
        files_to_rewrite = _exclude_files(current_files, kept_files)

        df = transform_candidates(
            self._scan(version, files_to_rewrite), keys_df, transform
        )
        # When existing files are retained, partitioning is worthwhile even for just two key ranges.
        df = partition_by_key_range(
            df,
            keys_df.columns,
            sum(files_to_rewrite.values()),
            2 if kept_files else MIN_FILES,
        )
        return self._publish(df, kept_files, position)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier or failed writes, for cleanup by a retention policy."""
        version = self._current()
        referenced = {name.split("/")[0] for name in version.kept_files}
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if name < version.folder and name not in referenced
        ]

    def _publish(
        self,
        rows: DataFrame | NestedTable,
        kept_files: dict[str, int],
        position: str | None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        folder = f"{max(map(int, self._folders()), default=0) + 1:08d}"
        table = NestedTable.of(rows)
        files.writer_without_success_file(table.rows).parquet(f"{self.path}/{folder}")
        nesting = (
            {"lists": list(table.lists), "columns": list(table.columns)}
            if table.lists
            else None
        )
        version = TableVersion(
            folder, table.rows.schema.jsonValue(), kept_files, position, nesting
        )
        written_df = self._rows(version).flat()
        if check is not None:
            check(written_df)
        files.write_text(
            self.spark,
            f"{self.path}/{folder}/{COMMIT_MARKER}",
            json.dumps(asdict(version)),
        )
        return written_df

    def _current(self) -> TableVersion:
        version = self.edition()
        if version is None:
            raise MissingTableError(f"{self.path} has not been built")
        return version

    def _folders(self) -> list[str]:
        return sorted(
            _get_path_suffix(path, 1)
            for path in files.glob_sizes(self.spark, f"{self.path}/{'[0-9]' * 8}")
        )

    def _files(self, version: TableVersion) -> dict[str, int]:
        added_files = files.glob_sizes(
            self.spark, f"{self.path}/{version.folder}/*.parquet"
        )
        return version.kept_files | {
            _get_path_suffix(path, 2): size for path, size in added_files.items()
        }

    def _small(self, file_sizes: dict[str, int]) -> dict[str, int]:
        threshold_bytes = get_target_file_bytes(self.spark) * SMALL_FILE_SHARE
        return {
            name: size for name, size in file_sizes.items() if size < threshold_bytes
        }

    def _files_holding(
        self, version: TableVersion, relative_paths: Collection[str], keys_df: DataFrame
    ) -> set[str]:
        file_column = substring_index("_metadata.file_path", "/", -2).alias("_file")
        stored_df = prefilter_by_keys(
            prune_by_key_range(self._scan(version, relative_paths), keys_df).select(
                *keys_df.columns, file_column
            ),
            keys_df,
        ).alias("stored")
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"wanted.{key}"))
            for key in keys_df.columns
        ]
        matched_df = stored_df.join(
            keys_df.distinct().alias("wanted"), join_condition, "left_semi"
        )
        return {name for (name,) in matched_df.select("_file").distinct().collect()}

    def _rows(self, version: TableVersion, after: str = "") -> NestedTable:
        df = self._scan(
            version,
            [
                name
                for name in (version.folder, *version.kept_files)
                if name[:8] > after
            ],
        )
        if version.nesting is None:
            return NestedTable.of(df)
        return NestedTable(
            df, tuple(version.nesting["lists"]), tuple(version.nesting["columns"])
        )

    def _scan(
        self, version: TableVersion, relative_paths: Collection[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(
            *(f"{self.path}/{relative_path}" for relative_path in relative_paths)
        )


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one namespace per layer."""

    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        files.make_folder(self.spark, self.path(namespace))

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, self.path(namespace, name))

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all tables with a committed version, keyed by (namespace, name)."""
        markers = files.glob_sizes(self.spark, self.path("*", "*", "*", COMMIT_MARKER))
        identifiers = sorted({tuple(path.split("/")[-4:-2]) for path in markers})
        return {identifier: self.table(*identifier) for identifier in identifiers}


def _exclude_files(
    file_sizes: dict[str, int], excluded: Collection[str]
) -> dict[str, int]:
    return {name: size for name, size in file_sizes.items() if name not in excluded}


def _get_path_suffix(path: str, num_parts: int) -> str:
    return "/".join(path.split("/")[-num_parts:])
