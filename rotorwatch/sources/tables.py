"""Parquet tables with atomic, idempotent writes.

Spark's built-in `append` and `overwrite` modes expose partial writes, and can duplicate or lose
rows when a job fails midway. Instead, each change is written to a new directory, which a single
commit file then adds to the table:

    <location>/commits/0000000007.json
    <location>/data/write=<version>-<batch>-<id>/[<partition>=<value>/...]*.parquet
    <location>/archive/write=...        replaced directories, moved here by `archive_replaced`

A table supports one writer at a time. If two write concurrently, the second commit fails. This
module never deletes data files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwatch.functions.times import utc_now
from rotorwatch.schema import SchemaError
from rotorwatch.sources.storage import Storage, Versions

CREATE = "create"
APPEND = "append"
REWRITE = "rewrite"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values of a table's first partition column; None selects the whole table.
Partitions = Collection[object] | None
Transform = Callable[[DataFrame], DataFrame]


class MissingTableError(FileNotFoundError):
    """The table does not exist."""


class ConflictError(RuntimeError):
    """A concurrent writer committed first. This write was not committed, so it is safe to retry."""


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a stream. A table commits each batch at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Commit:
    """A table version. `folders` lists added directories for appends, otherwise all live ones."""

    version: int = -1
    created_in: int = 0
    operation: str = CREATE
    committed_at: str = ""
    rows_added: int = 0
    rows_removed: int = 0
    total_rows: int = 0
    schema: str = ""
    folders: Sequence[str] = ()
    last_batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether `batch` has already been committed."""
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream, -1
        )

    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class Table:
    """A versioned Parquet table at `location`, partitioned by `partition_by`, sorted by `sort_by`.

    The first `append` or `replace` creates the table. Every write returns the number of rows
    written, and is a no-op if its `batch` has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.data_folder = f"{self.location}/data"
        self.archive_folder = f"{self.location}/archive"
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.options = dict(options or {})
        self._storage = Storage(spark, self.location)
        self._commits = Versions(self._storage, f"{self.location}/commits")

    def exists(self) -> bool:
        return self._commits.newest() >= 0

    def head(self) -> Commit:
        """Return the latest commit."""
        head = self._head_or_blank()
        if head.version < 0:
            raise MissingTableError(
                f"no table at {self.location}; create or load it first"
            )
        return head

    def at(self, version: int | None) -> Commit:
        """Return the commit for `version`, or the latest commit if it is None."""
        return self.head() if version is None else Commit(**self._commits.read(version))

    def is_empty(self) -> bool:
        return not self.head().total_rows

    def folders(
        self, partitions: Partitions = None, version: int | None = None
    ) -> set[str]:
        """Return the data directories for `partitions` as of `version` (default: latest)."""
        commit = self.at(version)
        data_dirs = set(commit.folders)
        while commit.operation == APPEND and commit.version > 0:
            commit = self.at(commit.version - 1)
            data_dirs.update(commit.folders)
        if partitions is None:
            return data_dirs
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return {
            path
            for path in data_dirs
            if _parse_partition_value(path) in partition_values
        }

    def partitions_met_by(self, df: DataFrame, expr: str) -> list[str]:
        """Return existing partitions matching `expr` over `df`; `expr` may have any cardinality."""
        existing = set(map(_parse_partition_value, self.folders())) - {NULL_PARTITION}
        if not existing:
            return []
        matched_df = df.selectExpr(f"string({expr}) AS value").filter(
            F.col("value").isin(existing)
        )
        return [row.value for row in matched_df.distinct().collect()]

    def create(
        self, schema: StructType, recreate: bool = False, **properties: int
    ) -> Table:
        """Create the table if it does not exist. `recreate` drops its rows and stream progress."""
        version = self._commits.newest() + 1
        commit = Commit(
            version, created_in=version, schema=schema.json(), properties=properties
        )
        if recreate:
            self._publish(commit)
        elif version == 0:
            # A conflict only means that another job created the table concurrently.
            with suppress(ConflictError):
                self._publish(commit)
        return self

    def read(
        self, partitions: Partitions = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot as of `version` (default: latest), isolated from later writes."""
        return self._read(self.at(version), partitions).drop("write")

    def read_with_batches(self) -> DataFrame:
        """Read the table with a leading 1-based `batch_no`, null if not written by a micro-batch."""
        df = self._read(self.head(), None)
        batch_no_expr = "try_cast(split_part(write, '-', 2) AS bigint) + 1 AS batch_no"
        return df.selectExpr(batch_no_expr, "*").drop("write")

    def read_files(self, schema: StructType) -> DataFrame:
        """Read all files under the data directory, bypassing the commit log."""
        paths = [self.data_folder] if self._storage.exists(self.data_folder) else []
        return self._scan(schema, paths, recursiveFileLookup="true")

    def history(self) -> DataFrame:
        """Return one row per commit since the table was last created."""
        head = self.head()
        log_schema = (
            "version long, operation string, committed_at timestamp_ntz, "
            "rows_added long, rows_removed long, total_rows long"
        )
        log_df = self.spark.read.json(self._commits.folder, log_schema, mode="FAILFAST")
        return log_df.filter(F.col("version").between(head.created_in, head.version))

    def size_bytes(self) -> int:
        """Return the total size of the current version's data files."""
        return sum(
            self._storage.size(f"{self.data_folder}/{path}") for path in self.folders()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files. Skewed partitions are still split across tasks."""
        return df.hint("rebalance", *self.partition_by)

    def append(
        self, df: DataFrame, batch: Batch | None = None, **properties: int
    ) -> int:
        """Append rows and set `properties` in the same commit."""
        base = self._head_or_blank()
        base = replace(base, properties=base.properties | properties)
        return self._write(
            base, APPEND, _align_to_table_schema(df, base, self.location), (), batch
        )

    def replace(self, df: DataFrame, partitions: Partitions = None) -> int:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        base = self._head_or_blank()
        output_df = (
            df
            if partitions is None
            else _align_to_table_schema(df, base, self.location)
        )
        return self._write(base, REWRITE, output_df, partitions, None)

    def update(
        self,
        transform: Transform,
        partitions: Partitions = None,
        batch: Batch | None = None,
        version: int | None = None,
    ) -> int:
        """Rewrite the rows by applying `transform`. If given, `version` must still be current."""
        base = self.at(version)
        updated_df = transform(self.read(partitions, base.version))
        return self._write(
            base,
            REWRITE,
            _align_to_table_schema(updated_df, base, self.location),
            partitions,
            batch,
        )

    def compact(self) -> None:
        """Rewrite the table into fewer, larger files."""
        self.update(self.clustered)

    def replaced_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List data directories not referenced by any version within the `retention` period."""
        commit, retained_dirs = self.head(), self.folders()
        cutoff = utc_now() - retention
        while (
            retention
            and commit.version
            and datetime.fromisoformat(commit.committed_at) > cutoff
        ):
            if commit.operation != APPEND:
                retained_dirs |= self.folders(version=commit.version - 1)
            commit = self.at(commit.version - 1)
        retained_writes, candidates = {
            path.partition("/")[0] for path in retained_dirs
        }, []
        for write_dir in self._storage.names(self.data_folder):
            if write_dir not in retained_dirs:
                candidates += (
                    self._partitions_in(write_dir)
                    if write_dir in retained_writes
                    else [write_dir]
                )
        return [path for path in candidates if path not in retained_dirs]

    def archive_replaced(self, retention: timedelta = timedelta(0)) -> None:
        """Move the directories listed by `replaced_folders` to the archive.

        Only the table's writer should call this. Old versions remain readable, but reads planned
        before the move will fail, so `retention` should exceed the longest-running read.
        """
        for stale_dir in self.replaced_folders(retention):
            is_partially_archived = self._storage.exists(
                f"{self.archive_folder}/{stale_dir}"
            )
            for path in (
                self._partitions_in(stale_dir) if is_partially_archived else [stale_dir]
            ):
                self._storage.move(
                    f"{self.data_folder}/{path}", f"{self.archive_folder}/{path}"
                )

    def _write(
        self,
        base: Commit,
        operation: str,
        df: DataFrame,
        replaced_partitions: Partitions,
        batch: Batch | None,
    ) -> int:
        if base.includes(batch):
            return 0
        retained_dirs = set()
        rows_removed = base.total_rows if operation == REWRITE else 0
        if rows_removed and (
            retained_dirs := self.folders() - self.folders(replaced_partitions)
        ):
            rows_removed = self.read(replaced_partitions, base.version).count()
        write_dir = f"write={base.version + 1}-{batch.number if batch else ''}-{uuid4().hex[:12]}"
        rows_added = self._write_files(df, write_dir)
        added_dirs = (
            self._partitions_in(write_dir) if self.partition_by else [write_dir]
        )
        commit = replace(
            base,
            version=base.version + 1,
            operation=operation,
            rows_added=rows_added,
            rows_removed=rows_removed,
            total_rows=base.total_rows + rows_added - rows_removed,
            schema=df.schema.json(),
            folders=sorted(retained_dirs.union(added_dirs if rows_added else ())),
            last_batches=base.last_batches
            | ({batch.stream: batch.number} if batch else {}),
        )
        self._publish(commit)
        return rows_added

    def _write_files(self, df: DataFrame, write_dir: str) -> int:
        observation = Observation()
        df = df.observe(observation, F.expr("count(*) AS rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.options(**self.options)
        writer.parquet(
            f"{self.data_folder}/{write_dir}", partitionBy=list(self.partition_by)
        )
        return observation.get["rows"]

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._storage.names(f"{self.data_folder}/{write_dir}")
        ]

    def _publish(self, commit: Commit) -> None:
        timestamped_commit = replace(commit, committed_at=utc_now().isoformat())
        try:
            self._commits.publish(commit.version, asdict(timestamped_commit))
        except FileExistsError as error:
            raise ConflictError(
                f"another writer changed {self.location} meanwhile"
            ) from error

    def _head_or_blank(self) -> Commit:
        version = self._commits.newest()
        return self.at(version) if version >= 0 else Commit()

    def _read(self, commit: Commit, partitions: Partitions) -> DataFrame:
        data_dirs = self.folders(partitions, commit.version)
        read_schema = commit.columns().add("write", "string")

        def scan_dirs(base_path: str, names: set[str]) -> DataFrame:
            paths = [f"{base_path}/{name}" for name in sorted(names)]
            return self._scan(read_schema, paths, basePath=base_path).select(
                read_schema.names
            )

        stale_dirs = data_dirs - self.folders()
        archived_dirs = {
            path
            for path in stale_dirs
            if self._storage.exists(f"{self.archive_folder}/{path}")
        }
        df = scan_dirs(self.data_folder, data_dirs - archived_dirs)
        return (
            df.union(scan_dirs(self.archive_folder, archived_dirs))
            if archived_dirs
            else df
        )

    def _scan(self, schema: StructType, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            # LIMIT 0 yields an empty relation, which lets Spark optimize away joins and unions.
            null_exprs = [
                f"cast(NULL AS {col.dataType.simpleString()}) {col.name}"
                for col in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return (
            self.spark.read.schema(schema)
            .options(**self.options, **options)
            .parquet(*paths)
        )


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]


def _align_to_table_schema(df: DataFrame, commit: Commit, location: str) -> DataFrame:
    """Reorder columns to match the table, raising `SchemaError` if names or types differ."""
    table_schema = commit.columns() if commit.schema else df.schema
    expected_dtypes = {(col.name, col.dataType.simpleString()) for col in table_schema}
    if mismatches := sorted(" ".join(col) for col in expected_dtypes ^ set(df.dtypes)):
        raise SchemaError(f"rows do not fit {location}: {', '.join(mismatches)}")
    return df if df.columns == table_schema.names else df.select(table_schema.names)
