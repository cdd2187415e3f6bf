"""Atomic writes on plain files: write to a new folder, then commit a new pointer file.

Overwriting a path in place leaves it empty if the job fails, and Spark cannot overwrite a path it
is reading from. Data is therefore always written to new folders, and a small pointer file lists
the folders that make up each table version::

    data/<write>/month=2025-01/part-*.parquet
    versions/0000000007.json

A write is invisible until its pointer file is created, and files are never overwritten. If an
upsert replaces some of a folder's files, the pointer lists the remaining files instead.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.filesystem import Folder, UniqueFolder
from tallyward.functions.dates import month_partition
from tallyward.session import session_settings
from tallyward.storage.formats import PARQUET, FileFormat
from tallyward.storage.layouts import MONTH_PARTITION_COLUMN, Layout, rebalanced

# Metadata columns that ``scan`` can add: file path relative to the data folder, and row index.
FILE, ROW = "_file", "_row"
ROWS_PER_FILE = 1_000_000
# Maximum number of live writes per month before ``merge_small_writes`` compacts some of them.
MAX_LIVE_WRITES = 8

_UNPARTITIONED = ""
# A task that writes to more months than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 24}


@dataclass(frozen=True)
class TableSnapshot:
    """Metadata for written data: its JSON schema, folders per month and reader options."""

    schema: Mapping[str, Any] | None = None
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    reading: Mapping[str, Any] = field(default_factory=dict)

    def entries(self, months: Collection[str] | None = None) -> list[str]:
        """List the folders and individual files, optionally only those for ``months``."""
        return [
            entry
            for month, entries in self.folders.items()
            if months is None or month in months
            for entry in entries
        ]

    def plus(self, other: TableSnapshot) -> TableSnapshot:
        """Combine two snapshots with the same schema so they can be committed together."""
        months = dict.fromkeys([*self.folders, *other.folders])
        return replace(
            self, folders={m: self.entries([m]) + other.entries([m]) for m in months}
        )


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus commits made through this instance.

    If ``month_of`` is set, rows are partitioned by the month of that date column, in files of at
    most ``rows_per_file`` rows. ``properties`` holds small metadata values committed atomically
    with the data, such as the last assigned id. Only one writer is supported at a time: a commit
    raises ``FileExistsError`` if another writer committed first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month_of: str | None = None,
        file_format: FileFormat = PARQUET,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.path = path
        self.month_of = month_of
        self.file_format = file_format
        self.rows_per_file = rows_per_file
        self.contents = TableSnapshot()
        self.properties: dict[str, Any] = {}
        self.after_commit: list[Callable[[], None]] = []
        self._pointers = Folder(spark, f"{path}/versions")
        self._own_writes: dict[str, UniqueFolder] = {}
        self.version = self._latest_version()
        if self.exists:
            pointer = json.loads(
                self._pointers.read_text(_pointer_file_name(self.version))
            )
            self.contents = TableSnapshot(**pointer["contents"])
            self.properties = pointer["properties"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def months(self) -> list[str]:
        return sorted(self.contents.folders)

    @property
    def folders(self) -> list[str]:
        """Data paths of the current version, for readers that do not use this class."""
        return self._paths(self.contents)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``months``. Other partitions are not listed."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.scan(self.contents, months)

    def scan(
        self,
        snapshot: TableSnapshot,
        months: Collection[str] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a committed or staged snapshot of this table."""
        schema = StructType.fromJson(snapshot.schema)
        if paths := self._paths(snapshot, months):
            rows = self.spark.read.load(paths, schema=schema, **snapshot.reading)
            file_path = F.substring_index(
                "_metadata.file_path", "/", -3 if self.month_of else -2
            )
            row_index = F.col("_metadata.row_index")
        else:
            null_columns = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            rows = self.spark.range(0).select(*null_columns).limit(0)
            file_path = F.lit(None).cast("string")
            row_index = F.lit(None).cast("bigint")
        return (
            rows.withColumns({FILE: file_path, ROW: row_index}) if with_file else rows
        )

    def stage(
        self, rows: DataFrame, layout: Layout = rebalanced, sort: bool = True
    ) -> TableSnapshot:
        """Write rows without committing them. ``layout`` only applies to partitioned tables.

        With ``sort=False``, each task keeps one file open per month instead of sorting its rows.
        """
        write_folder = UniqueFolder(self.spark, f"{self.path}/data")
        self._own_writes[write_folder.name] = write_folder
        writer = rows.write
        if self.month_of:
            partitioned = layout(
                rows.withColumn(MONTH_PARTITION_COLUMN, month_partition(self.month_of))
            )
            writer = partitioned.write.partitionBy(MONTH_PARTITION_COLUMN).options(
                maxRecordsPerFile=self.rows_per_file
            )
        with session_settings(
            rows.sparkSession, {} if sort else _CONCURRENT_WRITER_CONF
        ):
            writer.save(
                write_folder.path,
                self.file_format.name,
                **self.file_format.write_options,
            )
        read_options = {
            "format": self.file_format.name,
            **self.file_format.read_options,
        }
        return TableSnapshot(
            rows.schema.jsonValue(), self._folders_of(write_folder), read_options
        )

    def replace(self, rows: DataFrame | TableSnapshot, **properties: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.append(rows, self.contents.entries(), **properties)

    def replace_months(
        self, rows: DataFrame | TableSnapshot, **properties: Any
    ) -> None:
        """Overwrite the month partitions present in ``rows``, leaving all others untouched."""
        staged = self._staged(rows)
        self.append(staged, self.contents.entries(staged.folders), **properties)

    def append(
        self,
        rows: DataFrame | TableSnapshot,
        without: Collection[str] = (),
        **properties: Any,
    ) -> None:
        """Append rows without rewriting data, dropping the folders or files in ``without``."""
        staged = self._staged(rows)
        retained = self._all_but(set(without))
        updated = {
            month: [*retained.get(month, ()), *added]
            for month, added in staged.folders.items()
        }
        self._commit(
            TableSnapshot(staged.schema, retained | updated, staged.reading), properties
        )

    def extend_schema(self, schema: StructType, **properties: Any) -> None:
        """Commit a schema with additional columns, which read as null for existing rows."""
        snapshot = self.contents
        self._commit(
            TableSnapshot(schema.jsonValue(), snapshot.folders, snapshot.reading),
            properties,
        )

    def compact(self, months: Collection[str] | None = None) -> None:
        """Rewrite all months, or only ``months``, into one folder each.

        Run this as scheduled maintenance. Appends never trigger it because it is a full rewrite.
        """
        self.replace_months(self.read(months))

    def merge_small_writes(
        self,
        layout: Layout = rebalanced,
        reduce_fn: Callable[[DataFrame], DataFrame] | None = None,
        max_writes: int = MAX_LIVE_WRITES,
    ) -> None:
        """Compact each month to at most ``max_writes`` writes, for jobs that append frequently.

        Compaction is size-tiered: the smallest writes are merged, and a larger one is included only
        once their combined size reaches its own, so each row is rewritten only a few times.
        ``reduce_fn`` can deduplicate or aggregate the rows being merged.
        """
        entries_to_merge = {
            month: selected
            for month, entries in self.contents.folders.items()
            if (selected := self._smallest_writes(entries, max_writes))
        }
        if entries_to_merge:
            snapshot = replace(self.contents, folders=entries_to_merge)
            rows = reduce_fn(self.scan(snapshot)) if reduce_fn else self.scan(snapshot)
            self.append(self.stage(rows, layout), snapshot.entries())

    def unused_folders(self) -> list[str]:
        """List the data folders and files that the current version does not reference."""
        write_names = Folder(self.spark, f"{self.path}/data").names()
        return [f"{self.path}/data/{entry}" for entry in self._unused(write_names)]

    def free_space(self) -> None:
        """Delete data written by this instance that the current version does not reference.

        This breaks readers of older versions, so it is a separate step. Data written by other runs
        is never deleted; ``unused_folders`` lists it for use in a retention policy.
        """
        if self._latest_version() != self.version:
            raise FileExistsError(f"another writer has changed {self.path}")
        for entry in list(self._unused(self._own_writes)):
            write_name, _, subpath = entry.partition("/")
            if subpath:
                self._own_writes[write_name].remove(subpath)
            else:
                self._own_writes.pop(write_name).remove()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Consecutive numbering avoids a listing."""

        def is_missing(version: int) -> bool:
            return self._pointers.size_of(_pointer_file_name(version)) is None

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _children(self, entry: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{entry}").names()
        return [f"{entry}/{name}" for name in names if not name.startswith(("_", "."))]

    def _all_but(self, excluded: set[str]) -> dict[str, list[str]]:
        """Return each month's entries minus ``excluded``, expanding partly excluded folders."""
        folders_to_expand = {entry.rpartition("/")[0] for entry in excluded}
        retained = defaultdict(list)
        for month, entries in self.contents.folders.items():
            for entry in entries:
                for path in (
                    self._children(entry) if entry in folders_to_expand else [entry]
                ):
                    if path not in excluded:
                        retained[month].append(path)
        return dict(retained)

    def _unused(self, write_names: Collection[str]) -> Iterator[str]:
        referenced = set(self.contents.entries())
        partly_referenced = {
            entry.rsplit("/", levels)[0] for entry in referenced for levels in (1, 2)
        }
        pending = sorted(write_names, reverse=True)
        while pending:
            if (entry := pending.pop()) in referenced:
                continue
            if entry in partly_referenced:
                pending.extend(self._children(entry))
            else:
                yield entry

    def _smallest_writes(self, entries: Sequence[str], max_writes: int) -> list[str]:
        entries_by_write = defaultdict(list)
        for entry in entries:
            entries_by_write[entry.partition("/")[0]].append(entry)
        if len(entries_by_write) <= max_writes:
            return []
        data_folder = Folder(self.spark, f"{self.path}/data")
        selected = []
        total_bytes = 0
        writes_by_size = sorted(
            (sum(map(data_folder.bytes_in, paths)), paths)
            for paths in entries_by_write.values()
        )
        for num_selected, (size, paths) in enumerate(writes_by_size):
            if num_selected > len(entries_by_write) - max_writes and size > total_bytes:
                break
            selected = selected + paths
            total_bytes = total_bytes + size
        return selected

    def _folders_of(self, write_folder: UniqueFolder) -> dict[str, list[str]]:
        if not self.month_of:
            return {_UNPARTITIONED: [write_folder.name]}
        partition_names = (name for name in write_folder.names() if "=" in name)
        return {
            name.partition("=")[2]: [f"{write_folder.name}/{name}"]
            for name in partition_names
        }

    def _paths(
        self, snapshot: TableSnapshot, months: Collection[str] | None = None
    ) -> list[str]:
        return [f"{self.path}/data/{entry}" for entry in snapshot.entries(months)]

    def _staged(self, rows: DataFrame | TableSnapshot) -> TableSnapshot:
        return rows if isinstance(rows, TableSnapshot) else self.stage(rows)

    def _commit(
        self, snapshot: TableSnapshot, property_updates: Mapping[str, Any]
    ) -> None:
        properties = {**self.properties, **property_updates}
        pointer = json.dumps({"contents": asdict(snapshot), "properties": properties})
        self._pointers.create_text(_pointer_file_name(self.version + 1), pointer)
        self.version, self.contents, self.properties = (
            self.version + 1,
            snapshot,
            properties,
        )
        for callback in self.after_commit:
            callback()


def _pointer_file_name(version: int) -> str:
    return f"{version:010d}.json"
