"""List delivered files and read their bytes in line-aligned blocks.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and do not
expose a line's position in its file. Ingestion needs all of these, so tasks list and read files
through Arrow file systems instead. Python only handles I/O; decoding and parsing stay in the JVM.
The task functions are self-contained, so executors do not need this package installed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyward.filesystem import Folder
from tallyward.sources.tables import create_local_table
from tallyward.workspace import materialize

LISTING_SCHEMA = "file_path string, size bigint"
BLOCK_BYTES = 4 << 20

_MIN_TASK_BYTES = 1 << 20
# Parsing is expensive per byte, so larger tasks would leave most cores idle waiting on stragglers.
_MAX_TASK_BYTES = 32 << 20
_MAX_TASK_FILES = 1000
_LISTING_TASKS = 4


def resolve_executor_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that executors use to open a folder through Arrow."""
    return re.sub(r"\As3[an]:", "s3:", Folder(spark, path).uri)


@dataclass(frozen=True)
class FileSet:
    """A snapshot of the files under one root, as a DataFrame of relative ``file_path`` and ``size``."""

    root: str
    listing: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int
    block_bytes: int = BLOCK_BYTES

    @classmethod
    def of(cls, root: str, listing: DataFrame) -> FileSet:
        """Create a FileSet, materializing the listing so every pass and task retry sees the same files."""
        listing = materialize(listing.select("file_path", "size"), "listing")
        count, total_bytes, largest_bytes = listing.agg(
            F.count("*"), F.sum("size"), F.max("size")
        ).first()
        return cls(root, listing, count, total_bytes or 0, largest_bytes or 0)

    def blocks(self) -> DataFrame:
        """Return one row per block, with its byte ``offset`` and ``length``. Empty files get one block."""
        last_byte = F.greatest(F.col("size") - 1, F.lit(0))
        offsets = F.sequence(F.lit(0), last_byte, F.lit(self.block_bytes))
        blocks = self.listing.withColumn("offset", F.explode(offsets))
        return blocks.withColumn("length", F.lit(self.block_bytes))

    def fetch(self, blocks: DataFrame) -> DataFrame:
        """Add ``content``: the lines that start within each block, excluding any byte-order mark.

        Blocks are repartitioned before their bytes are read, so a large file is spread across many
        tasks and file content is never shuffled.
        """
        spark = blocks.sparkSession
        uri = resolve_executor_uri(spark, self.root)
        block_bytes = self.block_bytes

        def read_blocks(batches):
            import codecs
            import io

            import pyarrow as pa
            from pyarrow.fs import FileSystem

            filesystem, root = FileSystem.from_uri(uri)

            def read_aligned_block(file_path, size, offset, length):
                with io.BufferedReader(
                    filesystem.open_input_file(f"{root}/{file_path}")
                ) as file:
                    if offset:
                        file.seek(offset - 1)
                        file.readline()
                    start = file.tell()
                    content = file.read(max(0, offset + length - start))
                    if content and not content.endswith(b"\n"):
                        content += file.readline()
                content = content[: max(0, size - start)]
                return content if offset else content.removeprefix(codecs.BOM_UTF8)

            for batch in batches:
                buffer, buffered_bytes = [], 0
                block_specs = batch.select(
                    ["file_path", "size", "offset", "length"]
                ).to_pylist()
                for blocks_read, block in enumerate(block_specs, 1):
                    buffer.append(read_aligned_block(**block))
                    buffered_bytes += len(buffer[-1])
                    if buffered_bytes >= block_bytes or blocks_read == len(block_specs):
                        batch_slice = batch.slice(
                            blocks_read - len(buffer), len(buffer)
                        )
                        yield batch_slice.append_column(
                            "content", pa.array(buffer, pa.binary())
                        )
                        buffer, buffered_bytes = [], 0

        schema = StructType([*blocks.schema, StructField("content", BinaryType())])
        repartitioned = blocks.repartition(
            self._task_count(spark), "file_path", "offset"
        )
        return repartitioned.mapInArrow(read_blocks, schema)

    def _task_count(self, spark: SparkSession) -> int:
        """Return enough tasks to cap bytes and files per task, using all cores if the input is large."""
        cores = spark.sparkContext.defaultParallelism
        useful_parallelism = min(cores, self.total_bytes / _MIN_TASK_BYTES)
        min_tasks = max(
            self.total_bytes / _MAX_TASK_BYTES, self.count / _MAX_TASK_FILES
        )
        return math.ceil(max(1, useful_parallelism, min_tasks))


def list_folders(
    spark: SparkSession, root: str, folders: Sequence[str], page_files: int = 10_000
) -> DataFrame:
    """List the files in the given folders of ``root``, non-recursively. Missing folders are skipped.

    Local or mounted folders are streamed in pages, with the size lookups sharded across several
    tasks. Arrow cannot paginate listings on other file systems, so one task lists each folder.
    """
    uri, folders = resolve_executor_uri(spark, root), list(folders)
    is_local = uri.startswith("file:")
    num_shards = _LISTING_TASKS if is_local else 1

    def list_files(batches):
        import os
        import zlib
        from itertools import batched

        import pyarrow as pa
        from pyarrow.fs import FileSelector, FileSystem

        filesystem, base_path = FileSystem.from_uri(uri)

        def iter_entries(path, shard):
            if not is_local:
                file_infos = filesystem.get_file_info(
                    FileSelector(path, allow_not_found=True)
                )
                yield from (
                    (entry.base_name, entry.size)
                    for entry in file_infos
                    if entry.is_file
                )
            elif os.path.isdir(path):
                for entry in os.scandir(path):
                    if (
                        zlib.crc32(os.fsencode(entry.name)) % num_shards == shard
                        and entry.is_file()
                    ):
                        yield entry.name, entry.stat().st_size

        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            folder = folders[task_id // num_shards]
            for page in batched(
                iter_entries(f"{base_path}/{folder}", task_id % num_shards), page_files
            ):
                paths = [f"{folder}/{name}" for name, _ in page]
                yield pa.record_batch(
                    {"file_path": paths, "size": [size for _, size in page]}
                )

    num_tasks = len(folders) * num_shards
    return spark.range(num_tasks, numPartitions=max(1, num_tasks)).mapInArrow(
        list_files, LISTING_SCHEMA
    )


def list_data_files(spark: SparkSession, path: str) -> FileSet:
    """Return the file at ``path``, or its data files if it is a folder. A missing path yields none."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    root = parent or separator or "."
    size = Folder(spark, root).size_of(name)
    if size is None:
        is_hidden = F.col("file_path").rlike(r"/[_.]")
        return FileSet.of(root, list_folders(spark, root, [name]).filter(~is_hidden))
    return FileSet(
        root, create_local_table(spark, [(name, size)], LISTING_SCHEMA), 1, size, size
    )
