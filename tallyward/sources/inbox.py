"""Access to the inbox, the landing folders for files from the provider system and insurers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import top_level_folder, null_if_missing
from tallyward.operators.numbering import add_row_numbers
from tallyward.schema import FEED_HEADERS, INBOX_FOLDERS
from tallyward.sources.delimited import profile_files, read_records
from tallyward.sources.files import (
    LISTING_SCHEMA,
    FileSet,
    list_folders,
    resolve_executor_uri,
)

# Matches a relative path inside a folder, with no empty, ``.`` or ``..`` segments.
_PATH_SEGMENT_PATTERN = r"(?!\.\.?(?:/|\z))[^/\x00]++"
_SAFE_RELATIVE_PATH_PATTERN = (
    rf"\A{_PATH_SEGMENT_PATTERN}(?:/{_PATH_SEGMENT_PATTERN})++\z"
)


def is_delivery(folders: Sequence[str] = INBOX_FOLDERS) -> Column:
    """Check that ``file_path`` is directly under one of the folders and has a dot in its file name."""
    return top_level_folder("file_path").isin(*folders) & F.col("file_path").rlike(
        r"\A[^/]*+/[^/.]*+\.[^/]*+\z"
    )


def list_deliveries(
    spark: SparkSession, inbox: str, folders: Sequence[str] = INBOX_FOLDERS
) -> FileSet:
    """List the files to ingest. Subfolders and missing folders are skipped."""
    return FileSet.of(
        inbox, list_folders(spark, inbox, folders).filter(is_delivery(folders))
    )


def file_order(folders: Sequence[str] = INBOX_FOLDERS) -> list[Column]:
    """Return the sort keys for file ingest order: position in ``folders``, then file name."""
    return [
        F.array_position(F.lit(list(folders)), top_level_folder("file_path")),
        F.col("file_path"),
    ]


def record_order(folders: Sequence[str] = INBOX_FOLDERS) -> Column:
    """Return a struct sort key that increases with record ingest order."""
    return F.struct(*file_order(folders), "record_no")


def build_manifest(files: FileSet, folders: Sequence[str] = INBOX_FOLDERS) -> DataFrame:
    """Return one row per file, numbered in ingest order, with its dialect and record count."""
    profile = profile_files(files).drop("names")
    return add_row_numbers(profile, file_order(folders), "file_no").rows.select(
        "file_path", "file_no", "file_encoding", "file_delimiter", "record_count"
    )


def read_raw_feed(files: FileSet) -> DataFrame:
    """Read all records as raw strings, with missing-value tokens as null and extra columns in a map."""
    records = read_records(files, FEED_HEADERS, keep_extras=True)
    return records.withColumns({name: null_if_missing(name) for name in FEED_HEADERS})


def restore_files(
    archive: DataFrame,
    inbox: str,
    notifications_dir: str | None = None,
    folders: Sequence[str] = INBOX_FOLDERS,
) -> None:
    """Restore archived deliveries (``file_path``, ``content``) as files in an inbox.

    Executors write the files, and task retries are idempotent. Only paths that a run would ingest
    are written, so other paths cannot fail the run, overwrite a delivery or escape the inbox through
    path traversal. If ``notifications_dir`` is set, one row per written file is appended there for a
    streaming ingest to consume.
    """
    uri = resolve_executor_uri(archive.sparkSession, inbox)

    def write_files(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            for folder in {path.rpartition("/")[0] for path in paths}:
                filesystem.create_dir(f"{root}/{folder}")
            sizes = []
            for path, content in zip(paths, batch["content"]):
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as file:
                    sizes.append(file.write(content.as_buffer()))
            yield pa.record_batch(
                {"file_path": batch["file_path"], "size": pa.array(sizes, "i8")}
            )

    valid_files = archive.filter(
        is_delivery(folders) & F.col("file_path").rlike(_SAFE_RELATIVE_PATH_PATTERN)
    )
    written_files = valid_files.select("file_path", "content").mapInArrow(
        write_files, LISTING_SCHEMA
    )
    written_files.write.format("parquet" if notifications_dir else "noop").mode(
        "append"
    ).save(notifications_dir)
