"""Reader for delimited files with a header row, where encoding, delimiter and columns vary by file.

The CSV dialect is stored in columns alongside each block of lines, so a single query plan can read
any mix of files without a separate scan per dialect or any per-file state outside the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.fields import (
    LATIN_1,
    decode_text,
    detect_delimiter,
    ends_in_quotes,
    is_utf8,
    split_fields,
    split_lines,
    split_records,
)
from tallyward.functions.numbers import zero_if_null
from tallyward.functions.text import strip_white_space
from tallyward.operators.extras import with_extra_columns
from tallyward.sources.files import FileSet, list_data_files


def read_blocks(files: FileSet, multiline: bool = False) -> DataFrame:
    """Decode files into blocks of non-empty ``lines``, each with its file-level metadata.

    ``utf8`` is true if the entire file is valid UTF-8; otherwise it is decoded as Latin-1.
    ``delimiter`` and the unquoted, untrimmed ``names`` come from the file's first line.
    ``lines_before`` counts the lines in preceding blocks, including the header. With ``multiline``,
    lines spanned by a quoted field count as one.
    """
    blocks = files.blocks()
    is_single_block = F.col("size") <= files.block_bytes
    decoded = _decode_small_files(files, blocks.filter(is_single_block), multiline)
    if files.largest_bytes > files.block_bytes:
        large_file_blocks = blocks.filter(~is_single_block)
        decoded = decoded.unionByName(
            _decode_large_files(files, large_file_blocks, multiline)
        )
    header_names = F.coalesce(split_fields("header", "delimiter"), F.array())
    return decoded.withColumn("names", header_names).drop("header")


def _split_block_text(text: Column, multiline: bool) -> Column:
    return split_records(text, "delimiter") if multiline else split_lines(text)


def _decode_small_files(
    files: FileSet, blocks: DataFrame, multiline: bool
) -> DataFrame:
    """Decode single-block files in one pass, since the block is enough to detect the dialect."""
    text = decode_text("content", "utf8")
    return (
        files.fetch(blocks)
        .withColumn("utf8", is_utf8("content"))
        .withColumn("delimiter", detect_delimiter(F.get(split_lines(text), 0)))
        .select(
            "file_path",
            "utf8",
            "delimiter",
            _split_block_text(text, multiline).alias("lines"),
        )
        .withColumns(
            {"header": F.get("lines", 0), "lines_before": F.lit(0).cast("bigint")}
        )
    )


def _decode_large_files(
    files: FileSet, blocks: DataFrame, multiline: bool
) -> DataFrame:
    """Decode multi-block files: combine small per-block summaries by file, then re-read the blocks."""
    blocks = _add_file_metadata(files, blocks).withColumn(
        "delimiter", detect_delimiter("header")
    )
    if multiline:
        blocks = _add_file_metadata(
            files, _align_to_record_boundaries(files, blocks), multiline
        )
    lines = _split_block_text(decode_text("content", "utf8"), multiline).alias("lines")
    return files.fetch(blocks).select(
        "file_path", "utf8", "delimiter", lines, "header", "lines_before"
    )


def _add_file_metadata(
    files: FileSet, blocks: DataFrame, multiline: bool = False
) -> DataFrame:
    """Add the file-level ``utf8`` and ``header`` columns and the per-block ``lines_before``."""
    summaries = (
        files.fetch(blocks)
        .withColumn("lines", _split_block_text(F.decode("content", LATIN_1), multiline))
        .select(
            *blocks.columns,
            is_utf8("content").alias("utf8"),
            F.size("lines").alias("line_count"),
            F.encode(F.get("lines", 0), LATIN_1).alias("first_line"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("offset")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        *blocks.columns,
        F.bool_and("utf8").over(full_window).alias("utf8"),
        F.first("first_line", ignorenulls=True).over(full_window).alias("header"),
        zero_if_null(F.sum("line_count").over(preceding_window)).alias("lines_before"),
    ).withColumn("header", decode_text("header", "utf8"))


def _align_to_record_boundaries(files: FileSet, blocks: DataFrame) -> DataFrame:
    """Merge each block that starts inside a quoted field into the preceding block.

    A block's initial quote state is unknown, so it is parsed from both states. If both parses end in
    the same state, the block resets the state regardless of earlier blocks. Otherwise it either
    preserves or toggles the incoming state.
    """
    text = F.decode("content", LATIN_1)
    file_columns = ["file_path", "size", "delimiter"]
    ends_quoted = ends_in_quotes(text, "delimiter")
    resets_state = ends_quoted == ends_in_quotes(
        F.concat(F.lit('"'), text), "delimiter"
    )
    file_window = Window.partitionBy("file_path").orderBy("offset")
    since_reset_window = Window.partitionBy("file_path", "settled").orderBy("offset")
    return (
        files.fetch(blocks)
        .select(
            *file_columns,
            "offset",
            "length",
            ends_quoted.alias("flips"),
            resets_state.alias("settles"),
        )
        .withColumn("settled", F.count_if("settles").over(file_window))
        .withColumn(
            "ends_inside", F.count_if("flips").over(since_reset_window) % 2 == 1
        )
        .withColumn(
            "starts_record", ~F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("piece", F.count_if("starts_record").over(file_window))
        .groupBy(*file_columns, "piece")
        .agg(F.min("offset").alias("offset"), F.sum("length").alias("length"))
    )


def read_records(
    files: FileSet,
    headers: Mapping[str, str],
    multiline: bool = False,
    trim_names: bool = True,
    keep_extras: bool = False,
) -> DataFrame:
    """Return one row of string columns per record, with its ``file_path`` and 1-based ``record_no``.

    ``headers`` maps each output column to its header name; duplicate headers resolve to the first
    occurrence. A field is null if the file lacks the column or the record is too short. With
    ``keep_extras``, all other columns are kept in the ``extras`` map, keyed by name. Each record is
    one line, unless ``multiline`` allows quoted fields to span lines.
    """
    blocks = read_blocks(files, multiline)
    if trim_names:
        blocks = blocks.withColumn("names", F.transform("names", strip_white_space))
    expected_headers = F.lit(list(headers.values()))
    index_columns = {
        "places": F.transform(
            expected_headers, lambda name: _header_index(name).cast("int")
        )
    }
    value_columns = [
        F.expr(f"get(fields, places[{i}])").alias(name)
        for i, name in enumerate(headers)
    ]
    if keep_extras:
        extra_names = F.array_except("names", expected_headers)
        index_columns["extras"] = F.map_from_arrays(
            extra_names, F.transform(extra_names, _header_index)
        )
        extras = F.transform_values(
            "extras", lambda _, index: F.get("fields", index.cast("int"))
        )
        value_columns.append(extras.alias("extras"))
    # With an inner explode, Catalyst would infer a non-empty filter that splits each block twice more.
    return (
        blocks.withColumns(index_columns)
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("record_no", F.col("lines_before") + F.col("line_no"))
        .filter("record_no > 0")
        .withColumn("fields", split_fields("line", "delimiter"))
        .select("file_path", "record_no", *value_columns)
    )


def _header_index(name: Column) -> Column:
    return F.array_position("names", name) - 1


def profile_files(files: FileSet) -> DataFrame:
    """Return each file's encoding, delimiter, header names and record count."""
    return (
        read_blocks(files)
        .groupBy("file_path", "utf8", "delimiter", "names")
        .agg(F.sum(F.size("lines")).alias("line_count"))
        .select(
            "file_path",
            F.when(F.col("utf8"), "utf-8").otherwise("latin-1").alias("file_encoding"),
            F.col("delimiter").alias("file_delimiter"),
            "names",
            F.greatest(F.col("line_count") - 1, F.lit(0)).alias("record_count"),
        )
    )


def read_lookup(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a dimension or mapping table from a file or a folder of part files.

    A missing path yields an empty table. Quoted fields may span lines. Columns not listed in
    ``headers`` are appended under their own names.
    """
    files = list_data_files(spark, path)
    names_df = read_blocks(files, multiline=True).select(
        F.explode("names").alias("name")
    )
    all_headers = {
        name
        for (name,) in names_df.select(strip_white_space(names_df.name))
        .distinct()
        .collect()
    }
    records = read_records(files, headers, multiline=True, keep_extras=True)
    extras = [
        (name, records.extras[name])
        for name in sorted(all_headers - {"", *headers.values()})
    ]
    return with_extra_columns(
        records.select(*headers, "extras"), extras, "lookup"
    ).drop("extras")
