"""Copy-on-write upsert by visit key into a month-partitioned table.

The cost scales with the changed data. Rewrites happen per file, and the table's ``rows_per_file``
sets the file size. Only keys are joined. New keys are appended, and only files that contain an
updated row are rewritten. Large files are copied without a shuffle, filtering out the overwritten
rows. Small files are merged with the changes. The table must be stored as Parquet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.bitmaps import WORD_BITS, bit_mask, has_bit, word_index
from tallyward.functions.dates import month_partition
from tallyward.operators.merge import match_changes, anti_join_visits
from tallyward.operators.tuning import can_broadcast
from tallyward.schema import VISIT_KEY
from tallyward.storage import layouts
from tallyward.storage.versioned import FILE, ROW, TableSnapshot, VersionedTable
from tallyward.workspace import alongside, materialize

# Maximum bitmap words per broadcast. Large files are copied in groups to stay within this limit.
_WORDS_AT_ONCE = 200_000


class Upsert:
    """A planned upsert of ``changes`` into ``table`` that can be inspected before it is committed.

    The changes must have unique keys, all within ``months``. Columns missing from the changes keep
    their stored values. If ``version`` names a column, a change only overwrites a row with a lower
    value in it. A new table is created with ``schema``, which defaults to that of the changes.

    ``inserted`` is the number of new keys, and ``rows_to_write`` is the number of rows the commit
    will write per month.
    """

    def __init__(
        self,
        table: VersionedTable,
        changes: DataFrame,
        months: Collection[str],
        version: str | None = None,
        schema: StructType | None = None,
    ):
        self._table = table
        empty_snapshot = TableSnapshot((schema or changes.schema).jsonValue())
        snapshot = table.contents if table.exists else empty_snapshot
        target = table.scan(snapshot, months, with_file=True)
        matched = match_changes(changes, target, version)
        # Counting a file's rows only reads its Parquet footer.
        with alongside(
            table.spark, lambda: target.groupBy(FILE).count().collect()
        ) as file_counts_future:
            # Unconditional full-row updates are written as is, so their join result is not needed.
            needs_join_result = version or set(matched.columns) != {
                *changes.columns,
                FILE,
                ROW,
            }
            if needs_join_result:
                matched = materialize(matched, "matched")
                changes = matched.drop(FILE, ROW)
            row_positions = matched.select(
                month_partition("data_atend").alias("month"), FILE, ROW
            )
            if not needs_join_result and not can_broadcast(target):
                row_positions = materialize(row_positions, "places")
            change_counts = row_positions.groupBy("month", FILE).count().collect()
        if unexpected_months := {month for month, _, _ in change_counts}.difference(
            months
        ):
            raise ValueError(
                f"the changes also touch the months {sorted(unexpected_months)}"
            )

        self._held = snapshot
        self._changes = changes
        self._places = row_positions
        self.inserts = matched.filter(F.isnull(FILE)).drop(FILE, ROW)
        self._updates = matched.filter(F.isnotnull(FILE)).drop(FILE, ROW)
        self.inserted = sum(count for _, file, count in change_counts if file is None)
        self._overwritten = {file: count for _, file, count in change_counts if file}
        self._rows_in = dict(file_counts_future.result())
        self.rows_to_write = Counter()
        self._rows_to_copy = Counter()
        for month, file, count in change_counts:
            self.rows_to_write[month] += self._rows_in[file] if file else count
            if file and self._stays_large(file):
                self._rows_to_copy[month] += self._rows_in[file] - count

    def commit(
        self,
        inserts: DataFrame | None = None,
        layout: layouts.Layout | None = None,
        **properties,
    ) -> None:
        """Write and commit the changes. ``inserts`` overrides the new rows, e.g. to assign ids.

        If given, ``layout`` applies to all written rows, including those from large files.
        """
        files_to_copy = (
            set() if layout else set(filter(self._stays_large, self._overwritten))
        )
        files_to_merge = [
            file for file in self._overwritten if file not in files_to_copy
        ]
        table = self._table
        existing_rows = self._scan(files_to_merge)
        rows = (self._changes if inserts is None else self._updates).select(
            existing_rows.columns
        )
        if files_to_merge:
            bitmap_fits = sum(map(self._words_of, files_to_merge)) <= _WORDS_AT_ONCE
            use_bitmap = bitmap_fits and not can_broadcast(rows.select(*VISIT_KEY))
            unchanged_rows = (
                self._remaining(files_to_merge)
                if use_bitmap
                else anti_join_visits(existing_rows, rows)
            )
            rows = unchanged_rows.unionByName(rows)
        if inserts is not None:
            rows = rows.unionByName(inserts.select(existing_rows.columns))
        if layout:
            staged = table.stage(rows, layout)
        else:
            month_counts = self.rows_to_write - self._rows_to_copy
            staged = table.stage(
                rows,
                layouts.compact_small_months_layout(rows, month_counts),
                sort=False,
            )
        for files in self._in_groups(files_to_copy):
            staged_copy = table.stage(
                self._remaining(files), layouts.unshuffled, sort=False
            )
            staged = staged.plus(staged_copy)
        table.append(staged, without=self._overwritten, **properties)

    def _scan(self, files: list[str], with_file: bool = False) -> DataFrame:
        return self._table.scan(
            replace(self._held, folders={"": files}), with_file=with_file
        )

    def _stays_large(self, file: str) -> bool:
        return self._rows_in[file] - self._overwritten[file] >= layouts.MIN_FILE_ROWS

    def _words_of(self, file: str) -> int:
        return min(self._overwritten[file], self._rows_in[file] // WORD_BITS + 1)

    def _in_groups(self, files: Collection[str]) -> Iterator[list[str]]:
        group, total_words = [], 0
        for file in sorted(files):
            num_words = self._words_of(file)
            if group and total_words + num_words > _WORDS_AT_ONCE:
                yield group
                group, total_words = [], 0
            group.append(file)
            total_words += num_words
        if group:
            yield group

    def _remaining(self, files: list[str]) -> DataFrame:
        """Read ``files``, filtering out overwritten rows with a bitmap of their row indexes."""
        word_column = word_index(ROW).alias("_word")
        deletion_bitmap = self._places.filter(F.col(FILE).isin(files)).groupBy(
            FILE, word_column
        )
        deletion_bitmap = deletion_bitmap.agg(F.bit_or(bit_mask(ROW)).alias("_bits"))
        return (
            self._scan(files, with_file=True)
            .select("*", word_column)
            .join(F.broadcast(deletion_bitmap), [FILE, "_word"], "left")
            .filter(~has_bit("_bits", ROW))
            .select(StructType.fromJson(self._held.schema).names)
        )
