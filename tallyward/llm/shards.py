"""Dealing documents into shards of bounded size, and passing small records between shards.

Jobs that look at every word of a corpus would spend most of their shuffle on the overhead of rows.
Here all records from one sender to one target share a row, called a parcel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import run_offsets, stable_sort
from tallyward.llm.texts import Texts
from tallyward.operators.tuning import get_shuffle_partitions

# A task needs about twenty times this much memory.
SHARD_BYTES = 8 << 20
_TRANSPOSE_BATCH_ROWS = 1024

SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "target": pa.int64(),
        "sender": pa.int64(),
        "count": pa.int64(),
        "records": pa.binary(),
    }
)


def apply_per_target(
    function: Callable, schema: pa.Schema, targets: int, *inputs: DataFrame
) -> DataFrame:
    """Call ``function(target, *tables)`` with the rows that one or two inputs have for a target.

    It returns a table, or a mapping of names to arrays, which is converted to ``schema``.
    """

    def call(key: tuple, *tables: pa.Table) -> pa.Table:
        return (
            pa.table(function(key[0].as_py(), *tables))
            .select(schema.names)
            .cast(schema)
        )

    first, *second = (_group_by_target(rows, targets) for rows in inputs)
    columns = from_arrow_schema(schema)
    if second:
        return first.cogroup(*second).applyInArrow(
            lambda key, a, b: call(key, a, b), columns
        )
    return first.applyInArrow(lambda key, table: call(key, table), columns)


def stream_per_target(
    function: Callable, schema: pa.Schema, targets: int, rows: DataFrame
) -> DataFrame:
    """``per_target`` for more than fits in memory: ``function`` gets an iterator of single rows."""

    def call(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        singly = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        yield from function(key[0].as_py(), singly).cast(schema).to_batches()

    return _group_by_target(rows, targets).applyInArrow(call, from_arrow_schema(schema))


def _group_by_target(rows: DataFrame, targets: int) -> GroupedData:
    """Targets are dealt to the tasks in turn; hashing would give some several times as many."""
    tasks = math.ceil(targets / max(1, targets // get_shuffle_partitions(rows)))
    numbered = rows.withColumn("target", F.col("target").cast("int"))
    return numbered.repartitionById(tasks, "target").groupBy("target")


class Shards(NamedTuple):
    """Rows with the number of their shard in ``target``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, rows: DataFrame, shard_bytes: int, seed: int = 0, finest: int = 32
    ) -> Shards:
        """About ``shard_bytes`` of ``text`` each, or up to ``finest`` times less to use all tasks.

        Rows are dealt by the hash of all their columns, which spreads any source or group of
        copies evenly, and sends a row to the same shard when a task is rerun.
        """
        needed = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / shard_bytes
        count = math.ceil(
            max(1, needed, min(finest * needed, get_shuffle_partitions(rows)))
        )
        shard = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(count))
        return cls(rows.withColumn("target", shard), count)

    def apply(
        self, function: Callable, schema: pa.Schema, *mail: DataFrame
    ) -> DataFrame:
        """``per_target`` on each shard, with what ``mail`` has for it."""
        return apply_per_target(function, schema, self.count, self.rows, *mail)


class RecordCodec:
    """A layout of fixed-width fields, and how records of it are packed into parcels."""

    def __init__(self, **fields: str):
        self.dtype = np.dtype(list(fields.items()))

    def deal(self, sender: int, targets: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """One parcel for each distinct target. Records keep their order within a parcel."""
        targets, order = stable_sort(targets)
        records = np.zeros(len(order), self.dtype)
        for name, values in fields.items():
            records[name] = values[order]
        offsets = run_offsets(targets)
        return self._parcels(sender, targets[offsets[:-1]], records, offsets)

    def whole(self, target: int, records: np.ndarray) -> pa.Table:
        """All the records in one parcel, from a target to itself."""
        return self._parcels(
            target, np.array([target]), records, np.array([0, len(records)])
        )

    def read(self, parcels: pa.Table) -> np.ndarray:
        return Texts.of(parcels["records"]).data.view(self.dtype)

    def read_answers(self, parcels: pa.Table, targets: np.ndarray) -> np.ndarray:
        """One answer to each record that was dealt to ``targets``, in the order of asking."""
        answers = np.empty(len(targets), self.dtype)
        answers[stable_sort(targets)[1]] = self.read(parcels.sort_by("sender"))
        return answers

    def _parcels(
        self, sender: int, targets: np.ndarray, records: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        contents = self._encode(records, offsets)
        columns = [targets, np.full(len(targets), sender), np.diff(offsets), contents]
        return pa.table(columns, SHUFFLE_BLOCK_SCHEMA.names).cast(SHUFFLE_BLOCK_SCHEMA)

    def _encode(self, records: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return Texts(records.view(np.uint8), offsets * self.dtype.itemsize).to_arrow()


class CompressedRecordCodec(RecordCodec):
    """For fields that are mostly small numbers: like bytes are put side by side and compressed."""

    def read(self, parcels: pa.Table) -> np.ndarray:
        codec = pa.Codec("zstd")
        width = self.dtype.itemsize
        counts = parcels["count"].to_pylist()
        rows = np.empty((sum(counts), width), np.uint8)
        done = 0
        for count, content in zip(counts, parcels["records"], strict=True):
            planes = np.frombuffer(
                codec.decompress(content.as_buffer(), count * width), np.uint8
            )
            rows[done : done + count] = planes.reshape(width, count).T
            done += count
        return rows.reshape(-1).view(self.dtype)

    def _encode(self, records: np.ndarray, offsets: np.ndarray) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        rows = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        parts = (rows[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            [codec.compress(_to_byte_planes(part), asbytes=True) for part in parts]
        )


def _to_byte_planes(rows: np.ndarray) -> np.ndarray:
    """Transposed a few rows at a time, so that each is fetched from memory only once."""
    planes = np.empty(rows.shape[::-1], np.uint8)
    for first in range(0, len(rows), _TRANSPOSE_BATCH_ROWS):
        some = slice(first, first + _TRANSPOSE_BATCH_ROWS)
        planes[:, some] = rows[some].T
    return planes.ravel()


def get_senders(parcels: pa.Table) -> np.ndarray:
    """The sender of each record."""
    return np.repeat(parcels["sender"].to_numpy(), parcels["count"].to_numpy())
