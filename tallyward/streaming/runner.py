"""Sources, checkpoint recovery and exactly-once writes for the streaming jobs.

Each job returns a configured ``DataStreamWriter``. Run it with ``start`` to process new data
continuously, or with ``run_available_now`` from a scheduler to process the backlog and stop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyward.schema import FEED_SCHEMA
from tallyward.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tallyward.storage.versioned import TableSnapshot, VersionedTable
from tallyward.workspace import scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str = FEED_SCHEMA,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream of size-limited micro-batches."""
    return spark.readStream.load(
        landing_dir, "parquet", schema, maxBytesPerTrigger=max_bytes_per_trigger
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch that Spark may replay after a failure.

    Tables commit ``mark`` (the stream ID and batch ID) together with the rows to detect replays.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        return {self.stream_id: self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        return table.properties.get(self.stream_id, -1) < self.number

    def append_once(
        self, table: VersionedTable, data: DataFrame | TableSnapshot
    ) -> None:
        """Append a DataFrame or staged snapshot, unless this batch is already committed to the table.

        Small writes are compacted as they accumulate to limit the number of data directories.
        """
        if self.is_new_to(table):
            table.append(data, **self.mark)
            table.merge_small_writes()


def build_foreach_batch_writer(
    stream_df: DataFrame, handler: Callable[[MicroBatch], None]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` on each micro-batch, then deletes the batch's scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(MicroBatch(batch_df, f"stream {query_id}", batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_dir``, which must be on shared storage.

    Without a watermark, state is never evicted. It is therefore kept on disk in RocksDB rather than
    on the executor heap, unless the session configures a state store provider. ``shuffle_partitions``
    overrides the session setting; a stateful query commits every partition in every micro-batch.
    """
    settings = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or _ROCKSDB_PROVIDER_CLASS
    }
    if shuffle_partitions:
        settings[SHUFFLE_PARTITIONS_KEY] = str(shuffle_partitions)
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    shuffle_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint_dir, shuffle_partitions
    ).awaitTermination()
