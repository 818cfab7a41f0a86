"""Helpers for starting streaming queries and persisting output and state across micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybreak.sources import storage

POLL_INTERVAL = timedelta(seconds=60)


def start_foreach_batch_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start or resume a stream that calls `process_batch` on every micro-batch, checkpointing under `base_dir`.

    A batch is triggered every `interval`; if None, the stream processes all available data and stops. On restart,
    Spark may replay the last batch with the same ID, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    if interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    ).start()


def get_batch_revision(batch_id: int) -> int:
    """Return the `DatePartitionedTable` revision that a micro-batch writes."""
    return batch_id + 1


@dataclass(frozen=True)
class BatchPartitionedTable:
    """An append-only Parquet table partitioned by micro-batch, so replaying a batch does not duplicate rows."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows and return them read back from storage."""
        return storage.save_parquet(df, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return storage.read_or_empty(self.spark, self.path, self.schema).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class BatchStateStore:
    """Persists state from one micro-batch to the next.

    Writes alternate between two directories, so a replayed batch can still read the previous batch's state.
    """

    spark: SparkSession
    path: str
    schema: str

    def received_by(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch, or an empty DataFrame for the first batch."""
        if batch_id == 0:
            return storage.create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{(batch_id - 1) % 2}"
        )

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        """Save the state for the next batch."""
        state_df.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")
