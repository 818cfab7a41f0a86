"""Live feed monitors that detect late, duplicate or corrected bars, and gaps between deliveries.

Both monitors apply a batch operator to each micro-batch plus the few earlier rows it depends on, which keeps
processing in the JVM. Each symbol's polls must arrive in order, and a poll must not be split across micro-batches.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybreak.operators import deliveries
from daybreak.operators.series import distinct_dates
from daybreak.strategy import STANDARD, Strategy
from daybreak.streaming.live_bars import LiveBarTable, filter_accepted
from daybreak.streaming.running import (
    BatchPartitionedTable,
    BatchStateStore,
    start_foreach_batch_stream,
)

COUNT_COLUMNS = ("n_rows", *(f"n_{status}" for status in deliveries.DELIVERY_STATUSES))
DAILY_COUNTS_SCHEMA = ", ".join(
    ["symbol string", "date date", *(f"{name} long" for name in COUNT_COLUMNS)]
)
FEED_GAPS_SCHEMA = "symbol string, silent_from timestamp, resumed_at timestamp, silent_seconds double, n_rows_on_resume long"


@dataclass(frozen=True)
class DeliveryAudit:
    """Counts feed deliveries by status, storing the counts and a table of the accepted bars under `folder`."""

    spark: SparkSession
    folder: str
    strategy: Strategy = STANDARD

    def start(
        self, feed: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the audit query, or resume it from its checkpoint."""
        return start_foreach_batch_stream(
            deliveries.with_session(feed, self.strategy),
            self._add_batch,
            self.folder,
            interval,
        )

    def totals(self) -> DataFrame:
        """Return the delivery counts so far, per symbol and date."""
        return (
            self._counts.read()
            .groupBy("symbol", "date")
            .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = distinct_dates(batch_df)
        bar_table = LiveBarTable(self.spark, self.folder, self.strategy)
        existing_df = bar_table.known_before(batch_df, batch_id, dates)
        history_df = existing_df.withColumns(
            {"accepted": F.lit(True), "is_new": F.lit(False)}
        )
        combined_df = history_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True)).select(*history_df.columns)
        )
        self._counts.append(
            deliveries.count_delivery_statuses(
                deliveries.classify_deliveries(combined_df).filter("is_new")
            ),
            batch_id,
        )
        bar_table.merge(filter_accepted(batch_df), batch_id, dates)

    @property
    def _counts(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/delivery_counts", DAILY_COUNTS_SCHEMA
        )


@dataclass(frozen=True)
class FeedGapMonitor:
    """Records each long feed gap under `folder` as soon as the feed resumes. Keeps each symbol's last poll as state."""

    spark: SparkSession
    folder: str
    longest_pause: timedelta = timedelta(minutes=15)

    def start(
        self, feed: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the monitoring query, or resume it from its checkpoint."""
        return start_foreach_batch_stream(
            feed.select("symbol", "polled_at"), self._add_batch, self.folder, interval
        )

    def silences(self) -> DataFrame:
        """Return the feed gaps detected so far."""
        return self._silences.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        polls = self._last_polls.received_by(batch_id).unionByName(batch_df)
        self._silences.append(deliveries.silences(polls, self.longest_pause), batch_id)
        self._last_polls.leave(
            polls.groupBy("symbol").agg(F.max("polled_at").alias("polled_at")), batch_id
        )

    @property
    def _silences(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/silences", FEED_GAPS_SCHEMA
        )

    @property
    def _last_polls(self) -> BatchStateStore:
        return BatchStateStore(
            self.spark,
            f"{self.folder}/last_polls",
            "symbol string, polled_at timestamp",
        )
