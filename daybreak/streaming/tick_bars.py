"""Aggregate the trade stream into minute bars."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybreak.functions.clock import interval_start, session_date
from daybreak.operators.bars import BAR_COLUMNS, BAR_KEY
from daybreak.operators.ticks import TRADE_COLUMNS, minute_bars, valid_trades
from daybreak.sources import schemas
from daybreak.sources.dated_table import DatePartitionedTable
from daybreak.streaming.running import (
    BatchPartitionedTable,
    get_batch_revision,
    start_foreach_batch_stream,
)

ON_TIME_TRADES_SCHEMA = "trade_id long, symbol string, timestamp timestamp, price double, size long, minute long, date date"


@dataclass(frozen=True)
class TickBarBuilder:
    """Maintains a table of minute bars and a table of late-arriving trades under `folder`.

    On-time trades are appended to a separate table, and every minute affected by a batch is fully recomputed. As a
    result, the latest bars are available immediately, duplicate trades count once, and arrival order does not matter.

    Attributes:
        grace: Allowed lateness for reporting a trade, measured from the end of its minute.
    """

    spark: SparkSession
    folder: str
    grace: timedelta = timedelta(minutes=5)

    def start(
        self, ticks_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume building bars."""
        return start_foreach_batch_stream(
            ticks_df, self._add_batch, self.folder, interval
        )

    def bars(self) -> DataFrame:
        """Return the bars built so far."""
        return self._bars.read().select(*BAR_COLUMNS)

    def late_trades(self) -> DataFrame:
        """Return the distinct trades excluded so far for arriving late."""
        return self._late_trades.read().distinct()

    def _add_batch(self, ticks_df: DataFrame, batch_id: int) -> None:
        minute = F.unix_micros(interval_start("timestamp"))
        date = session_date("timestamp")
        deadline_offset_micros = (timedelta(minutes=1) + self.grace) // timedelta(
            microseconds=1
        )
        is_late = F.unix_micros("reported_at") > minute + deadline_offset_micros
        self._late_trades.append(ticks_df.filter(is_late).distinct(), batch_id)

        trades_df = valid_trades(ticks_df.filter(~is_late)).select(
            *TRADE_COLUMNS, minute.alias("minute"), date.alias("date")
        )
        dates, min_minute, max_minute = trades_df.agg(
            F.sort_array(F.collect_set("date")), F.min("minute"), F.max("minute")
        ).first()
        if not dates:
            return
        revision = get_batch_revision(batch_id)
        self._trades.upsert(trades_df, revision)
        # The range filter enables data skipping for files whose minutes do not overlap this batch.
        in_range_df = self._trades.written_rows(dates, before=revision).filter(
            F.col("minute").between(min_minute, max_minute)
        )
        prior_trades_df = in_range_df.join(
            trades_df.select("symbol", "minute").distinct(),
            ["symbol", "minute"],
            "left_semi",
        )
        self._bars.upsert(
            minute_bars(trades_df.unionByName(prior_trades_df)).withColumn(
                "date", date
            ),
            revision,
        )
        for table in (self._trades, self._bars):
            table.compact(until=dates[0])

    @property
    def _bars(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/bars", f"{schemas.BARS}, date date", BAR_KEY
        )

    @property
    def _trades(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/timely_trades",
            ON_TIME_TRADES_SCHEMA,
            ("minute", "trade_id"),
        )

    @property
    def _late_trades(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/late_trades", schemas.TRADE_TICKS
        )
