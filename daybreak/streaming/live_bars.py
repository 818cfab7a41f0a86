"""Streaming tables built from the live feed: the latest version of each bar and running volatility per session."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybreak.functions import rules
from daybreak.operators.bars import BAR_COLUMNS, BAR_KEY, get_latest_versions
from daybreak.operators.deliveries import DELIVERY_ORDER, with_session
from daybreak.operators.features import features_by_session, pack_sessions
from daybreak.operators.series import distinct_dates
from daybreak.sources import schemas
from daybreak.sources.dated_table import DatePartitionedTable
from daybreak.strategy import STANDARD, Strategy
from daybreak.streaming.running import get_batch_revision, start_foreach_batch_stream

STORED_BARS_SCHEMA = f"{schemas.BARS}, polled_at timestamp, delivery_id long, date date"
SESSION_VOLATILITY_SCHEMA = "symbol string, date date, n_bars long, session_rv double, target_vol double, high_vol boolean"


def accepted_bars(feed_df: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Return the valid deliveries that belong to the session in which they were polled."""
    return filter_accepted(with_session(feed_df, strategy))


def filter_accepted(deliveries_df: DataFrame) -> DataFrame:
    """Filter the output of `with_session` to accepted rows and select the stored columns."""
    return deliveries_df.filter("accepted").select(
        *BAR_COLUMNS, *DELIVERY_ORDER, "date"
    )


@dataclass(frozen=True)
class LiveBarTable:
    """Maintains the latest version of every accepted bar in a table under `folder`.

    The table is merge-on-read: each batch only appends its own bars, so the result is unaffected by arrival order or
    replayed batches. A date partition is compacted once the feed has advanced past it.
    """

    spark: SparkSession
    folder: str
    strategy: Strategy = STANDARD

    def start(
        self, feed_df: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the ingestion stream."""
        return start_foreach_batch_stream(
            accepted_bars(feed_df, self.strategy), self.merge, self.folder, interval
        )

    def merge(
        self, accepted_df: DataFrame, batch_id: int, dates: Sequence[date] | None = None
    ) -> None:
        """Upsert one batch of `accepted_bars`. Pass its sorted `dates` to avoid recomputing them."""
        dates = distinct_dates(accepted_df) if dates is None else dates
        if dates:
            self.table.upsert(
                get_latest_versions(accepted_df, DELIVERY_ORDER),
                get_batch_revision(batch_id),
            )
            self.table.compact(until=dates[0])

    def known_before(
        self, batch_df: DataFrame, batch_id: int, dates: Sequence[date]
    ) -> DataFrame:
        """Return the bars that earlier batches stored for this batch's sessions, including superseded versions."""
        self.table.recover()
        stored_df = self.table.written_rows(dates, before=get_batch_revision(batch_id))
        return stored_df.join(
            batch_df.select("symbol", "date").distinct(),
            ["symbol", "date"],
            "left_semi",
        )

    def bars(self) -> DataFrame:
        """Return the stored bars with their poll timestamps."""
        return self.table.read().select(*BAR_COLUMNS, "polled_at")

    @property
    def table(self) -> DatePartitionedTable:
        """The underlying date-partitioned table."""
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/bars",
            STORED_BARS_SCHEMA,
            BAR_KEY,
            DELIVERY_ORDER,
        )


@dataclass(frozen=True)
class VolatilityWatch:
    """Maintains each live session's realized volatility in a table under `folder`, alongside the source bars.

    A late or corrected bar changes both adjacent returns, so every session affected by a batch is recomputed from
    its stored bars. Overnight returns are excluded.
    """

    spark: SparkSession
    folder: str
    strategy: Strategy = STANDARD

    def start(
        self,
        feed_df: DataFrame,
        target_vols_df: DataFrame,
        interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. `target_vols_df` is read for every batch, so it should be materialized."""
        accepted_df = accepted_bars(feed_df, self.strategy)
        return start_foreach_batch_stream(
            accepted_df, partial(self._update, target_vols_df), self.folder, interval
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far; `high_vol` flags those that would reduce the next session's position size."""
        return self._table.read().select(
            "symbol", "date", "n_bars", "session_rv", "target_vol", "high_vol"
        )

    def _update(
        self, target_vols_df: DataFrame, accepted_df: DataFrame, batch_id: int
    ) -> None:
        dates = distinct_dates(accepted_df)
        if not dates:
            return
        bar_store = LiveBarTable(self.spark, self.folder, self.strategy)
        bar_store.merge(accepted_df, batch_id, dates)
        affected_sessions_df = accepted_df.select("symbol", "date").distinct()
        bars_df = bar_store.table.read(dates).join(
            affected_sessions_df, ["symbol", "date"], "left_semi"
        )
        volatility = rules.realized_vol(F.stddev_samp("ret"), self.strategy)
        sessions_df = (
            features_by_session(
                pack_sessions(bars_df, self.strategy.zone), self.strategy.zone
            )
            .groupBy("symbol", "date")
            .agg(F.count("*").alias("n_bars"), volatility.alias("session_rv"))
            .join(target_vols_df, "symbol", "left")
        )
        is_high_vol = rules.is_high_vol(
            F.col("target_vol"), F.col("session_rv"), self.strategy
        )
        self._table.upsert(
            sessions_df.withColumn("high_vol", is_high_vol),
            get_batch_revision(batch_id),
        )
        self._table.compact(until=dates[0])

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/session_volatility",
            SESSION_VOLATILITY_SCHEMA,
            ("symbol", "date"),
        )
