"""Streaming job that turns polled bars into target positions and order intents. Nothing is sent to a broker."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybreak.operators.bars import get_latest_versions, filter_symbols
from daybreak.operators.deliveries import with_session
from daybreak.operators.orders import order_intents
from daybreak.operators.series import SYMBOL_KEYS, distinct_dates
from daybreak.plans.session_plan import SessionPlanCache
from daybreak.session import run_concurrently
from daybreak.strategy import STANDARD, Strategy
from daybreak.streaming.live_bars import LiveBarTable, filter_accepted
from daybreak.streaming.running import (
    POLL_INTERVAL,
    BatchPartitionedTable,
    BatchStateStore,
    start_foreach_batch_stream,
)
from daybreak.streaming.targets import compute_target_positions

TARGETS_SCHEMA = "symbol string, polled_at timestamp, bar_timestamp timestamp, position_ext double, target_shares long"
ORDERS_SCHEMA = "symbol string, polled_at timestamp, side string, qty long, time_in_force string, target_shares long"
HOLDINGS_SCHEMA = "symbol string, polled_at timestamp, holding long"


@dataclass(frozen=True)
class TradingDesk:
    """Maintains append-only tables of targets and orders under `folder`, along with the state needed to resume.

    Every symbol starts with zero shares, and orders are assumed to be filled. A late or corrected bar only affects
    later targets; orders are never retracted. Each symbol's polls must arrive complete and in order, but one symbol
    may lag another by any amount. No state is held in memory: a batch reads only the stored bars for its own dates.
    """

    spark: SparkSession
    folder: str
    strategy: Strategy = STANDARD

    def start(
        self,
        feed_df: DataFrame,
        history_df: DataFrame,
        symbols: Sequence[str] | None = None,
        interval: timedelta | None = POLL_INTERVAL,
    ) -> StreamingQuery:
        """Start or resume trading. The archive's files are listed only once, so restart the job to pick up new ones.

        Args:
            feed_df: Streaming DataFrame of bar deliveries.
            history_df: The historical bar archive. Each live session uses only bars from earlier dates.
            symbols: The symbols to trade, or None for all.
            interval: The trigger interval, or None to process all available data and stop.
        """
        plan_cache = SessionPlanCache(
            filter_symbols(history_df, symbols), self.strategy
        )
        deliveries_df = with_session(filter_symbols(feed_df, symbols), self.strategy)
        return start_foreach_batch_stream(
            deliveries_df, partial(self._add_batch, plan_cache), self.folder, interval
        )

    def targets(self) -> DataFrame:
        """Return the target and resulting `holding` for every poll so far."""
        return self._targets.read()

    def orders(self) -> DataFrame:
        """Return all order intents so far."""
        return self._orders.read()

    def _add_batch(
        self, plan_cache: SessionPlanCache, batch_df: DataFrame, batch_id: int
    ) -> None:
        dates = distinct_dates(batch_df)
        accepted_df = filter_accepted(batch_df)
        bar_store = LiveBarTable(self.spark, self.folder, self.strategy)
        session_bars_df = accepted_df.unionByName(
            bar_store.known_before(batch_df, batch_id, dates)
        )

        def trade() -> None:
            self._trade(
                compute_target_positions(
                    batch_df,
                    session_bars_df,
                    plan_cache.for_dates(dates),
                    self.strategy,
                ),
                batch_id,
            )

        run_concurrently(
            self.spark, trade, partial(bar_store.merge, accepted_df, batch_id, dates)
        )

    def _trade(self, targets_df: DataFrame, batch_id: int) -> None:
        """Write targets, orders and holdings. Targets are materialized first so that scoring runs only once."""
        prior_holdings_df = self._holdings.received_by(batch_id)
        opening_holdings_df = prior_holdings_df.select(
            "symbol", F.col("holding").alias("opening")
        )
        opening_holding = F.col("opening")
        # A symbol without a target volatility has a null target at every poll, so its holding carries forward.
        holding = F.coalesce("target_shares", opening_holding, F.lit(0))
        with_holding_df = targets_df.join(
            opening_holdings_df, "symbol", "left"
        ).withColumn("holding", holding)
        stored_targets_df = self._targets.append(
            with_holding_df.drop("opening"), batch_id
        )

        orders_df = order_intents(
            stored_targets_df.join(opening_holdings_df, "symbol", "left"),
            "polled_at",
            opening_holding,
        )
        holdings_df = get_latest_versions(
            prior_holdings_df.unionByName(
                stored_targets_df.select(*prior_holdings_df.columns)
            ),
            ("polled_at",),
            SYMBOL_KEYS,
        )
        write_tasks = partial(self._orders.append, orders_df, batch_id), partial(
            self._holdings.leave, holdings_df, batch_id
        )
        run_concurrently(self.spark, *write_tasks)

    @property
    def _targets(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/targets", f"{TARGETS_SCHEMA}, holding long"
        )

    @property
    def _orders(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.spark, f"{self.folder}/orders", ORDERS_SCHEMA)

    @property
    def _holdings(self) -> BatchStateStore:
        return BatchStateStore(self.spark, f"{self.folder}/holdings", HOLDINGS_SCHEMA)
