"""Queries for target positions, orders and holdings over historical data and the live feeds.

Streaming queries process all available data in the source table, then return their output table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.functions.clock import session_date
from daybreak.jobs import account
from daybreak.jobs.backtests import plan_next_session
from daybreak.operators import deliveries, orders, performance, sizing
from daybreak.plans.backtest import daily_regime, run_backtest
from daybreak.sources.storage import materialize, work_folder
from daybreak.sources.tables import read_table, stream_table
from daybreak.strategy import STANDARD
from daybreak.streaming.feed_health import DeliveryAudit, FeedGapMonitor
from daybreak.streaming.live_bars import LiveBarTable, VolatilityWatch
from daybreak.streaming.tick_bars import TickBarBuilder
from daybreak.streaming.trader import TradingDesk

SESSION_AS_OF = datetime(2026, 4, 10, 17, 0, tzinfo=UTC)


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's target position at its latest scored bar, in whole shares."""
    return orders.latest_positions(_load_scored_bars(spark, data_dir))


def order_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market orders that live trading would have sent if it had polled once per historical bar."""
    return orders.order_intents(
        orders.with_target_shares(_load_scored_bars(spark, data_dir))
    )


def book_exposure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long and short position counts and net and gross share exposure at each order timestamp."""
    return orders.book_exposure(order_intents(spark, data_dir))


def rebalance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that rebalance holdings reconstructed from the order log to each symbol's latest target."""
    return orders.rebalance(
        latest_position(spark, data_dir), read_table(spark, data_dir, "order_log")
    )


def order_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted order's slippage in basis points, to validate the assumed transaction cost."""
    return orders.slippage(
        read_table(spark, data_dir, "order_log"),
        read_table(spark, data_dir, "trade_ticks"),
    )


def edge_after_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's breakeven cost with the slippage observed on its orders."""
    daily = run_backtest(read_table(spark, data_dir, "minute_bars")).daily
    return performance.edge_after_slippage(daily, order_slippage(spark, data_dir))


def fill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submitted orders with broker fills and report the drift between assumed and actual holdings."""
    order_log, fills = (
        read_table(spark, data_dir, name) for name in ("order_log", "order_fills")
    )
    return account.reconcile_fills(
        order_log, fills, work_folder(spark, "reconciliation")
    ).table


def account_pnl_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised PnL, unrealised PnL and end-of-day holdings per symbol and day, computed from fills."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("order_log", "order_fills", "trade_ticks")
    )
    return account.build_pnl_statement(*tables, work_folder(spark, "statement")).table


def next_session_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each symbol's band multiplier, position size and per-slot noise for the next session."""
    return plan_next_session(
        read_table(spark, data_dir, "minute_bars"), work_folder(spark, "plan")
    ).table


def session_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the session's live bars as of `SESSION_AS_OF`."""
    return deliveries.get_session_as_of(
        read_table(spark, data_dir, "live_bars"), SESSION_AS_OF, STANDARD
    )


def stream_target_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target position for each poll, scored against historical bars from earlier dates."""
    return _replay_trading(spark, data_dir).targets().drop("holding")


def live_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order intents generated from the live target positions."""
    return _replay_trading(spark, data_dir).orders()


def live_backtest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where live targets differ from the backtest's due to late data and the later live session start."""
    first_live_date = (
        read_table(spark, data_dir, "live_bars")
        .agg(session_date(F.min("polled_at")))
        .first()[0]
    )
    backtest_bars = _load_scored_bars(spark, data_dir).filter(
        F.col("date") >= F.lit(first_live_date)
    )
    return orders.live_drift(stream_target_positions(spark, data_dir), backtest_bars)


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed and return the latest version of each bar."""
    bar_table = LiveBarTable(spark, work_folder(spark, "live-bars"))
    bar_table.start(stream_table(spark, data_dir, "live_bars")).awaitTermination()
    return bar_table.bars()


def stream_session_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live session's realised volatility, flagged if it would cut the next day's position size."""
    target_vols = materialize(
        sizing.target_vols(daily_regime(read_table(spark, data_dir, "minute_bars"))),
        "target-vols",
    )
    tracker = VolatilityWatch(spark, work_folder(spark, "live-volatility"))
    tracker.start(
        stream_table(spark, data_dir, "live_bars"), target_vols
    ).awaitTermination()
    return tracker.sessions()


def stream_late_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ignored, repeated, corrected, late and in-order deliveries per symbol and day."""
    audit = DeliveryAudit(spark, work_folder(spark, "delivery-audit"))
    audit.start(stream_table(spark, data_dir, "live_bars")).awaitTermination()
    return audit.totals()


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than 15 minutes in each symbol's feed, during which its target position was stale."""
    monitor = FeedGapMonitor(spark, work_folder(spark, "silences"))
    monitor.start(stream_table(spark, data_dir, "live_bars")).awaitTermination()
    return monitor.silences()


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into minute bars, dropping duplicates and trades reported over five minutes late."""
    builder = TickBarBuilder(spark, work_folder(spark, "tick-bars"))
    builder.start(stream_table(spark, data_dir, "trade_ticks")).awaitTermination()
    return builder.bars()


def _load_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_backtest(read_table(spark, data_dir, "minute_bars")).scored_bars


def _replay_trading(spark: SparkSession, data_dir: str) -> TradingDesk:
    trader = TradingDesk(spark, work_folder(spark, "trading"))
    feed = stream_table(spark, data_dir, "live_bars")
    history = read_table(spark, data_dir, "minute_bars")
    trader.start(feed, history, interval=None).awaitTermination()
    return trader
