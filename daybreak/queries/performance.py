"""Performance queries for the standard strategy over the full bar history."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.operators import correlation, performance, trades
from daybreak.plans.backtest import Backtest, run_backtest
from daybreak.sources.storage import materialize
from daybreak.sources.tables import read_table

COSTS_BPS = (0.0, 0.5, 1.0, 2.0, 5.0, 10.0)


def performance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annualised return, volatility, Sharpe ratio and win rate per symbol, overall and by train/test split."""
    return _load_and_backtest(spark, data_dir).statistics


def pnl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, quartiles and maximum of daily PnL per symbol, overall and by train/test split."""
    return performance.distribution_by_split(_load_and_backtest(spark, data_dir).daily)


def split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, day and bar counts after warm-up, and net return per symbol and train/test split."""
    backtest = _load_and_backtest(spark, data_dir)
    return performance.split_totals(backtest.days, backtest.daily)


def entry_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's entry, size, net return, best and worst running return, and whether it was left open."""
    return trades.entry_ledger(_load_and_backtest(spark, data_dir).scored_bars)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which a symbol's equity stayed below its previous peak."""
    return performance.drawdown_episodes(_load_and_backtest(spark, data_dir).equity)


def rolling_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sharpe ratio, win rate and entry rate over a rolling window of 20 scored days."""
    return performance.rolling_performance(_load_and_backtest(spark, data_dir).daily)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's compounded return by month, quarter, year and in total."""
    return performance.period_returns(_load_and_backtest(spark, data_dir).daily)


def pnl_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entries and PnL by split and volatility regime, across all symbols."""
    return performance.pnl_by_regime(_load_and_backtest(spark, data_dir).daily)


def pnl_by_entry_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade returns by half-hour entry bucket and direction, across all symbols."""
    return trades.pnl_by_entry_time(
        materialize(
            trades.trades_with_entry_time(_load_and_backtest(spark, data_dir).daily),
            "trades",
        )
    )


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's net return and Sharpe ratio at each transaction cost level, and its breakeven cost."""
    backtest = _load_and_backtest(spark, data_dir)
    return performance.cost_sensitivity(backtest.daily, COSTS_BPS, backtest.strategy)


def symbol_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 symbols by out-of-sample Sharpe ratio."""
    return performance.leaderboard(_load_and_backtest(spark, data_dir).equity)


def combined_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily PnL and equity curve of an equal-weighted portfolio of all symbols."""
    return performance.combined_equity(_load_and_backtest(spark, data_dir).daily)


def pnl_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's three most correlated peers by daily PnL, which add the least diversification."""
    return correlation.find_nearest_peers(
        _load_and_backtest(spark, data_dir).daily, "daily_pnl"
    )


def _load_and_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    return run_backtest(read_table(spark, data_dir, "minute_bars"))
