"""Backtest pipeline for one strategy over any number of symbols.

    bars -> packed sessions -+-> one row per session -> regime, split, size --+-> entry -> scored bars, daily PnL
                             +-> blocks of slots -> noise -> packed sessions -+

Both branches reuse the same shuffle. No step holds a symbol's full bar history in memory, and all run in the JVM.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from daybreak.functions.clock import parse_time
from daybreak.operators import features, noise, performance, regime, signals, sizing
from daybreak.operators.series import SYMBOL_KEYS, Keys
from daybreak.strategy import STANDARD, Strategy


@dataclass(frozen=True, eq=False)
class Backtest:
    """Backtest results, exposed as lazy DataFrames.

    Attributes:
        days: Volatility, regime, split and position size for every session, including the warm-up period.
        sessions: Packed scored sessions, with their daily columns and entry.
    """

    days: DataFrame
    sessions: DataFrame
    strategy: Strategy
    by: Keys = SYMBOL_KEYS

    @cached_property
    def scored_bars(self) -> DataFrame:
        """Every bar that has bands, with its signals, position, cost and net return."""
        return signals.score_bars(self.sessions, self.strategy, self.by)

    @cached_property
    def daily(self) -> DataFrame:
        """Every scored day with its regime, entry, turnover and `daily_pnl`."""
        return signals.with_daily_pnl(
            signals.unit_trades(self.sessions, self.strategy), self.strategy
        )

    @cached_property
    def equity(self) -> DataFrame:
        """Daily PnL and the compounded equity curve."""
        return performance.with_equity(
            self.daily.select(*self.by, "date", "split", "daily_pnl"), self.by
        )

    @cached_property
    def statistics(self) -> DataFrame:
        """Performance statistics for the full period and for the train and test splits."""
        return performance.stats_by_split(self.daily, self.by)


def session_volatility(
    sessions: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Return one row per packed session with its return moments, `gap_ret`, `daily_rv` and `prev_rv`."""
    moments = regime.session_moments(
        features.features_by_session(sessions, strategy.zone, by), by
    )
    return regime.with_previous_vol(regime.with_realized_vol(moments, strategy, by), by)


def calibrate(
    volatility: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Add the regime, train/test split, target volatility and position size to per-session volatility."""
    days = regime.with_split(regime.with_regime(volatility, strategy, by), strategy, by)
    return sizing.with_position_size(sizing.with_target_vol(days, by), strategy)


def daily_regime(bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Compute only `Backtest.days`, for callers that do not need signals."""
    return calibrate(
        session_volatility(features.pack_sessions(bars, strategy.zone), strategy),
        strategy,
    )


def features_with_noise(bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Compute each bar's move from the open and its slot's noise estimate, `avg_move_ext`."""
    sessions = features.pack_sessions(bars, strategy.zone)
    return noise.with_noise(
        features.features_by_slot(sessions, strategy.zone), strategy
    )


def score(
    bars_with_noise: DataFrame,
    days: DataFrame,
    strategy: Strategy,
    by: Keys = SYMBOL_KEYS,
) -> Backtest:
    """Build a `Backtest` by joining feature bars and their noise estimates to the daily regime and position size."""
    sessions = signals.join_regime(
        noise.pack_bars_with_noise(features.require_features(bars_with_noise, by), by),
        days,
        by,
    )
    return Backtest(days, signals.with_entry(sessions, strategy), strategy, by)


def run_backtest(
    bars: DataFrame, strategy: Strategy = STANDARD, by: Keys = SYMBOL_KEYS
) -> Backtest:
    """Backtest raw bars, which may be unsorted and contain duplicates. Each `by` group is an independent series."""
    return backtest_sessions(
        features.pack_sessions(bars, strategy.zone, by), strategy, by
    )


def backtest_sessions(
    sessions: DataFrame, strategy: Strategy = STANDARD, by: Keys = SYMBOL_KEYS
) -> Backtest:
    """Backtest bars that are already packed into sessions."""
    days = calibrate(session_volatility(sessions, strategy, by), strategy, by)
    bars_with_noise = noise.with_noise(
        features.features_by_slot(sessions, strategy.zone, by), strategy, by
    )
    return score(bars_with_noise, days, strategy, by)


def backtest_features(
    feature_bars: DataFrame, strategy: Strategy = STANDARD
) -> Backtest:
    """Backtest precomputed feature bars, using their dates, times, slots and returns as is.

    Raises:
        ValueError: If feature columns are missing; the message lists all of them.
    """
    input_bars = features.require_features(feature_bars).select(
        "symbol", *features.FEATURE_COLUMNS
    )
    input_bars = input_bars.replace(math.nan, None).withColumn(
        "second", parse_time("time")
    )
    days = calibrate(
        regime.with_previous_vol(regime.daily_realized_vol(input_bars, strategy)),
        strategy,
    )
    return score(noise.attach_noise(input_bars, strategy), days, strategy)
