"""Backtests for user-defined models.

A model is a function from feature bars to scored bars. It receives all input bar columns plus the features and
`split`, and returns the bars that it scores, with at least `symbol`, `timestamp` and `strategy_ret_ext`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.clock import parse_time, session_date
from daybreak.operators import features, performance, regime
from daybreak.operators.bars import BAR_KEY, nullify_invalid_values
from daybreak.operators.series import date_ordered_window, so_far
from daybreak.plans.backtest import backtest_features
from daybreak.sources.storage import materialize
from daybreak.strategy import STANDARD, Strategy

Model = Callable[[DataFrame], DataFrame]

SESSION_KEYS = ["symbol", "date"]


@dataclass(frozen=True, eq=False)
class ModelBacktest:
    """Results of a model backtest.

    Attributes:
        splits: The 'train' or 'test' label of every input session, including unscored ones.
        scored_bars: The model output, with any feature bar columns that the model dropped joined back in.
    """

    splits: DataFrame
    scored_bars: DataFrame

    @cached_property
    def equity(self) -> DataFrame:
        """Daily PnL and the compounded equity curve."""
        return performance.with_equity(performance.daily_pnl(self.scored_bars))

    @cached_property
    def statistics(self) -> DataFrame:
        """Performance statistics for the full period and for the train and test splits."""
        return performance.stats_by_split(performance.daily_pnl(self.scored_bars))


def backtest_model(
    bars: DataFrame, model: Model, strategy: Strategy = STANDARD
) -> ModelBacktest:
    """Run a model on raw bars. Only the time zone and train ratio of `strategy` are used.

    The feature bars are materialized first, since a model usually reads them several times.
    """
    normalized_bars = features.normalize_timestamps(
        features.require_columns(bars, features.MODEL_INPUT_COLUMNS)
    )
    sessions = normalized_bars.select(
        "symbol", session_date("timestamp", strategy.zone).alias("date")
    ).distinct()
    splits = regime.with_split(sessions, strategy)
    features_df = features.intraday_features(normalized_bars, strategy.zone).join(
        splits, SESSION_KEYS
    )
    feature_bars = materialize(
        restore_bar_columns(
            features_df, nullify_invalid_values(normalized_bars).dropDuplicates(BAR_KEY)
        ),
        "features",
    )
    scored_bars = features.require_columns(
        model(feature_bars), (*BAR_KEY, "strategy_ret_ext")
    )
    return ModelBacktest(splits, restore_bar_columns(scored_bars, feature_bars))


def restore_bar_columns(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Join back any columns of the source `bars` that are missing from `df`. `bars` must be unique on `BAR_KEY`."""
    missing_columns = [name for name in bars.columns if name not in df.columns]
    return (
        df.join(bars.select(*BAR_KEY, *missing_columns), list(BAR_KEY))
        if missing_columns
        else df
    )


def trade_first_signal(
    bars: DataFrame, signal: Column, size: Column, strategy: Strategy = STANDARD
) -> DataFrame:
    """Score feature bars using the breakout strategy's execution rules, for any `signal` of 1, -1 or null.

    Each session's first signal in the entry window opens a position of the given size, which is flattened at the
    close. Returns are net of trading costs.
    """
    session_window = Window.partitionBy(*SESSION_KEYS).orderBy("timestamp")
    second = parse_time("time")
    entry_signal = F.first(
        F.when(rules.in_entry_window(second, strategy), signal), True
    ).over(so_far(session_window))
    base_position = F.when(rules.is_flattened(second, strategy), 0.0).otherwise(
        F.coalesce(entry_signal, F.lit(0.0))
    )
    position = F.col("position_ext")
    prev_position = F.lag("position_ext", 1, 0.0).over(session_window)
    turnover = rules.turnover(position, prev_position)
    cost = rules.trading_cost(turnover, strategy)
    net_return = (
        rules.gross_return(position, prev_position, F.col("ret"), strategy) - cost
    )
    positions_df = bars.withColumn(
        "position_ext", rules.scale_by_size(base_position, size)
    )
    return positions_df.withColumns(
        {"trade_ext": turnover, "cost_ext": cost, "strategy_ret_ext": net_return}
    )


def noise_breakout(feature_bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Run the built-in noise breakout strategy as a model."""
    return backtest_features(feature_bars, strategy).scored_bars


def range_breakout(feature_bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Baseline model: trade one unit when a bar closes outside the prior session's range and tops its median volume."""
    levels = {
        "upper_ext": F.max("high"),
        "lower_ext": F.min("low"),
        "usual_volume": F.median("volume"),
    }
    daily_levels = feature_bars.groupBy(*SESSION_KEYS).agg(
        *(level.alias(name) for name, level in levels.items())
    )
    prev_levels = daily_levels.select(
        *SESSION_KEYS,
        *(F.lag(name).over(date_ordered_window()).alias(name) for name in levels)
    ).dropna()
    breach = rules.band_breach(F.col("close"), F.col("upper_ext"), F.col("lower_ext"))
    signal = F.when(F.col("volume") > F.col("usual_volume"), breach)
    return trade_first_signal(
        feature_bars.join(prev_levels, SESSION_KEYS), signal, F.lit(1.0), strategy
    )
