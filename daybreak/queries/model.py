"""Queries for each model stage over the full archive: features, regime, sizing, noise, bands, signals and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybreak.functions.clock import format_half_hour, half_hour
from daybreak.operators import features, noise, quantiles, regime, sizing, trades
from daybreak.plans.backtest import daily_regime, features_with_noise, run_backtest
from daybreak.sources.tables import read_table
from daybreak.strategy import STANDARD

SIGNAL_COLUMNS = ("raw_signal", "first_signal", "base_position", "position_ext")


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its session date and time, slot, log return, session open and move from the open."""
    return features.intraday_features(read_table(spark, data_dir, "minute_bars"))


def volatility_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's realised volatility, prior-session z-score, band multiplier and train/test split."""
    return daily_regime(read_table(spark, data_dir, "minute_bars")).select(
        "symbol",
        "date",
        "daily_rv",
        "prev_rv",
        "rv_roll_mean",
        "rv_roll_sd",
        "vol_zscore",
        "k_adaptive",
        "split",
    )


def position_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's position size, using a target volatility calibrated on the symbol's training sessions."""
    days = daily_regime(read_table(spark, data_dir, "minute_bars"))
    return days.select("symbol", "date", "split", "prev_rv", "target_vol", "pos_size")


def point_in_time_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position sizes using only data available before each session, so later data never restates them."""
    return sizing.point_in_time_sizes(
        daily_regime(read_table(spark, data_dir, "minute_bars")), STANDARD
    )


def overnight_gap_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overnight gap's contribution to each session's volatility estimate."""
    return regime.overnight_variance_share(
        daily_regime(read_table(spark, data_dir, "minute_bars")), STANDARD
    )


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's move from the open and the average move for its slot."""
    bars_with_noise = features_with_noise(read_table(spark, data_dir, "minute_bars"))
    return bars_with_noise.select(
        "symbol",
        "date",
        "minute",
        F.col("move_from_open").alias("move"),
        "avg_move_ext",
    )


def clock_slot_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the noise profile over half-hour time buckets, which are not shifted by missing bars."""
    sessions = features.pack_sessions(read_table(spark, data_dir, "minute_bars"))
    return noise.compute_slot_noise(
        features.features_by_session(sessions), half_hour("timestamp"), STANDARD
    )


def approx_breach_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the move-to-noise ratio per half hour (0.1% rank error), to help tune `k_base`."""
    ratio = F.try_divide("move_from_open", "avg_move_ext")
    bars_with_noise = features_with_noise(read_table(spark, data_dir, "minute_bars"))
    ratios = bars_with_noise.select(
        half_hour("timestamp").alias("half_hour"), ratio.alias("ratio")
    )
    ratio_quantiles = quantiles.approximate_quantiles(
        ratios, ["half_hour"], "ratio", (0.5, 0.9, 0.95, 0.99), rank_error=0.001
    )
    return ratio_quantiles.withColumn(
        "half_hour", format_half_hour(F.col("half_hour"))
    ).withColumnRenamed("n_values", "n_bars")


def banded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar after the warm-up period with its breakout bands."""
    band_columns = (
        "vol_zscore",
        "k_adaptive",
        "pos_size",
        "avg_move_ext",
        "upper_ext",
        "lower_ext",
    )
    return _load_scored_bars(spark, data_dir).select(
        "symbol", "timestamp", "date", "minute", "close", "open_price", *band_columns
    )


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return band breaches in the entry window, each day's first signal, and the resulting position."""
    return _load_scored_bars(spark, data_dir).select(
        "symbol", "timestamp", "date", "time", *SIGNAL_COLUMNS
    )


def scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar after the warm-up period with its position, turnover, cost and net return."""
    return_columns = (
        "first_signal",
        "position_ext",
        "trade_ext",
        "cost_ext",
        "strategy_ret_ext",
    )
    return _load_scored_bars(spark, data_dir).select(
        "symbol", "timestamp", "date", "split", "ret", "pos_size", *return_columns
    )


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored bars with a breach, an entry or an open position per symbol, to check that the rule triggers."""
    return trades.signal_counts(_load_scored_bars(spark, data_dir))


def scored_bar_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 bars with a signal and the last five scored bars for each symbol."""
    return trades.preview_scored_bars(_load_scored_bars(spark, data_dir)).select(
        "symbol",
        "section",
        "seq",
        "timestamp",
        "close",
        "upper_ext",
        "lower_ext",
        *SIGNAL_COLUMNS,
        "strategy_ret_ext"
    )


def _load_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_backtest(read_table(spark, data_dir, "minute_bars")).scored_bars
