"""Equity curves, drawdowns and performance statistics of daily PnL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.rules import BASIS_POINTS
from daybreak.functions.statistics import (
    TRADING_DAYS,
    annualized_stats,
    mask_by_split,
    performance_stats,
    share,
    sharpe,
    total,
)
from daybreak.functions.values import explode_literals, alias_columns, make_struct
from daybreak.operators.series import (
    SYMBOL_KEYS,
    Keys,
    before,
    date_ordered_window,
    so_far,
)
from daybreak.operators.signals import with_daily_pnl
from daybreak.strategy import Strategy

# Drawdowns that differ by less than this are floating-point noise.
DRAWDOWN_TOLERANCE = 1e-12


def daily_pnl(scored_bars: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Sum the net returns of any model's scored bars by day. Days with only null returns get 0."""
    return scored_bars.groupBy(*by, "date", "split").agg(
        total("strategy_ret_ext").alias("daily_pnl")
    )


def with_equity(daily: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Add `equity_curve`, the cumulative product of 1 + `daily_pnl`, including zero and negative factors."""
    return daily.withColumn(
        "equity_curve",
        F.product(1 + F.col("daily_pnl")).over(so_far(date_ordered_window(by))),
    )


def stats_by_split(
    daily: DataFrame, by: Keys = SYMBOL_KEYS, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Compute overall, train and test performance statistics. An empty split still produces a row."""
    statistics = performance_stats(F.col("daily_pnl"), trading_days)
    return (
        _explode_by_split(daily, by)
        .groupBy(*by, "split")
        .agg(*alias_columns(statistics))
    )


def distribution_by_split(daily: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of overall, train and test PnL."""
    pnl = F.col("daily_pnl")
    summary = {
        "n_days": F.count(pnl),
        "mean_daily": F.avg(pnl),
        "std_daily": F.stddev_samp(pnl),
        "worst_day": F.min(pnl),
        **_quartiles(pnl),
        "best_day": F.max(pnl),
    }
    return (
        _explode_by_split(daily, by).groupBy(*by, "split").agg(*alias_columns(summary))
    )


def run_metric_columns() -> list[Column]:
    """Return the 17 aggregates used to compare runs: trading activity, overall daily PnL, and train vs. test PnL."""
    pnl = F.col("daily_pnl")
    pos_size = F.col("pos_size")
    n_bars = F.col("n_bars")
    train_pnl = mask_by_split("train", pnl)
    test_pnl = mask_by_split("test", pnl)
    return [
        share(F.col("direction").isNotNull()).alias("days_with_entry_rate"),
        (F.sum(pos_size * n_bars) / F.sum(F.when(pos_size.isNotNull(), n_bars))).alias(
            "avg_pos_size"
        ),
        F.sum(pnl).alias("net_strategy_return"),
        F.avg("turnover").alias("avg_trades_per_day"),
        F.avg(pnl).alias("overall_mean_daily_pnl"),
        F.stddev_samp(pnl).alias("overall_std_daily_pnl"),
        F.min(pnl).alias("overall_min_daily_pnl"),
        F.max(pnl).alias("overall_max_daily_pnl"),
        share(pnl > 0).alias("overall_win_rate"),
        F.avg(train_pnl).alias("train_mean_daily_pnl"),
        F.avg(test_pnl).alias("test_mean_daily_pnl"),
        share(train_pnl > 0).alias("train_win_rate"),
        share(test_pnl > 0).alias("test_win_rate"),
        F.min(train_pnl).alias("train_worst_day"),
        F.max(train_pnl).alias("train_best_day"),
        F.min(test_pnl).alias("test_worst_day"),
        F.max(test_pnl).alias("test_best_day"),
    ]


def diagnostics(daily: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Return one row per series with its day count, daily PnL quartiles and `run_metric_columns`."""
    quartiles = alias_columns(_quartiles(F.col("daily_pnl")))
    return daily.groupBy(*by).agg(
        F.count("*").alias("n_days"), *quartiles, *run_metric_columns()
    )


def split_totals(days: DataFrame, daily: DataFrame) -> DataFrame:
    """Summarize each symbol's train and test splits: date range, session and scored counts, and net return."""
    scored = daily.select("symbol", "date", "n_bars", "daily_pnl")
    sessions = days.select("symbol", "date", F.col("split").alias("own_split")).join(
        scored, ["symbol", "date"], "left"
    )

    def mask_other_splits(col_name: str) -> Column:
        return F.when(F.col("split") == F.col("own_split"), F.col(col_name))

    return (
        sessions.withColumn("split", explode_literals(("train", "test"), "string"))
        .groupBy("symbol", "split")
        .agg(
            F.count(mask_other_splits("date")).alias("n_sessions"),
            F.min(mask_other_splits("date")).alias("first_date"),
            F.max(mask_other_splits("date")).alias("last_date"),
            F.count(mask_other_splits("n_bars")).alias("n_scored_days"),
            total(mask_other_splits("n_bars")).alias("n_scored_bars"),
            total(mask_other_splits("daily_pnl")).alias("net_return"),
        )
    )


def with_drawdown(equity: DataFrame) -> DataFrame:
    """Add `drawdown`, the relative loss from the running equity peak, which includes the initial equity of 1."""
    peak = F.greatest(
        F.max("equity_curve").over(so_far(date_ordered_window())), F.lit(1.0)
    )
    drawdown = 1 - F.col("equity_curve") / peak
    return equity.withColumn(
        "drawdown", F.when(drawdown > DRAWDOWN_TOLERANCE, drawdown).otherwise(0.0)
    )


def drawdown_episodes(equity: DataFrame) -> DataFrame:
    """Return each period of consecutive scored days below a prior peak, with its trough and recovery dates."""
    date, drawdown = F.col("date"), F.col("drawdown")
    in_drawdown = drawdown > 0
    # Gaps and islands: counting the preceding days at a peak gives a drawdown and its recovery day the same ID.
    episode_id = F.count(F.when(~in_drawdown, 1)).over(before(date_ordered_window()))
    return (
        with_drawdown(equity)
        .withColumn("episode", episode_id)
        .withColumn(
            "deepest", F.max(drawdown).over(Window.partitionBy("symbol", "episode"))
        )
        .filter(F.col("deepest") > 0)
        .groupBy("symbol", "episode")
        .agg(
            F.min(date).alias("start_date"),
            F.min(
                F.when(F.col("deepest") - drawdown <= DRAWDOWN_TOLERANCE, date)
            ).alias("trough_date"),
            F.min(F.when(~in_drawdown, date)).alias("recovery_date"),
            F.count_if(in_drawdown).alias("n_days"),
            F.max(drawdown).alias("depth"),
        )
        .drop("episode")
    )


def rolling_performance(daily: DataFrame, n_days: int = 20) -> DataFrame:
    """Compute annualized statistics, win rate and entry rate over each full rolling window of `n_days` scored days."""
    pnl = F.col("daily_pnl")
    window = date_ordered_window().rowsBetween(1 - n_days, 0)
    rolling = daily.select(
        "symbol",
        "date",
        *alias_columns(
            annualized_stats(F.avg(pnl).over(window), F.stddev_samp(pnl).over(window))
        ),
        share(pnl > 0).over(window).alias("win_rate"),
        share(F.col("direction").isNotNull()).over(window).alias("entry_rate"),
        F.row_number().over(date_ordered_window()).alias("day_no"),
    )
    return rolling.filter(F.col("day_no") >= n_days).drop("day_no")


def period_returns(daily: DataFrame) -> DataFrame:
    """Compute each symbol's compounded return and best and worst daily PnL by month, quarter, year and in total."""
    periods = F.array(
        make_struct(level="month", period=F.date_format("date", "yyyy-MM")),
        make_struct(level="quarter", period=F.date_format("date", "yyyy-'Q'Q")),
        make_struct(level="year", period=F.date_format("date", "yyyy")),
        make_struct(level="total", period="all"),
    )
    return (
        daily.select("symbol", "daily_pnl", F.inline(periods))
        .groupBy("symbol", "level", "period")
        .agg(
            F.count("*").alias("n_days"),
            (F.product(1 + F.col("daily_pnl")) - 1).alias("period_return"),
            F.min("daily_pnl").alias("worst_day"),
            F.max("daily_pnl").alias("best_day"),
        )
    )


def pnl_by_regime(daily: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Aggregate entries and PnL across symbols by split and volatility z-score regime ('low', 'normal' or 'high')."""
    zscore = F.col("vol_zscore")
    pnl = F.col("daily_pnl")
    regime = (
        F.when(zscore < -threshold, "low")
        .when(zscore > threshold, "high")
        .otherwise("normal")
    )
    return daily.groupBy("split", regime.alias("regime")).agg(
        F.count("*").alias("n_days"),
        *_entry_counts(),
        F.avg("pos_size").alias("avg_pos_size"),
        F.avg(pnl).alias("mean_daily_pnl"),
        share(F.when(F.col("direction").isNotNull(), pnl > 0)).alias("entry_win_rate"),
    )


def combined_equity(daily: DataFrame) -> DataFrame:
    """Compute the PnL and equity curve of an equal-weighted portfolio of each day's scored symbols.

    The unpartitioned compounding window only processes one row per date.
    """
    portfolio = daily.groupBy("date").agg(
        F.count("*").alias("n_symbols"),
        *_entry_counts(),
        F.avg("daily_pnl").alias("daily_pnl"),
    )
    return with_equity(portfolio, by=())


def cost_sensitivity(
    daily: DataFrame, costs_bps: Sequence[float], strategy: Strategy
) -> DataFrame:
    """Compute each symbol's performance at each transaction cost, and its breakeven cost, without rescoring bars."""
    pnl = F.col("daily_pnl")
    cost_scenarios = daily.withColumn(
        "cost_bps", explode_literals(sorted(set(costs_bps)), "double")
    )
    runs = with_daily_pnl(cost_scenarios, strategy.from_columns("cost_bps")).groupBy(
        "symbol", "cost_bps"
    )
    return runs.agg(
        F.sum(pnl).alias("net_return"), sharpe(pnl).alias("sharpe"), _breakeven_cost()
    )


def edge_after_slippage(daily: DataFrame, slippage: DataFrame) -> DataFrame:
    """Compare each symbol's breakeven cost with the measured slippage of its orders. A positive margin means profit."""
    slippage_stats = slippage.groupBy("symbol").agg(
        F.count("slippage_bps").alias("n_orders"),
        F.avg("slippage_bps").alias("mean_slippage_bps"),
        F.sqrt(F.try_divide(F.var_samp("slippage_bps"), F.count("slippage_bps"))).alias(
            "standard_error_bps"
        ),
    )
    symbol_stats = (
        daily.groupBy("symbol")
        .agg(_breakeven_cost())
        .join(slippage_stats, "symbol", "left")
        .fillna({"n_orders": 0})
    )
    return symbol_stats.withColumn(
        "margin_bps", F.col("breakeven_bps") - F.col("mean_slippage_bps")
    )


def leaderboard(
    equity: DataFrame, top_n: int = 20, min_test_days: int = 10
) -> DataFrame:
    """Return the top symbols by test Sharpe ratio, among those with enough test days and nonzero test volatility."""
    test_stats = performance_stats(mask_by_split("test", F.col("daily_pnl")))
    symbol_stats = (
        with_drawdown(equity)
        .groupBy("symbol")
        .agg(
            test_stats["n_days"].alias("test_days"),
            test_stats["sharpe"].alias("test_sharpe"),
            test_stats["ann_return"].alias("test_ann_return"),
            test_stats["ann_vol"].alias("test_ann_vol"),
            sharpe(mask_by_split("train", F.col("daily_pnl"))).alias("train_sharpe"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
    sort_keys = (F.round("test_sharpe", 9).desc(), F.col("symbol"))
    eligible = symbol_stats.filter(
        (F.col("test_days") >= min_test_days) & (F.col("test_ann_vol") > 0)
    )
    top_symbols = eligible.drop("test_ann_vol").orderBy(*sort_keys).limit(top_n)
    return top_symbols.select(
        F.row_number().over(Window.orderBy(*sort_keys)).cast("long").alias("place"), "*"
    )


def _explode_by_split(daily: DataFrame, by: Keys) -> DataFrame:
    """Explode each day into 'overall', 'train' and 'test' rows, with null PnL for the split it does not belong to."""
    pnl = F.col("daily_pnl")
    pnl_by_split = {
        "overall": pnl,
        "train": mask_by_split("train", pnl),
        "test": mask_by_split("test", pnl),
    }
    return daily.select(
        *by,
        F.inline(
            F.array(
                *(
                    make_struct(split=name, daily_pnl=pnl_by_split[name])
                    for name in pnl_by_split
                )
            )
        ),
    )


def _quartiles(pnl: Column) -> dict[str, Column]:
    quartiles = F.percentile(pnl, [0.25, 0.5, 0.75])
    return {
        name: quartiles[index]
        for index, name in enumerate(("pnl_q25", "pnl_median", "pnl_q75"))
    }


def _breakeven_cost() -> Column:
    gross_return, charged_turnover = (
        F.sum(F.col("pos_size") * F.col(name))
        for name in ("unit_gross", "unit_charged")
    )
    return (F.try_divide(gross_return, charged_turnover) * BASIS_POINTS).alias(
        "breakeven_bps"
    )


def _entry_counts() -> list[Column]:
    return [
        F.count_if(F.col("direction") > 0).alias("n_long"),
        F.count_if(F.col("direction") < 0).alias("n_short"),
    ]
