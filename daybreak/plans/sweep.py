"""Backtest a full parameter grid in a single job and analyse the results.

Each parameter is introduced as late as possible. Noise window variants are stored alongside the bars, band multipliers
explode the packed sessions after their last shuffle, and train ratios and costs only explode daily rows.
"""

from dataclasses import fields, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.statistics import share
from daybreak.functions.values import explode_literals, make_struct
from daybreak.operators import features, noise, performance, regime, signals, sizing
from daybreak.operators.partitioning import top_n_per_group
from daybreak.operators.quantiles import exact_medians
from daybreak.operators.series import before, date_ordered_window
from daybreak.plans.backtest import calibrate, session_volatility
from daybreak.sources.storage import materialize
from daybreak.strategy import STANDARD, ParameterGrid, Strategy

GRID_COLUMNS = tuple(field.name for field in fields(ParameterGrid))
BAND_COLUMNS = ("k_base", "noise_window")


def band_trades(
    sessions: DataFrame, days: DataFrame, grid: ParameterGrid, strategy: Strategy
) -> DataFrame:
    """Return each scored day's unit-size trade for every `k_base` and `noise_window`, with the columns of `days`."""
    slot_features = features.require_features(
        features.features_by_slot(sessions, strategy.zone)
    )
    noise_variants = noise.pack_noise_variants(
        slot_features, [replace(strategy, noise_window=n) for n in grid.noise_window]
    )
    narrowest_bands = regime.with_band_multiplier(
        signals.join_regime(noise_variants, days),
        replace(strategy, k_base=min(grid.k_base)),
    )
    prefiltered = narrowest_bands.withColumn(
        "candidates", signals.filter_band_breaches(strategy)
    )
    sessions_by_k_base = prefiltered.withColumn(
        "k_base", explode_literals(grid.k_base, "double")
    )
    banded = regime.with_band_multiplier(
        sessions_by_k_base, strategy.from_columns("k_base")
    )
    return signals.unit_trades(
        signals.with_entry(banded, strategy, "candidates").drop("candidates"), strategy
    )


def parameter_sweep(
    bars: DataFrame, grid: ParameterGrid, strategy: Strategy = STANDARD
) -> DataFrame:
    """Compute metrics per symbol and grid point. Each row matches a standalone backtest with those parameters."""
    sessions = features.pack_sessions(bars, strategy.zone)
    volatility = regime.with_regime(session_volatility(sessions, strategy), strategy)

    ratio_keys = ("symbol", "train_ratio")
    days_by_ratio = volatility.withColumn(
        "train_ratio", explode_literals(grid.train_ratio, "double")
    )
    split_days = regime.with_split(
        days_by_ratio, strategy.from_columns("train_ratio"), ratio_keys
    )
    days = (
        sizing.with_position_size(
            sizing.with_target_vol(split_days, ratio_keys), strategy
        )
        .groupBy("symbol", "date", "vol_zscore", "gap_ret")
        .agg(
            F.collect_list(F.struct("train_ratio", "split", "pos_size")).alias(
                "sizings"
            )
        )
    )

    trades = band_trades(sessions, days, grid, strategy).select(
        "*", F.inline("sizings")
    )
    trades_by_cost = trades.withColumn(
        "cost_bps", explode_literals(grid.cost_bps, "double")
    )
    daily = signals.with_daily_pnl(trades_by_cost, strategy.from_columns("cost_bps"))
    return daily.groupBy("symbol", *GRID_COLUMNS).agg(*performance.run_metric_columns())


def select_best_configs(sweep: DataFrame) -> DataFrame:
    """Select the band config with the best mean train PnL per symbol, train ratio and cost, and add its test rank."""
    group_keys = ("symbol", "train_ratio", "cost_bps")
    group_window = Window.partitionBy(*group_keys)
    train_pnl = F.col("train_mean_daily_pnl")
    test_pnl = F.col("test_mean_daily_pnl")
    test_rank = F.rank().over(
        group_window.orderBy(F.round(test_pnl, 12).desc_nulls_last())
    )
    ranked = sweep.filter(train_pnl.isNotNull()).select(
        *group_keys,
        F.count("*").over(group_window).alias("n_candidates"),
        *BAND_COLUMNS,
        train_pnl,
        test_pnl,
        F.when(test_pnl.isNotNull(), test_rank).cast("long").alias("test_rank"),
    )
    return top_n_per_group(
        ranked, group_keys, [F.round(train_pnl, 12).desc(), *BAND_COLUMNS], 1
    ).drop("seq")


def parameter_effects(sweep: DataFrame) -> DataFrame:
    """Aggregate test results by parameter value, across all runs and symbols."""
    group_keys = ["parameter", "value"]
    pnl = F.col("test_mean_daily_pnl")
    runs = materialize(
        sweep.filter(pnl.isNotNull()).select(
            *GRID_COLUMNS, pnl, "days_with_entry_rate"
        ),
        "sweep-runs",
    )
    parameter_values = F.array(
        *(
            make_struct(parameter=name, value=F.col(name).cast("double"))
            for name in GRID_COLUMNS
        )
    )
    unpivoted = runs.select("*", F.inline(parameter_values))
    summary = unpivoted.groupBy(*group_keys).agg(
        F.count("*").alias("n_runs"),
        F.avg(pnl).alias("mean_test_pnl"),
        share(pnl > 0).alias("share_positive"),
        F.avg("days_with_entry_rate").alias("mean_entry_rate"),
    )
    median = F.col("median").alias("median_test_pnl")
    return summary.join(
        exact_medians(unpivoted, group_keys, "test_mean_daily_pnl"), group_keys
    ).select(
        *group_keys,
        "n_runs",
        "mean_test_pnl",
        median,
        "share_positive",
        "mean_entry_rate",
    )


def walk_forward(
    bars: DataFrame,
    grid: ParameterGrid,
    strategy: Strategy = STANDARD,
    min_days: int = 20,
) -> DataFrame:
    """Recalibrate and select the best band config each month using only prior days, then score that month with it.

    Recalibration changes position sizes but not entries, so the bars are scored once and only the trades are resized.
    """
    sessions = features.pack_sessions(bars, strategy.zone)
    days = regime.with_regime(session_volatility(sessions, strategy), strategy)
    return select_monthly_configs(
        band_trades(sessions, days, grid, strategy), days, grid, strategy, min_days
    )


def select_monthly_configs(
    trades: DataFrame,
    days: DataFrame,
    grid: ParameterGrid,
    strategy: Strategy,
    min_days: int,
) -> DataFrame:
    """Compute the `walk_forward` result from the output of `band_trades` and each session's `prev_rv`."""
    trade_struct = F.when(
        F.col("direction").isNotNull(),
        make_struct(prev_rv=F.col("prev_rv"), net=signals.unit_net_return(strategy)),
    )
    month_keys = ["symbol", "month_start", *BAND_COLUMNS]
    monthly_trades = (
        trades.withColumn("month_start", F.trunc("date", "month"))
        .groupBy(*month_keys)
        .agg(F.count("*").alias("n_days"), F.collect_list(trade_struct).alias("trades"))
    )

    def sum_sized_pnl(trades_col: str) -> Column:
        def add_trade_pnl(acc: Column, trade: Column) -> Column:
            return F.coalesce(
                acc
                + trade.net
                * rules.position_size(F.col("target_vol"), trade.prev_rv, strategy),
                acc,
            )

        return F.aggregate(F.coalesce(trades_col, F.array()), F.lit(0.0), add_trade_pnl)

    prior_window = before(
        Window.partitionBy("symbol", *BAND_COLUMNS).orderBy("month_start")
    )
    history_columns = {
        "prior_days": F.sum("n_days").over(prior_window),
        "prior": F.flatten(F.collect_list("trades").over(prior_window)),
    }
    candidates = (
        sizing.monthly_target_vols(days)
        .withColumn("k_base", explode_literals(grid.k_base, "double"))
        .withColumn("noise_window", explode_literals(grid.noise_window, "long"))
        .join(monthly_trades, month_keys, "left")
        .withColumns(history_columns)
        .filter(F.col("prior_days") >= min_days)
        .select(
            "symbol",
            "month_start",
            "target_vol",
            *BAND_COLUMNS,
            (sum_sized_pnl("prior") / F.col("prior_days")).alias("prior_mean_pnl"),
            F.coalesce("n_days", F.lit(0)).alias("n_days"),
            sum_sized_pnl("trades").alias("month_pnl"),
        )
    )
    sort_order = [F.round("prior_mean_pnl", 12).desc(), *BAND_COLUMNS]
    return top_n_per_group(candidates, ("symbol", "month_start"), sort_order, 1).drop(
        "seq"
    )


def overfit_probability(
    bars: DataFrame,
    grid: ParameterGrid,
    strategy: Strategy = STANDARD,
    n_blocks: int = 8,
) -> DataFrame:
    """Estimate, per symbol, how often the best in-sample band config ranks in the bottom half out of sample.

    Uses combinatorially symmetric cross-validation from Bailey et al., "The Probability of Backtest Overfitting"
    (2017): days scored under all configs are split into blocks, and each combination of half the blocks is evaluated.
    """
    sessions = features.pack_sessions(bars, strategy.zone)
    trades = band_trades(
        sessions,
        calibrate(session_volatility(sessions, strategy), strategy),
        grid,
        strategy,
    )
    return count_overfits(
        signals.with_daily_pnl(trades, strategy),
        len(grid.k_base) * len(grid.noise_window),
        n_blocks,
    )


def count_overfits(daily: DataFrame, n_bands: int, n_blocks: int) -> DataFrame:
    """Compute the `overfit_probability` result from the `daily_pnl` of each symbol and band config."""
    pnls_by_band = F.sort_array(
        F.collect_list(F.struct(*BAND_COLUMNS, "daily_pnl"))
    ).daily_pnl
    days = (
        daily.groupBy("symbol", "date")
        .agg(pnls_by_band.alias("pnls"))
        .filter(F.size("pnls") == n_bands)
        .withColumn("day_no", F.row_number().over(date_ordered_window()) - 1)
        .withColumn("n_days", F.count("*").over(Window.partitionBy("symbol")))
        .filter(F.col("n_days") >= 2 * n_blocks)
    )
    block_index = F.floor(n_blocks * F.col("day_no") / F.col("n_days"))
    block_pnls = (
        days.select(
            "symbol",
            "n_days",
            block_index.alias("block"),
            F.posexplode("pnls").alias("band_no", "pnl"),
        )
        .groupBy("symbol", "n_days", "band_no")
        .agg(
            *(
                F.sum(F.when(F.col("block") == n, F.col("pnl"))).alias(f"block_{n}")
                for n in range(n_blocks)
            )
        )
    )

    def sum_block_pnls(mask_bit: int) -> Column:
        block_conditions = [
            F.getbit("choice", F.lit(n)) == mask_bit for n in range(n_blocks)
        ]
        return F.round(
            sum(
                F.when(condition, F.col(f"block_{n}")).otherwise(0.0)
                for n, condition in enumerate(block_conditions)
            ),
            10,
        )

    in_sample_masks = [
        sum(1 << n for n in blocks)
        for blocks in combinations(range(n_blocks), n_blocks // 2)
    ]
    trial_keys = ("symbol", "n_days", "choice")
    n_better = (
        F.rank().over(Window.partitionBy(*trial_keys).orderBy(F.desc("out_of_sample")))
        - 1
    )
    trial_pnls = (
        block_pnls.withColumn("choice", explode_literals(in_sample_masks, "long"))
        .select(
            *trial_keys,
            "band_no",
            sum_block_pnls(1).alias("in_sample"),
            sum_block_pnls(0).alias("out_of_sample"),
        )
        .withColumn("is_overfit", n_better > n_bands // 2)
    )
    best_in_sample = top_n_per_group(
        trial_pnls, trial_keys, [F.desc("in_sample"), "band_no"], 1
    )
    return best_in_sample.groupBy("symbol", "n_days").agg(
        F.count_if("is_overfit").alias("n_overfit"),
        share(F.col("is_overfit")).alias("overfit_probability"),
    )
