"""Backtests that compare strategy variants, bar widths or versions of the input data."""

from collections.abc import Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.clock import session_date
from daybreak.functions.statistics import sharpe
from daybreak.functions.values import make_struct
from daybreak.operators import adjustments, features, noise, performance, signals
from daybreak.operators.bars import resample
from daybreak.operators.partitioning import salted_join
from daybreak.plans.backtest import (
    Backtest,
    backtest_sessions,
    calibrate,
    run_backtest,
    session_volatility,
)
from daybreak.sources.storage import materialize
from daybreak.strategy import STANDARD, Strategy

# These settings define the sessions, so they must match across all strategies in a comparison.
SHARED_SETTINGS = (
    "zone",
    "entry_start",
    "entry_end",
    "close_time",
    "live_start",
    "bars_per_day",
)

# Daily PnL values within this tolerance are treated as equal.
RESTATEMENT_TOLERANCE = 1e-10


def compare_strategies(bars: DataFrame, variants: Mapping[str, Strategy]) -> Backtest:
    """Backtest named strategies together, keyed by `symbol` and `variant`. Extra variants add no shuffles of `bars`."""
    strategies = list(variants.values())
    varying_fields = [
        field.name
        for field in fields(Strategy)
        if len({getattr(s, field.name) for s in strategies}) > 1
    ]
    if conflicts := [name for name in varying_fields if name in SHARED_SETTINGS]:
        raise ValueError(f"Compared strategies must agree on: {', '.join(conflicts)}")
    noise_keys = ("noise_window", "prior_noise")
    setting_names = list(dict.fromkeys([*varying_fields, *noise_keys]))
    variant_structs = [
        make_struct(variant=name, **{key: getattr(s, key) for key in setting_names})
        for name, s in variants.items()
    ]
    column_strategy = strategies[0].from_columns(*varying_fields)
    series_keys = ("symbol", "variant")

    sessions = features.pack_sessions(bars, column_strategy.zone)
    days = calibrate(
        session_volatility(sessions, column_strategy).select(
            "*", F.inline(F.array(*variant_structs))
        ),
        column_strategy,
        series_keys,
    )
    noise_variants = noise.pack_noise_variants(
        features.features_by_slot(sessions, column_strategy.zone), strategies
    )
    sessions_with_regime = signals.join_regime(
        noise_variants, days, ("symbol", *noise_keys)
    )
    return Backtest(
        days,
        signals.with_entry(sessions_with_regime, column_strategy),
        column_strategy,
        series_keys,
    )


def rule_ablation(bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Compute per-symbol results with one strategy rule changed at a time."""
    variants = {
        "default": strategy,
        "fixed_band": replace(strategy, lam=0.0),
        "unit_size": replace(strategy, unit_size=True),
        "prior_noise": replace(strategy, prior_noise=True),
        "flat_from_close": replace(strategy, flat_from_close=True),
        "next_bar_fill": replace(strategy, next_bar_fill=True),
    }
    backtest = compare_strategies(bars, variants)
    return backtest.daily.groupBy(*backtest.by).agg(
        F.count("*").alias("n_days"),
        F.count("direction").alias("n_entries"),
        F.sum("daily_pnl").alias("net_return"),
        sharpe(F.col("daily_pnl")).alias("sharpe"),
    )


def compare_timeframes(
    bars: DataFrame, widths_minutes: Sequence[int], strategy: Strategy = STANDARD
) -> Backtest:
    """Backtest one strategy on several bar widths, keyed by `width_minutes` and `symbol`."""
    return run_backtest(
        resample(bars, widths_minutes), strategy, ("width_minutes", "symbol")
    )


def revision_impact(
    bars: DataFrame, revisions: DataFrame, strategy: Strategy = STANDARD
) -> DataFrame:
    """Return the days that are added, removed or restated when `revisions` are upserted into `bars`.

    Only symbols with revisions are scored, with the old and new versions in a single backtest.
    """
    revision_sessions = features.pack_sessions(
        revisions, strategy.zone
    ).withColumnRenamed("bars", "revisions")
    stored_sessions = features.pack_sessions(bars, strategy.zone)
    affected_sessions = salted_join(
        stored_sessions,
        revision_sessions.select("symbol").distinct(),
        "symbol",
        "date",
        "left_semi",
    )
    versions = F.array(
        make_struct(is_new=False, version=F.col("bars")),
        make_struct(
            is_new=True,
            version=features.upsert_session_bars(F.col("bars"), F.col("revisions")),
        ),
    )
    sessions = (
        affected_sessions.join(revision_sessions, ["symbol", "date"], "full")
        .select("symbol", "date", F.inline(versions))
        .withColumnRenamed("version", "bars")
        .filter(F.col("bars").isNotNull())
    )
    backtest = backtest_sessions(
        materialize(sessions, "revised-sessions"), strategy, ("symbol", "is_new")
    )
    days = backtest.daily.groupBy("symbol", "date").agg(
        F.max(F.when(~F.col("is_new"), F.col("daily_pnl"))).alias("old_pnl"),
        F.max(F.when(F.col("is_new"), F.col("daily_pnl"))).alias("new_pnl"),
    )
    old_pnl = F.col("old_pnl")
    new_pnl = F.col("new_pnl")
    change_type = (
        F.when(old_pnl.isNull(), "added")
        .when(new_pnl.isNull(), "removed")
        .when(F.abs(new_pnl - old_pnl) > RESTATEMENT_TOLERANCE, "restated")
    )
    return days.select(
        "symbol", "date", change_type.alias("change"), old_pnl, new_pnl
    ).filter(F.col("change").isNotNull())


def adjustment_impact(
    bars: DataFrame, price_factors: DataFrame, strategy: Strategy = STANDARD
) -> DataFrame:
    """Return daily PnL and equity on adjusted prices, with each day's unadjusted PnL and its last bar's price factor.

    Both versions are scored in a single backtest. Symbols unaffected by corporate actions are scored only once.
    """
    version_flags = F.when(
        F.col("is_affected"), F.array(F.lit(True), F.lit(False))
    ).otherwise(F.array(F.lit(True)))
    versioned_bars = adjustments.with_price_factors(bars, price_factors).withColumn(
        "is_adjusted", F.explode_outer(version_flags)
    )
    is_adjusted = F.col("is_adjusted")
    pnl = F.col("daily_pnl")
    bars_with_factors = versioned_bars.withColumn(
        "price_factor", F.when(is_adjusted, F.col("price_factor")).otherwise(1.0)
    )
    backtest = run_backtest(
        adjustments.adjust_prices(bars_with_factors),
        strategy,
        ("symbol", "is_adjusted"),
    )
    days = backtest.daily.groupBy("symbol", "date", "split").agg(
        F.max(F.when(is_adjusted, pnl)).alias("daily_pnl"),
        F.min_by(pnl, is_adjusted).alias("unadjusted_pnl"),
    )
    session_groups = bars.groupBy(
        "symbol", session_date("timestamp", strategy.zone).alias("day")
    )
    last_bars = adjustments.with_price_factors(
        session_groups.agg(F.max("timestamp").alias("timestamp")), price_factors
    )
    days_with_factors = days.filter(pnl.isNotNull()).join(
        last_bars.withColumnRenamed("day", "date"), ["symbol", "date"]
    )
    is_changed = (F.abs(pnl - F.col("unadjusted_pnl")) > RESTATEMENT_TOLERANCE).alias(
        "changed"
    )
    return performance.with_equity(days_with_factors).select(
        "symbol",
        "date",
        "split",
        "price_factor",
        "daily_pnl",
        "equity_curve",
        "unadjusted_pnl",
        is_changed,
    )
