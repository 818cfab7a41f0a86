"""Historical inputs for live scoring: an upcoming session's band multiplier, position size and prior moves per slot.

A day's plan uses only bars from earlier dates. The exception is the target volatility, which is always derived from
the full archive so that it stays constant across plans.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.operators import features, noise, regime, sizing
from daybreak.operators.series import (
    SYMBOL_KEYS,
    Keys,
    date_ordered_window,
    with_rolling_aggregates,
)
from daybreak.plans.backtest import session_volatility
from daybreak.sources.storage import read_or_empty, work_folder
from daybreak.strategy import STANDARD, Strategy

PLANS = "symbol string, k_adaptive double, pos_size double, prior_move_sums array<double>, date date"


def noise_lookback_sessions(strategy: Strategy) -> int:
    """Return the number of prior sessions used in a slot's noise estimate."""
    return strategy.noise_window if strategy.prior_noise else strategy.noise_window - 1


def next_session_plan(bars: DataFrame, strategy: Strategy = STANDARD) -> DataFrame:
    """Build the plan for each symbol's next session, with one row per slot that has enough history."""
    days, slots = _build_plans(bars, [date.max], strategy)
    plan = slots.join(days, "symbol")
    return plan.select(
        "symbol", "minute", "target_vol", "k_adaptive", "pos_size", "prior_move_sum"
    )


def session_plans(
    bars: DataFrame, dates: Sequence[date], strategy: Strategy = STANDARD
) -> DataFrame:
    """Build one plan row per symbol and live `date`.

    `prior_move_sums` is indexed by slot, with nulls for slots that have insufficient history.
    """
    days, slots = _build_plans(bars, dates, strategy)
    packed_slots = slots.groupBy("symbol", "live_date").agg(
        F.sort_array(F.collect_list(F.struct("minute", "prior_move_sum"))).alias(
            "slots"
        )
    )

    def pad_missing_slots(slot: Column, index: Column) -> Column:
        n_missing = (
            slot.minute - F.coalesce(F.get("slots", index - 1).minute, F.lit(0)) - 1
        )
        return F.array_append(
            F.array_repeat(F.lit(None).cast("double"), n_missing.cast("int")),
            slot.prior_move_sum,
        )

    move_sums = F.flatten(F.transform("slots", pad_missing_slots)).alias(
        "prior_move_sums"
    )
    plans = days.join(packed_slots, ["symbol", "live_date"], "left")
    return plans.select(
        "symbol", "k_adaptive", "pos_size", move_sums, F.col("live_date").alias("date")
    )


class SessionPlanCache:
    """Per-run cache of `session_plans`. Each date is computed on first request and written to its own partition."""

    def __init__(self, history: DataFrame, strategy: Strategy) -> None:
        self._history, self._strategy = history, strategy
        self._folder = f"{work_folder(history.sparkSession, 'session-plans')}/plans"
        self._planned: set[date] = set()

    def for_dates(self, dates: Sequence[date]) -> DataFrame:
        """Return the plans for the given dates, reading only their partitions."""
        if missing_dates := sorted(set(dates) - self._planned):
            plans = session_plans(self._history, missing_dates, self._strategy)
            plans.hint("rebalance", "date").write.mode("append").partitionBy(
                "date"
            ).parquet(self._folder)
            self._planned.update(missing_dates)
        return read_or_empty(self._history.sparkSession, self._folder, PLANS).filter(
            F.col("date").isin(list(dates))
        )


def _build_plans(
    bars: DataFrame, dates: Sequence[date], strategy: Strategy
) -> tuple[DataFrame, DataFrame]:
    """Build the per-symbol and per-slot plan DataFrames for each `live_date`."""
    sessions = features.pack_sessions(bars, strategy.zone)
    calibrated = sizing.with_target_vol(
        regime.with_split(session_volatility(sessions, strategy), strategy)
    )
    # The next session's `prev_rv` is the `daily_rv` of the session that just ended.
    next_regime = regime.with_regime(
        calibrated.withColumn("prev_rv", F.col("daily_rv")), strategy
    )
    days = _latest_as_of(
        sizing.with_position_size(next_regime, strategy), SYMBOL_KEYS, dates
    )

    moves = features.features_by_slot(sessions, strategy.zone)
    slot_keys = noise.slot_keys(moves)
    lookback = noise_lookback_sessions(strategy)
    if lookback:
        move_sums = with_rolling_aggregates(
            moves, slot_keys, "move_from_open", lookback, {"prior_move_sum": F.sum}
        )
    else:
        move_sums = moves.withColumn("prior_move_sum", F.lit(0.0))
    slots = _latest_as_of(move_sums, slot_keys, dates)
    return days.filter(F.col("k_adaptive").isNotNull()), slots.filter(
        F.col("prior_move_sum").isNotNull()
    )


def _latest_as_of(rows: DataFrame, by: Keys, dates: Sequence[date]) -> DataFrame:
    """For each `live_date` in `dates`, return the latest row of each series dated strictly before it."""
    row_date = F.col("date")
    next_date = F.col("next_date")
    live_dates = F.lit(list(dates)).cast("array<date>")
    effective_dates = F.filter(
        live_dates,
        lambda day: (row_date < day) & (next_date.isNull() | (day <= next_date)),
    )
    return (
        rows.withColumn("next_date", F.lead("date").over(date_ordered_window(by)))
        .filter(next_date.isNull() | (next_date >= F.array_min(live_dates)))
        .withColumn("live_date", F.explode(effective_dates))
    )
