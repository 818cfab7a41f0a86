"""Per-symbol searches over continuous band parameters, optimized on the train split only."""

from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.statistics import share, sharpe
from daybreak.functions.values import clamp, make_struct
from daybreak.operators import regime, signals
from daybreak.operators.partitioning import top_n_per_group, salted_join
from daybreak.operators.series import SYMBOL_KEYS
from daybreak.plans.backtest import Backtest
from daybreak.sources.storage import materialize
from daybreak.strategy import Strategy

SEARCH_PARAMS = ("k_base", "lam")


def calibrate_band_width(
    backtest: Backtest,
    max_entry_rate: float = 0.25,
    min_k_base: float = 0.5,
    max_k_base: float = 8.0,
) -> DataFrame:
    """Find each symbol's smallest `k_base` at which at most `max_entry_rate` of its train days have an entry.

    A day has an entry if and only if `k_base` is below that day's maximum excursion, measured in band widths. The
    result is therefore an order statistic of these excursions, so no candidate multipliers need to be evaluated.
    """
    strategy = backtest.strategy

    def excursion(bar: Column) -> Column:
        move = rules.move_from_open(bar.close, F.col("open_price"))
        normalized_move = F.coalesce(
            F.try_divide(move, bar.avg_move_ext), F.lit(float("inf"))
        )
        return F.when(
            rules.in_entry_window(bar.second, strategy) & (move > 0), normalized_move
        ).otherwise(0.0)

    max_excursion = (
        F.array_max(F.transform("bars", excursion))
        * strategy.k_base
        / F.col("k_adaptive")
    )
    symbol_stats = (
        backtest.sessions.filter(F.col("split") == "train")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_train_days"),
            share(F.col("direction").isNotNull()).alias("default_entry_rate"),
            F.sort_array(F.collect_list(max_excursion), asc=False).alias("excursions"),
        )
    )
    allowed_entries = F.floor(F.col("n_train_days") * max_entry_rate).cast("int")
    required_k_base = F.coalesce(F.get("excursions", allowed_entries), F.lit(0.0))
    return symbol_stats.select(
        "symbol",
        "n_train_days",
        "default_entry_rate",
        clamp(required_k_base, min_k_base, max_k_base).alias("k_base"),
        (required_k_base <= max_k_base).alias("reached"),
    )


@dataclass(frozen=True)
class SearchSpace:
    """Initial grid and refinement settings for a search. Candidates are clamped to the range of the initial grid.

    Attributes:
        k_base_step: Initial step size for `k_base` around the best point; halved after each refinement.
        lam_step: Initial step size for `lam`, halved in the same way.
    """

    k_base: tuple[float, ...] = (1.0, 1.5, 2.0, 2.5, 3.0)
    lam: tuple[float, ...] = (0.0, 0.15, 0.5)
    k_base_step: float = 0.26
    lam_step: float = 0.11
    refinements: int = 2
    min_train_days: int = 10


@dataclass(frozen=True, eq=False)
class SearchResult:
    """Each symbol's `best` parameters with their train and test Sharpe ratios, and all evaluated `trials`."""

    best: DataFrame
    trials: DataFrame


def refine_parameters(
    backtest: Backtest, space: SearchSpace = SearchSpace()
) -> SearchResult:
    """Tune each symbol's `k_base` and `lam` by pattern search: a coarse grid, then smaller steps around the best point.

    Neither parameter affects noise, z-scores or position sizes, so the scored sessions are materialized once and each
    refinement only recomputes entries, for all symbols together.
    """
    required_columns = (
        "symbol",
        "date",
        "split",
        "open_price",
        "gap_ret",
        "vol_zscore",
        "pos_size",
        "bars",
    )
    sessions = materialize(
        backtest.sessions.select(*required_columns), "search-sessions"
    )
    train, test = (
        sessions.filter(F.col("split") == split) for split in ("train", "test")
    )

    def evaluate_points(
        round_number: int, sessions_with_points: DataFrame
    ) -> DataFrame:
        ratios = _sharpe_ratios(
            sessions_with_points, backtest.strategy, "train_sharpe"
        ).withColumn("round", F.lit(round_number))
        return materialize(
            ratios.filter(F.col("n_days") >= space.min_train_days), "search-trials"
        )

    grid = F.array(
        *(
            make_struct(k_base=k_base, lam=lam)
            for k_base, lam in product(space.k_base, space.lam)
        )
    )
    trials = grid_trials = evaluate_points(0, train.withColumn("points", grid))
    for round_number in range(1, space.refinements + 1):
        points = _best_trials(trials).select(
            "symbol", _neighbours(space, 0.5 ** (round_number - 1)).alias("points")
        )
        trials = trials.unionByName(
            evaluate_points(round_number, salted_join(train, points, "symbol", "date"))
        )

    best = _best_trials(trials)
    best_points = best.select(
        "symbol", F.array(F.struct(*SEARCH_PARAMS)).alias("points")
    )
    test_sharpes = _sharpe_ratios(
        salted_join(test, best_points, "symbol", "date"),
        backtest.strategy,
        "test_sharpe",
    )
    start_sharpes = grid_trials.groupBy("symbol").agg(
        F.max("train_sharpe").alias("start_sharpe")
    )
    summary = best.join(start_sharpes, "symbol").join(
        test_sharpes.select("symbol", "test_sharpe"), "symbol", "left"
    )
    return SearchResult(
        summary.select(
            "symbol",
            F.col("n_days").alias("n_train_days"),
            "start_sharpe",
            *SEARCH_PARAMS,
            F.greatest("train_sharpe", "start_sharpe").alias("train_sharpe"),
            F.coalesce("test_sharpe", F.lit(0.0)).alias("test_sharpe"),
        ),
        trials.select("symbol", "round", *SEARCH_PARAMS, "train_sharpe"),
    )


def _sharpe_ratios(
    sessions: DataFrame, strategy: Strategy, output_col: str
) -> DataFrame:
    """Compute the Sharpe ratio per symbol and parameter combination in the sessions' `points` column."""

    def multiplier(point: Column) -> Column:
        return rules.adaptive_multiplier(
            F.col("vol_zscore"), replace(strategy, k_base=point.k_base, lam=point.lam)
        )

    multipliers_df = sessions.withColumn(
        "multipliers", F.transform("points", multiplier)
    )
    narrowest_band_df = multipliers_df.withColumn(
        "k_adaptive", F.array_min("multipliers")
    )
    exploded_df = narrowest_band_df.withColumn(
        "candidates", signals.filter_band_breaches(strategy)
    ).select("*", F.inline("points"))
    bands_df = regime.with_band_multiplier(
        exploded_df, strategy.from_columns(*SEARCH_PARAMS)
    )
    entry_df = signals.with_entry(bands_df, strategy, "candidates")
    daily = signals.with_daily_pnl(signals.unit_trades(entry_df, strategy), strategy)
    return daily.groupBy("symbol", *SEARCH_PARAMS).agg(
        F.count("*").alias("n_days"), sharpe(F.col("daily_pnl")).alias(output_col)
    )


def _best_trials(trials: DataFrame) -> DataFrame:
    """Select each symbol's best trial. Sharpe ratios are rounded so floating-point sum order cannot break ties."""
    return top_n_per_group(
        trials,
        SYMBOL_KEYS,
        [F.round("train_sharpe", 10).desc(), "round", *SEARCH_PARAMS],
        1,
    )


def _neighbours(space: SearchSpace, scale: float) -> Column:
    """Return the distinct points one step away from the row's current point, including diagonals."""

    def shift_param(name: str, offset: float) -> Column:
        values = getattr(space, name)
        return F.round(clamp(F.col(name) + offset * scale, min(values), max(values)), 9)

    points = [
        make_struct(
            k_base=shift_param("k_base", k_base_sign * space.k_base_step),
            lam=shift_param("lam", lam_sign * space.lam_step),
        )
        for k_base_sign, lam_sign in product((-1, 0, 1), repeat=2)
    ]
    return F.array_except(F.array(*points), F.array(F.struct(*SEARCH_PARAMS)))
