"""Jobs that run backtests, parameter sweeps and session planning, and write the results."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from daybreak.jobs.market_data import import_csv
from daybreak.jobs.result import JobResult, save_reports
from daybreak.operators import adjustments, performance
from daybreak.operators.bars import resample_to_width, filter_bar_range, filter_symbols
from daybreak.plans import search, session_plan, sweep, variants
from daybreak.plans.backtest import run_backtest
from daybreak.plans.custom import Model, backtest_model
from daybreak.sources.csv_tables import save_csv
from daybreak.sources.storage import TempTableStore, materialize, save_parquet
from daybreak.strategy import STANDARD, ParameterGrid, Strategy


def backtest_range(
    bars: DataFrame,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    symbols: Sequence[str] | None = None,
    strategy: Strategy = STANDARD,
    width_minutes: int | None = None,
) -> JobResult:
    """Backtest a range of bars on its own, and save daily PnL and equity as CSV in `<output>/daily_pnl_equity`."""
    selected_bars = resample_to_width(
        filter_bar_range(bars, start, end, symbols), width_minutes
    )
    equity = _save_equity(run_backtest(selected_bars, strategy).equity, output)
    return JobResult(
        equity, save_reports(output, performance=performance.stats_by_split(equity))
    )


def backtest_custom(
    bars: DataFrame,
    output: str,
    model: Model,
    start: datetime | None = None,
    end: datetime | None = None,
    symbols: Sequence[str] | None = None,
    strategy: Strategy = STANDARD,
    width_minutes: int | None = None,
) -> JobResult:
    """Backtest any model of `daybreak.plans.custom`, and save its scored bars in `<output>/scored_bars`.

    Daily PnL and equity go to `<output>/daily_pnl_equity`, and the train and test dates and statistics are reported.
    """
    run = backtest_model(
        resample_to_width(filter_bar_range(bars, start, end, symbols), width_minutes),
        model,
        strategy,
    )
    run = replace(
        run, scored_bars=save_parquet(run.scored_bars, f"{output}/scored_bars")
    )
    equity = _save_equity(run.equity, output)
    reports = save_reports(
        output, performance=performance.stats_by_split(equity), splits=run.splits
    )
    return JobResult(run.scored_bars, {"daily_pnl_equity": equity, **reports})


def backtest_adjusted(
    bars: DataFrame,
    actions: DataFrame,
    output: str,
    symbols: Sequence[str] | None = None,
    strategy: Strategy = STANDARD,
) -> JobResult:
    """Backtest on prices adjusted for splits and dividends, and save the days as CSV in `<output>/adjusted_pnl`.

    Actions with an unusable ratio or dividend are reported, and count without it.
    """
    bars = filter_symbols(bars, symbols)
    with TempTableStore(bars.sparkSession, "adjustments") as temp_store:
        closes = temp_store.keep(adjustments.get_daily_closes(bars))
        factors = temp_store.keep(
            adjustments.compute_action_factors(filter_symbols(actions, symbols), closes)
        )
        impact_df = variants.adjustment_impact(
            bars,
            temp_store.keep(adjustments.compute_price_factors(factors, closes)),
            strategy,
        )
        saved_df = save_csv(
            impact_df.sortWithinPartitions("symbol", "date"), f"{output}/adjusted_pnl"
        )
        return JobResult(
            saved_df,
            save_reports(
                output, unusable_actions=factors.filter("bad_ratio OR bad_dividend")
            ),
        )


def backtest_csv(
    snapshots: DataFrame | str, output: str, strategy: Strategy = STANDARD
) -> JobResult:
    """The statistics of a backtest on CSV snapshots. Daily PnL and equity go to `<output>/daily_pnl_equity`."""
    imported = import_csv(snapshots, output)
    equity = materialize(run_backtest(imported.table, strategy).equity, "equity")
    _save_equity(equity.drop("split"), output)
    return JobResult(
        performance.stats_by_split(equity).drop("win_rate"), imported.reports
    )


def diagnose_csv(
    snapshots: DataFrame | str, output: str, strategy: Strategy = Strategy()
) -> JobResult:
    """Describe the strategy's activity and daily PnL on CSV snapshots, and save that in `<output>/diagnostics`."""
    imported = import_csv(snapshots, output)
    diagnostics = performance.diagnostics(run_backtest(imported.table, strategy).daily)
    return JobResult(save_csv(diagnostics, f"{output}/diagnostics"), imported.reports)


def sweep_grid(
    bars: DataFrame,
    output: str,
    grid: ParameterGrid = ParameterGrid(),
    strategy: Strategy = STANDARD,
) -> JobResult:
    """Backtest every grid point, and save all runs as one CSV table in `<output>/parameter_sweep`."""
    runs = sweep.parameter_sweep(bars, grid, strategy).sortWithinPartitions(
        "symbol", *sweep.GRID_COLUMNS
    )
    return JobResult(save_csv(runs, f"{output}/parameter_sweep"))


def search_parameters(
    bars: DataFrame,
    output: str,
    strategy: Strategy = STANDARD,
    space: search.SearchSpace = search.SearchSpace(),
) -> JobResult:
    """Save each symbol's best point in `<output>/best_parameters`, and all tried in `<output>/search_trials`."""
    search_result = search.refine_parameters(run_backtest(bars, strategy), space)
    trials = save_parquet(search_result.trials, f"{output}/search_trials")
    return JobResult(
        save_parquet(search_result.best, f"{output}/best_parameters"),
        {"search_trials": trials},
    )


def plan_next_session(
    bars: DataFrame, output: str, strategy: Strategy = STANDARD
) -> JobResult:
    """Save the coming session's multipliers, sizes and noise in `<output>/session_plan`, replacing the last plan."""
    return JobResult(
        save_parquet(
            session_plan.next_session_plan(bars, strategy), f"{output}/session_plan"
        )
    )


def _save_equity(equity: DataFrame, output: str) -> DataFrame:
    return save_csv(
        equity.repartition("symbol").sortWithinPartitions("symbol", "date"),
        f"{output}/daily_pnl_equity",
    )
