"""Queries for parameter tuning and out-of-sample validation."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.jobs import backtests as jobs
from daybreak.plans import search, sweep
from daybreak.plans.backtest import run_backtest
from daybreak.sources.storage import work_folder
from daybreak.sources.tables import read_table
from daybreak.strategy import ParameterGrid

GRID = ParameterGrid()


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every symbol at all 36 grid points, save 17 metrics per run as CSV, and return the saved rows."""
    return jobs.sweep_grid(
        read_table(spark, data_dir, "minute_bars"), work_folder(spark, "sweep"), GRID
    ).table


def sweep_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best band parameters on the train split and report their rank on the test split."""
    return sweep.select_best_configs(
        sweep.parameter_sweep(read_table(spark, data_dir, "minute_bars"), GRID)
    )


def sweep_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of test results to each parameter value in the grid, across all symbols."""
    return sweep.parameter_effects(
        sweep.parameter_sweep(read_table(spark, data_dir, "minute_bars"), GRID)
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's PnL, with the target volatility and band parameters fitted on earlier data only."""
    return sweep.walk_forward(read_table(spark, data_dir, "minute_bars"), GRID)


def sweep_overfit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each symbol's best in-sample configuration ranks in the bottom half out of sample."""
    return sweep.overfit_probability(read_table(spark, data_dir, "minute_bars"), GRID)


def band_width_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's minimum band width that gives an entry rate of at most 25% on the train split."""
    return search.calibrate_band_width(
        run_backtest(read_table(spark, data_dir, "minute_bars"))
    )


def refined_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search beyond the fixed grid for each symbol's best `k_base` and `lam` on the train split."""
    return jobs.search_parameters(
        read_table(spark, data_dir, "minute_bars"), work_folder(spark, "search")
    ).table
