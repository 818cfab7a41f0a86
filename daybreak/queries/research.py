"""Statistical models of historical sessions and of the standard strategy's trades."""

from pyspark.sql import DataFrame, SparkSession

from daybreak.jobs import training
from daybreak.models import bootstrap, garch, hidden_states
from daybreak.operators import correlation
from daybreak.plans.backtest import daily_regime, run_backtest
from daybreak.sources.storage import work_folder
from daybreak.sources.tables import read_table


def sharpe_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% bootstrap confidence interval for each symbol's Sharpe ratio."""
    return bootstrap.bootstrap_sharpe_intervals(
        run_backtest(read_table(spark, data_dir, "minute_bars")).daily
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol as an alternative estimate of volatility and its persistence."""
    return garch.fit_garch(daily_regime(read_table(spark, data_dir, "minute_bars")))


def hidden_volatility_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's hidden state (calm or turbulent) and the symbol's transition probabilities."""
    return hidden_states.fit_volatility_states(
        daily_regime(read_table(spark, data_dir, "minute_bars"))
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated open-to-close returns, whose breakouts therefore carry the same risk."""
    return correlation.find_correlated_groups(
        daily_regime(read_table(spark, data_dir, "minute_bars")), "session_ret"
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each session's volatility from the previous day, week and month."""
    bars = read_table(spark, data_dir, "minute_bars")
    return training.train_volatility_forecast(
        bars, work_folder(spark, "forecast")
    ).table


def entry_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trade's probability of ending the day in profit, using a model fitted on the train split."""
    return training.train_entry_win_model(
        read_table(spark, data_dir, "minute_bars"), work_folder(spark, "wins")
    ).table


def session_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into four types of trading day."""
    return training.train_session_types(
        read_table(spark, data_dir, "minute_bars"), work_folder(spark, "types")
    ).table
