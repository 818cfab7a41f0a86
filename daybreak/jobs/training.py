"""Training jobs that fit a single model across all symbols, save it, and report evaluation metrics."""

from pyspark.sql import DataFrame

from daybreak.jobs.result import JobResult, save_reports
from daybreak.models import entry_wins, session_types, volatility_forecast
from daybreak.plans.backtest import daily_regime, run_backtest
from daybreak.sources.storage import create_literal_df, materialize, save_parquet
from daybreak.strategy import STANDARD, Strategy


def train_volatility_forecast(
    bars: DataFrame, output: str, strategy: Strategy = STANDARD
) -> JobResult:
    """Forecast every session's volatility. The coefficients go to `<output>/volatility_model`."""
    features = materialize(
        volatility_forecast.forecast_inputs(daily_regime(bars, strategy)),
        "forecast-inputs",
    )
    model = volatility_forecast.fit_volatility_model(features)
    coefficients = create_literal_df(
        bars.sparkSession, model.terms() if model else [], "term string, weight double"
    )
    save_parquet(coefficients, f"{output}/volatility_model")
    forecasts = volatility_forecast.forecast_volatility(features, model)
    return JobResult(
        forecasts,
        save_reports(
            output, forecast_errors=volatility_forecast.forecast_errors(forecasts)
        ),
    )


def train_entry_win_model(
    bars: DataFrame, output: str, strategy: Strategy = STANDARD
) -> JobResult:
    """Give every trade its chance of a win. The weights and their scaling go to `<output>/entry_win_model`."""
    trades = materialize(
        entry_wins.entry_inputs(run_backtest(bars, strategy).daily), "entry-inputs"
    )
    model = entry_wins.fit_win_model(trades)
    schema = "term string, weight double, mean double, sd double"
    save_parquet(
        create_literal_df(bars.sparkSession, model.terms() if model else [], schema),
        f"{output}/entry_win_model",
    )
    scored = entry_wins.score_entries(trades, model)
    return JobResult(
        scored, save_reports(output, log_losses=entry_wins.log_losses(scored, model))
    )


def train_session_types(
    bars: DataFrame, output: str, strategy: Strategy = STANDARD
) -> JobResult:
    """Assign every session to a type of day. The traits that were clustered go to `<output>/session_traits`."""
    backtest = run_backtest(bars, strategy)
    pnl = backtest.daily.select("symbol", "date", "daily_pnl")
    features = session_types.session_traits(backtest.days).join(
        pnl, ["symbol", "date"], "left"
    )
    clustered = session_types.cluster_sessions(
        save_parquet(features, f"{output}/session_traits")
    )
    reports = save_reports(output, clusters=session_types.describe_clusters(clustered))
    return JobResult(clustered.drop("daily_pnl"), reports)
