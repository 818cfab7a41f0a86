"""Session volatility forecasting from the previous day, week and month, pooled across all symbols.

This is the log form of the heterogeneous autoregressive (HAR) model of Corsi (2009). A single aggregation computes the
means and covariances of the training set, and the least-squares fit is solved from those twenty statistics.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.operators.series import SYMBOL_KEYS, with_rolling_aggregates

FEATURE_COLUMNS = ("prev_rv", "week_rv", "rv_roll_mean")
SESSIONS_PER_WEEK = 5

# The feature covariance matrix is treated as singular if its smallest eigenvalue is below this.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class VolatilityModel:
    """A linear model of ln(daily_rv) on the log-transformed `FEATURE_COLUMNS`."""

    intercept: float
    weights: tuple[float, ...]

    def forecast(self) -> Column:
        """Return the volatility forecast for a row of `forecast_inputs`."""
        return F.exp(
            sum(
                F.log(name) * weight
                for name, weight in zip(FEATURE_COLUMNS, self.weights)
            )
            + self.intercept
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return the name and weight of each term."""
        return [
            ("intercept", self.intercept),
            *(
                (f"ln_{name}", weight)
                for name, weight in zip(FEATURE_COLUMNS, self.weights)
            ),
        ]


def forecast_inputs(sessions: DataFrame) -> DataFrame:
    """Build the `FEATURE_COLUMNS`, keeping only sessions where all three are non-null and positive."""
    features = with_rolling_aggregates(
        sessions, SYMBOL_KEYS, "prev_rv", SESSIONS_PER_WEEK, {"week_rv": F.avg}
    )
    for name in FEATURE_COLUMNS:
        features = features.filter(F.col(name) > 0)
    return features.select("symbol", "date", "split", "daily_rv", *FEATURE_COLUMNS)


def fit_volatility_model(features: DataFrame) -> VolatilityModel | None:
    """Fit least squares on training rows with positive volatility, or return None if the solution is not unique."""
    log_cols = [F.log(name) for name in (*FEATURE_COLUMNS, "daily_rv")]
    summary = (
        features.filter((F.col("split") == "train") & (F.col("daily_rv") > 0))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, log_cols)).alias("means"),
            F.array(
                *(F.array(*(F.covar_pop(x, y) for y in log_cols)) for x in log_cols)
            ).alias("covariances"),
        )
        .first()
    )
    if summary.n <= len(FEATURE_COLUMNS):
        return None
    means = np.array(summary.means)
    covariances = np.array(summary.covariances)
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    if np.linalg.eigvalsh(cov_xx).min() < MIN_VARIANCE:
        return None
    weights = np.linalg.solve(cov_xx, cov_xy)
    return VolatilityModel(
        float(means[-1] - means[:-1] @ weights), tuple(weights.tolist())
    )


def forecast_volatility(
    features: DataFrame, model: VolatilityModel | None
) -> DataFrame:
    """Return each row's `forecast_rv` with its actual and previous volatility, or no rows if `model` is None."""
    passthrough_cols = ("symbol", "date", "split", "daily_rv", "prev_rv")
    if model is None:
        return features.select(
            *passthrough_cols, F.lit(None).cast("double").alias("forecast_rv")
        ).filter(F.lit(False))
    return features.select(*passthrough_cols, model.forecast().alias("forecast_rv"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the root mean squared log error per split for the forecast and for the naive `prev_rv` baseline."""

    def log_rmse(name: str) -> Column:
        return F.sqrt(F.avg((F.log(name) - F.log("daily_rv")) ** 2)).alias(
            f"{name}_error"
        )

    valid_forecasts = forecasts.filter(F.col("daily_rv") > 0)
    return valid_forecasts.groupBy("split").agg(
        F.count("*").alias("n_sessions"), log_rmse("forecast_rv"), log_rmse("prev_rv")
    )
