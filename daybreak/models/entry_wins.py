"""Logistic regression for the probability that a breakout ends the day in profit, using features known at entry.

The model is fitted by Newton's method, with one aggregation over the training set per iteration. With six coefficients
it converges to full precision in about five passes; MLlib's quasi-Newton solver needs more and is less precise.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.clock import SECONDS_PER_MINUTE, second_of_day
from daybreak.functions.rules import move_from_open
from daybreak.models.scaling import ColumnScaler, fit_scalers

FEATURE_COLUMNS = (
    "direction",
    "vol_zscore",
    "pos_size",
    "minute_of_day",
    "breach_ratio",
)

# The objective is the mean log loss plus this factor times the sum of squared weights.
L2_PENALTY = 0.005

MAX_ITERATIONS = 100
MAX_STEP_SIZE = 1.0
# Convergence is quadratic, so after a step this small only rounding error is left.
STEP_TOLERANCE = 1e-7


@dataclass(frozen=True)
class WinModel:
    """Logistic regression weights for the standardised `FEATURE_COLUMNS`, and the training set win rate."""

    intercept: float
    weights: tuple[float, ...]
    scales: tuple[ColumnScaler, ...]
    train_win_rate: float

    def probability(self) -> Column:
        """Return the predicted win probability for a row of `entry_inputs`."""
        logit = sum(
            scaler.standardized() * weight
            for scaler, weight in zip(self.scales, self.weights)
        )
        return _sigmoid(logit + self.intercept)

    def terms(self) -> list[tuple[str, float, float | None, float | None]]:
        """Return each term's name, weight, mean and standard deviation, enough to apply the model elsewhere."""
        feature_terms = [
            (scaler.name, weight, scaler.mean, scaler.sd)
            for scaler, weight in zip(self.scales, self.weights)
        ]
        return [("intercept", self.intercept, None, None), *feature_terms]


def entry_inputs(daily: DataFrame) -> DataFrame:
    """Build one row per trade with the label `won` and the `FEATURE_COLUMNS`."""
    move = move_from_open(F.col("entry.close"), F.col("open_price"))
    return daily.filter(F.col("direction").isNotNull()).select(
        "symbol",
        "date",
        "split",
        (F.col("daily_pnl") > 0).alias("won"),
        "direction",
        "vol_zscore",
        F.coalesce("pos_size", F.lit(0.0)).alias("pos_size"),
        F.floor(second_of_day("entry.timestamp") / SECONDS_PER_MINUTE).alias(
            "minute_of_day"
        ),
        F.coalesce(F.try_divide(move, F.col("entry.avg_move_ext")), F.lit(0.0)).alias(
            "breach_ratio"
        ),
    )


def fit_win_model(trades: DataFrame) -> WinModel | None:
    """Fit the model on the train split, or return None if it does not contain both classes."""
    train = trades.filter(F.col("split") == "train").withColumn(
        "label", F.col("won").cast("double")
    )
    label_stats, *scalers = fit_scalers(train, ("label", *FEATURE_COLUMNS))
    if label_stats.sd == 0:
        return None
    examples = train.select(
        "label",
        F.array(F.lit(1.0), *(scaler.standardized() for scaler in scalers)).alias("x"),
    )
    intercept, *weights = _minimize_log_loss(
        examples, np.array([0.0] + [L2_PENALTY] * len(FEATURE_COLUMNS))
    ).tolist()
    return WinModel(intercept, tuple(weights), tuple(scalers), label_stats.mean)


def score_entries(trades: DataFrame, model: WinModel | None) -> DataFrame:
    """Return each trade's outcome and `win_probability`, which is null if `model` is None."""
    probability = model.probability() if model else F.lit(None).cast("double")
    return trades.select(
        "symbol", "date", "split", "won", probability.alias("win_probability")
    )


def log_losses(scored: DataFrame, model: WinModel | None) -> DataFrame:
    """Compute the log loss per split for the model and for a baseline that always predicts the training win rate."""

    def log_loss(probability: Column) -> Column:
        return -F.avg(
            F.log(F.when(F.col("won"), probability).otherwise(1 - probability))
        )

    return scored.groupBy("split").agg(
        F.count("*").alias("n_trades"),
        log_loss(F.col("win_probability")).alias("model_log_loss"),
        log_loss(F.lit(model.train_win_rate if model else None).cast("double")).alias(
            "win_rate_log_loss"
        ),
    )


def _minimize_log_loss(examples: DataFrame, penalties: np.ndarray) -> np.ndarray:
    """Fit coefficients that predict `label` from the feature array `x`, with a per-coefficient L2 penalty."""
    x = [F.col("x")[index] for index in range(len(penalties))]
    p = F.col("p")
    error, variance = p - F.col("label"), p * (1 - p)
    gradient = F.array(*(F.avg(error * x_i) for x_i in x)).alias("gradient")
    hessian = F.array(
        *(F.array(*(F.avg(variance * x_i * x_j) for x_j in x)) for x_i in x)
    ).alias("curvature")

    coefficients = np.zeros(len(penalties))
    for _ in range(MAX_ITERATIONS):
        logit = sum(
            feature * coefficient
            for feature, coefficient in zip(x, coefficients.tolist())
        )
        derivatives = (
            examples.withColumn("p", _sigmoid(logit)).agg(gradient, hessian).first()
        )
        step = np.linalg.solve(
            derivatives.curvature + 2 * np.diag(penalties),
            derivatives.gradient + 2 * penalties * coefficients,
        )
        step_size = np.abs(step).max()
        coefficients -= step * MAX_STEP_SIZE / max(step_size, MAX_STEP_SIZE)
        if step_size < STEP_TOLERANCE:
            return coefficients
    raise RuntimeError(f"The logistic fit did not converge in {MAX_ITERATIONS} steps")


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
