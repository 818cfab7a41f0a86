"""Calm and turbulent regime detection using a two-state hidden Markov model of each symbol's log volatility.

These states are persistent, whereas the rolling z-score treats any level as normal once it has lasted a month.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybreak.models.per_symbol import daily_series, with_fit_results
from daybreak.sources.storage import materialize

MAX_ITERATIONS = 100
TOLERANCE = 1e-4

# Pseudocounts added to the transition counts. They favour persistent states and keep every probability nonzero.
TRANSITION_PRIOR = np.array([[4.5, 0.5], [0.5, 4.5]])

# A bad print or a stock split produces an outlier volatility unrelated to the regime. Adding a small uniform density
# to each state's emission density stops such days from biasing the state means or counting as transitions.
OUTLIER_DENSITY = 0.002
MIN_VARIANCE = 1e-4


def fit_volatility_states(sessions: DataFrame, min_sessions: int = 30) -> DataFrame:
    """Return every session with its volatility state, or the `reason` why none was assigned.

    A session needs a positive `daily_rv`, and its symbol needs at least `min_sessions` such values, not all equal.

    `prob_turbulent` is the smoothed probability and determines `state`. `prob_turbulent_next` is the one-step-ahead
    forecast from data up to this session, though its parameters are fitted on the full history. The columns after it
    are per symbol: each state's typical volatility, the daily transition probabilities, and whether the fit `converged`.
    """
    sessions = materialize(
        sessions.select("symbol", "date", "daily_rv"), "daily-volatility"
    )
    has_volatility = F.coalesce(F.col("daily_rv") > 0, F.lit(False))
    series = daily_series(sessions.filter(has_volatility), "daily_rv", min_sessions)
    fitted = with_fit_results(
        series.filter(F.array_min("values") < F.array_max("values")),
        fit_states,
        "prob_turbulent array<double>, prob_turbulent_next array<double>, calm_vol double, turbulent_vol double, "
        "prob_calm_to_turbulent double, prob_turbulent_to_calm double, converged boolean",
    )
    session = F.explode(F.arrays_zip("dates", "prob_turbulent", "prob_turbulent_next"))
    states = fitted.withColumn("session", session).select(
        "symbol",
        F.col("session.dates").alias("date"),
        F.when(F.col("session.prob_turbulent") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("state"),
        "session.prob_turbulent",
        "session.prob_turbulent_next",
        "calm_vol",
        "turbulent_vol",
        "prob_calm_to_turbulent",
        "prob_turbulent_to_calm",
        "converged",
    )
    reason = (
        F.when(~has_volatility, "no_volatility")
        .when(
            F.count_if(has_volatility).over(Window.partitionBy("symbol"))
            < min_sessions,
            "too_few_sessions",
        )
        .when(F.isnull("state"), "constant_volatility")
    )
    return sessions.join(states, ["symbol", "date"], "left").withColumn(
        "reason", reason
    )


def fit_states(volatility: np.ndarray) -> dict[str, object]:
    """Fit one series by expectation-maximisation, with a separate mean per state and a shared variance."""
    log_vol = np.log(volatility)[:, np.newaxis]
    means = np.quantile(log_vol, [0.25, 0.75])
    variance = max(np.ptp(means) ** 2 / 4, MIN_VARIANCE)
    transition = _normalize(TRANSITION_PRIOR, 1)
    for _ in range(MAX_ITERATIONS):
        density = np.exp(-((log_vol - means) ** 2) / (2 * variance)) / np.sqrt(
            2 * np.pi * variance
        )
        filtered, smoothed, transition_counts = forward_backward(
            density + OUTLIER_DENSITY, transition
        )
        weights = smoothed * density / (density + OUTLIER_DENSITY)
        prev_params = np.append(means, transition)
        means = (weights * log_vol).sum(axis=0) / weights.sum(axis=0)
        variance = max(
            (weights * (log_vol - means) ** 2).sum() / weights.sum(), MIN_VARIANCE
        )
        transition = _normalize(transition_counts + TRANSITION_PRIOR, 1)
        converged = np.abs(np.append(means, transition) - prev_params).max() < TOLERANCE
        if converged:
            break
    calm, turbulent = np.argsort(means)
    return {
        "prob_turbulent": smoothed[:, turbulent].copy(),
        "prob_turbulent_next": filtered @ transition[:, turbulent],
        "calm_vol": np.exp(means[calm]),
        "turbulent_vol": np.exp(means[turbulent]),
        "prob_calm_to_turbulent": transition[calm, turbulent],
        "prob_turbulent_to_calm": transition[turbulent, calm],
        "converged": bool(converged),
    }


def forward_backward(
    likelihood: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the filtered state probabilities, smoothed state probabilities and expected transition counts.

    `likelihood` has one row per session and one column per state.
    """
    step_matrices = transition * likelihood[1:, np.newaxis, :]
    forward = np.vstack(
        [likelihood[0], likelihood[0] @ _prefix_products(step_matrices)]
    )
    backward = np.vstack(
        [
            _prefix_products(step_matrices[::-1].transpose(0, 2, 1)).sum(axis=1)[::-1],
            np.ones(2),
        ]
    )
    transition_posteriors = _normalize(
        forward[:-1, :, np.newaxis] * step_matrices * backward[1:, np.newaxis, :],
        (1, 2),
    )
    return (
        _normalize(forward, 1),
        _normalize(forward * backward, 1),
        transition_posteriors.sum(axis=0),
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products up to a scale factor, using a prefix scan of log2(n) vectorised steps."""
    products, stride = matrices.copy(), 1
    while stride < len(products):
        products[stride:] = _normalize(products[:-stride] @ products[stride:], (1, 2))
        stride *= 2
    return products


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
