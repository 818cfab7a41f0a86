"""GARCH(1,1) with variance targeting, fitted to each symbol's open-to-close returns by maximum likelihood."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.models.per_symbol import daily_series, with_fit_results

MAX_PERSISTENCE = 0.999
COARSE_STEP = 0.02
FINE_STEPS = (0.004, 0.0008)


def fit_garch(sessions: DataFrame, min_sessions: int = 30) -> DataFrame:
    """Return each symbol's fitted `alpha` and `beta`, log likelihood, and next-session volatility forecast."""
    series = daily_series(sessions, "session_ret", min_sessions).filter(
        F.exists("values", lambda ret: ret * ret > 0)
    )
    schema = "n_sessions long, alpha double, beta double, log_likelihood double, next_vol double"
    return with_fit_results(series, fit_returns, schema).drop("dates", "values")


def fit_returns(returns: np.ndarray) -> dict[str, float]:
    """Fit one series. The likelihood is often multimodal, so search a full coarse grid before refining locally."""
    coarse_grid = np.arange(0, 1, COARSE_STEP)
    best = _grid_search(returns, coarse_grid, coarse_grid)
    for step in FINE_STEPS:
        offsets = np.arange(-10, 11) * step
        best = _grid_search(returns, best["alpha"] + offsets, best["beta"] + offsets)
    return {"n_sessions": len(returns), **best}


def _grid_search(
    returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> dict[str, float]:
    """Run the variance recursion for all feasible (alpha, beta) pairs at once and return the maximum likelihood fit."""
    alpha, beta = (
        axis.ravel()
        for axis in np.meshgrid(alphas.round(9) + 0.0, betas.round(9) + 0.0)
    )
    is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    alpha = alpha[is_feasible]
    beta = beta[is_feasible]

    squared_returns = returns**2
    omega = squared_returns.mean() * (1 - alpha - beta)
    variance = np.full(len(alpha), squared_returns.mean())
    loss = np.zeros(len(alpha))
    for squared_return in squared_returns:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    # When alpha is 0, every beta gives the same constant variance; round so that the tie goes to the smallest beta.
    best_index = loss.round(8).argmin()
    return {
        "alpha": alpha[best_index],
        "beta": beta[best_index],
        "log_likelihood": -0.5 * loss[best_index],
        "next_vol": np.sqrt(variance[best_index]),
    }
