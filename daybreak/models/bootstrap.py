"""Bootstrap confidence intervals for each symbol's Sharpe ratio, to distinguish a small edge from sampling noise."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from daybreak.functions.statistics import TRADING_DAYS
from daybreak.models.per_symbol import daily_series, with_fit_results

RESAMPLE_BATCH_SIZE = 250


def bootstrap_sharpe_intervals(
    daily: DataFrame,
    confidence: float = 0.9,
    n_resamples: int = 2500,
    min_days: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each symbol's Sharpe ratio, its bootstrap percentile interval, and the probability that it is positive."""
    fit_fn = partial(
        bootstrap_sharpe, confidence=confidence, n_resamples=n_resamples, seed=seed
    )
    schema = "n_days long, sharpe double, sharpe_low double, sharpe_high double, prob_positive double"
    return with_fit_results(
        daily_series(daily, "daily_pnl", min_days), fit_fn, schema
    ).drop("dates", "values")


def bootstrap_sharpe(
    pnl: np.ndarray, confidence: float, n_resamples: int, seed: int
) -> dict[str, float]:
    """Bootstrap the Sharpe ratio of one series. Resampling is seeded, so task retries give the same result."""
    rng = np.random.default_rng([seed, len(pnl)])
    batch_sizes = [
        min(RESAMPLE_BATCH_SIZE, n_resamples - offset)
        for offset in range(0, n_resamples, RESAMPLE_BATCH_SIZE)
    ]
    ratios = np.concatenate(
        [sharpe_ratios(rng.choice(pnl, (size, len(pnl)))) for size in batch_sizes]
    )
    tail_prob = (1 - confidence) / 2
    low, high = np.quantile(ratios, [tail_prob, 1 - tail_prob], method="inverted_cdf")
    return {
        "n_days": len(pnl),
        "sharpe": sharpe_ratios(pnl[np.newaxis])[0],
        "sharpe_low": low,
        "sharpe_high": high,
        "prob_positive": np.mean(ratios > 0),
    }


def sharpe_ratios(samples: np.ndarray) -> np.ndarray:
    """Return the annualised Sharpe ratio of each row, or 0 for a constant row."""
    has_variance = np.ptp(samples, axis=1) > 0
    daily_sharpe = np.divide(
        samples.mean(axis=1),
        samples.std(axis=1, ddof=1),
        out=np.zeros(len(samples)),
        where=has_variance,
    )
    return daily_sharpe * math.sqrt(TRADING_DAYS)
