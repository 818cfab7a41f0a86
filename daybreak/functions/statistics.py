"""Aggregate expressions for daily PnL. All ignore nulls, so `mask_by_split` can restrict them to one split."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TRADING_DAYS = 252


def mask_by_split(split: str, value: Column) -> Column:
    """Return the value for rows in the given split, and null otherwise."""
    return F.when(F.col("split") == split, value)


def share(condition: Column) -> Column:
    """Compute the fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def annualized_stats(
    mean: Column, sd: Column, trading_days: int = TRADING_DAYS
) -> dict[str, Column]:
    """Compute annualized return, volatility and Sharpe ratio from the daily mean and standard deviation.

    The Sharpe ratio is 0 when volatility is zero or null.
    """
    ann_return = mean * trading_days
    ann_vol = sd * math.sqrt(trading_days)
    return {
        "ann_return": ann_return,
        "ann_vol": ann_vol,
        "sharpe": F.when(ann_vol > 0, F.try_divide(ann_return, ann_vol)).otherwise(0.0),
    }


def performance_stats(
    pnl: Column, trading_days: int = TRADING_DAYS
) -> dict[str, Column]:
    """Compute the day count, daily mean and standard deviation, annualized metrics and win rate.

    Days with zero PnL are included but do not count as wins.
    """
    mean, sd = F.avg(pnl), F.stddev_samp(pnl)
    return {
        "n_days": F.count(pnl),
        "mean_daily": mean,
        "std_daily": sd,
        **annualized_stats(mean, sd, trading_days),
        "win_rate": share(pnl > 0),
    }


def sharpe(pnl: Column) -> Column:
    """Compute the annualized Sharpe ratio."""
    return annualized_stats(F.avg(pnl), F.stddev_samp(pnl))["sharpe"]
