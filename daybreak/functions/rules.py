"""Formulas for the breakout strategy. Nulls propagate unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybreak.functions.clock import seconds_since_midnight
from daybreak.strategy import Strategy

BASIS_POINTS = 10_000.0


def log_return(close: Column, previous_close: Column) -> Column:
    """Compute the close-to-close log return."""
    return F.log(close) - F.log(previous_close)


def move_from_open(close: Column, open_price: Column) -> Column:
    """Compute the absolute return from the session open."""
    return F.abs(F.try_divide(close, open_price) - 1)


def realized_vol(return_sd: Column, strategy: Strategy) -> Column:
    """Scale the standard deviation of bar returns to a full session, regardless of the actual bar count."""
    return return_sd * F.sqrt(F.lit(strategy.bars_per_day))


def vol_zscore(prev_rv: Column, mean: Column, sd: Column, strategy: Strategy) -> Column:
    """Compute the z-score of the previous session's realized volatility."""
    return F.try_divide(prev_rv - mean, sd + strategy.eps)


def adaptive_multiplier(zscore: Column, strategy: Strategy) -> Column:
    """Compute the band multiplier, which grows exponentially with the volatility z-score and is not capped."""
    return F.exp(zscore * strategy.lam) * strategy.k_base


def inverse_vol_size(target_vol: Column, prev_rv: Column, strategy: Strategy) -> Column:
    """Compute position size as target volatility over the previous session's volatility, capped at `max_size`."""
    size = F.try_divide(target_vol, prev_rv + strategy.eps)
    return F.when(size > strategy.max_size, strategy.max_size).otherwise(size)


def is_high_vol(target_vol: Column, volatility: Column, strategy: Strategy) -> Column:
    """Check whether a session's volatility triggers a haircut on the next session's size. Never null."""
    return F.coalesce(volatility > target_vol * strategy.vol_cap, F.lit(False))


def position_size(target_vol: Column, prev_rv: Column, strategy: Strategy) -> Column:
    """Compute the capped inverse-volatility position size, then apply a haircut after a high-volatility session."""
    haircut = F.when(
        is_high_vol(target_vol, prev_rv, strategy), strategy.haircut
    ).otherwise(1.0)
    size = inverse_vol_size(target_vol, prev_rv, strategy) * haircut
    return F.when(F.lit(strategy.unit_size), 1.0).otherwise(size)


def noise_bands(
    open_price: Column, multiplier: Column, noise: Column
) -> tuple[Column, Column]:
    """Return the upper and lower bands. With zero noise both equal the open, even if the multiplier overflowed."""
    width = F.nanvl(multiplier * noise, F.lit(0.0))
    return open_price * (1 + width), open_price * (1 - width)


def band_breach(close: Column, upper: Column, lower: Column) -> Column:
    """Return 1 if the close is strictly above the upper band, -1 if strictly below the lower band, else null."""
    return F.when(close > upper, 1.0).when(close < lower, -1.0)


def in_entry_window(second_of_day: Column, strategy: Strategy) -> Column:
    """Check whether the time of day is within the window for opening positions, inclusive of both bounds."""
    return second_of_day.between(
        seconds_since_midnight(strategy.entry_start),
        seconds_since_midnight(strategy.entry_end),
    )


def is_flattened(second_of_day: Column, strategy: Strategy) -> Column:
    """Check whether the position is forced to 0 at this time of day."""
    close_second = seconds_since_midnight(strategy.close_time)
    return F.when(
        F.lit(strategy.flat_from_close), second_of_day >= close_second
    ).otherwise(second_of_day == close_second)


def scale_by_size(per_unit: Column, size: Column) -> Column:
    """Scale a per-unit position or return by the session's position size. Adding 0.0 normalizes -0.0 to 0.0."""
    return per_unit * size + 0.0


def turnover(position: Column, previous_position: Column) -> Column:
    """Compute a bar's turnover as the absolute change in position."""
    return F.abs(position - previous_position)


def gross_return(
    position: Column, previous_position: Column, bar_return: Column, strategy: Strategy
) -> Column:
    """Compute the strategy's return on a bar before transaction costs."""
    return (
        F.when(F.lit(strategy.next_bar_fill), previous_position).otherwise(position)
        * bar_return
        + 0.0
    )


def trading_cost(bar_turnover: Column, strategy: Strategy) -> Column:
    """Compute the transaction cost, which is linear in turnover."""
    return bar_turnover * (strategy.cost_bps / BASIS_POINTS)


def target_shares(position: Column) -> Column:
    """Round a position to whole shares using half-even rounding."""
    return F.rint(position).cast("long")
