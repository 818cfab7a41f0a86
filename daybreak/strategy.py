"""Settings of the breakout rule, and grids of them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven parameters that researchers tune, each with the test that a usable value passes. The tests work on
# numbers and on columns alike, and NaN fails all of them.
PARAMETER_VALIDATORS = {
    "k_base": lambda value: (value > 0) & (value < math.inf),
    "lam": lambda value: (value > -math.inf) & (value < math.inf),
    "rv_window": lambda value: value >= 2,
    "noise_window": lambda value: value >= 1,
    "train_ratio": lambda value: (value >= 0) & (value <= 1),
    "max_size": lambda value: (value > 0) & (value < math.inf),
    "cost_bps": lambda value: (value >= 0) & (value < math.inf),
}


@dataclass(frozen=True)
class Strategy:
    """Enter once a day when the price leaves a band around the open, in a size that falls with volatility.

    Attributes:
        k_base: Width of the bands in units of the usual move from the open.
        lam: How strongly the volatility z-score widens the bands.
        rv_window: Sessions behind the volatility z-score.
        noise_window: Sessions behind the usual move from the open.
        train_ratio: Leading share of a symbol's sessions that calibrates its target volatility.
        max_size: Largest position.
        cost_bps: Cost of one unit of turnover, in basis points.
        vol_cap: Multiple of the target volatility above which the size is cut.
        haircut: Factor by which it is cut.
        bars_per_day: Scales the deviation of bar returns to a session's volatility.
        eps: Added to volatilities in denominators.
        zone: Time zone in which dates and times of day are read.
        entry_start: Earliest time of an entry.
        entry_end: Latest time of an entry.
        close_time: Time of the bar on which the position is flat.
        live_start: Time from which the live feed's bars count.
        prior_noise: Leave the current session out of its own bands.
        flat_from_close: Stay flat after `close_time` instead of resuming on the next bar.
        next_bar_fill: Earn returns from the bar after the entry instead of from the entry bar.
        unit_size: Always trade one unit, whatever the volatility.
    """

    k_base: float = 2.0
    lam: float = 0.15
    rv_window: int = 20
    noise_window: int = 15
    train_ratio: float = 0.7
    max_size: float = 2.0
    cost_bps: float = 2.0
    vol_cap: float = 2.0
    haircut: float = 0.5
    bars_per_day: int = 390
    eps: float = 1e-8
    zone: str = "UTC"
    entry_start: time = time(10, 0)
    entry_end: time = time(15, 30)
    close_time: time = time(16, 0)
    live_start: time = time(13, 30)
    prior_noise: bool = False
    flat_from_close: bool = False
    next_bar_fill: bool = False
    unit_size: bool = False

    def __post_init__(self) -> None:
        values = {name: getattr(self, name) for name in PARAMETER_VALIDATORS}
        unusable = [
            f"{name}={value}"
            for name, value in values.items()
            if not isinstance(value, Column) and not PARAMETER_VALIDATORS[name](value)
        ]
        if unusable:
            raise ValueError(f"Strategy parameters out of range: {', '.join(unusable)}")

    def from_columns(self, *names: str) -> "Strategy":
        """A copy that reads these settings from columns of the same name, so one plan runs many strategies."""
        return replace(self, **{name: F.col(name) for name in names})


# What backtests, sweeps and live trading run unless told otherwise.
STANDARD = Strategy(cost_bps=1.0)
EXCHANGE_TIME = replace(STANDARD, zone="America/New_York")
TRADABLE = replace(
    EXCHANGE_TIME, prior_noise=True, flat_from_close=True, next_bar_fill=True
)


@dataclass(frozen=True)
class ParameterGrid:
    """The values to try for each swept parameter. A value listed twice is tried once."""

    k_base: Sequence[float] = (1.8, 2.0, 2.2)
    noise_window: Sequence[int] = (10, 15, 20)
    train_ratio: Sequence[float] = (0.6, 0.7)
    cost_bps: Sequence[float] = (0.5, 1.0)

    def __post_init__(self) -> None:
        for field in fields(self):
            values = tuple(sorted(set(getattr(self, field.name))))
            if not values or not all(map(PARAMETER_VALIDATORS[field.name], values)):
                raise ValueError(
                    f"The grid needs usable values of {field.name}, not {values}"
                )
            object.__setattr__(self, field.name, values)
