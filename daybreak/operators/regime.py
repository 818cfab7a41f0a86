"""Per-session realized volatility, the resulting regime for the next session, and the train/test split."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.statistics import total
from daybreak.operators.series import (
    SYMBOL_KEYS,
    Keys,
    date_ordered_window,
    with_rolling_aggregates,
)
from daybreak.strategy import Strategy


def session_moments(features: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Aggregate feature bars that exclude the overnight return into per-session statistics for daily calculations."""
    ret, close = F.col("ret"), F.col("close")
    last_non_null_close = F.max_by(close, F.when(close.isNotNull(), F.col("minute")))
    return features.groupBy(*by, "date").agg(
        F.count(ret).alias("n_returns"),
        total(ret).alias("sum_ret"),
        total(F.abs(ret)).alias("sum_abs_ret"),
        total(ret * ret).alias("sum_squared_ret"),
        F.coalesce(F.var_pop(ret) * F.count(ret), F.lit(0.0)).alias(
            "squared_deviations"
        ),
        F.min_by(close, "minute").alias("first_close"),
        F.max_by(close, "minute").alias("last_close"),
        F.log(last_non_null_close / F.max("open_price")).alias("session_ret"),
    )


def with_realized_vol(
    moments: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Add the overnight return `gap_ret`, and `daily_rv`, which includes the gap as an additional bar return.

    Merging the gap into the session's moments (Welford update) avoids a window over all of a symbol's bars.
    """
    gap_ret, n = F.col("gap_ret"), F.col("n_returns")
    gap_deviation = gap_ret - F.try_divide(F.col("sum_ret"), n)
    squared_deviations = F.col("squared_deviations") + F.coalesce(
        gap_deviation * gap_deviation * n / (n + 1), F.lit(0.0)
    )
    previous_close = F.lag("last_close").over(date_ordered_window(by))
    return moments.withColumn(
        "gap_ret", rules.log_return(F.col("first_close"), previous_close)
    ).withColumn(
        "daily_rv",
        _volatility(squared_deviations, n + gap_ret.isNotNull().cast("long"), strategy),
    )


def daily_realized_vol(features: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute `daily_rv` from feature bars whose `ret` already includes the overnight return. `gap_ret` is null."""
    volatility = rules.realized_vol(F.stddev_samp("ret"), strategy)
    days = features.groupBy("symbol", "date").agg(volatility.alias("daily_rv"))
    return days.withColumn("gap_ret", F.lit(None).cast("double"))


def with_previous_vol(days: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Add `prev_rv`, the volatility of the series' previous session, regardless of any date gap."""
    return days.withColumn("prev_rv", F.lag("daily_rv").over(date_ordered_window(by)))


def with_regime(
    days: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Add the rolling mean and standard deviation of `prev_rv`, `vol_zscore` and the band multiplier `k_adaptive`."""
    aggregates = {"rv_roll_mean": F.avg, "rv_roll_sd": F.stddev_samp}
    zscore = rules.vol_zscore(
        F.col("prev_rv"), F.col("rv_roll_mean"), F.col("rv_roll_sd"), strategy
    )
    rolling = with_rolling_aggregates(
        days, by, "prev_rv", strategy.rv_window, aggregates
    )
    return with_band_multiplier(rolling.withColumn("vol_zscore", zscore), strategy)


def with_band_multiplier(days: DataFrame, strategy: Strategy) -> DataFrame:
    """Set `k_adaptive` from `vol_zscore`."""
    return days.withColumn(
        "k_adaptive", rules.adaptive_multiplier(F.col("vol_zscore"), strategy)
    )


def with_split(
    days: DataFrame, strategy: Strategy, by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Add `split`: 'train' for the first `train_ratio` of a series' sessions (including warm-up), otherwise 'test'."""
    window = date_ordered_window(by)
    n_sessions = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_train = F.row_number().over(window) <= F.floor(n_sessions * strategy.train_ratio)
    return days.withColumn("split", F.when(is_train, "train").otherwise("test"))


def overnight_variance_share(days: DataFrame, strategy: Strategy) -> DataFrame:
    """Return each session's volatility with and without the overnight gap, and the gap's share of squared returns."""
    squared_gap = F.col("gap_ret") * F.col("gap_ret")
    return days.select(
        "symbol",
        "date",
        "gap_ret",
        "daily_rv",
        _volatility(F.col("squared_deviations"), F.col("n_returns"), strategy).alias(
            "intraday_rv"
        ),
        F.try_divide(squared_gap, squared_gap + F.col("sum_squared_ret")).alias(
            "gap_share"
        ),
    )


def _volatility(
    squared_deviations: Column, n_returns: Column, strategy: Strategy
) -> Column:
    variance = F.when(n_returns > 1, F.try_divide(squared_deviations, n_returns - 1))
    return rules.realized_vol(F.sqrt(variance), strategy)
