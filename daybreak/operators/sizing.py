"""Target volatility and position sizing per session."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions import rules
from daybreak.functions.statistics import mask_by_split
from daybreak.operators.series import SYMBOL_KEYS, Keys, before
from daybreak.strategy import Strategy


def with_target_vol(days: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Add `target_vol`, the exact median of `prev_rv` over each series' train sessions."""
    train_vol = mask_by_split("train", F.col("prev_rv"))
    return days.withColumn(
        "target_vol", F.median(train_vol).over(Window.partitionBy(*by))
    )


def target_vols(days: DataFrame) -> DataFrame:
    """Return the median train `prev_rv` as one row per symbol, for freezing a calibration."""
    return days.groupBy("symbol").agg(
        F.median(mask_by_split("train", F.col("prev_rv"))).alias("target_vol")
    )


def with_position_size(days: DataFrame, strategy: Strategy) -> DataFrame:
    """Add `pos_size` from `target_vol` and `prev_rv`. It is null if either input is null."""
    return days.withColumn(
        "pos_size", rules.position_size(F.col("target_vol"), F.col("prev_rv"), strategy)
    )


def point_in_time_sizes(days: DataFrame, strategy: Strategy) -> DataFrame:
    """Size each session against the expanding median of prior volatilities, so past sizes are never restated.

    Spark would re-sort the expanding window frame for every row; pandas updates the median in O(log n) per session.
    """

    def add_expanding_median(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("date")
        prev_rv = history["prev_rv"]
        return history.assign(
            n_known=prev_rv.notna().cumsum(), target_vol=prev_rv.expanding().median()
        )

    symbol_groups = days.select("symbol", "date", "prev_rv").groupBy("symbol")
    targets = symbol_groups.applyInPandas(
        add_expanding_median,
        "symbol string, date date, prev_rv double, n_known long, target_vol double",
    )
    return with_position_size(targets, strategy).drop("prev_rv")


def monthly_target_vols(days: DataFrame) -> DataFrame:
    """For each symbol and month with a session, compute the exact median `prev_rv` over all earlier months."""
    monthly_vols = days.groupBy(
        "symbol", F.trunc("date", "month").alias("month_start")
    ).agg(F.collect_list("prev_rv").alias("vols"))
    prior_months_window = before(Window.partitionBy("symbol").orderBy("month_start"))
    prior_vols = monthly_vols.withColumn(
        "known",
        F.sort_array(F.flatten(F.collect_list("vols").over(prior_months_window))),
    )
    n = F.size("known")
    median_low, median_high = (
        F.get("known", (index / 2).cast("int")) for index in (n - 1, n)
    )
    return prior_vols.select(
        "symbol", "month_start", ((median_low + median_high) / 2).alias("target_vol")
    )
