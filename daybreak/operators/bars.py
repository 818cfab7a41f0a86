"""Clean, filter, merge and resample price bars."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.clock import (
    SECONDS_PER_MINUTE,
    as_utc,
    timestamp_literal,
    interval_start,
    session_date,
)
from daybreak.functions.values import clean_price, clean_quantity, explode_literals
from daybreak.operators.partitioning import top_n_per_group
from daybreak.operators.series import SYMBOL_KEYS, Keys

BAR_KEY = ("symbol", "timestamp")
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "trade_count", "vwap")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)
QUANTITY_COLUMNS = ("volume", "trade_count")

LOOKBACK = timedelta(days=365)
EMBARGO = timedelta(minutes=20)


def nullify_invalid_values(bars: DataFrame) -> DataFrame:
    """Replace non-finite values, non-positive prices and negative quantities with null."""
    value_cols = [name for name in bars.columns if name in BAR_VALUE_COLUMNS]
    return bars.withColumns(
        {
            name: (clean_quantity if name in QUANTITY_COLUMNS else clean_price)(
                F.col(name)
            )
            for name in value_cols
        }
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """Select the standard bar columns, nullify invalid values and deduplicate. Bars with invalid values are kept."""
    return nullify_invalid_values(bars.select(*BAR_COLUMNS)).distinct()


def filter_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Return the rows for the given symbols, or all rows if `symbols` is None."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def filter_bar_range(
    bars: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Filter bars to `start` through `end` inclusive (None is unbounded), pruning the bar store's `month` partitions."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is None:
            continue
        bars = bars.filter(compare(F.col("timestamp"), timestamp_literal(bound)))
        if ("month", "date") in bars.dtypes:
            bars = bars.filter(
                compare(F.col("month"), as_utc(bound).date().replace(day=1))
            )
    return filter_symbols(bars, symbols)


def filter_trailing_window(
    bars: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
    embargo: timedelta = EMBARGO,
) -> DataFrame:
    """Filter to the `lookback` window ending `embargo` before `as_of`, because providers withhold their newest bars."""
    end = as_utc(as_of) - embargo
    return filter_bar_range(bars, end - lookback, end)


def get_first_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return the earliest `n` bars per symbol, numbered by `seq`."""
    return top_n_per_group(bars, SYMBOL_KEYS, ["timestamp"], n)


def get_latest_versions(
    df: DataFrame, version_cols: Keys, key_cols: Keys = BAR_KEY
) -> DataFrame:
    """Return the row with the highest version per key. Partial aggregation drops older versions before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("winner")
    )
    return latest.select(*key_cols, "winner.*").select(*df.columns)


def bar_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the cleaned incoming bars that are new or modified, with `change` set to 'inserted' or 'updated'."""
    existing = stored.select(*BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("old"))
    change_type = F.when(F.col("old").isNull(), "inserted").when(
        F.col("old") != F.struct(*BAR_VALUE_COLUMNS), "updated"
    )
    compared = incoming.join(existing, list(BAR_KEY), "left").select(
        *BAR_COLUMNS, change_type.alias("change")
    )
    return compared.filter(F.col("change").isNotNull())


def resample(bars: DataFrame, widths_minutes: Sequence[int]) -> DataFrame:
    """Resample minute bars to several widths of at most a day in one shuffle. Bars are labelled by their start time."""
    if not all(1 <= width <= 1440 for width in widths_minutes):
        raise ValueError(
            f"Bar widths must be from 1 to 1440 minutes, not {list(widths_minutes)}"
        )
    timestamp = F.col("timestamp")
    volume = F.col("volume")
    vwap = F.col("vwap")
    return (
        _clean_by_day(bars)
        .withColumn(
            "width_minutes", explode_literals(sorted(set(widths_minutes)), "long")
        )
        .withColumn(
            "start",
            interval_start(timestamp, F.col("width_minutes") * SECONDS_PER_MINUTE),
        )
        .groupBy("width_minutes", "symbol", "date", "start")
        .agg(
            F.min_by("open", F.when(F.col("open").isNotNull(), timestamp)).alias(
                "open"
            ),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", F.when(F.col("close").isNotNull(), timestamp)).alias(
                "close"
            ),
            F.sum(volume).alias("volume"),
            F.sum("trade_count").alias("trade_count"),
            F.try_divide(
                F.sum(vwap * volume), F.sum(F.when(vwap.isNotNull(), volume))
            ).alias("vwap"),
        )
        .select(
            "width_minutes",
            "symbol",
            F.col("start").alias("timestamp"),
            *BAR_VALUE_COLUMNS,
        )
    )


def resample_to_width(bars: DataFrame, width_minutes: int | None) -> DataFrame:
    """Resample minute bars to a single width, or return them unchanged if `width_minutes` is None."""
    return (
        bars
        if width_minutes is None
        else resample(bars, [width_minutes]).drop("width_minutes")
    )


def _clean_by_day(bars: DataFrame) -> DataFrame:
    """Clean and deduplicate bars, add their UTC `date`, and partition them by symbol and date.

    Partial aggregation removes duplicates before the shuffle, and a day has at most 1,440 minute bars, so neither a
    high-volume symbol nor a heavily duplicated bar can cause skew. Later per-day operations need no further shuffle.
    """
    bar = F.struct("timestamp", *BAR_VALUE_COLUMNS)
    dated = nullify_invalid_values(bars).withColumns(
        {"date": session_date("timestamp"), "bar": bar}
    )
    deduplicated = dated.groupBy("symbol", "date").agg(
        F.collect_set("bar").alias("bars")
    )
    return deduplicated.select("symbol", "date", F.inline_outer("bars"))
