"""Window helpers for session-level time series.

A series is an independent time series identified by the `by` columns: a symbol, or a symbol and variant.
These windows are only used on tables with at most a few rows per series and date, so partition size is bounded by
the number of dates, regardless of how many bars a symbol has.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybreak.functions.values import clamp

Keys = Sequence[str]

SYMBOL_KEYS: Keys = ("symbol",)

_ORDER_KEY_SPAN = 2**31


def date_ordered_window(by: Keys = SYMBOL_KEYS) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by date."""
    return Window.partitionBy(*by).orderBy("date")


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the window with a cumulative frame, from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def variable_length_window(
    df: DataFrame, by: Keys, length: Column
) -> tuple[DataFrame, WindowSpec]:
    """Build a rolling window over the last `length` rows by date, where `length` varies by series.

    Frame bounds must be literals, so the returned DataFrame has a synthetic sort key, `_place`, that spaces rows
    `_ORDER_KEY_SPAN / length` apart. A range frame of width `_ORDER_KEY_SPAN` then contains exactly `length` rows.
    `_step` is the 1-based row number.
    """
    numbered = df.withColumn("_step", F.row_number().over(date_ordered_window(by)))
    with_order_key = numbered.withColumn(
        "_place",
        F.call_function(
            "div", F.col("_step") * _ORDER_KEY_SPAN, clamp(length, 1, _ORDER_KEY_SPAN)
        ),
    )
    return with_order_key, Window.partitionBy(*by).orderBy("_place").rangeBetween(
        1 - _ORDER_KEY_SPAN, 0
    )


def with_rolling_aggregates(
    df: DataFrame,
    by: Keys,
    column: str,
    length: int | Column,
    aggregates: Mapping[str, Callable[[Column], Column]],
    exclude_current: bool = False,
) -> DataFrame:
    """Add aggregates of `column` over the last `length` rows by date. Incomplete windows or null values yield null."""
    # Replace nulls with NaN so they propagate through the aggregates, which is cheaper than counting values per frame.
    value, lag = F.coalesce(column, F.lit(math.nan)), int(exclude_current)
    if isinstance(length, Column):
        df, window = variable_length_window(
            df.withColumn("_value", F.lag(value, lag).over(date_ordered_window(by))),
            by,
            length,
        )
        value, row_number = F.col("_value"), F.col("_step")
    else:
        window, row_number = date_ordered_window(by).rowsBetween(
            1 - length - lag, -lag
        ), F.row_number().over(date_ordered_window(by))
    rolling_columns = {
        name: F.when(
            row_number - lag >= length,
            F.nanvl(aggregate(value).over(window), F.lit(None)),
        )
        for name, aggregate in aggregates.items()
    }
    return df.withColumns(rolling_columns).drop("_value", "_step", "_place")


def distinct_dates(df: DataFrame, column: Column | str = "date") -> list[date]:
    """Collect the sorted distinct values of a date column. One row per date is small enough for the driver."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
