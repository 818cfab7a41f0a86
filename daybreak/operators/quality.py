"""Data quality checks for a bar archive: coverage, gaps and price anomalies.

The exchange calendar is broadcast. It has one row per date, so even a century of data is under 40,000 narrow rows.
"""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE, session_date
from daybreak.functions.rules import BASIS_POINTS, log_return
from daybreak.functions.values import make_struct, lag_array
from daybreak.operators.bars import (
    BAR_KEY,
    filter_bar_range,
    clean_bars,
    nullify_invalid_values,
)
from daybreak.operators.features import features_by_session, pack_sessions
from daybreak.operators.series import date_ordered_window, distinct_dates
from daybreak.operators.ticks import minute_bars

MICROS_PER_MINUTE = SECONDS_PER_MINUTE * MICROS_PER_SECOND
# Two sessions have the same price level if the ratio of the higher to the lower is below this threshold.
MIN_SPLIT_LEVEL_RATIO = 1.4


def coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report each symbol's date range and its counts of rows, bars, days, missing sessions and single-bar days."""
    timestamp_counts = bars.groupBy(*BAR_KEY).count()
    daily_counts = timestamp_counts.groupBy(
        "symbol", session_date("timestamp").alias("date")
    ).agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_bars"))
    # Expand each day with bars to include the empty dates after it, so they can be joined to the calendar.
    range_end = F.coalesce(
        F.date_sub(F.lead("date").over(date_ordered_window()), 1), F.col("date")
    )
    date_spine = daily_counts.withColumn("until", range_end).withColumn(
        "session_date", F.explode(F.sequence("date", "until"))
    )
    sessions = calendar.select("session_date", F.lit(True).alias("is_session"))
    has_bars = F.col("session_date") == F.col("date")
    return (
        date_spine.join(F.broadcast(sessions), "session_date", "left")
        .groupBy("symbol")
        .agg(
            F.sum(F.when(has_bars, F.col("n_rows"))).alias("n_rows"),
            F.sum(F.when(has_bars, F.col("n_bars"))).alias("n_bars"),
            F.count_if(has_bars).alias("n_days"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.count_if(~has_bars & F.col("is_session")).alias("n_missing_sessions"),
            F.count_if(has_bars & (F.col("n_bars") == 1)).alias("n_single_bar_days"),
        )
    )


def find_invalid_sessions(bars: DataFrame, jump_limit: float = 0.1) -> DataFrame:
    """Find sessions with duplicate rows, missing or inconsistent prices, or an absolute log return above `jump_limit`."""

    def is_jump(close: Column, previous_close: Column) -> Column:
        return F.coalesce(
            F.abs(log_return(close, previous_close)) > jump_limit, F.lit(False)
        )

    def count_true(flags: Column) -> Column:
        return F.size(F.array_remove(flags, False)).cast("long")

    open_, high, low, close = map(F.col, ("open", "high", "low", "close"))
    out_of_range = (F.greatest(open_, close) > high) | (F.least(open_, close) < low)
    bar = make_struct(
        timestamp=F.col("timestamp"),
        close=close,
        bad_open=open_.isNull(),
        bad_close=close.isNull(),
        inconsistent=(open_ + high + low + close).isNotNull() & out_of_range,
    )
    sessions = (
        nullify_invalid_values(bars)
        .withColumn("bar", bar)
        .groupBy("symbol", session_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sort_array(F.collect_set("bar")).alias("bars"),
        )
    )
    closes = F.col("bars.close")
    flags = ("bad_open", "bad_close", "inconsistent")
    counts = sessions.select(
        "symbol",
        "date",
        F.size("bars").cast("long").alias("n_bars"),
        (F.col("n_rows") - F.size("bars")).alias("n_repeats"),
        *(count_true(F.col(f"bars.{flag}")).alias(f"n_{flag}") for flag in flags),
        count_true(F.zip_with(closes, lag_array(closes), is_jump)).alias("n_jumps"),
        F.element_at(closes, 1).alias("first_close"),
        F.element_at(closes, -1).alias("last_close"),
    )
    overnight_jump = is_jump(
        F.col("first_close"), F.lag("last_close").over(date_ordered_window())
    )
    return (
        counts.withColumn("n_jumps", F.col("n_jumps") + overnight_jump.cast("long"))
        .filter(
            F.greatest("n_repeats", "n_jumps", *(f"n_{flag}" for flag in flags)) > 0
        )
        .drop("first_close", "last_close")
    )


def suspected_splits(
    bars: DataFrame, tolerance: float = 0.1, max_deviation: float = 0.25
) -> DataFrame:
    """Detect likely stock splits: sessions whose price level rises or falls by a near-integer factor.

    The model would otherwise treat the jump as a return. The price level is the session's median close. The ratio
    must be within the relative `tolerance` and the absolute `max_deviation` of the nearest integer. The old and new
    levels must each persist for two sessions, so one day of bad prices is not flagged. `split_ratio` is the number of
    new shares per old share, and is below 1 for a reverse split.
    """
    levels = (
        features_by_session(pack_sessions(bars))
        .groupBy("symbol", "date")
        .agg(F.median("close").alias("level"))
    )
    level = F.col("level")
    previous_level = F.col("previous_level")
    jump_ratio = F.col("jump")
    factor = F.floor(jump_ratio + 0.5)
    is_persistent = (
        F.lag(jump_ratio).over(date_ordered_window()) < MIN_SPLIT_LEVEL_RATIO
    ) & (F.lead(jump_ratio).over(date_ordered_window()) < MIN_SPLIT_LEVEL_RATIO)
    is_near_integer = (factor >= 2) & (
        F.abs(jump_ratio - factor) <= F.least(factor * tolerance, F.lit(max_deviation))
    )
    return (
        levels.filter(level.isNotNull())
        .withColumn("previous_level", F.lag(level).over(date_ordered_window()))
        .withColumn("jump", F.greatest(level / previous_level, previous_level / level))
        .withColumn("is_split", is_near_integer & is_persistent)
        .filter("is_split")
        .withColumn(
            "split_ratio", F.when(level > previous_level, 1 / factor).otherwise(factor)
        )
        .drop("jump", "is_split")
    )


def missing_bar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find ranges of missing minute bars in regular trading hours, for sessions where the symbol has at least one."""
    open_micros = F.unix_micros("opens_at")
    close_micros = F.unix_micros("closes_at")
    bar_micros = F.unix_micros("timestamp")
    utc_dates = F.explode(
        F.sequence(session_date("opens_at"), session_date("closes_at"))
    )
    regular_hours_bars = (
        bars.withColumn("utc_date", session_date("timestamp"))
        .join(F.broadcast(calendar.withColumn("utc_date", utc_dates)), "utc_date")
        .filter((bar_micros >= open_micros) & (bar_micros < close_micros))
    )
    covered_minutes = regular_hours_bars.groupBy(
        "symbol", "session_date", "opens_at", "closes_at"
    ).agg(
        F.sort_array(
            F.collect_set(F.floor((bar_micros - open_micros) / MICROS_PER_MINUTE))
        ).alias("minutes")
    )
    # Pad with sentinel minutes just outside the session, so leading and trailing gaps need no special case.
    adjacent_pairs = F.arrays_zip(
        F.array_prepend("minutes", F.lit(-1).cast("long")).alias("previous"),
        F.array_append(
            "minutes", F.ceil((close_micros - open_micros) / MICROS_PER_MINUTE)
        ).alias("next"),
    )
    start, end = F.col("previous") + 1, F.col("next")
    gaps = covered_minutes.select("*", F.inline(adjacent_pairs)).filter(end > start)
    return gaps.select(
        "symbol",
        "session_date",
        F.timestamp_micros(open_micros + start * MICROS_PER_MINUTE).alias("gap_start"),
        F.timestamp_micros(open_micros + end * MICROS_PER_MINUTE).alias("gap_end"),
        (end - start).alias("n_minutes"),
    )


def reconcile_bars_with_ticks(archive: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare archived bars with bars built from trades, for each symbol and date present in both sources.

    Tick data usually covers a much shorter period, so the archive is only read for the date range of the ticks.
    """
    dates = distinct_dates(ticks, session_date("timestamp"))
    if dates:
        archive = filter_bar_range(
            archive,
            datetime.combine(dates[0], time.min),
            datetime.combine(dates[-1], time.max),
        )
    archive_bars = clean_bars(archive).select(
        *BAR_KEY, F.struct("close", "volume").alias("archive")
    )
    tick_bars = minute_bars(ticks).select(
        *BAR_KEY, F.struct("close", "volume").alias("tape")
    )
    in_archive = F.col("archive").isNotNull()
    in_ticks = F.col("tape").isNotNull()
    diff_bps = (
        BASIS_POINTS
        * F.abs(F.col("archive.close") - F.col("tape.close"))
        / F.col("tape.close")
    )
    archive_volume = F.when(in_ticks, F.col("archive.volume"))
    tick_volume = F.when(F.col("archive.volume").isNotNull(), F.col("tape.volume"))
    daily_stats = (
        archive_bars.join(tick_bars, list(BAR_KEY), "full")
        .groupBy("symbol", session_date("timestamp").alias("date"))
        .agg(
            F.count_if(in_archive & in_ticks).alias("n_matched"),
            F.count_if(~in_ticks).alias("n_archive_only"),
            F.count_if(~in_archive).alias("n_tape_only"),
            F.avg(diff_bps).alias("mean_diff_bps"),
            F.max(diff_bps).alias("max_diff_bps"),
            F.try_divide(F.sum(archive_volume), F.sum(tick_volume)).alias(
                "volume_share"
            ),
        )
    )
    return daily_stats.filter(
        F.col("n_matched") + F.least("n_archive_only", "n_tape_only") > 0
    )
