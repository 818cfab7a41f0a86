"""Operators for the live bar feed. Each row is one delivery of a bar; a poll is all rows sharing `symbol` and `polled_at`."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybreak.functions.clock import (
    MICROS_PER_SECOND,
    timestamp_literal,
    second_of_day,
    seconds_since_midnight,
    session_date,
)
from daybreak.operators.bars import (
    BAR_COLUMNS,
    BAR_VALUE_COLUMNS,
    filter_bar_range,
    nullify_invalid_values,
    get_latest_versions,
)
from daybreak.operators.series import before
from daybreak.strategy import Strategy

DELIVERY_ORDER = ("polled_at", "delivery_id")
DELIVERY_STATUSES = ("ignored", "repeated", "corrected", "late", "in_order")


def with_session(deliveries: DataFrame, strategy: Strategy) -> DataFrame:
    """Clean the bars and add the poll's `date`, the bar's `second` of the day, and an `accepted` flag.

    A bar is accepted if its timestamp is between `live_start` on the poll's date and the poll time, inclusive.
    """
    date = session_date("polled_at", strategy.zone)
    second = second_of_day("timestamp", strategy.zone)
    is_accepted = (
        (session_date("timestamp", strategy.zone) == date)
        & (second >= seconds_since_midnight(strategy.live_start))
        & (F.col("timestamp") <= F.col("polled_at"))
    )
    return nullify_invalid_values(deliveries).withColumns(
        {"date": date, "second": second, "accepted": is_accepted}
    )


def get_session_as_of(
    deliveries: DataFrame, as_of: datetime, strategy: Strategy
) -> DataFrame:
    """Return a point-in-time snapshot of the day's bars, with the latest version of each known at `as_of`."""
    # This coarse filter can be pushed down to the scan; the exact filter follows.
    recent = filter_bar_range(deliveries, as_of - timedelta(days=2), as_of).filter(
        F.col("polled_at") <= timestamp_literal(as_of)
    )
    is_today = F.col("date") == session_date(timestamp_literal(as_of), strategy.zone)
    accepted = with_session(recent, strategy).filter(F.col("accepted") & is_today)
    return get_latest_versions(
        accepted.select(*BAR_COLUMNS, *DELIVERY_ORDER), DELIVERY_ORDER
    ).select(*BAR_COLUMNS)


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Label each row from `with_session` with the first matching status in `DELIVERY_STATUSES`.

    A redelivered bar is 'repeated' if it equals its previous version and 'corrected' otherwise. A new bar is 'late' if
    an earlier poll already delivered a later bar. Individual deliveries are only sorted within a single bar; the
    day-level window runs over one aggregated row per poll.
    """
    poll_keys = ["symbol", "date", "polled_at"]
    values = F.struct(*BAR_VALUE_COLUMNS)
    polls = deliveries.groupBy(*poll_keys).agg(
        F.max(F.when(F.col("accepted"), F.col("timestamp"))).alias("newest")
    )
    earlier_polls = before(Window.partitionBy("symbol", "date").orderBy("polled_at"))
    high_watermarks = polls.select(
        *poll_keys, F.max("newest").over(earlier_polls).alias("newest_before")
    )
    version_window = Window.partitionBy(
        "symbol", "date", "accepted", "timestamp"
    ).orderBy(*DELIVERY_ORDER)
    status = (
        F.when(~F.col("accepted"), "ignored")
        .when(F.col("earlier_values") == values, "repeated")
        .when(F.col("earlier_values").isNotNull(), "corrected")
        .when(F.col("newest_before") > F.col("timestamp"), "late")
        .otherwise("in_order")
    )
    return (
        deliveries.join(high_watermarks, poll_keys)
        .withColumn("earlier_values", F.lag(values).over(version_window))
        .select(*deliveries.columns, status.alias("verdict"))
    )


def count_delivery_statuses(classified: DataFrame) -> DataFrame:
    """Count deliveries per symbol and date, in total and by status."""
    counts = (
        F.count_if(F.col("verdict") == status).alias(f"n_{status}")
        for status in DELIVERY_STATUSES
    )
    return classified.groupBy("symbol", "date").agg(
        F.count("*").alias("n_rows"), *counts
    )


def silences(deliveries: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return gaps longer than `max_gap` between a symbol's consecutive polls on the same UTC date."""
    day_window = Window.partitionBy("symbol", session_date("polled_at")).orderBy(
        "polled_at"
    )
    gap_seconds = (
        F.unix_micros("polled_at") - F.unix_micros("silent_from")
    ) / MICROS_PER_SECOND
    return (
        deliveries.groupBy("symbol", "polled_at")
        .agg(F.count("*").alias("n_rows_on_resume"))
        .withColumn("silent_from", F.lag("polled_at").over(day_window))
        .withColumn("silent_seconds", gap_seconds)
        .filter(F.col("silent_seconds") > max_gap.total_seconds())
        .select(
            "symbol",
            "silent_from",
            F.col("polled_at").alias("resumed_at"),
            "silent_seconds",
            "n_rows_on_resume",
        )
    )
