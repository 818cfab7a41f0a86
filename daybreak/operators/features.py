"""Build feature bars from raw bars.

The model reads bars in two orders: within a session, and across sessions at the same slot. Bars are packed into arrays
when repartitioning between the two, which is much cheaper than shuffling and sorting individual rows. A packed session
is one row whose `bars` array holds one day's minute bars in time order, so it has at most 1,440 elements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from daybreak.functions import rules
from daybreak.functions.clock import format_time, second_of_day, session_date
from daybreak.functions.parsing import parse_instant
from daybreak.functions.values import clean_price, lag_array
from daybreak.operators.series import SYMBOL_KEYS, Keys, date_ordered_window

# Columns the model requires in feature bars (besides their key) and in raw bars, respectively.
FEATURE_COLUMNS = (
    "timestamp",
    "date",
    "time",
    "minute",
    "close",
    "open_price",
    "ret",
    "move_from_open",
)
MODEL_INPUT_COLUMNS = ("symbol", "timestamp", "open", "close")

# Larger blocks mean fewer rows to shuffle; smaller ones spread a skewed symbol over more tasks.
SLOTS_PER_BLOCK = 16


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise a ValueError listing all missing required columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"The bars lack required columns: {', '.join(missing)}")
    return df


def require_features(features: DataFrame, by: Keys = SYMBOL_KEYS) -> DataFrame:
    """Validate that feature bars have their key columns and every column the model reads."""
    return require_columns(features, (*by, *FEATURE_COLUMNS))


def normalize_timestamps(bars: DataFrame) -> DataFrame:
    """Convert a string or timezone-naive `timestamp` to TimestampType, assuming UTC unless it specifies a zone."""
    if isinstance(bars.schema["timestamp"].dataType, TimestampType):
        return bars
    text = F.col("timestamp").cast("string")
    parse_error = F.raise_error(F.concat_ws(": ", F.lit("Not a timestamp"), text))
    return bars.withColumn("timestamp", F.coalesce(parse_instant(text), parse_error))


def pack_sessions(
    bars: DataFrame, zone: str = "UTC", by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Pack bars into one row per series and date in `zone`, cleaning prices and deduplicating before the shuffle.

    Rows with the same series and timestamp must be exact duplicates; see `get_latest_versions` for revised bars.
    """
    bar = F.struct(
        "timestamp",
        *(
            clean_price(F.col(name).cast("double")).alias(name)
            for name in ("open", "close")
        ),
    )
    normalized = normalize_timestamps(require_columns(bars, MODEL_INPUT_COLUMNS))
    dated = normalized.withColumns(
        {"date": session_date("timestamp", zone), "bar": bar}
    )
    # Downstream joins would otherwise infer these filters on only some branches, preventing reuse of this shuffle.
    for key in (*by, "date"):
        dated = dated.filter(F.col(key).isNotNull())
    return dated.groupBy(*by, "date").agg(
        F.sort_array(F.collect_set("bar")).alias("bars")
    )


def trim_sessions(sessions: DataFrame, start: Column, end: Column) -> DataFrame:
    """Keep the bars from `start` through `end` inclusive, and drop sessions that end up empty."""
    bars = F.col("bars")
    all_in_range = (F.element_at(bars, 1).timestamp >= start) & (
        F.element_at(bars, -1).timestamp <= end
    )
    trimmed = F.when(all_in_range, bars).otherwise(
        F.filter(bars, lambda bar: bar.timestamp.between(start, end))
    )
    return sessions.withColumn("bars", trimmed).filter(F.size(bars) > 0)


def upsert_session_bars(bars: Column, revisions: Column) -> Column:
    """Upsert `revisions` into a session's bars, matching on timestamp."""
    by_timestamp = [
        F.map_from_arrays(packed.timestamp, packed) for packed in (bars, revisions)
    ]
    merged = F.map_zip_with(
        *by_timestamp, lambda _, bar, revision: F.coalesce(revision, bar)
    )
    return (
        F.when(revisions.isNull(), bars)
        .when(bars.isNull(), revisions)
        .otherwise(F.sort_array(F.map_values(merged)))
    )


def intraday_features(bars: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute feature bars: session date and time, slot within the session, log return, open and move from the open.

    `minute` counts bars rather than clock minutes, and a session's first return is the overnight gap.
    """
    sessions = pack_sessions(bars, zone)
    closes = sessions.select(
        "symbol", "date", F.element_at("bars", -1).close.alias("last_close")
    )
    prior_closes = closes.select(
        "symbol",
        "date",
        F.lag("last_close").over(date_ordered_window()).alias("prior_close"),
    )
    joined = sessions.join(prior_closes, ["symbol", "date"], "left")
    return _unpack_segments(
        _sessions_to_segments(joined, SYMBOL_KEYS, F.col("prior_close")),
        zone,
        SYMBOL_KEYS,
    ).select("symbol", *FEATURE_COLUMNS)


def features_by_session(
    sessions: DataFrame, zone: str = "UTC", by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Compute feature bars without the overnight return, preserving the partitioning by session."""
    return _unpack_segments(_sessions_to_segments(sessions, by), zone, by)


def features_by_slot(
    sessions: DataFrame, zone: str = "UTC", by: Keys = SYMBOL_KEYS
) -> DataFrame:
    """Compute feature bars without the overnight return, partitioned by series and `slot_block`.

    All sessions of a slot are co-located in one partition, while the blocks spread a skewed symbol over many.
    """
    offset = F.col("slot_block")
    offsets = F.sequence(F.lit(0), F.size("closes") - 1, F.lit(SLOTS_PER_BLOCK))
    blocks = (
        _sessions_to_segments(sessions, by)
        .withColumn("slot_block", F.explode_outer(offsets))
        .withColumns(
            {
                "prior_close": F.get("closes", offset - 1),
                "timestamps": F.slice("timestamps", offset + 1, SLOTS_PER_BLOCK),
                "closes": F.slice("closes", offset + 1, SLOTS_PER_BLOCK),
            }
        )
    )
    # Sorting the few packed rows first leaves the many exploded rows nearly in window order.
    sorted_blocks = blocks.repartition(*by, offset).sortWithinPartitions(
        *by, offset, "date"
    )
    return _unpack_segments(sorted_blocks, zone, (*by, "slot_block"))


def _sessions_to_segments(
    sessions: DataFrame, by: Keys, prior_close: Column | None = None
) -> DataFrame:
    """Convert each session to one segment: consecutive bars with their offset (`slot_block`) and the preceding close."""
    return sessions.select(
        *by,
        "date",
        F.coalesce(F.get("bars", 0).open, F.get(F.array_compact("bars.open"), 0)).alias(
            "open_price"
        ),
        F.lit(0).alias("slot_block"),
        F.lit(prior_close).cast("double").alias("prior_close"),
        F.col("bars.timestamp").alias("timestamps"),
        F.col("bars.close").alias("closes"),
    )


def _unpack_segments(segments: DataFrame, zone: str, key_cols: Keys) -> DataFrame:
    previous_closes = lag_array(F.col("closes"), F.col("prior_close")).alias(
        "previous_closes"
    )
    bars = F.posexplode_outer(
        F.arrays_zip("timestamps", "closes", previous_closes)
    ).alias("index", "bar")
    timestamp = F.col("bar.timestamps")
    close = F.col("bar.closes")
    second = second_of_day(timestamp, zone)
    return segments.select("*", bars).select(
        *key_cols,
        timestamp.alias("timestamp"),
        "date",
        second.alias("second"),
        format_time(second).alias("time"),
        (F.col("slot_block") + F.col("index") + 1).cast("long").alias("minute"),
        close.alias("close"),
        "open_price",
        rules.log_return(close, F.col("bar.previous_closes")).alias("ret"),
        rules.move_from_open(close, F.col("open_price")).alias("move_from_open"),
    )
