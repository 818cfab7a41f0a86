"""Normalize a market data provider's nested responses to the standard bar schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.operators.bars import (
    BAR_COLUMNS,
    nullify_invalid_values,
    get_latest_versions,
)

# Maps each standard bar column to the provider's field name.
PROVIDER_FIELDS = {
    "timestamp": "t",
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "trade_count": "n",
    "vwap": "vw",
}


def normalize_responses(
    responses: DataFrame, field_map: Mapping[str, str] = PROVIDER_FIELDS
) -> DataFrame:
    """Flatten successful responses and return the latest version of each bar, cleaned and with its fetch time."""
    exploded_df = responses.filter(F.col("error_text").isNull()).select(
        "*", F.posexplode("bars").alias("position", "bar")
    )
    version_columns = ("fetched_at", "response_id", "position")
    bars = exploded_df.select(
        "symbol",
        *version_columns,
        *(F.col("bar")[source].alias(target) for target, source in field_map.items())
    )
    latest_df = get_latest_versions(
        bars.filter(F.col("timestamp").isNotNull()), version_columns
    )
    return nullify_invalid_values(latest_df).select(*BAR_COLUMNS, "fetched_at")


def find_invalid_responses(
    responses: DataFrame, field_map: Mapping[str, str] = PROVIDER_FIELDS
) -> DataFrame:
    """Return the responses to refetch: those with an error, a null `bars` array, or bars with a null timestamp."""
    null_timestamp_bars = F.filter(
        "bars", lambda bar: bar[field_map["timestamp"]].isNull()
    )
    has_failed = F.col("error_text").isNotNull() | F.col("bars").isNull()
    return responses.filter(
        has_failed | (F.array_size(null_timestamp_bars) > 0)
    ).select(
        "response_id",
        "symbol",
        "fetched_at",
        "error_text",
        F.coalesce(F.array_size("bars"), F.lit(0)).cast("long").alias("n_entries"),
        F.coalesce(F.array_size(null_timestamp_bars), F.lit(0))
        .cast("long")
        .alias("n_unstamped"),
    )
